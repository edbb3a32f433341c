"""Source mixtures against targets filled up step by step, on made-up documents."""

import random
from collections import Counter, defaultdict

from classpulse.llm.mixture import mix_sources, mixed_texts

SCHEMA = "doc_id long, text string, source string, size long, name string, target string"


def made_up_rows():
    rnd = random.Random(4)
    rows = [(k, " ".join(["wörd"] * rnd.randint(0, 90)), f"s{min(k % 11, 4)}") for k in range(400)]
    rows += [(k, "few words\there \n", "tiny") for k in range(400, 403)]
    rows += [(500, None, None), (501, "", None), (502, " \x0b ", "blank"), (503, "a\xa0b c\x85", None), (504, "x " * 5000, "S")]
    return rows + [(600, "same row", "s1")] * 5 + [(None, "no id", "s1"), (None, "no id", ""), (601, "\U0001f600 z", "é")]


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, left, open_names = {}, sum(sizes.values()), set(names)
    while open_names:
        level = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if weight[s] * level >= most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in open_names}
        targets |= {s: most * sizes[s] for s in full}
        left, open_names = left - sum(most * sizes[s] for s in full), open_names - full
    return targets


def test_sources_give_their_targets(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, s, 1, "n", "t") for i, t, s in rows], SCHEMA)
    mix = mix_sources(docs.repartition(3))
    found = mix.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = expected_targets(dict(sizes))
    for r in found:
        assert r.size == len((r.text or "").encode().split()) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        taken[r.source] += r.taken
    assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter(rows)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    again = mix_sources(docs.orderBy("text").coalesce(1)).collect()
    assert Counter(again) == Counter(found)

    words = defaultdict(int)
    for r in mixed_texts(mix).collect():
        words[r.source] += len(r.text.encode().split())
    assert words == {s: n for s, n in taken.items() if n}


def test_order_within_a_source_is_random(spark):
    docs = spark.createDataFrame([(k, "w " * 10, "a" if k < 2000 else "b") for k in range(4000)], "doc_id long, text string, source string")
    taken = [r.doc_id for r in mix_sources(docs, (3, 1)).where("source = 'b' and taken > 0").collect()]
    assert len(taken) == 1000 and 2800 < sum(taken) / len(taken) < 3200


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == [] and mixed_texts(mix_sources(docs)).collect() == []
    blank = spark.createDataFrame([(1, None, "a", 1, "", "")], SCHEMA)
    assert [tuple(r)[3:] for r in mix_sources(blank).collect()] == [(0, 0, 0.0, 0)]
