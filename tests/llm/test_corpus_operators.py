"""Corpus operators against brute-force versions, on small made-up documents with odd rows."""

import hashlib
import itertools
import os
import random
from collections import Counter
from math import log10, prod

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from classpulse.llm import (
    chunks, common, decontaminate, hidden_markov, html_text, language, packing, simhash, token_files, winnowing,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, grp int, fp string"


def made_up_texts():
    """Invented words, with copies, shared passages, one repeated character, NULL and empty texts."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghiklmnoprstu", k=rnd.randint(1, 8))) for _ in range(300)] + ["né", "Straße", "中文字"]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    passage = prose(60)
    texts = [prose(rnd.randint(1, 120)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4] + " end", prose(20) + "\n" + passage + "\n" + prose(9), passage + " " + prose(30)]
    return texts + [None, "", " \n ", "x", "a" * 700, "ab" * 300, passage + passage, "12 34", texts[3].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * k, t, "en" if k % 4 else None, None, len(t or ""), "i", "k", 1, None) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicate_groups(docs, texts):
    def fingerprint(text):
        words = text.encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    expected = {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()} == expected


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_connect_all_fingerprints_two_bits_apart(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rnd = random.Random(5)
    fps = set()
    for _ in range(25):
        base = rnd.getrandbits(64)
        fps |= {base} | {base ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for _ in range(6)}
    signed = [int(np.uint64(x).astype(np.int64)) for x in fps]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()
    group = {x: x for x in signed}

    def root(x):
        return x if group[x] == x else root(group[x])

    for r in links:
        assert ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2
        group[root(r.a)] = root(r.b)
    for a in signed:
        assert all(root(a) == root(b) for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)


def test_blocks_round_trip():
    rnd = np.random.default_rng(2)
    for n in (0, 1, 127, 128, 129, 1000):
        for top in (1, 2, 300, 50_000, 1 << 32):
            ids = rnd.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            ids[::41] = top - 1
            data, starts = token_files.pack_blocks(ids)
            assert (token_files.unpack_blocks(data, starts, n) == ids).all()


def test_token_files_return_every_document_in_order(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(token_files.write_token_files(docs, path, 2)).collect()}
    for i, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert got[i] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), capacity=256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert set(pieces) == set(texts)
    for own in pieces.values():
        own.sort()
        assert [s for _, s, _ in own] == [sum(n for _, _, n in own[:k]) for k in range(len(own))]
        assert all(n == 256 for _, _, n in own[1:])
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_fingerprints_of_edited_texts(docs, texts):
    rows = {r.doc_id: r for r in winnowing.fingerprint_edits(docs).collect()}
    ids = sorted(texts, reverse=True)
    for k, i in enumerate(ids):
        n = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - n] + texts[ids[(k + 1) % len(ids)]][:n]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(texts[i]) and 0 <= rows[i].near_edited <= 1
    assert rows[21].fingerprint == rows[210].fingerprint == rows[217].fingerprint
    assert len({r.fingerprint for r in rows.values()}) > 30


def test_next_lower_id_over_all_magnitudes(spark):
    ids = sorted({*range(300), 1 << 16, (1 << 16) + 1, 1 << 40, -5, -(1 << 50), (1 << 62)})
    got = {r.doc_id: r.next_id for r in winnowing.with_next_lower(spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect()}
    assert got == {i: ids[k - 1] for k, i in enumerate(ids)}


def test_repeated_passages_are_found_and_others_left(docs):
    rows = {r.doc_id: r for r in chunks.repeated_passages(docs).collect()}
    assert {210, 217, 238} <= set(rows) and 231 not in rows
    assert not set(rows) & {7 * k for k in range(30)}
    assert 21 in rows[210].earlier_docs


def test_expected_counts_equal_those_of_all_state_paths():
    rnd = np.random.default_rng(3)
    states, classes = hidden_markov.STATES, hidden_markov.CLASSES
    start, move, emit = (rnd.random(shape) for shape in (states, (states, states), (classes, states)))
    model = hidden_markov.Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    pieces = [np.array(p) for p in ([5, 9, 5], [7], [9, 5121 % classes], [1, 1, 1])]
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((classes, states))
    totals = []
    for piece in pieces:
        paths = [np.array(p) for p in itertools.product(range(states), repeat=len(piece))]
        chance = [model.start[p[0]] * prod(model.move[p[:-1], p[1:]]) * prod(model.emit[piece, p]) for p in paths]
        totals.append(log10(sum(chance)))
        for path, share in zip(paths, np.array(chance) / sum(chance)):
            starts[path[0]] += share
            np.add.at(moves, (path[:-1], path[1:]), share)
            np.add.at(emits, (piece, path), share)
    for found, expected in zip(hidden_markov.expected_counts(model, pieces), (starts, moves, emits)):
        assert np.allclose(found, expected)
    assert np.allclose(hidden_markov.log_likelihoods(model, pieces), totals)


def test_repeated_chunks_are_found_with_one_shuffle(spark):
    rows = [(n, n // 2, 16 * at, 16, False, (n * 7 + at) % 5, at % 2) for n in range(12) for at in range(4)]
    found = chunks.repeated_chunks(spark.createDataFrame(rows, chunks.CHUNKS))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    first = {}
    for row, id_, at, *_, d1, d2 in rows:
        first[d1, d2] = min(first.get((d1, d2), (id_, row, at)), (id_, row, at))
    expected = sorted((r[0], r[2], first[r[5:]]) for r in rows if first[r[5:]] != (r[1], r[0], r[2]))
    assert sorted((r.row, r.at, tuple(r.first)) for r in found.collect()) == expected


def test_repeated_passages_reach_their_true_ends(spark):
    rnd = random.Random(12)
    prose = lambda n: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passages = [prose(250) for _ in range(40)]
    rows = [(k, prose(90) + "<" + p + ">" + prose(70)) for k, p in enumerate(passages)]
    rows += [(100 + k, prose(60) + "[" + p + "]" + prose(80)) for k, p in enumerate(passages)]
    rows += [(200, "A short text."), (201, "A short text."), (None, prose(300))]
    found = {r.doc_id: r for r in chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.pop(201).spans == [[0, 13]]
    assert set(found) == {100 + k for k in range(40)}
    assert all(r.spans == [[61, 311]] and r.earlier_docs == [i - 100] for i, r in found.items())


def test_language_model_scores(docs, texts):
    rows = {r.doc_id: r for r in hidden_markov.score_documents(docs, F.col("doc_id") % 3 == 0).collect()}
    words = {i: t.encode().lower().split() + ["end"] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    total, size = sum(counts.values()), len(counts)
    for i, own in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + size + 1)) for w in own))
        assert rows[i].score < 0


def test_every_training_step_covers_all_texts(spark):
    rnd = np.random.default_rng(6)
    sequences = [rnd.integers(0, 50, 1 + k % 9) for k in range(2500)]
    encoded = spark.createDataFrame([(k, k, False, s.astype("<u2").tobytes()) for k, s in enumerate(sequences)], "row long, doc_id long, held_out boolean, classes binary")
    words = hidden_markov.Vocabulary({}, np.ones(hidden_markov.CLASSES), 0, 0, 0)
    background = words.totals / words.totals.sum()
    one = hidden_markov.train(encoded, words, 1)
    two = hidden_markov.Model.from_counts(*hidden_markov.expected_counts(one, sequences), background)
    found = hidden_markov.train(encoded, words, 2)
    assert np.allclose(found.move, two.move) and np.allclose(found.emit, two.emit)
    seen = []
    count = hidden_markov.Model.from_counts

    def noted(start, *others):
        seen.append(start.sum())
        return count(start, *others)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hidden_markov.Model, "from_counts", noted)
        hidden_markov.train(encoded, words)
    assert seen[1:] == pytest.approx([2500] * hidden_markov.PASSES)


def test_forward_recursion_equals_sum_over_all_paths():
    from itertools import product

    rnd = np.random.default_rng(4)
    states = hidden_markov.STATES
    model = hidden_markov.Model(rnd.dirichlet(np.ones(states)), rnd.dirichlet(np.ones(states), states), rnd.random((5, states)))
    for sequence in ([1], [0, 4, 2], [3, 3]):
        total = sum(
            model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])]) * np.prod([model.emit[c, s] for c, s in zip(sequence, path)])
            for path in product(range(states), repeat=len(sequence))
        )
        assert hidden_markov.log_likelihoods(model, [np.array(sequence), np.array([2])])[0] == pytest.approx(log10(total))


def test_main_text():
    page = (
        "<body><header><a href=/>Home</a></header><div id=menu><a>one</a> <a>two</a></div><div class=post><h2>Title &amp; more</h2>"
        "<p>First   paragraph with quite a few words in it, really.<div class='ad-box'>Buy</div><ul><li>one item<li>two</ul></div>"
        "<div class=comments><p>A long comment by a reader which goes on and on and on.</p></div><footer>c</footer>"
    )
    assert html_text.main_text(page) == "Title & more\nFirst paragraph with quite a few words in it, really.\none item\ntwo"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<article><p>x<br>y</article>")] == ["", "", "", "x y"]


def test_names_alone_remove_no_part_of_an_article():
    long = "A paragraph of running text that goes on for quite a while, as they do. " * 3
    text = long.strip()
    page = f'<body><div class="has-sidebar"><article><h1>Title</h1><p>{long}<h2 id="discussion">Discussion</h2><p>{long}<section id="related-work"><h2>Related work</h2><p>{long}</section></article></div>'
    assert html_text.main_text(page).split("\n") == ["Title", text, "Discussion", text, "Related work", text]
    assert html_text.main_text(f'<body><div class="has-sidebar"><div><h1>Title</h1><p>{long}</div></div>') == f"Title\n{text}"


def test_article_without_its_own_tag_is_whole():
    long = "A paragraph of running text that goes on for quite a while, as they do. " * 9
    page = f"<body><ul><li><a href=/a>one</a><li><a href=/b>two</a></ul><div><h1>Title</h1><p>{long}</p><p>A short closing one.</p></div>"
    assert html_text.main_text(page) == f"Title\n{long.strip()}\nA short closing one."


def test_running_text_outweighs_a_small_article_tag():
    long = "A paragraph of running text that goes on for quite a while, as they do. " * 9
    page = f"<body><div><h1>Title</h1><p>{long}</p><p>{long}</p></div><article><p>A teaser.</p></article>"
    assert html_text.main_text(page).startswith(f"Title\n{long.strip()}\n{long.strip()}")


def test_language_of_held_out_documents(spark, sf_dir, docs):
    known = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    found = language.language_id(spark, sf_dir).where("held_out").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.learn_languages(docs)).collect()}
    assert odd[245] == "und" and odd[252] == "und" and odd[294] == "und" and odd[0] == "en"


def test_benchmark_passages_are_found(spark):
    rnd = random.Random(9)
    prose = lambda n: " ".join("".join(rnd.choices("aeinorst", k=rnd.randint(2, 7))) for _ in range(n))
    items = [prose(30) for _ in range(5)]
    edited = items[2][:50] + "#" + items[2][53:100] + items[2][101:]
    texts = [prose(80) + " " + items[0].upper() + " " + prose(50), prose(200), edited, None, "", prose(40000) + items[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()) == [(0, 0), (2, 2), (5, 1)]
