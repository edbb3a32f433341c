"""Benchmark passages in documents against an alignment with every part of the text."""

import random
import resource

import pytest

from classpulse.llm import decontaminate
from classpulse.llm.decontaminate import Q, PassageIndex, normalized


def least_edits(item, text):
    row = [0] * (len(text) + 1)
    for k, x in enumerate(item):
        new = [k + 1]
        for j, y in enumerate(text):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("hits", [50, 1 << 20])
def test_passages_within_their_budget_are_found(monkeypatch, hits):
    monkeypatch.setattr(decontaminate, "HITS", hits)
    rnd = random.Random(5)
    for letters in ("abcdefgh ", "中文字符天地人和 ", "ab"):
        words = lambda n: "".join(rnd.choices(letters, k=n)).strip() or "a"
        items = [(k, words(rnd.randint(10, 60))) for k in range(12)]
        index = PassageIndex.build(items, 0.1)
        for _ in range(12):
            passage = list(rnd.choice(items)[1])
            for _ in range(rnd.randint(0, 4)):
                passage[rnd.randrange(len(passage))] = rnd.choice([*letters, ""])
            text = normalized(words(50) + "".join(passage) + words(40))
            best = {k: least_edits(normalized(x), text) for k, x in items}
            budget = {k: index.budget(j) for j, k in enumerate(index.ids)}
            assert {k: edits for k, edits, *_ in index.search(text)} == {k: e for k, e in best.items() if e <= budget[k]}


def test_short_items_are_found_as_whole_words():
    index = PassageIndex.build([(1, "Yes!"), (2, "42"), (3, "new"), (4, "new  yo"), (5, "中"), (6, ""), (7, None)], 0.1)
    assert [k for k, *_ in index.search("Oh YES! it is 421, newer; new\nyo")] == [3, 1, 4]
    assert [tuple(x) for x in index.search("is 42?")] == [(2, 0, 2, 5)]
    assert index.search(None) == index.search("") == []
    assert all(len(x) >= Q for x in index.items)


def test_different_texts_of_another_script_do_not_match():
    codes = [0x4E00 + 127 * k for k in range(40)]  # characters that hash to one byte
    item, other = "".join(map(chr, codes)), "".join(map(chr, reversed(codes)))
    index = PassageIndex.build([(1, item)], 0.1)
    assert index.search("x" + other) == [] and [k for k, *_ in index.search("x" + item)] == [1]


def test_repeated_characters_take_bounded_memory():
    index = PassageIndex.build([(1, "_" * 600), (2, "ab" * 300)], 0.1)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert [k for k, *_ in index.search("_" * 20_000 + "ab" * 10_000)] == [1, 2]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000
