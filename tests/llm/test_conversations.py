"""Conversation repair against a search over all edits, on made-up turns."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from classpulse.llm import conversations as c

EITHER_MAY_REPEAT = (((("s", 1), ("u", 1), ("a", 2)), (("u", 1), ("a", 2), ("u", 2)), (("a", 0), ("u", 1))), (1, 2))


def brute_force(codes, grammar):
    """Least (cost, audit) by trying edits in the order of cost and audit."""
    follow, ends = grammar
    queue, seen = [(0, "", 0, 0, "")], set()
    while True:
        cost, audit, k, state, roles = heapq.heappop(queue)
        if k == len(codes) and state in ends:
            return cost, audit
        if (audit, k, state) in seen:
            continue
        seen.add((audit, k, state))
        moves = [(5, "I", k, to, r) for r, to in follow[state] if r in "ua"]
        if k < len(codes):
            initial, fault = divmod(codes[k], 4)
            moves.append((2, "D", k + 1, state, "-"))
            if fault < 2:
                moves += [(5 * fault, "K", k + 1, to, r) for r, to in follow[state] if "sua".find(r) == initial]
                moves += [(5 * fault + 1, "R", k + 1, to, r) for r, to in follow[state] if r in "ua"]
        for extra, letter, at, to, role in moves:
            heapq.heappush(queue, (cost + extra, audit + letter, at, to, roles + role))


@pytest.mark.parametrize("grammar", [c.QUESTIONS_AND_ANSWERS, EITHER_MAY_REPEAT])
@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_least_edits(monkeypatch, grammar, block):
    monkeypatch.setattr(c, "BLOCK", block)
    rnd = random.Random(block)
    talks = [[rnd.choice([0, 1, 4, 4, 4, 5, 6, 7, 8, 8, 8, 9, 12, 13]) for _ in range(rnd.randint(0, 7))] for _ in range(60)]
    found = list(c.least_edits(b"".join(bytes([*t, c.END]) for t in talks), grammar))
    assert [f[:2] for f in found] == [brute_force(t, grammar) for t in talks]


def test_long_conversation_in_blocks(monkeypatch):
    rnd = random.Random(2)
    codes = bytes(rnd.choice([4, 8, 8, 5, 12, 0]) for _ in range(3000)) + bytes([c.END])
    whole = list(c.least_edits(codes))
    monkeypatch.setattr(c, "BLOCK", 101)
    assert list(c.least_edits(codes)) == whole


def made_up_turns():
    """Invented chat turns with every kind of fault."""
    rnd = random.Random(9)
    texts = ["Why?", "Because.", "Stop!  ", "it broke of", "", " \n", None, "中文.", "a. b", "Yes.\x0b", "No\xa0."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User", "usher"]
    rows = [(k, rnd.choice([t, t, t, t + 1, None]), rnd.choice(roles), rnd.choice(texts)) for k in range(150) for t in range(rnd.randint(1, 9))]
    rows += [(None, 1, "user", "Who?"), (None, 5, "assistant", "Me."), (200, 3, "user", "Same.")] + [(201, 1, "user", "Same row.")] * 4
    return rows + [(202, t, "ua"[t % 2] + "x", f"{t}.") for t in range(500)] + [(203, -4, "user", "word " * 9000 + "?"), (203, 9, "assistant", "Ok.")]


def expected_report(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    for conv_id, talk in talks.items():
        talk.sort(key=lambda r: tuple(x.encode() if isinstance(x, str) else x for x in r))
        seen, faults, codes = set(), [], []
        for _, _, has_role, role, has_text, text in talk:
            bare = text.rstrip(c.SPACES)
            faults.append(3 if not bare else 2 if (has_role, role, text) in seen else 1 if bare[-1] not in ".!?" else 0)
            seen.add((has_role, role, text))
            codes.append(4 * {"s": 0, "u": 1, "a": 2}.get(role[:1], 3) + faults[-1])
        if len(codes) < 30:
            cost, audit = brute_force(codes, c.QUESTIONS_AND_ANSWERS)
        else:
            cost, audit = 0, "K" * len(codes)
        lines, state, turns = [], 0, iter(talk)
        for letter in audit:
            row = None if letter == "I" else next(turns)
            if letter == "D":
                continue
            role = "assistant" if state == 2 else "user"
            lines.append(f"{row[3] if letter == 'K' else role}:{row[5] if row else ''}")
            state = 1 if lines[-1][0] == "s" else 2 if lines[-1][0] == "u" else 3
        numbers = {r[1] for r in talk if r[0]}
        pairs = [a[3][:1] + b[3][:1] for a, b in zip(talk, talk[1:])]
        yield (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(3), faults.count(2), faults.count(1),
               sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_report(spark, monkeypatch, block):
    monkeypatch.setattr(c, "BLOCK", block)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, head string, code int")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(999,)], "conv_id long")
    found = {tuple(r) for r in c.repair_report(turns.repartition(3), ids).collect()}
    assert found == {*expected_report(rows), (999, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())}


def test_repaired_turns_follow_the_grammar(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string")
    talks = defaultdict(list)
    for r in c.repaired_turns(turns, c.find_edits(turns)).orderBy("conv_id", "position").collect():
        assert r.position == len(talks[r.conv_id])
        talks[r.conv_id].append(r.role[0])
    assert talks and all("".join(t).removeprefix("s") == "ua" * (len(t) // 2) for t in talks.values())


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert c.repair_report(turns, turns).collect() == []
