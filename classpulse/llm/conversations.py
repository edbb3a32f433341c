"""Repair the structure of conversations at the least cost.

Turns that are blank, repeated or cut off, and roles out of order, are mended by
keeping, re-labelling, deleting and inserting turns.  The audit of a
conversation has one letter for each edit: K, R, D, I.  Costs of finishing a
conversation are found from its end; of all cheapest edits, the audit that
sorts first is taken.  For that, the places on cheapest paths are ranked by
their audits of 1, 2, 4, ... letters, and pointers over as many letters double
along.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.common import written

SPACES = " \t\n\x0b\x0c\r"
INITIALS, ROLES = "sua", {"u": "user", "a": "assistant"}
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: A turn's code is 4 x the place of its role in INITIALS (3: another role) + its fault.  END closes a conversation.
END = 16
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
LETTERS = " DIKR"
LEGAL = {(0, 1), (1, 2), (2, 1)}

#: For each state, the initials that may follow and the states they lead to; then the states a conversation may end in.
#: A system turn may open; then user and assistant take turns, the assistant last.
QUESTIONS_AND_ANSWERS = (((("s", 1), ("u", 2)), (("u", 2),), (("a", 3),), (("u", 2),)), (0, 3))

#: Turns ranked at a time, and costs beyond any real difference between states.
BLOCK, FAR = 1 << 16, 10_000

EDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


@lru_cache(maxsize=None)
def _before(code: int, after: tuple[int, ...], grammar: tuple) -> tuple[tuple[int, ...], tuple[tuple[int, int], ...]]:
    """Costs of finishing from each state before a turn, given those after it.

    Also the first letter of the cheapest edits from each state that sorts
    first, and the set of states, as bits, that cheapest edits with this letter
    lead to.
    """
    follow, ends = grammar
    initial, fault = divmod(code, 4)
    edits = []
    for state, follows in enumerate(follow):
        if code == END:
            edits.append([(0, " ", 0)] if state in ends else [])
            continue
        edits.append([(DELETE + after[state], "D", state)])
        if fault < DUPLICATE:
            extra = CUT_OFF * (fault == TRUNCATED)
            edits[-1] += [(extra + after[to], "K", to) for role, to in follows if INITIALS.find(role) == initial]
            edits[-1] += [(extra + REROLE + after[to], "R", to) for role, to in follows if role in ROLES]
    costs = [min((e[0] for e in of), default=FAR) for of in edits]
    inserts = [[to for role, to in follows if role in ROLES] for follows in follow]
    for _ in follow:
        costs = [min([cost, *(INSERT + costs[to] for to in of)]) for cost, of in zip(costs, inserts)]
    first = []
    for cost, of, more in zip(costs, edits, inserts):
        best = [(letter, to) for c, letter, to in [*of, *((INSERT + costs[to], "I", to) for to in more)] if c == cost]
        letter, state = min(best, default=(" ", len(first)))
        first.append((LETTERS.index(letter), sum({1 << to for x, to in [*best, (letter, state)] if x == letter})))
    return tuple(min(c, FAR) for c in costs), tuple(first)


def _rank(letters: np.ndarray, sets: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Choose the next state of every (turn, state) so that its audit sorts first.

    ``last`` ranks the states after the block.  Edits with equal letters have
    passed equally many turns, so that what they lead to differs in state only.
    Returns the chosen states, and the ranks of the states before the block.
    """
    n, states = letters.shape
    at = np.arange(n)[:, None] + (letters != LETTERS.index("I"))
    sets, at = np.vstack([sets, [1 << np.arange(states)]]), np.vstack([at, np.full((1, states), n)])
    one_letter, one_at = sets, at
    rank = np.vstack([letters, last[None]]).astype(np.int64)
    reached = False
    while not reached:
        reached = bool((at == n).all())
        ahead = np.stack([np.where(sets >> s & 1, rank[at, s], np.iinfo(np.int64).max) for s in range(states)])
        least = ahead.min(0)
        next_at = np.zeros_like(at)
        next_sets = np.zeros_like(sets)
        for s in range(states):
            chosen = (ahead[s] == least) & (sets >> s & 1 > 0)
            next_sets |= np.where(chosen, sets[at, s], 0)
            next_at = np.where(chosen, at[at, s], next_at)
        longer = np.unique(rank * (rank.max() + 1) + least, return_inverse=True)[1].reshape(rank.shape)
        longer[n] = last
        rank, sets, at = longer, next_sets, next_at
    ahead = np.stack([np.where(one_letter >> s & 1, rank[one_at, s], np.iinfo(np.int64).max) for s in range(states)])
    return ahead.argmin(0)[:n].astype(np.uint8), rank[0]


def _path(letters: np.ndarray, chosen: np.ndarray, state: int) -> np.ndarray:
    """The (turn, state) places visited from a state before the block to one after it, by doubled pointers."""
    n, states = letters.shape
    jump = (np.arange(n)[:, None] + (letters != LETTERS.index("I"))) * states + chosen
    jump = np.append(jump.ravel(), np.arange(n * states, (n + 1) * states))
    path = np.array([state])
    while path[-1] < n * states:
        path, jump = np.append(path, jump[path]), jump[jump]
    return path[: np.searchsorted(path >= n * states, True) + 1]


def least_edits(codes: bytes, grammar: tuple = QUESTIONS_AND_ANSWERS) -> Iterator[tuple[int, str, str]]:
    """(cost, audit, roles) of each conversation in a row of turn codes, each closed by END.

    ``roles`` has, for each letter of the audit, the initial of the role that an
    insert or a new label gives, else ``-``.  A conversation may be of any length: 5 bytes are held a turn, and more for one block at a time.
    """
    states = len(grammar[0])
    moves, known, costs = np.empty(len(codes), np.uint32), {}, []
    after, base = (0,) * states, 0
    for k in range(len(codes) - 1, -1, -1):
        if codes[k] == END:
            costs.append(base + after[0])
            base, after = 0, (0,) * states
        after, first = _before(codes[k], after, grammar)
        least = min(after)
        base, after = base + least, tuple(min(c - least, FAR) for c in after)
        moves[k] = known.setdefault(first, len(known))
    costs = iter([*costs[1:], base + after[0]][::-1])
    table = np.array(list(known), np.int64).reshape(-1, states, 2)
    begins = range(0, len(codes), BLOCK)
    blocks, last = [], np.zeros(states, np.int64)
    for begin in reversed(begins):
        letters, sets = np.moveaxis(table[moves[begin : begin + BLOCK]], 2, 0)
        chosen, last = _rank(letters, sets, last)
        last = np.unique(last, return_inverse=True)[1]
        blocks.append(chosen)
    initial = {(s, to): role for s, follows in enumerate(grammar[0]) for role, to in follows if role in ROLES}
    audit, roles, state = [], [], 0
    for begin in begins:
        letters, chosen = table[moves[begin : begin + BLOCK]][:, :, 0], blocks.pop()
        path = _path(letters, chosen, state)
        for place, to in zip(path[:-1].tolist(), (path[1:] % states).tolist()):
            letter = LETTERS[letters[place // states, place % states]]
            if letter == " ":
                yield next(costs), "".join(audit), "".join(roles)
                audit, roles = [], []
                continue
            audit.append(letter)
            roles.append(initial[place % states, to] if letter in "IR" else "-")
        state = int(path[-1] % states)


def _find_edits(grammar: tuple):
    """Edits and faults of the conversations in a partition, whose turns come in order."""

    def run(batches):
        codes, facts, last_id = bytearray(), [], run

        def found():
            rows = [(*f[:6], *edits) for f, edits in zip(facts, least_edits(bytes(codes) + bytes([END]), grammar))]
            columns = [pa.array(c, pa.int64() if k < 7 else pa.string()) for k, c in enumerate(zip(*rows))]
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in EDITS.split(", ")])

        for b in batches:
            for conv_id, turn, code in zip(*(c.to_pylist() for c in b.columns)):
                if conv_id != last_id:
                    if len(codes) >= BLOCK:
                        yield found()
                        codes, facts = bytearray(), []
                    elif facts:
                        codes.append(END)
                    facts.append([conv_id, 0, 0, 0, 0, 0, None])
                    last_id, initial = conv_id, None
                fact = facts[-1]
                if turn is not None:
                    if fact[6] is not None and turn > fact[6]:
                        fact[1] += turn - fact[6] - 1
                    fact[6] = turn
                before, (initial, fault) = initial, divmod(code, 4)
                fact[2] += fault == BLANK
                fact[3] += fault == DUPLICATE
                fact[4] += fault == TRUNCATED
                fact[5] += before is not None and (before, initial) not in LEGAL
                codes.append(code)
        if facts:
            yield found()

    return run


def find_edits(turns: DataFrame, grammar: tuple = QUESTIONS_AND_ANSWERS) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it, without looking at texts in Python.

    Turns (conv_id, turn, role, text) are taken by turn, NULL first, then by
    role and text.  A turn is blank, or repeats the role and text of an earlier
    one, or is truncated if it doesn't end in ``.``, ``!`` or ``?``; its first
    fault counts.  NULL texts are blank, a NULL role is no known one.  Rows
    without conv_id are one conversation.  A conversation goes through one
    task, as a stream sorted by Spark.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(text == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    )
    initial = F.coalesce(F.instr(F.lit(INITIALS), F.nullif(F.substring("role", 1, 1), F.lit(""))), F.lit(0))
    code = F.when(initial > 0, initial - 1).otherwise(len(INITIALS)) * 4 + fault
    rows = _columns(turns).repartition("conv_id").withColumn("code", code.cast("int"))
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "code")
    return ordered.mapInArrow(_find_edits(grammar), EDITS)


def _columns(turns: DataFrame) -> DataFrame:
    return turns.select(turns["conv_id"].cast("long"), turns["turn"].cast("long"), turns["role"], turns["text"])


def _mend(batches):
    """Apply edits, which come before their conversation's turns."""
    edits, conv_id, position = iter(()), None, 0

    def inserted():
        """Pass inserts; return the next edit of a turn."""
        nonlocal position
        for letter, role in edits:
            if letter != "I":
                return letter, role
            rows.append((conv_id, position, ROLES[role], ""))
            position += 1

    for b in batches:
        rows = []
        for new_id, head, _, role, text in zip(*(c.to_pylist() for c in b.columns)):
            if head:
                inserted()
                edits, conv_id, position = iter(zip(role, text)), new_id, 0
                continue
            letter, initial = inserted()
            if letter != "D":
                rows.append((conv_id, position, role if letter == "K" else ROLES[initial], text))
                position += 1
        yield _turn_rows(rows)
    rows = []
    inserted()
    yield _turn_rows(rows)


def _turn_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The mended conversations: (conv_id, position, role, text), in order within each partition.

    Inserted turns have an empty text, to be written later.
    """
    heads = edits.select("conv_id", F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"), F.col("roles").alias("text"))
    both = heads.unionByName(_columns(turns).withColumn("head", F.lit(False)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("head"), "turn", "role", "text")
    return ordered.mapInArrow(_mend, "conv_id long, position long, role string, text string")


def _digests(batches):
    """SHA-256 of each conversation's ``role:text`` lines, taken as they pass."""
    digest, last_id = None, None
    names = ["conv_id", "repaired_sha256"]
    for b in batches:
        done = []
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in b.columns)):
            if position == 0:
                done += [(last_id, digest.hexdigest())] if digest else []
                digest, last_id = sha256(), conv_id
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last_id], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the mended text for each of ``conversations`` (conv_id).

    Returns conv_id, gaps (turn numbers missing between the first and last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow each other), cost, audit and repaired_sha256.  A conversation without
    turns has zeros and an empty audit.
    """
    edits = written(find_edits(turns), "edits")
    digests = repaired_turns(turns, edits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    known = conversations.select(conversations["conv_id"].cast("long")).distinct()
    columns = [f.split()[0] for f in EDITS.split(", ")][1:-1]
    return (
        known.alias("c").join(edits.alias("e"), F.expr("c.conv_id <=> e.conv_id"), "left")
        .join(digests.alias("d"), F.expr("c.conv_id <=> d.conv_id"), "left")
        .select("c.conv_id", *(F.coalesce(f"e.{c}", F.lit("" if c == "audit" else 0)).alias(c) for c in columns),
                F.coalesce("d.repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
    )
