"""Pack documents into fixed-length training sequences by minimum bin slack.

Only lengths matter for the packing, and there are at most as many lengths as a
sequence has tokens.  Their counts are planned on the driver: a bitset
subset-sum finds the fullest combination that holds the longest length left,
and is used as often as the counts allow.  Executors then place every piece by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written
from classpulse.llm.tokens import encoder, tokenizer_json

PIECE = "part int, nth long, doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones after a first that may be shorter."""
    first = n % capacity or capacity
    return [(0, min(first, n))] + [(at, capacity) for at in range(first, n, capacity)]


def fullest(room: int, lengths: list[int], counts: dict[int, int]) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to ``room`` from below.

    Bit s of a set is 1 if lengths so far can sum to s.  Lengths are offered
    from long to short, so that short ones are kept for later gaps.
    """
    sets, offered, reach, full = [1], [], 1, (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        left, step = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(step, left)
            reach |= reach << take * length & full
            sets.append(reach)
            offered.append((length, take))
            left, step = left - take, step * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for k in range(len(offered) - 1, -1, -1):
        if not sets[k] >> total & 1:
            length, take = offered[k]
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up the counts: (number of sequences, times of each length)."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        lengths = sorted(counts, reverse=True)
        longest = lengths[0]
        counts[longest] -= 1
        one = fullest(capacity - longest, lengths, counts)
        counts[longest] += 1
        one[longest] = one.get(longest, 0) + 1
        times = min(counts[k] // m for k, m in one.items())
        for k, m in one.items():
            counts[k] -= m * times
            if not counts[k]:
                del counts[k]
        plan.append((times, one))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, copies per sequence, first sequence and offset of each of its combinations."""
    places, used, sequence = {}, {}, 0
    for times, one in plan:
        offset = 0
        for length, m in sorted(one.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), m, sequence, offset))
            used[length] = used.get(length, 0) + m * times
            offset += m * length
        sequence += times
    return {k: tuple(np.array(v, np.int64).T) for k, v in places.items()}


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence; ``nth`` counts equal lengths within a part."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def run(batches):
        from pyspark import TaskContext

        part, tokens = TaskContext.get().partitionId(), encoder(definition.value)
        end, seen = np.array([end_id], "<u4").tobytes(), {}
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = tokens.encode(text.as_py()) + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    nth = seen.get(length, 0)
                    seen[length] = nth + 1
                    rows.append((part, nth, doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [c.split()[0] for c in PIECE.split(", ")]
    return ids_and_texts(docs).mapInArrow(run, PIECE)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    NULL and empty texts are one end id.  The driver sees one count per length,
    never documents; no tasks exchange anything but counts per part and length.
    """
    pieces = written(token_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    tally = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    ranks = tally.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_bins(counts, capacity)))

    def place(batches):
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("nth").to_numpy() + b.column("before").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                size = int(length[at[0]])
                first, m, sequences, offsets = places.value[size]
                k = np.searchsorted(first, rank[at], "right") - 1
                nth = rank[at] - first[k]
                sequence[at], offset[at] = sequences[k] + nth // m[k], offsets[k] + nth % m[k] * size
            kept = [b.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return pieces.join(ranks, ["length", "part"]).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def best_fit_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_documents(spark, base_dir), path)
