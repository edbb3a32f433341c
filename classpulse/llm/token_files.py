"""Token-id shards in patched frame-of-reference blocks.

A shard file row holds one segment: consecutive documents' ids, cut into blocks
of 128.  Each block stores its least id, a bit width that covers a given share
of the differences from it, the packed low bits, and an exception list with the
place and high bits of those that need more.  Two index arrays give the byte at
which every block starts and the id at which every document starts, so a reader
can decode one document or block alone.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written
from classpulse.llm.tokens import encoder, tokenizer_json

BLOCK = 128
SEGMENT_IDS = 1 << 20  # a segment is closed once it holds so many ids


def pack_blocks(ids: np.ndarray, percentile: float = 90.0) -> tuple[bytes, np.ndarray]:
    """Encode ids (unsigned 32-bit); returns the bytes and the start of each block.

    Layout of a block, little-endian: least id (4 bytes), width (1), number of
    exceptions (1), packed low bits (16 bytes per bit of width), places of the
    exceptions (1 each), their high bits (4 each).
    """
    if not len(ids):
        return b"", np.empty(0, np.int64)
    n = -(-len(ids) // BLOCK)
    padded = np.full(n * BLOCK, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    rows = padded.reshape(n, BLOCK)
    base = rows.min(axis=1)
    rest = rows - base[:, None]
    covered = np.sort(rest, axis=1)[:, min(BLOCK - 1, int(BLOCK * percentile / 100))]
    width = np.frexp(covered.astype(np.float64))[1].astype(np.int64)
    high = rest.astype(np.uint64) >> width[:, None].astype(np.uint64)
    outliers = (high > 0).sum(axis=1)
    sizes = 6 + width * (BLOCK // 8) + 5 * outliers
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(starts[-1], np.uint8)
    out[starts[:-1, None] + np.arange(4)] = base.astype("<u4").view(np.uint8).reshape(n, 4)
    out[starts[:-1] + 4], out[starts[:-1] + 5] = width, outliers
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        if w:
            packed = np.ascontiguousarray(rest[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4)[:, :, : -(-w // 8)])
            if w % 8:
                bits = np.unpackbits(packed, axis=2, bitorder="little")
                packed = np.packbits(bits[:, :, :w].reshape(len(at), -1), axis=1, bitorder="little")
            packed = packed.reshape(len(at), -1)
            out[starts[at, None] + 6 + np.arange(w * BLOCK // 8)] = packed
    row, place = np.nonzero(high)
    nth = np.arange(len(row)) - np.concatenate(([0], np.cumsum(outliers)))[row]
    lists = starts[row] + 6 + width[row] * (BLOCK // 8)
    out[lists + nth] = place
    out[(lists + outliers[row] + 4 * nth)[:, None] + np.arange(4)] = high[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), starts[:-1]


def unpack_blocks(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """Decode blocks that start at the given bytes into their first ``count`` ids."""
    if not count:
        return np.empty(0, np.uint32)
    raw, starts = np.frombuffer(data, np.uint8), np.asarray(starts, np.int64)
    base = np.ascontiguousarray(raw[starts[:, None] + np.arange(4)]).view("<u4").ravel()
    width, outliers = raw[starts + 4].astype(np.int64), raw[starts + 5].astype(np.int64)
    rest = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        if w:
            packed = raw[starts[at, None] + 6 + np.arange(w * BLOCK // 8)]
            if w % 8:
                bits = np.zeros((len(at), BLOCK, -(-w // 8) * 8), np.uint8)
                bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, w)
                packed = np.packbits(bits, axis=2, bitorder="little")
            whole = np.zeros((len(at), BLOCK, 4), np.uint8)
            whole[:, :, : -(-w // 8)] = packed.reshape(len(at), BLOCK, -1)
            rest[at] = whole.view("<u4").reshape(len(at), BLOCK)
    row = np.repeat(np.arange(len(starts)), outliers)
    nth = np.arange(len(row)) - np.concatenate(([0], np.cumsum(outliers)))[row]
    lists = starts[row] + 6 + width[row] * (BLOCK // 8)
    high = np.ascontiguousarray(raw[(lists + outliers[row] + 4 * nth)[:, None] + np.arange(4)]).view("<u4").ravel()
    rest[row, raw[lists + nth]] |= (high.astype(np.uint64) << width[row].astype(np.uint64)).astype(np.uint32)
    return (rest + base[:, None]).ravel()[:count]


SEGMENT = "part int, part_start long, n_ids long, doc_ids array<long>, doc_starts array<long>, block_starts array<long>, data binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every document, append ``end_id`` and write segments in ascending doc_id order.

    Returns the written table of segments (see ``SEGMENT``): ``part`` and
    ``part_start`` order them.  Texts are range-partitioned by doc_id before
    they are encoded, so ids are made once and written where they are made; a
    task keeps no more than one segment and one document in memory.
    NULL and empty texts are just the end id; NULL doc_ids come first.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def run(batches):
        from pyspark import TaskContext

        part, tokens = TaskContext.get().partitionId(), encoder(definition.value)
        end, done = np.array([end_id], "<u4").tobytes(), 0
        ids, lengths, held, size = [], [], [], 0

        def segment():
            all_ids = np.frombuffer(b"".join(held), "<u4")
            data, blocks = pack_blocks(all_ids)
            starts = np.cumsum([0, *lengths[:-1]])
            row = [[part], [done], [len(all_ids)], [ids], [starts], [blocks], [data]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        long_list = pa.list_(pa.int64())
        types = [pa.int32(), pa.int64(), pa.int64(), long_list, long_list, long_list, pa.binary()]
        names = ["part", "part_start", "n_ids", "doc_ids", "doc_starts", "block_starts", "data"]
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                held.append(tokens.encode(text.as_py()) + end)
                ids.append(doc_id)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield segment()
                    done += size
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield segment()

    ordered = ids_and_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(run, SEGMENT), "token-files")


def read_token_files(segments: DataFrame) -> DataFrame:
    """Decode segments: per document doc_id, start (ids of all documents before it) and its ids as binary."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def run(batches):
        for b in batches:
            for r in b.to_pylist():
                ids = unpack_blocks(r["data"], r["block_starts"], r["n_ids"]).astype("<u4")
                cuts = [*r["doc_starts"], r["n_ids"]]
                for at in range(0, len(r["doc_ids"]), 512):
                    spans = list(zip(cuts[at : at + 512], cuts[at + 1 : at + 513]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(r["doc_ids"][at : at + 512], pa.int64()),
                        pa.array([r["before"] + r["part_start"] + a for a, _ in spans], pa.int64()),
                        pa.array([ids[a:z].tobytes() for a, z in spans], pa.binary()),
                    ], ["doc_id", "start", "ids"])

    return segments.join(F.broadcast(before), "part").mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files and describe each document as read back.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 over the
    ids as little-endian unsigned 32-bit integers.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    back = read_token_files(write_token_files(read_documents(spark, base_dir), path, end_id=2))
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
