"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes and cuts where its high bits are zero, so that
cuts depend on the last bytes alone and an insertion shifts none beyond the
chunk it falls into.  Equal chunks are found by digest; the bytes on either side
are then compared with the earlier document, up to where the two differ.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written

MIN_CHUNK, MAX_CHUNK, CUT_BITS = 16, 128, 5
REACH = 128  # bytes compared at first on either side; more for those that agree in all
NO_ID = -(1 << 63)  # stands for a NULL doc_id, which sorts first


@lru_cache(maxsize=1)
def _gear() -> np.ndarray:
    """One random 32-bit number per byte value."""
    return np.random.default_rng(20240304).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of a text."""
    if not data:
        return []
    rolled = _gear()[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # after these, each value covers the last 32 bytes
        rolled[step:] += rolled[:-step] << np.uint32(step)
    ends, last, n = [], 0, len(data)
    for end in [*(np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist(), n]:
        while end - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if end - last >= MIN_CHUNK or end == n and end > last:
            ends.append(end)
            last = end
    return ends


CHUNKS = "row long, id long, at int, size int, whole boolean, d1 long, d2 long"


def document_chunks(rows: DataFrame) -> DataFrame:
    """Place, bytes and 128-bit digest of every chunk of (row, id, text), and of every whole text."""

    def run(batches):
        for b in batches:
            numbers, ids, at, size, whole, digests = [], [], [], [], [], []
            for number, doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                data, last = text.as_py().encode("utf-8", "surrogatepass"), 0
                ends = cuts(data)
                for end in ends:
                    at.append(last)
                    size.append(end - last)
                    digests.append(xxhash.xxh3_128_digest(data[last:end]))
                    last = end
                at.append(0)
                size.append(len(data))
                digests.append(xxhash.xxh3_128_digest(data, seed=1))  # equals no chunk's
                whole += [False] * len(ends) + [True]
                numbers += [number] * (len(ends) + 1)
                ids += [doc_id] * (len(ends) + 1)
            two = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            columns = [(numbers, pa.int64()), (ids, pa.int64()), (at, pa.int32()), (size, pa.int32()), (whole, pa.bool_()), (two[:, 0].copy(), pa.int64()), (two[:, 1].copy(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], [c.split()[0] for c in CHUNKS.split(", ")])

    return rows.select("row", "id", "text").mapInArrow(run, CHUNKS)


def bytes_beside(rows: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """Add ``bytes`` to distinct (row, place, after): up to ``reach`` bytes of the row's text after or before the place."""
    asked = places.groupBy("row").agg(F.collect_list(F.struct("place", "after")).alias("asked"))

    def run(batches):
        for b in batches:
            out = []
            for number, text, asked in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for x in asked:
                    at = x["place"]
                    out.append((number, at, x["after"], data[at : at + reach] if x["after"] else data[max(at - reach, 0) : at]))
            columns = list(zip(*out)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.bool_(), pa.binary()])], ["row", "place", "after", "bytes"])

    return rows.join(asked, "row").select("row", "text", "asked").mapInArrow(run, "row long, place int, after boolean, bytes binary")


def common_bytes(a: bytes, b: bytes, after: bool) -> int:
    """How many bytes two strings share from their start, or from their end if they stand before a place."""
    n = min(len(a), len(b))
    a, b = (a[:n], b[:n]) if after else (a[len(a) - n :], b[len(b) - n :])
    order = "little" if after else "big"
    differ = int.from_bytes(a, order) ^ int.from_bytes(b, order)
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def extended(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """(row, place, after, more): by how many bytes matches go on beyond their ends.

    ``ends`` has the row and place of each end, whether the text after or before
    it counts, and the same place in the earlier text (source, source_place).
    """
    schema = "row long, start int, after boolean, source long, place int, source_place int, more int, open boolean"
    ends, reach, found = ends.withColumn("start", F.col("place")), REACH, None
    while True:
        own = bytes_beside(rows, ends.select("row", "place", "after").distinct(), reach)
        places = ends.select(F.col("source").alias("row"), F.col("source_place").alias("place"), "after").distinct()
        other = bytes_beside(rows, places, reach).toDF("source", "source_place", "after", "other")
        pairs = ends.join(own, ["row", "place", "after"]).join(other, ["source", "source_place", "after"])

        def run(batches, reach=reach):
            for b in batches:
                after = b.column(2).to_pylist()
                more = np.array([common_bytes(x, y, z) for x, y, z in zip(b.column(6).to_pylist(), b.column(7).to_pylist(), after)], np.int32)
                step = np.where(np.array(after, bool), more, -more).astype(np.int32)
                moved = [pa.array(b.column(k).to_numpy() + step) for k in (4, 5)]
                yield pa.RecordBatch.from_arrays([*(b.column(k) for k in range(4)), *moved, pa.array(more), pa.array(more == reach)], [c.split()[0] for c in schema.split(", ")])

        step = written(pairs.select("row", "start", "after", "source", "place", "source_place", "bytes", "other").mapInArrow(run, schema), "extended-ends")
        found = step if found is None else found.unionByName(step)
        ends = step.where("open").drop("more", "open")
        if ends.isEmpty():
            return found.groupBy("row", F.col("start").alias("place"), "after").agg(F.sum("more").cast("int").alias("more"))
        reach *= 8


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks that stand earlier too, each with the ``first`` place (id, row, at) of its digest; one shuffle."""
    alike = Window.partitionBy("d1", "d2")
    return chunks.withColumn("first", F.min(F.struct("id", "row", "at")).over(alike)).where("first < struct(id, row, at)")


RUNS = "row long, id long, begin int, end int, whole boolean, sources array<long>, before long, before_place int, behind long, behind_place int"


def chunk_runs(again: DataFrame) -> DataFrame:
    """Neighbouring repeated chunks as one run each, with the earlier places of its two ends."""
    per_row = again.groupBy("row", "id").agg(F.sort_array(F.collect_list(F.struct("at", "size", "whole", "first"))).alias("chunks"))

    def run(batches):
        for b in batches:
            out = []
            for number, doc_id, own in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()):
                runs = []
                for c in own:
                    first, end = c["first"], c["at"] + c["size"]
                    if c["whole"]:
                        out.append((number, doc_id, 0, end, True, [first["id"]], None, None, None, None))
                        continue
                    if not runs or runs[-1][1] != c["at"]:
                        runs.append([c["at"], end, set(), first["row"], first["at"], 0, 0])
                    runs[-1][1] = end
                    runs[-1][2].add(first["id"])
                    runs[-1][5:] = first["row"], first["at"] + c["size"]
                out += [(number, doc_id, r[0], r[1], False, sorted(r[2]), *r[3:]) for r in runs]
            columns = list(zip(*out)) if out else [[]] * 10
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in RUNS.split(", ")])

    return per_row.mapInArrow(run, RUNS)


def repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Documents with passages that an earlier document (smaller doc_id) or place also has.

    Returns doc_id, n_bytes repeated, spans (start and end byte of each
    passage) and earlier_docs, the documents where its chunks come first.
    Neighbouring repeated chunks make one passage, which goes on as far as the
    earlier text agrees; passages of fewer than ``least_bytes`` are common
    phrases and left alone, unless they are a whole document's copy.  NULL and
    empty texts have no passages.  Rows without a doc_id come first, and rows
    that share one in the order of the table; each is a document of its own.
    """
    rows = ids_and_texts(docs).where("text != ''").select(F.monotonically_increasing_id().alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    rows = written(rows, "numbered-texts")
    chunks = written(document_chunks(rows), "chunks")
    runs = written(chunk_runs(repeated_chunks(chunks)), "chunk-runs")
    parts = runs.where("not whole")
    before = parts.select("row", F.col("begin").alias("place"), F.lit(False).alias("after"), F.col("before").alias("source"), F.col("before_place").alias("source_place"))
    behind = parts.select("row", F.col("end").alias("place"), F.lit(True).alias("after"), F.col("behind").alias("source"), F.col("behind_place").alias("source_place"))
    more = extended(rows, before.unionByName(behind)).groupBy("row").agg(F.collect_list(F.struct("place", "after", "more")).alias("more"))
    per_row = runs.groupBy("row", "id").agg(F.collect_list(F.struct("begin", "end", "whole", "sources")).alias("runs")).join(more, "row", "left")

    def passages(batches):
        for b in batches:
            out = []
            for doc_id, own, more in zip(*(b.column(k).to_pylist() for k in range(3))):
                beyond = {(x["place"], x["after"]): x["more"] for x in more or []}
                found = []
                for r in own:
                    begin, end = r["begin"], r["end"]
                    if not r["whole"]:
                        begin, end = begin - beyond[begin, False], end + beyond[end, True]
                    found.append((begin, end, r["whole"], r["sources"]))
                merged = []
                for begin, end, whole, sources in sorted(found):
                    if merged and begin < merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                        merged[-1][2] |= whole or end - begin >= least_bytes
                        merged[-1][3].update(sources)
                    else:
                        merged.append([begin, end, whole or end - begin >= least_bytes, set(sources)])
                merged = [m for m in merged if m[2]]
                if merged:
                    sources = sorted(set().union(*(m[3] for m in merged)) - {NO_ID})
                    out.append((None if doc_id == NO_ID else doc_id, sum(m[1] - m[0] for m in merged), [m[:2] for m in merged], sources))
            columns = list(zip(*out)) if out else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "spans", "earlier_docs"])

    return per_row.select("id", "runs", "more").mapInArrow(passages, "doc_id long, n_bytes long, spans array<array<long>>, earlier_docs array<long>")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(read_documents(spark, base_dir))
