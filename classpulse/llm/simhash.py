"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two fingerprints that differ in at most two bits, cut into three segments,
have a segment without errors and another with at most one.  The first joins
exactly; the second through the indices of Golay codewords near it, of which
any two words one bit apart share at least one.  Candidates that meet under a
key are verified on all 64 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written
from classpulse.llm.components import connected_components

GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWDED = 64  # fingerprints under one key from which pairs are no longer listed


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles; 0 where there are no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp long) of every document; NULL and empty texts have fingerprint 0."""

    def run(batches):
        for b in batches:
            fps = np.array([fingerprint(t, shingle) for t in b.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], ["doc_id", "fp"])

    return ids_and_texts(docs).mapInArrow(run, "doc_id long, fp long")


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """For each syndrome, the one error pattern of at most three bits that has it."""
    table = np.zeros(2048, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            table[_syndrome(np.array([error]))[0]] = error
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the nearest codeword of each 23-bit word."""
    return (words ^ _corrections()[_syndrome(words)]) >> 11


def near_indices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices that each word or a word one bit away decodes to: (row, index) without repeats."""
    found = np.stack([codeword_index(words)] + [codeword_index(words ^ (1 << b)) for b in range(width)], axis=1)
    found.sort(axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    rows, cols = np.nonzero(first)
    return rows, found[rows, cols]


def _keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): an exact segment with a near codeword of another, for every ordered pair of segments."""
    bits = fps.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [near_indices(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    out = []
    for tag, (exact, fuzzy) in enumerate(permutations(range(3), 2)):
        rows, index = near[fuzzy]
        out.append((rows, ((tag << 22 | parts[exact][rows]) << 12) | index))
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def near_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) at most two bits apart.

    Under a crowded key, fingerprints are not paired with each other: each goes
    to itself and the 64 words one bit away, and all that meet at such a word,
    being within two bits of each other, are linked to the least of them.
    """

    def keyed(batches):
        for b in batches:
            values = b.column(0).to_numpy(zero_copy_only=False)
            rows, keys = _keys(values)
            for at in range(0, len(rows), 1 << 16):
                cut = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(keys[cut]), pa.array(values[rows[cut]])], ["key", "fp"])

    keys = written(fps.select("fp").mapInArrow(keyed, "key long, fp long"), "simhash-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = written(keys.join(shared, "key"), "simhash-shared")
    few = met.where(F.col("n") <= CROWDED).select("key", "fp")
    pairs = (
        few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "key")
        .where("a < b and bit_count(a ^ b) <= 2").select("a", "b")
    )
    many = met.where(F.col("n") > CROWDED).select("fp").distinct()
    around = many.select("fp", F.explode(F.expr("concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")).alias("w"))
    stars = around.join(around.groupBy("w").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1"), "w")
    return pairs.unionByName(stars.where("fp != a").select("a", F.col("fp").alias("b"))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents belong together when a chain of fingerprints, each at most two
    bits from the next, leads from one to the other; component_id is the least
    doc_id of the group.  Equal fingerprints are one node, however many copies
    have them.
    """
    prints = written(fingerprints(docs, shingle), "simhash")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(nodes))
    nodes = nodes.join(groups, nodes.fp == groups.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(nodes.join(least, "component").select("fp", "component_id"), "simhash-groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on shingles of three words."""
    return near_duplicate_groups(read_documents(spark, base_dir))
