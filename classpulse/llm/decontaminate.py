"""Find benchmark passages in documents by q-gram counts in diagonal bands.

A passage of m characters that occurs in a document with at most e edits keeps
at least m + 1 - q - q e of its q-grams, on diagonals (place in the document
minus place in the passage) no more than e apart.  Bands of 2 e diagonals that
overlap by half therefore hold all of them in one band.  Bands that reach the
bound are verified by an alignment restricted to them.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents

Q = 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)
ITEM_BYTES = 4 << 20  # benchmark text compared with the documents in one pass
WINDOW = 1 << 18  # characters of a document looked at together
HITS = 1 << 20  # pairs of equal q-grams held at a time


def normalized(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4")


def one_byte_each(line: str) -> bytes:
    """One byte per character, other scripts' characters hashed to a byte; equal texts stay equal."""
    if line.isascii():
        return line.encode()
    codes = code_points(line)
    return np.where(codes < 128, codes, 128 + codes % 127).astype(np.uint8).tobytes()


def grams(data: bytes) -> np.ndarray:
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", data, strides=(1,)) if len(data) >= Q else np.empty(0, np.uint64)


def banded_edits(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int]:
    """Least edits that turn the item into a part of the text, and where that part ends; over budget: budget + 1."""
    row, steps = np.zeros(len(text) + 1, np.int32), np.arange(len(text) + 1, dtype=np.int32)
    for k, char in enumerate(item):
        best = np.minimum(row[:-1] + (text != char), row[1:] + 1)
        row = np.concatenate(([k + 1], best)).astype(np.int32)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return budget + 1, 0
    return int(row.min()), int(row.argmin())


@dataclass
class PassageIndex:
    """q-grams of benchmark items, sorted, with a small bit table that turns most others away."""

    ids: list[int]
    items: list[np.ndarray]
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray
    edit_share: float
    exact: list[tuple[re.Pattern, list[tuple[int, str]]]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_share: float) -> PassageIndex:
        rows = [(k, x) for k, t in rows if (x := normalized(t))]
        short = [[(k, x) for k, x in rows if len(x) == size] for size in range(1, Q)]
        exact = [(re.compile(rf"(?<!\w)(?=({'|'.join(re.escape(x) for _, x in of)})(?!\w))"), of) for of in short if of]
        rows = [(k, x) for k, x in rows if len(x) >= Q]
        parts = [grams(one_byte_each(x)) for _, x in rows]
        gram = np.concatenate([*parts, np.empty(0, np.uint64)]).astype(np.uint64)
        item = np.repeat(np.arange(len(rows)), [len(p) for p in parts])
        place = np.concatenate([*(np.arange(len(p)) for p in parts), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(gram, kind="stable")
        maybe = np.zeros(1 << 22, bool)
        maybe[(gram * SPREAD >> np.uint64(42)).astype(np.int64)] = True
        return cls([k for k, _ in rows], [code_points(x) for _, x in rows], gram[order], item[order], place[order], maybe, edit_share, exact)

    def budget(self, k: int) -> int:
        """Edits allowed in an item: a share of its length, but never so many that the q-gram bound says nothing."""
        m = len(self.items[k])
        return max(0, min(int(m * self.edit_share), (m - Q) // Q))

    @cached_property
    def budgets(self) -> np.ndarray:
        return np.array([self.budget(k) for k in range(len(self.items))], np.int64)

    @cached_property
    def needed(self) -> np.ndarray:
        """How many q-grams of each item a band must share with it."""
        return np.maximum(1, np.array([len(x) + 1 - Q for x in self.items], np.int64) - Q * self.budgets)

    @cached_property
    def longest(self) -> int:
        return max((len(x) + 2 * b for x, b in zip(self.items, self.budgets.tolist())), default=0)

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Items found in a text: (item id, edits, item length, end of the passage in the normalized text)."""
        line, best = normalized(text), {}
        data = one_byte_each(line)
        longest = self.longest
        for at in range(0, max(len(data), 1), WINDOW):
            for k, edits, end in self._window(data[at : at + WINDOW + longest], line[at : at + WINDOW + longest]):
                if k not in best or edits < best[k][0]:
                    best[k] = (edits, at + end)
        found = [(self.ids[k], edits, len(self.items[k]), end) for k, (edits, end) in sorted(best.items())]
        for pattern, items in self.exact:
            ends = {}
            for match in pattern.finditer(line):
                ends.setdefault(match[1], match.end(1))
            found += [(k, 0, len(x), ends[x]) for k, x in items if x in ends]
        return found

    def _hits(self, at: np.ndarray, first: np.ndarray, n: np.ndarray):
        """Items and diagonals of equal q-grams, about HITS at a time, however often a text repeats itself."""
        part = np.cumsum(n) // HITS
        for begin, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
            own = n[begin:end]
            nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            hit = np.repeat(first[begin:end], own) + nth
            yield self.item[hit], np.repeat(at[begin:end], own) - self.place[hit]

    def _window(self, data: bytes, line: str):
        here = grams(data)
        at = np.flatnonzero(self.maybe[(here * SPREAD >> np.uint64(42)).astype(np.int64)]) if len(here) else np.empty(0, np.int64)
        first, last = np.searchsorted(self.gram, here[at], "left"), np.searchsorted(self.gram, here[at], "right")
        at, first, n = at[last > first], first[last > first], (last - first)[last > first]
        if not len(at):
            return
        budgets, needed = self.budgets, self.needed
        often = sum(np.bincount(item, minlength=len(self.items)) for item, _ in self._hits(at, first, n)) >= needed
        if not often.any():
            return
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for item, diagonal in self._hits(at, first, n):
            item, diagonal = item[often[item]], diagonal[often[item]]
            band = diagonal // np.maximum(budgets, 1)[item] + (1 << 30)
            new, more = np.unique(np.concatenate([item << 32 | band, item << 32 | band - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, more]), len(keys)).astype(np.int64)
        text = None
        for key in keys[counts >= needed[keys >> 32]].tolist():
            text = code_points(line) if text is None else text
            k = key >> 32
            budget = int(budgets[k])
            start = ((key & 0xFFFFFFFF) - (1 << 30)) * max(budget, 1)
            low, high = max(0, start - budget), start + 3 * max(budget, 1) + len(self.items[k])
            edits, end = banded_edits(self.items[k], text[low:high], budget)
            if edits <= budget:
                yield k, edits, low + end


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, edits, similarity and end of the passage.

    One row per document and item, for the occurrence with the fewest edits.
    Case and white space don't count.  Every item is compared with every whole
    text, in passes over as many items as fit a fixed size.  Empty items and
    NULL texts match nothing; an item shorter than a q-gram must occur as it
    is, as whole words.  Rows with equal doc_ids are searched one by one.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes, found = size // ITEM_BYTES + 1, None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex.build([(r[0], r[1]) for r in rows], edit_share))

        def run(batches, index=index):
            for b in batches:
                out = [(d, *x) for d, t in zip(b.column(0).to_pylist(), b.column(1)) for x in index.value.search(t.as_py())]
                columns = list(zip(*out)) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "m", "passage_end"])

        part = ids_and_texts(docs).mapInArrow(run, "doc_id long, item_id long, edits long, m long, passage_end long")
        found = part if found is None else found.unionByName(part)
    return found.select("doc_id", "item_id", "edits", (1 - F.col("edits") / F.col("m")).alias("similarity"), "passage_end")


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(read_documents(spark, base_dir), spark.read.parquet(os.path.join(base_dir, "benchmark.parquet")))
