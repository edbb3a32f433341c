"""Language identification with bit-sliced Bloom filters of character n-grams.

Every slot of the filter holds one bit per language, so one look-up tells all
languages that contain an n-gram.  A text's language is the one with the most
n-grams, after the hits that the filter's fill rate alone would give are taken
off.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd constants, one hash function each
BLOCK_BYTES = 1 << 21


def _is_text() -> np.ndarray:
    """Bytes that may be part of an n-gram: space, a-z and all parts of non-ASCII letters."""
    table = np.zeros(256, bool)
    table[[32, *range(97, 123), *range(128, 256)]] = True
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of lower-cased texts as integers, and the text that each comes from."""
    lines = [b"  " + " ".join((t or "").lower().split()).encode("utf-8", "surrogatepass") + b"  \0" for t in texts]
    data = np.frombuffer(b"".join(lines) + b"\0\0\0", np.uint8)
    good = _is_text()[data]
    good = good[:-3] & good[1:-2] & good[2:-1] & good[3:]
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    owner = np.repeat(np.arange(len(lines), dtype=np.int32), [len(x) for x in lines])
    return windows[good], owner[good]


def _blocks(texts: list[str | None]):
    """Ranges of texts with about BLOCK_BYTES in each; a longer text is a block of its own."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "") + 5
        if size >= BLOCK_BYTES:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


@dataclass
class LanguageFilter:
    """Bloom filters of all languages in one table: bit l of word w of a slot is language 64 w + l."""

    languages: list[str]
    slots: np.ndarray  # (words, size) unsigned 64-bit
    by_chance: np.ndarray  # per language, the share of unknown n-grams that seem known
    default: int

    @classmethod
    def build(cls, languages: list[str], gram: np.ndarray, language: np.ndarray, default: int) -> LanguageFilter:
        size = 1 << max(16, int(16 * len(gram)).bit_length())
        slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
        for m in MULTIPLIERS:
            np.bitwise_or.at(slots, (language // 64, cls._slot(gram, m, size)), np.uint64(1) << (language % 64).astype(np.uint64))
        filled = [np.count_nonzero(slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) / size for k in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** len(MULTIPLIERS), default)

    @staticmethod
    def _slot(gram: np.ndarray, multiplier: int, size: int) -> np.ndarray:
        mixed = gram.astype(np.uint64) * np.uint64(multiplier) & np.uint64(0xFFFFFFFF)
        mixed = (mixed ^ mixed >> np.uint64(15)) * np.uint64(multiplier) & np.uint64(0xFFFFFFFF)
        return (mixed >> np.uint64(32 - (size.bit_length() - 1))).astype(np.int64)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of the n-grams that any language claims."""
        gram, owner = grams(texts)
        total = np.bincount(owner, minlength=len(texts)).astype(float)
        at = [self._slot(gram, m, self.slots.shape[1]) for m in MULTIPLIERS]
        hits = np.empty((len(self.languages), len(texts)))
        for w, words in enumerate(self.slots):
            known = words[at[0]] & words[at[1]] & words[at[2]]
            for k in range(64 * w, min(64 * w + 64, len(self.languages))):
                found = known >> np.uint64(k % 64) & np.uint64(1) == 1
                hits[k] = np.bincount(owner[found], minlength=len(texts))
        hits = np.maximum(0, (hits - total * self.by_chance[:, None]) / (1 - self.by_chance[:, None]))
        best, claimed = hits.argmax(axis=0), hits.sum(axis=0)
        best = np.where(claimed > 0, best, self.default)
        score = hits[best, np.arange(len(texts))] / np.maximum(claimed, 1e-9)
        letters = [bool(t and LETTER.search(t)) for t in texts]
        return (
            [self.languages[k] if x else UNKNOWN for k, x in zip(best, letters)],
            [float(min(s, 1.0)) if x else 0.0 for s, x in zip(score, letters)],
        )


def learn_languages(labelled: DataFrame, least_share: float = 2e-6, against_best: float = 0.25) -> LanguageFilter | None:
    """Fit a filter on all rows of (text, lang) that have a language.

    An n-gram belongs to a language if it makes up at least ``least_share`` of
    the language's n-grams and at least ``against_best`` times its share in the
    language where it is most common.  The first rule bounds what is gathered:
    no language has more than 1 / least_share such n-grams.  None without rows.
    """

    def count(batches):
        for b in batches:
            langs, texts = b.column(1).to_pylist(), b.column(0).to_pylist()
            for lang in sorted(set(langs)):
                own = [t for t, x in zip(texts, langs) if x == lang]
                for a, z in _blocks(own):
                    gram, n = np.unique(grams(own[a:z])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                    )

    rows = labelled.where("lang is not null").select("text", "lang")
    counts = written(rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    size = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(size), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= least_share)
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    found = shares.join(top, "gram").where(F.col("share") >= against_best * F.col("top")).select("lang", "gram").toPandas()
    languages = sorted(totals)
    numbers = found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(languages, found["gram"].to_numpy(np.int64), numbers, languages.index(max(languages, key=totals.get)))


def predict_languages(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """doc_id, lang_pred and score of every document; ``und`` with score 0 where no letter is found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in batches:
            texts = b.column(1).to_pylist()
            for a, z in _blocks(texts):
                langs, scores = shared.value.predict(texts[a:z]) if shared.value else ([UNKNOWN] * (z - a), [0.0] * (z - a))
                yield pa.RecordBatch.from_arrays([b.column(0)[a:z], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return ids_and_texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageFilter | None, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language can be told; others have no letters or no text."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches):
        for b in batches:
            texts = b.column(place).to_pylist()
            langs = [x for a, z in _blocks(texts) for x in (shared.value.predict(texts[a:z])[0] if shared.value else [UNKNOWN] * (z - a))]
            yield b.filter(pa.array([x != UNKNOWN for x in langs], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents that the language filter never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    docs = read_documents(spark, base_dir)
    model = learn_languages(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
