"""Score texts with a hidden Markov language model.

Latent states emit word classes and classes emit words: each frequent word is a
class of its own, the others share classes by their endings.  Baum-Welch counts
are added up over all partitions; a scaled forward recursion gives the exact
likelihood of every text.  Word counts come from all training documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written

COMMON = 100_000  # most frequent words, known to every task; all others are joined
OWN_CLASS = 4096  # of these, words with a class of their own
ENDINGS = 1024  # classes shared by the rest
END = OWN_CLASS + ENDINGS  # class of the end of a text
CLASSES = END + 1
STATES = 8
PASSES = 13  # Baum-Welch steps, each over all training texts
SEGMENT = 128  # tokens that training looks at in one go
PIECES = 4096  # segments that a task trains on together, whatever texts they are from
COUNTED = 400_000  # words that a task counts before it hands them on


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, split at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word binary, n) over all texts, added up in each task first."""

    def run(batches):
        counts = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for b in batches:
            for text in b.column(1):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return ids_and_texts(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    common: dict[bytes, tuple[int, int]]  # class and count
    totals: np.ndarray  # per class, counts plus one of its words and of any unknown word
    train_tokens: int
    distinct: int
    end_count: int


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The bounded part of the word counts that every task needs.

    Its common words, at most COMMON, are those from a frequency on; no others
    are sent to the driver.
    """
    ending = OWN_CLASS + F.crc32(F.substring("word", -2, 2)) % ENDINGS
    frequency = F.floor(F.log2("n") * 64)  # steps of about 1 %
    sizes = sorted(counts.groupBy(frequency.alias("step")).agg(F.count("*").alias("words")).collect(), reverse=True)
    steps = [r["step"] for r, words in zip(sizes, accumulate(r["words"] for r in sizes)) if words <= COMMON]
    top = counts.where(frequency >= min(steps)).collect() if steps else []
    top.sort(key=lambda r: (-r["n"], bytes(r["word"])))
    own = [bytes(r["word"]) for r in top[:OWN_CLASS]]
    common = {bytes(r["word"]): (k if k < OWN_CLASS else OWN_CLASS + zlib.crc32(bytes(r["word"])[-2:]) % ENDINGS, r["n"]) for k, r in enumerate(top)}
    totals = np.ones(CLASSES)
    totals[: len(own)] = [common[w][1] + 1 for w in own]
    totals[END] = texts + 1
    for r in counts.groupBy(ending.alias("class")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[r["class"]] += r["n"]
    for w in own:
        totals[OWN_CLASS + zlib.crc32(w[-2:]) % ENDINGS] -= common[w][1] + 1
    size = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    return Vocabulary(common, totals, size["n"] + texts, size["v"] + (texts > 0), texts)


ENCODED = "row long, doc_id long, held_out boolean, classes binary, common_known long, common_log double, class_log double, rare array<binary>"


def encode_documents(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Class sequences, what common words add to the scores, and the other words of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        known = shared.value.common
        log_count = {w: float(np.log10(n + 1)) for w, (_, n) in known.items()}
        log_total = np.log10(shared.value.totals)
        end_log = float(np.log10(shared.value.end_count + 1))
        for b in batches:
            out = []
            for text in b.column(1):
                own = tokens(text.as_py())
                classes = np.array([known[w][0] if w in known else OWN_CLASS + zlib.crc32(w[-2:]) % ENDINGS for w in own] + [END], "<u2")
                rare = [w for w in own if w not in known]
                common = sum([log_count[w] for w in own if w in known])
                out.append((classes.tobytes(), len(own) - len(rare) + (shared.value.end_count > 0), common + end_log, float(log_total[classes].sum()), rare))
            columns = list(zip(*out)) if out else [[]] * 5
            types = [pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            rows = pa.array(np.arange(row, row + len(out)))
            row += len(out)
            arrays = [rows, b.column(0), b.column(2), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in ENCODED.split(", ")])

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, ENCODED)


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # (classes, states)

    @classmethod
    def from_counts(cls, start, move, emit, background) -> Model:
        """Probabilities from expected counts; every class keeps some of its overall share in every state."""
        emit = emit + 20.0 * background[:, None]
        start, move = start + 0.1, move + 0.1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def lockstep(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order sequences from long to short; returns that order, all values, where each starts, and how many reach each step."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    starts = np.concatenate(([0], np.cumsum(lengths[order])))[:-1]
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return order, np.concatenate([sequences[k] for k in order]) if len(order) else np.empty(0, np.int64), starts, reach


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion."""
    order, values, starts, reach = lockstep(sequences)
    forward, emit = np.ascontiguousarray(model.move.T), np.ascontiguousarray(model.emit.T)
    result, alpha = np.zeros(len(sequences)), np.repeat(model.start[:, None], len(sequences), axis=1)
    for t, n in enumerate(reach):
        alpha = (forward @ alpha[:, :n] if t else alpha[:, :n]) * emit.take(values[starts[:n] + t], axis=1)
        scale = alpha.sum(axis=0)
        alpha /= scale
        result[:n] += np.log10(scale)
    back = np.empty(len(sequences))
    back[order] = result
    return back


def expected_counts(model: Model, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions.

    Arrays hold one row per state, so that each operation runs along many pieces.
    """
    move, emit = np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    if not pieces:
        return np.zeros(STATES), move, emit
    _, values, starts, reach = lockstep(pieces)
    values = np.concatenate([values[starts[:n] + t] for t, n in enumerate(reach)])  # step by step
    ends = np.cumsum(reach)
    steps = [slice(end - n, end) for n, end in zip(reach, ends)]
    forward = np.ascontiguousarray(model.move.T)
    chances, alphas = np.ascontiguousarray(model.emit.T).take(values, axis=1), np.empty((STATES, len(values)))
    alpha = np.repeat(model.start[:, None], len(pieces), axis=1)
    for t, step in enumerate(steps):
        alpha = (forward @ alpha[:, : reach[t]] if t else alpha) * chances[:, step]
        scale = alpha.sum(axis=0)
        alpha /= scale
        chances[:, step] /= scale
        alphas[:, step] = alpha
    beta = np.ones((STATES, reach[-1]))
    for t in range(len(steps) - 1, -1, -1):
        if t + 1 < len(steps):
            ahead = beta * chances[:, steps[t + 1]]
            n = ahead.shape[1]
            move += alphas[:, steps[t]][:, :n] @ ahead.T
            beta = np.ones((STATES, reach[t]))
            beta[:, :n] = model.move @ ahead
        alphas[:, steps[t]] *= beta  # now the chance of each state, given the whole piece
    for k in range(STATES):
        emit[:, k] = np.bincount(values, alphas[k], CLASSES)
    return alphas[:, steps[0]].sum(axis=1), model.move * move, emit


def train(encoded: DataFrame, words: Vocabulary, passes: int = PASSES) -> Model:
    """Take ``passes`` Baum-Welch steps from a random start, each over all training documents."""
    background = words.totals / words.totals.sum()
    noise = np.random.default_rng(7).gamma(1.0, size=(CLASSES, STATES))
    model = Model.from_counts(np.ones(STATES), np.eye(STATES) * 50 + 1, background[:, None] * noise * 1e4, background)
    learning = encoded.where("not held_out").select("classes")
    for _ in range(passes):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches, shared=shared):
            total = np.zeros((1 + STATES + CLASSES, STATES))
            for b in batches:
                own = [np.frombuffer(x.as_py(), "<u2").astype(np.int64) for x in b.column(0)]
                pieces = [x[at : at + SEGMENT] for x in own for at in range(0, len(x), SEGMENT)]
                for at in range(0, len(pieces), PIECES):
                    start, move, emit = expected_counts(shared.value, pieces[at : at + PIECES])
                    total += np.concatenate([start[None], move, emit])
            row, state = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(state), pa.array(total[row, state])], ["row", "state", "n"])

        total = np.zeros((1 + STATES + CLASSES, STATES))
        counts = learning.mapInArrow(run, "row long, state long, n double").groupBy("row", "state").agg(F.sum("n").alias("n")).toPandas()
        total[counts["row"].to_numpy(int), counts["state"].to_numpy(int)] = counts["n"]
        model = Model.from_counts(total[0], total[1 : 1 + STATES], total[1 + STATES :], background)
    return model


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents with a model learned from those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known,
    train_tokens, base_score (add-one unigram) and score (hidden Markov model),
    both as log10 probabilities of the whole text.  NULL and empty texts are
    just an end.  Rows that repeat a doc_id are scored each on its own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learning = docs.where("not held_out")
    counts = written(word_counts(learning), "word-counts")
    words = build_vocabulary(counts, learning.count())
    encoded = written(encode_documents(docs, words), "encoded")
    model = docs.sparkSession.sparkContext.broadcast(train(encoded, words))

    def run(batches):
        for b in batches:
            sequences = [np.frombuffer(x.as_py(), "<u2").astype(np.int64) for x in b.column(1)]
            columns = [*(b.column(k) for k in (0, 2, 3, 4, 5, 6)), pa.array([len(s) for s in sequences], pa.int64()), pa.array(log_likelihoods(model.value, sequences), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    result = "row long, doc_id long, held_out boolean, common_known long, common_log double, class_log double, n_tokens long, states_log double"
    names = [c.split()[0] for c in result.split(", ")]
    states = encoded.select("row", "classes", "doc_id", "held_out", "common_known", "common_log", "class_log").mapInArrow(run, result)
    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "word").groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    scores = states.join(rare, "row", "left").na.fill(0, ["rare_known", "rare_log"])
    word_log = F.col("common_log") + F.col("rare_log")
    return scores.select(
        "doc_id", "held_out", "n_tokens", (F.col("common_known") + F.col("rare_known")).alias("n_known"),
        F.lit(words.train_tokens).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * F.lit(float(np.log10(words.train_tokens + words.distinct + 1)))).alias("base_score"),
        (word_log - F.col("class_log") + F.col("states_log")).alias("score"),
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the documents table; a seventh of the documents is never learned from."""
    return score_documents(read_documents(spark, base_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
