"""Only frequent words go to the driver, and scores don't depend on how many."""

import pytest
from pyspark.sql import functions as F

from classpulse.llm import hidden_markov


@pytest.fixture(scope="module")
def counts(spark):
    return spark.range(1, 3001, numPartitions=60).select(
        F.encode(F.concat(F.lit("w"), "id"), "UTF-8").alias("word"), F.expr("3000 div id").alias("n")
    )


@pytest.mark.parametrize("most", [0, 1, 70, 1500, 5000])
def test_common_words_are_the_most_frequent(monkeypatch, counts, most):
    monkeypatch.setattr(hidden_markov, "COMMON", most)
    words = hidden_markov.build_vocabulary(counts, 10)
    found = sorted(n for _, n in words.common.values())
    every = sorted(3000 // k for k in range(1, 3001))
    assert len(found) <= most and found == every[len(every) - len(found) :]
    assert len(found) >= min(0.9 * most, 1500 if most < 3000 else 3000)
    assert words.distinct == 3001 and words.train_tokens == sum(every) + 10
    assert words.totals.sum() == pytest.approx(sum(every) + 3000 + 10 + hidden_markov.CLASSES - len(found))  # own classes have no unknown word


def test_unigram_scores_are_the_same_with_fewer_common_words(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "PASSES", 1)
    docs = spark.createDataFrame([(k, " ".join(f"w{j % (k + 2)}" for j in range(k))) for k in range(40)], "doc_id long, text string")
    score = lambda: {r.doc_id: round(r.base_score, 9) for r in hidden_markov.score_documents(docs, F.col("doc_id") % 7 == 2).collect()}
    every = score()
    monkeypatch.setattr(hidden_markov, "COMMON", 8)
    assert score() == every
