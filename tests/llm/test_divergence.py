"""Source divergence against its reference SQL."""

import random
from pathlib import Path

import duckdb
import pytest

from classpulse.llm import divergence

REFERENCE = Path(divergence.__file__).with_name("source_divergence.sql").read_text()
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    return sorted(con.sql(REFERENCE).fetchall())


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, divergence.source_divergence(docs).collect()))


def made_up_rows():
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdeÉßı中", k=rnd.randint(1, 3))) for _ in range(60)] + ["DON'T", "x2y", "Tab\x0bbed"]
    prose = lambda: rnd.choice(" \n-").join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randint(0, 60)))
    rows = [(k, prose(), rnd.choice(["en", "en", "de", None]), f"s{rnd.randint(0, 6)}") for k in range(700)]
    rows += [(700, None, "en", "none"), (701, "12 34", "en", None), (702, "only one", "xx", "a"), (703, "a few", "xx", "b"), (704, "alone", "yy", "é")]
    return rows + [(705, "same row", "en", "copies")] * 35 + [(None, "a " * 20_000, "", "")]


@pytest.mark.parametrize("groups, terms, held", [(64, 4096, 400_000), (3, 5, 50)])
def test_shares_are_compared_exactly(spark, monkeypatch, groups, terms, held):
    monkeypatch.setattr(divergence, "TERMS", terms)
    monkeypatch.setattr(divergence, "HELD", held)
    rows = made_up_rows()
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
