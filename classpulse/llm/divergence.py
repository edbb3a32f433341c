"""Audit how far the sources of a language differ in their words.

A group is one source in one language.  Its word shares are compared with those
of every other group of the language, and with the language as a whole.  The
comparisons form a cube of (group block, group block, term block) cells: each
cell gets the two slices it needs, adds up the differences over its terms, and
the cells of one pair are summed along the terms.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import read_documents, written

#: A term is a run of these bytes of UTF-8: letters, and all characters beyond ASCII.  A-Z become a-z, others spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Counts held in a task before it passes them on.
HELD = 400_000
#: Groups and terms along the sides of a cell; two slices of 64 x 4096 numbers take 4 MB.
GROUPS, TERMS = 64, 4096

COUNTED = "lang string, source string, term string, n long, docs long"
PARTIAL = "lang string, a int, b int, value long"


def _count_terms(batches):
    """Occurrences and documents of each term by group; an empty term stands for the group itself."""
    counts, docs = {}, {}

    def rows():
        kept = [(lang, source, term.decode(), n, docs[lang, source][term]) for (lang, source), c in counts.items() for term, n in c.items()]
        counts.clear(), docs.clear()
        columns = zip(*kept) if kept else [[]] * 5
        types = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "docs"])

    held = 0
    for b in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in b.columns)):
            terms = text.encode().translate(LETTERS).split()
            count = counts.setdefault((lang, source), Counter({b"": 0}))
            seen = docs.setdefault((lang, source), Counter({b"": 0}))
            held -= len(count)
            count.update(terms)
            seen.update(set(terms))
            held += len(count)
            if held > HELD:
                yield rows()
                held = 0
    yield rows()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over whole texts; each group also has a row with an empty term."""
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(_count_terms, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in parts per billion, from 1; exact for counts of any size."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10)) * cast({n} + 5 as decimal(20))) div cast({total} + 5 * {terms} as decimal(20))")


def _cell(table: pa.Table) -> pa.Table:
    """Differences between all groups of two blocks over the terms of one block.

    Rows without a term give a group's share for terms that it doesn't have,
    and the number of terms in the block.
    """
    lang, i, j = (table.column(c)[0].as_py() for c in ("lang", "i", "j"))
    groups, shares = table.column("nth").to_numpy(), table.column("p").to_numpy()
    codes = pc.dictionary_encode(table.column("term")).combine_chunks()
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.chunk(0)
    known = codes.is_valid().to_numpy(zero_copy_only=False)
    columns = codes.indices.fill_null(0).to_numpy(zero_copy_only=False)
    numbers, rows = np.unique(groups, return_inverse=True)
    missing = np.zeros(len(numbers), np.int64)
    missing[rows[~known]] = shares[~known]
    dense = np.repeat(missing[:, None], len(codes.dictionary), axis=1)
    dense[rows[known], columns[known]] = shares[known]
    absent = table.column("block_terms").to_numpy()[~known][0] - dense.shape[1]  # terms that only other groups have
    first, second = np.flatnonzero(numbers // GROUPS == i), np.flatnonzero(numbers // GROUPS == j)
    out = []
    for a in first:
        b = second[second > a]
        out.append((np.full(len(b), numbers[a]), numbers[b], np.abs(dense[b] - dense[a]).sum(1) + absent * np.abs(missing[b] - missing[a])))
    a, b, value = (np.concatenate(x) for x in zip(*out))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a.astype(np.int32), "b": b.astype(np.int32), "value": value.astype(np.int64)})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the word shares of all sources within each language.

    A language keeps the terms found in at least ``least_docs`` of its
    documents.  Returns lang, source, part, item, value and rank: part ``pair``
    has every other source with the summed difference of shares, part ``term``
    the source's ``top_terms`` terms that exceed the language's share most.
    NULL texts, languages and sources count as empty ones; every row counts,
    repeated or not.  A language without kept terms has pairs of value 0.
    """
    counts = written(count_terms(docs), "terms")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = kept.where(F.col("docs") >= least_docs).drop("docs")
    found = written(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang")
    groups = (
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("nth", F.row_number().over(in_lang.orderBy("source")) - 1)
        .withColumn("group_blocks", F.ceil(F.count("*").over(in_lang) / GROUPS).cast("int"))
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int"))
    )
    groups = written(groups, "groups")

    shares = found.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    block = F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("k")
    sizes = kept.join(groups.select("lang", "term_blocks").distinct(), "lang").groupBy("lang", block).agg(F.count("*").alias("block_terms"))
    without = (
        groups.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))).join(sizes, ["lang", "k"], "left").na.fill(0, ["block_terms"])
        .withColumn("p", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0))
    )
    axes = ["lang", "nth", "group_blocks", "k", "p"]
    slices = shares.select("*", block).select(*axes, "term", F.lit(0).cast("long").alias("block_terms"))
    slices = slices.unionByName(without.select(*axes, F.lit(None).cast("string").alias("term"), "block_terms"))
    other, own = F.explode(F.expr("sequence(0, group_blocks - 1)")).alias("other"), F.expr(f"cast(nth div {GROUPS} as int)")
    cells = slices.select("*", other).select(
        "lang", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "k", "nth", "term", "p", "block_terms"
    )
    apart = cells.groupBy("lang", "i", "j", "k").applyInArrow(_cell, PARTIAL).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = apart.unionByName(apart.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = groups.select("lang", "nth", "source")
    pairs = both.join(names.withColumnRenamed("nth", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("nth").alias("b"), F.col("source").alias("item")), ["lang", "b"]
    )
    excess = shares.withColumn("value", F.col("p") - share("lang_n", "lang_total", "terms")).where("value > 0")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = _ranked(excess.select("lang", "source", F.col("term").alias("item"), "value")).where(F.col("rank") <= top_terms)
    return (
        _ranked(pairs.select("lang", "source", "item", "value")).withColumn("part", F.lit("pair")).select(columns)
        .unionByName(terms.withColumn("part", F.lit("term")).select(columns))
    )


def source_divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the sources of the documents table, language by language."""
    return source_divergence(read_documents(spark, base_dir))
