"""Mix sources to target weights.

Each document gets a random key from a hash.  Within its source, documents are
sorted by key and their words summed up; the mixture takes them in that order
until the source's budget is used up to the word, and starts over where the
budget exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    one_letter_each = F.regexp_replace(text, WORD, "w")
    return F.coalesce(F.length(F.translate(one_letter_each, SPACES, "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Share the words of all sources by weight; add ``target`` to (name, source_size).

    Sources take the weights in turn, by name.  No target exceeds
    ``most_repeats`` times its source; what is left over is shared again by
    weight.  Sources fill up in the order of size to weight, so that running
    sums in this order tell which are full.  The windows see one row a source.
    """
    nth = F.row_number().over(Window.orderBy("name")) - 1
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "name")
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def left(column: str, total: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))

    shared = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("share", left("cap", "source_size") / left("weight", "weight"))
        .withColumn("full", F.col("cap") <= F.col("weight") * F.col("share"))
    )
    level = F.first(F.when(~F.col("full"), F.col("share")), ignorenulls=True).over(everything)
    target = F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("weight") * level)
    return shared.select("name", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How many words of each document the mixture takes, repeats counted.

    Returns doc_id, source, text, size, source_size, target (its source's) and
    taken; other columns stay behind.  The last document of a source may be
    taken in part, so that each source gives its target, rounded to a word.
    NULL is a source of its own, sorted last; NULL, empty and blank texts have
    size 0.  Rows with equal ids count one by one.  Runs over equal tables
    agree, however the rows are laid out; equal rows may swap places.

    A source is cut into slices of the key's range, enough to spread it over
    all tasks; sums per slice tell where each begins.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        docs.select(docs["doc_id"], docs["source"], docs["text"])
        .withColumn("name", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")))  # sorts as the source does, NULL last
        .withColumn("size", word_count(F.col("text")))
        .withColumn("key", F.xxhash64("doc_id", "text"))
        .withColumn("slice", F.shiftright("key", 64 - (4 * tasks).bit_length()))
    )
    slices = rows.groupBy("name", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("name").agg(F.sum("slice_size").alias("source_size")), weights, most_repeats)
    earlier = F.sum("slice_size").over(Window.partitionBy("name").orderBy("slice")) - F.col("slice_size")
    begins = slices.select("name", "slice", earlier.alias("begin")).join(targets, "name")

    within = Window.partitionBy("name", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, F.expr("budget % source_size")).otherwise(0)
    last_round = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("begin") - F.col("at")))
    return (
        rows.withColumn("at", F.sum("size").over(within) - F.col("size"))
        .join(begins, ["name", "slice"])
        .withColumn("budget", budget)
        .withColumn("rest", rest)
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
        .select("doc_id", "source", "text", "size", "source_size", "target", (F.col("rounds") * F.col("size") + last_round).alias("taken"))
    )


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The mixture itself: one row (doc_id, source, repeat, text) each time a document is taken.

    A document taken in part keeps its first words with the white space before them.
    """
    repeats = F.expr("explode(sequence(1, cast(ceil(taken / size) as int)))").alias("repeat")
    part = F.expr("cast(taken - (repeat - 1) * size as int)")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, part), "")
    return (
        mix.where("taken > 0")
        .select("doc_id", "source", "text", "size", "taken", repeats)
        .select("doc_id", "source", "repeat", F.when(part >= F.col("size"), F.col("text")).otherwise(first_words).alias("text"))
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the documents table: its sources weigh 5, 2 and 1 in turn and repeat at most three times."""
    return mix_sources(read_documents(spark, base_dir)).drop("source", "text")
