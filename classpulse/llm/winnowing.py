"""Document fingerprints by winnowing, in Spark SQL expressions only.

Every run of ``k`` words has a hash; from each window of ``w`` neighbouring
hashes the least is chosen, the rightmost where it occurs more than once.  Two
texts that share k + w - 1 words in a row therefore share a chosen hash.
Characters of scripts without spaces count as words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.common import ids_and_texts, read_documents, written
from classpulse.operators.barrier import with_columns_once

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
GROUP_BITS = 8  # neighbouring texts meet in groups of at most 2^8 documents
ID_BITS = 16  # ids ordered together: at most 2^16, as they are distinct


def winnow(df: DataFrame, text: str, name: str, k: int = 3, window: int = 6) -> DataFrame:
    """Add the array ``name`` of chosen k-gram hashes and their word positions.

    Each value holds a hash in its upper 32 bits and, below, 2^31 - 1 less the
    position, so that a window's least value is its least hash at the rightmost
    place.  Texts with fewer than k words have one k-gram of all their words,
    those without words none; fewer k-grams than a window make one window.
    Every step is a generated column, evaluated once.
    """
    df = with_columns_once(df, {f"{name}_h": F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))})
    df = with_columns_once(df, {f"{name}_g": F.expr(
        f"slice(transform({name}_h, (h, i) -> shiftleft(xxhash64(slice({name}_h, i + 1, {k})) & 4294967295, 31) | (2147483647L - i)),"
        f" 1, greatest(size({name}_h) - {k - 1}, 1))"
    )})
    df = with_columns_once(df, {name: F.expr(
        f"array_distinct(slice(transform({name}_g, (g, i) -> array_min(slice({name}_g, i + 1, {window}))),"
        f" 1, greatest(size({name}_g) - {window - 1}, 1)))"
    )})
    return df.drop(f"{name}_h", f"{name}_g")


def hashes(chosen: str) -> Column:
    """The 32-bit hashes of a winnowed text, without positions."""
    return F.expr(f"transform({chosen}, v -> cast(shiftright(v, 31) - 2147483648 as int))")


def positions(chosen: str) -> Column:
    return F.expr(f"transform({chosen}, v -> cast(2147483647 - (v & 2147483647) as int))")


def as_text(chosen_hashes: str) -> Column:
    return F.expr(f"array_join(transform({chosen_hashes}, h -> lower(hex(h & 4294967295L))), ' ')")


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all of two texts; 1 if neither has any."""
    return F.expr(f"if(size({a}) = 0 and size({b}) = 0, 1D, size(array_intersect({a}, {b})) / cast(size(array_union({a}, {b})) as double))")


def with_next_lower(ids: DataFrame) -> DataFrame:
    """Map each distinct id (column ``doc_id``) to the next lower one, and the lowest to the highest.

    Ids are ordered within groups that share their upper bits, so that no task
    orders more than 2^16; the first of a group follows the last of the group
    below, which is found the same way among the groups.
    """
    ids = ids.where("doc_id is not null").select("doc_id").distinct()
    levels, groups = [], ids.select(F.col("doc_id").alias("key"), F.col("doc_id").alias("highest"))
    for _ in range(64 // ID_BITS - 1):
        groups = groups.withColumn("above", F.shiftright("key", ID_BITS))
        levels.append(groups.withColumn("lower", F.lag("highest").over(Window.partitionBy("above").orderBy("key"))))
        groups = groups.groupBy("above").agg(F.max("highest").alias("highest")).withColumnRenamed("above", "key")
    everything = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = groups.select("key", F.coalesce(F.lag("highest").over(Window.orderBy("key")), F.max("highest").over(everything)).alias("lower"))
    for level in reversed(levels):
        first = found.select(F.col("key").alias("above"), F.col("lower").alias("below"))
        found = level.join(first, "above").select("key", F.coalesce("lower", "below").alias("lower"))
    return found.select(F.col("key").alias("doc_id"), F.col("lower").alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    The last floor(n / 3) characters are replaced by the first as many (or all)
    of the document with the next lower doc_id; after the lowest comes the
    highest.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next and the fingerprint's word
    positions.  NULL texts are empty.  Documents without an id have no next one:
    nothing takes the place of what is cut.

    Texts move once, to groups of ids that share their upper bits.  Neighbours
    meet inside a group; only a group's lowest document needs another group's
    highest, which is joined by group.
    """
    texts = ids_and_texts(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = texts.where("doc_id is not null").withColumn("grp", F.shiftright("doc_id", GROUP_BITS)).repartition("grp")
    down = Window.partitionBy("grp").orderBy(F.desc("doc_id"))
    highest = texts.where("doc_id is not null").groupBy(F.shiftright("doc_id", GROUP_BITS).alias("grp")).agg(F.max("doc_id").alias("doc_id"))
    below = with_next_lower(highest.select(F.col("grp").alias("doc_id"))).select(F.col("doc_id").alias("asking"), F.col("next_id").alias("grp"))
    top = numbered.withColumn("nth", F.row_number().over(down)).where("nth = 1").select("grp", "text")
    top = winnow(top.join(below, "grp"), "text", "top_chosen")
    top = top.select(F.col("asking").alias("grp"), F.col("text").alias("top_text"), hashes("top_chosen").alias("top_hashes"))

    both = numbered.withColumn("next_text", F.lead("text").over(down)).join(written(top, "group-tops"), "grp")
    both = both.withColumn("next_text", F.coalesce("next_text", "top_text")).drop("top_text")
    alone = texts.where("doc_id is null").select("doc_id", "text", F.lit("").alias("next_text"))
    both = _fingerprints(both)
    both = both.withColumn("next_hashes", F.coalesce(F.lead("own_hashes").over(down), "top_hashes")).drop("top_hashes", "grp")
    alone = _fingerprints(alone).withColumn("next_hashes", F.lit(None).cast("array<int>"))
    return both.unionByName(alone).select(
        "doc_id", "n_chars", "edited_sha256", as_text("own_hashes").alias("fingerprint"), as_text("edited_hashes").alias("edited_fingerprint"),
        likeness("own_hashes", "edited_hashes").alias("near_edited"),
        F.coalesce(likeness("own_hashes", "next_hashes"), F.lit(0.0)).alias("near_next"), "positions",
    )


def _fingerprints(df: DataFrame) -> DataFrame:
    """Replace text and next_text by the fingerprints of the text and of its edited copy."""
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    room = "cast(floor(n_chars / 3) as int)"
    df = with_columns_once(df, {"edited": F.expr(f"concat(left(text, cast(n_chars as int) - {room}), left(next_text, {room}))")})
    df = winnow(df.drop("next_text"), "text", "chosen").drop("text")
    df = with_columns_once(df, {"own_hashes": hashes("chosen"), "positions": positions("chosen"), "edited_sha256": F.sha2("edited", 256)}).drop("chosen")
    df = winnow(df, "edited", "edited_chosen").drop("edited")
    return with_columns_once(df, {"edited_hashes": hashes("edited_chosen")}).drop("edited_chosen")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of edited copies."""
    return fingerprint_edits(read_documents(spark, base_dir))
