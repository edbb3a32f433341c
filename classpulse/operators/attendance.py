"""Who was there: lesson attendance, accounts on several lessons at once, and events without a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.timefmt import MISSING_TIME_MS, SENTINEL_TS, millis_text_to_timestamp
from classpulse.operators.facts import bind_json, typed_text
from classpulse.operators.metrics import viewer_facts
from classpulse.operators.skew import join_hot_keys
from classpulse.settings import MetricSettings

SLOT_MS = 600_000  # accounts are followed in slots of ten minutes, so that a shared one is spread over many tasks
LIVE = 1


def lesson_attendance(facts: DataFrame, lessons: DataFrame, s: MetricSettings) -> DataFrame:
    """Students present at each scheduled live lesson: when they joined, and for what part of its minutes.

    ``lessons`` has one row per institution and stream.  A student is present
    in each minute, counted from the lesson's start, with an event of theirs.
    """
    live = lessons.where((F.col("type") == LIVE) & (F.col("begin_time") > F.lit(SENTINEL_TS)) & (F.col("begin_time") < F.col("end_time")))
    live = live.select("institution_id", "stream_id", "begin_time", "end_time")
    seen = viewer_facts(facts, s).where(F.unix_millis("event_time") > MISSING_TIME_MS).select("institution_id", "stream_id", "uid", "event_time")
    joined = join_hot_keys(seen, live, ["institution_id", "stream_id"], "uid", live.count())
    lesson = ["institution_id", "stream_id", "uid", "begin_time", "end_time"]
    minute = F.expr("(unix_micros(event_time) - unix_micros(begin_time)) div 60000000")
    minutes = joined.where((F.col("event_time") >= F.col("begin_time")) & (F.col("event_time") < F.col("end_time"))).groupBy(
        *lesson, minute.alias("minute")
    ).agg(F.min("event_time").alias("first_time"))
    length = F.expr("(unix_micros(end_time) - unix_micros(begin_time) + 59999999) div 60000000")
    return minutes.groupBy(*lesson).agg(
        F.min("first_time").alias("first_time"), F.count(F.lit(1)).alias("minutes_present")
    ).withColumn("attendance", F.col("minutes_present") / length)


def concurrent_use(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per account: counted listening time, time really covered, and time on several streams at once.

    Each heartbeat covers the ``heartbeat_seconds`` before it.  What heartbeats
    cover is cut at slot borders; inside a slot, every stream's pieces are made
    disjoint and the streams watched are counted from piece to piece.
    """
    ms = F.unix_millis("event_time")
    beats = viewer_facts(facts, s).where((F.col("action") == "heartbeat") & (F.col("stream_id") != "-") & (ms > MISSING_TIME_MS))
    beats = beats.groupBy("uid", "stream_id", ms.alias("end")).agg(F.count(F.lit(1)).alias("beats"))
    begin, last = F.col("end") - s.heartbeat_seconds * 1000, F.floor((F.col("end") - 1) / SLOT_MS)
    slots = F.explode(F.sequence(F.floor(begin / SLOT_MS), last))
    cut = beats.select("uid", "stream_id", "end", "beats", begin.alias("begin"), last.alias("last"), slots.alias("slot")).select(
        "uid", "stream_id", "slot",
        F.greatest("begin", F.col("slot") * SLOT_MS).alias("begin"),
        F.least("end", (F.col("slot") + 1) * SLOT_MS).alias("end"),
        F.when(F.col("slot") == F.col("last"), F.col("beats")).otherwise(0).alias("beats"),
    )
    pieces = cut.repartition("uid", "slot").groupBy("uid", "slot", "stream_id", "end").agg(F.min("begin").alias("begin"), F.sum("beats").alias("beats"))
    covered = F.lag("end").over(Window.partitionBy("uid", "slot", "stream_id").orderBy("end"))
    pieces = pieces.withColumn("begin", F.greatest("begin", covered))
    edges = pieces.select("uid", "slot", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step"), F.col("beats")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("beats")),
    )))
    in_order = Window.partitionBy("uid", "slot").orderBy("at")
    spans = edges.groupBy("uid", "slot", "at").agg(F.sum("step").alias("step"), F.sum("beats").alias("beats")).select(
        "uid", "at", "beats", F.sum("step").over(in_order).alias("streams"), (F.lead("at").over(in_order) - F.col("at")).alias("ms")
    )
    peak = F.max(F.struct(F.col("streams"), (-F.col("at")).alias("before")))
    return spans.groupBy("uid").agg(
        (F.sum("beats") * s.heartbeat_seconds).alias("listen_time"),
        F.sum(F.when(F.col("streams") >= 1, F.col("ms")).otherwise(0)).alias("watched_ms"),
        F.sum(F.when(F.col("streams") >= 2, F.col("ms")).otherwise(0)).alias("shared_ms"),
        peak.alias("peak"),
    ).select("uid", "listen_time", "watched_ms", "shared_ms", F.col("peak.streams").alias("peak_streams"), F.timestamp_millis(-F.col("peak.before")).alias("peak_time"))


def fill_missing_users(lines: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Decoded lines (dt, value) with their user, or that seen closest in time on the same device and stream.

    A user is taken from at most ``gap_seconds`` away; of equally near ones, the
    first in byte order.  Times are compared inside slots, into which users seen
    just outside are copied, so that a busy device is spread over many tasks.
    """
    place, gap = ["guid", "stream_id", "ms"], gap_seconds * 1000
    bound = bind_json(lines.select("dt", "value"), ("uid", "guid", "stream_id", "nginx_time")).where("is_object")
    events = bound.select(
        "dt", "value", *[typed_text(F.col("rec")[k]).alias(k) for k in ("uid", "guid", "stream_id")],
        F.unix_millis(millis_text_to_timestamp(F.col("rec")["nginx_time"])).alias("ms"),
    )
    placed = (F.col("guid") != "-") & (F.col("stream_id") != "-") & (F.col("ms") > MISSING_TIME_MS)
    lacking = placed & (F.col("uid") == "-")
    width = 8 * gap + 1

    def slot(ms):
        return F.floor(ms / width)

    known = events.where(placed & (F.col("uid") != "-")).groupBy(*place).agg(F.min("uid").alias("uid"))
    near = F.array_distinct(F.array(slot(F.col("ms") - gap), slot(F.col("ms") + gap)))
    known = known.select(*place, F.struct("ms", "uid").alias("seen"), F.explode(near).alias("slot"))
    asked = events.where(lacking).select(*place).distinct()
    both = known.unionByName(asked.withColumn("slot", slot(F.col("ms"))), allowMissingColumns=True)
    same = Window.partitionBy("guid", "stream_id", "slot")
    before = F.last("seen", ignorenulls=True).over(same.orderBy("ms"))
    after = F.last("seen", ignorenulls=True).over(same.orderBy(F.col("ms").desc()))
    sides = both.withColumn("before", before).withColumn("after", after).where(F.col("seen").isNull())
    choice = F.array_min(F.filter(
        F.array(*[F.struct(F.abs(F.col("ms") - F.col(side)["ms"]).alias("away"), F.col(side)["uid"].alias("uid")) for side in ("before", "after")]),
        lambda x: x["away"] <= gap,
    ))
    found = sides.select(*place, choice["uid"].alias("near_uid")).where(F.col("near_uid").isNotNull())
    filled = events.where(lacking).join(found, place, "left").select(
        "dt", "value", F.coalesce("near_uid", "uid").alias("uid"), F.col("near_uid").isNotNull().alias("filled")
    )
    return events.where(~lacking).select("dt", "value", "uid", F.lit(False).alias("filled")).unionByName(filled)
