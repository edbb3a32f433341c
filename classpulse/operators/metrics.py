"""Daily and cumulative classroom metrics over typed fact rows.

Vocabulary:

* a *viewer* event comes from a phone or web platform (2, 3); viewers are
  identified by platform, not by role;
* *plays* are viewer ``startplay`` events, *listening time* is
  ``heartbeat_seconds`` per viewer ``heartbeat``;
* *students* are distinct viewer uids other than '-';
* a *publisher* has role ``t`` or ``a``.

Every metric is a single ``groupBy().agg()`` with partial aggregation before
the shuffle.  Tables that the warehouse accumulates day by day (totals plus
"today" values) are computed in closed form: one aggregate per (day, key),
then one aggregate per key that sums totals and takes "today" values from the
key's last landing day, which is what processing landing days in date order
and merging each day yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.timefmt import MISSING_TIME_MS, SENTINEL_TS
from classpulse.operators.skew import join_hot_keys
from classpulse.settings import MetricSettings

DAILY_INSTITUTION_COLUMNS = [
    "id", "name", "type", "lesson_type", "student_num", "lesson_num",
    "lesson_distinct_num", "listen_time", "play_type", "platform", "dt",
]


def is_viewer(s: MetricSettings) -> Column:
    return F.col("platform").isin(*s.viewer_platforms)


def is_publisher(s: MetricSettings) -> Column:
    return F.col("role").isin(*s.publisher_roles)


def _action(name: str) -> Column:
    return F.col("action") == name


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _listen(cond: Column, s: MetricSettings) -> Column:
    return F.sum(F.when(cond & _action("heartbeat"), F.lit(s.heartbeat_seconds)).otherwise(0)).cast("bigint")


# ---------------------------------------------------------------- institutions


def institution_day(facts: DataFrame, institutions: DataFrame, s: MetricSettings, day_col: str = "dt") -> DataFrame:
    """Per (institution, platform, play type, day): students, plays, published lessons, time.

    ``lesson_distinct_num`` counts distinct streams ('-' included) of publisher
    ``startpublish`` events on any platform.  The dimension is joined after
    aggregating, so it meets one row per group instead of one per event.
    """
    viewer = is_viewer(s)
    daily = facts.groupBy(
        F.col("institution_id").alias("id"), "platform", "play_type", F.col(day_col).alias("dt")
    ).agg(
        F.count_distinct(F.when(viewer & (F.col("uid") != "-"), F.col("uid"))).alias("student_num"),
        _count_if(viewer & _action("startplay")).alias("lesson_num"),
        F.count_distinct(F.when(_action("startpublish") & is_publisher(s), F.col("stream_id"))).alias(
            "lesson_distinct_num"
        ),
        _listen(viewer, s).alias("listen_time"),
    )
    dim = institutions.select(F.col("id").alias("_id"), F.col("name").alias("_name"), F.col("type").alias("_type"))
    out = daily.join(dim, F.col("id") == F.col("_id"), "left")
    return out.select(
        "id",
        F.coalesce("_name", F.lit("-")).alias("name"),
        F.coalesce("_type", F.lit(-1)).alias("type"),
        F.lit(1).alias("lesson_type"),
        "student_num", "lesson_num", "lesson_distinct_num", "listen_time",
        "play_type", "platform", "dt",
    )


# --------------------------------------------------------------------- lessons


def latest_lessons(lessons: DataFrame) -> DataFrame:
    """One lesson row per (institution_id, stream_id).

    Preference: latest ``begin_time`` (NULL lowest), then latest ``end_time``,
    then the smallest (id, name, teacher_id, teacher_name, type, teach_type),
    NULLs first.  A ``min`` over an ordering struct is partially aggregated, so a
    key with many versions never gathers into one task.
    """
    big = F.lit(9223372036854775807)

    def desc_ts(c: str) -> Column:
        return F.coalesce(-F.unix_micros(F.col(c)), big)

    def asc_nulls_first(c: str) -> Column:
        return F.struct(F.col(c).isNotNull(), F.col(c))

    payload = ["id", "name", "type", "teach_type", "begin_time", "end_time", "teacher_id", "teacher_name"]
    order = F.struct(
        desc_ts("begin_time"), desc_ts("end_time"),
        *[asc_nulls_first(c) for c in ("id", "name", "teacher_id", "teacher_name", "type", "teach_type")],
        F.struct(*payload).alias("row"),
    )
    best = lessons.groupBy("institution_id", "stream_id").agg(F.min(order)["row"].alias("row"))
    return best.select(*[F.col("row")[c].alias(c) for c in payload], "stream_id", "institution_id").select(
        "id", "stream_id", "name", "type", "teach_type", "begin_time", "end_time", "teacher_id", "teacher_name",
        "institution_id",
    )


def lesson_day(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per (day, institution, stream, play type, platform): today's lesson metrics and status.

    Real begin and end are the earliest publisher ``startpublish`` and latest
    ``stoppublish`` of the (institution, stream) that day, across platforms;
    status is 1 with neither, 2 when only begun, 3 once ended.
    """
    viewer = is_viewer(s)
    pub = is_publisher(s)
    per_key = facts.groupBy("dt", "institution_id", "stream_id", "play_type", "platform").agg(
        F.count_distinct(F.when(viewer & (F.col("uid") != "-"), F.col("uid"))).alias("today_student_num"),
        _listen(viewer, s).alias("today_listen_time"),
        _count_if(viewer & _action("startplay")).alias("today_lesson_num"),
        F.min(F.when(pub & _action("startpublish"), F.col("event_time"))).alias("_begin"),
        F.max(F.when(pub & _action("stoppublish"), F.col("event_time"))).alias("_end"),
    )
    # Spread begin/end over the (day, institution, stream): a window over the
    # aggregated rows, at most one per platform and play type.  Partitioning
    # them once by (institution, stream) serves this window and the later
    # per-lesson fold and lesson join, so those add no shuffle of their own.
    per_key = per_key.repartition("institution_id", "stream_id")
    w = Window.partitionBy("dt", "institution_id", "stream_id")
    out = per_key.withColumns({"real_begin_time": F.min("_begin").over(w), "real_end_time": F.max("_end").over(w)})
    status = (
        F.when(F.col("real_end_time").isNotNull(), F.lit(3))
        .when(F.col("real_begin_time").isNotNull(), F.lit(2))
        .otherwise(F.lit(1))
    )
    return out.withColumn("status", status).drop("_begin", "_end")


LESSON_SUMMARY_COLUMNS = [
    "id", "stream_id", "name", "type", "teach_type", "teacher_id", "teacher_name", "begin_time", "end_time",
    "real_begin_time", "real_end_time", "status", "institution_id", "today_student_num", "total_student_num",
    "today_listen_time", "total_listen_time", "today_lesson_num", "total_lesson_num", "play_type", "platform",
]
LESSON_KEYS = ["institution_id", "stream_id", "play_type", "platform"]


def with_lesson_columns(rows: DataFrame, lessons: DataFrame) -> DataFrame:
    """Attach the preferred lesson_dim row's columns on (institution_id, stream_id)."""
    dim = latest_lessons(lessons)
    return rows.join(dim, ["institution_id", "stream_id"], "left")


def accumulate_days(daily: DataFrame, keys: list[str], today: list[str], totals: dict[str, str], last: list[str]) -> DataFrame:
    """Fold per-day rows into the table that day-by-day merges would leave.

    ``today`` and ``last`` columns come from the key's last day, each
    ``totals[name] = source`` is the sum of ``source`` over all days.
    """
    latest = F.max_by(F.struct(*today, *last), F.col("dt"))
    grouped = daily.groupBy(*keys).agg(
        latest.alias("_latest"),
        *[F.sum(src).cast("bigint").alias(name) for name, src in totals.items()],
    )
    return grouped.select(*keys, *[F.col("_latest")[c].alias(c) for c in today + last], *totals.keys())


def lesson_summary(facts: DataFrame, lessons: DataFrame, s: MetricSettings, expire_as_of=None) -> DataFrame:
    """The lesson summary table after every landing day, with missed lessons expired.

    ``expire_as_of`` is the last processed landing day; status 1 rows whose
    lesson began before it (and not at the sentinel) become 4.  With
    ``None`` no expiry is applied.
    """
    from classpulse.operators.merge import expire_missed_lessons

    daily = lesson_day(facts, s)
    acc = accumulate_days(
        daily,
        LESSON_KEYS,
        today=["today_student_num", "today_listen_time", "today_lesson_num"],
        totals={
            "total_student_num": "today_student_num",
            "total_listen_time": "today_listen_time",
            "total_lesson_num": "today_lesson_num",
        },
        last=["real_begin_time", "real_end_time", "status"],
    )
    out = with_lesson_columns(acc, lessons).select(*LESSON_SUMMARY_COLUMNS)
    if expire_as_of is not None:
        out = expire_missed_lessons(out, expire_as_of, SENTINEL_TS)
    return out


def lesson_day_rows(facts_day: DataFrame, lessons: DataFrame, s: MetricSettings) -> DataFrame:
    """One day's lesson summary rows with today values (totals = today), lesson columns attached."""
    daily = lesson_day(facts_day, s)
    rows = daily.withColumns(
        {
            "total_student_num": F.col("today_student_num"),
            "total_listen_time": F.col("today_listen_time"),
            "total_lesson_num": F.col("today_lesson_num"),
        }
    )
    return with_lesson_columns(rows.drop("dt"), lessons).select(*LESSON_SUMMARY_COLUMNS)


def viewers_per_minute(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per (institution, stream, UTC minute): distinct viewers sending a heartbeat, and heartbeats.

    The live audience curve of a lesson.  A hot lecture's minute is a single
    group, but the distinct count aggregates (group, viewer) pairs map-side first.
    """
    beats = facts.where(is_viewer(s) & (F.col("uid") != "-") & _action("heartbeat"))
    minute = F.date_trunc("minute", F.col("event_time")).alias("minute")
    return beats.groupBy("institution_id", "stream_id", minute).agg(
        F.count_distinct("uid").alias("viewers"), F.count(F.lit(1)).alias("heartbeats")
    )


# -------------------------------------------------------------------- students


def viewer_facts(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Viewer events of identified users (platform 2 or 3, uid other than '-')."""
    return facts.where(is_viewer(s) & (F.col("uid") != "-"))


def student_lesson_day(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per (day, institution, stream, student, platform): entry, exit, plays, time and latest address.

    Events are first hashed together by address; only these few rows are
    sorted to find the latest address.
    """
    keys = ["dt", "institution_id", "stream_id", "student_id", "platform"]
    by_address = viewer_facts(facts, s).withColumnRenamed("uid", "student_id").groupBy(*keys, "nginx_ip").agg(
        F.min(F.when(_action("startplay"), F.col("event_time"))).alias("entered"),
        F.max("event_time").alias("left"),
        _count_if(_action("startplay")).alias("entries"),
        _listen(F.lit(True), s).alias("listened"),
    )
    return by_address.groupBy(*keys).agg(
        F.min("entered").alias("first_enter_time"),
        F.max("left").alias("last_exit_time"),
        F.sum("entries").alias("enter_num"),
        F.sum("listened").alias("listen_time"),
        F.max(F.struct("left", "nginx_ip"))["nginx_ip"].alias("last_ip"),
    )


STUDENT_LESSON_KEYS = ["institution_id", "stream_id", "student_id", "platform"]


def accumulate_student_lessons(daily: DataFrame) -> DataFrame:
    """Fold per-day student-in-lesson rows: keep the first non-NULL entry, add counts, overwrite the rest."""
    first = F.min(F.when(F.col("first_enter_time").isNotNull(), F.struct("dt", "first_enter_time")))
    latest = F.max_by(F.struct("last_exit_time", "location"), F.col("dt"))
    return daily.groupBy(*STUDENT_LESSON_KEYS).agg(
        first["first_enter_time"].alias("first_enter_time"),
        latest["last_exit_time"].alias("last_exit_time"),
        F.sum("enter_num").cast("bigint").alias("enter_num"),
        F.sum("listen_time").cast("bigint").alias("listen_time"),
        latest["location"].alias("location"),
    )


def student_day(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per (student, institution, play type, platform, day): plays, distinct streams played, time."""
    v = viewer_facts(facts, s)
    return v.groupBy(F.col("uid").alias("id"), "institution_id", "play_type", "platform", "dt").agg(
        _count_if(_action("startplay")).alias("lesson_num"),
        F.count_distinct(F.when(_action("startplay") & (F.col("stream_id") != "-"), F.col("stream_id"))).alias(
            "lesson_distinct_num"
        ),
        _listen(F.lit(True), s).alias("listen_time"),
    )


def student_action_day(facts: DataFrame, profiles: DataFrame, s: MetricSettings) -> DataFrame:
    """Student day metrics with the students' names."""
    named = with_profile_name(student_day(facts, s), profiles)
    return named.select(
        "id", "name", "institution_id", "lesson_num", "lesson_distinct_num", "listen_time", "play_type", "platform", "dt"
    )


def with_profile_name(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach ``name`` from the profile with the same id; '-' when missing or NULL."""
    p = profiles.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"))
    return rows.join(p, F.col("id") == F.col("_pid"), "left").withColumn(
        "name", F.coalesce("_pname", F.lit("-"))
    ).drop("_pid", "_pname")


def with_profile(rows: DataFrame, profiles: DataFrame, institutions: DataFrame, grade: bool) -> DataFrame:
    """Attach name, sex, phone, (grade,) register_date and institution_name with sentinels."""
    cols = [
        F.col("id").alias("_pid"),
        F.col("name").alias("_name"),
        F.col("sex").alias("_sex"),
        F.col("phone").alias("_phone"),
        F.col("register_date").alias("_reg"),
    ]
    if grade:
        cols.append(F.col("grade").alias("_grade"))
    p = profiles.select(*cols)
    inst = institutions.select(F.col("id").alias("_iid"), F.col("name").alias("_iname"))
    out = rows.join(p, F.col("id") == F.col("_pid"), "left").join(inst, F.col("institution_id") == F.col("_iid"), "left")
    out = out.withColumns(
        {
            "name": F.coalesce("_name", F.lit("-")),
            "sex": F.coalesce("_sex", F.lit(-1)),
            "phone": F.coalesce("_phone", F.lit("-")),
            "register_date": F.coalesce("_reg", F.lit(SENTINEL_TS)),
            "institution_name": F.coalesce("_iname", F.lit("-")),
            "location": F.lit(None).cast("string"),
        }
    )
    if grade:
        out = out.withColumn("grade", F.coalesce("_grade", F.lit("-")))
    return out.drop("_pid", "_name", "_sex", "_phone", "_reg", "_grade", "_iid", "_iname")


STUDENT_SUMMARY_COLUMNS = [
    "id", "name", "institution_id", "institution_name", "sex", "location", "phone", "grade", "register_date",
    "today_lesson_num", "today_lesson_distinct_num", "today_listen_time", "total_lesson_num",
    "total_lesson_distinct_num", "total_listen_time", "play_type", "platform",
]
STUDENT_SUMMARY_KEYS = ["id", "institution_id", "play_type", "platform"]


def student_summary_from_days(days: DataFrame, profiles: DataFrame, institutions: DataFrame) -> DataFrame:
    """The student summary after every landing day, from student day rows of all days."""
    acc = _student_acc(days)
    return with_profile(acc, profiles, institutions, grade=True).select(*STUDENT_SUMMARY_COLUMNS)


def _student_acc(days: DataFrame) -> DataFrame:
    renamed = days.select(
        *STUDENT_SUMMARY_KEYS, "dt",
        F.col("lesson_num").alias("today_lesson_num"),
        F.col("lesson_distinct_num").alias("today_lesson_distinct_num"),
        F.col("listen_time").alias("today_listen_time"),
    )
    return accumulate_days(
        renamed,
        STUDENT_SUMMARY_KEYS,
        today=["today_lesson_num", "today_lesson_distinct_num", "today_listen_time"],
        totals={
            "total_lesson_num": "today_lesson_num",
            "total_lesson_distinct_num": "today_lesson_distinct_num",
            "total_listen_time": "today_listen_time",
        },
        last=[],
    )


def student_day_changes(day_rows: DataFrame, profiles: DataFrame, institutions: DataFrame) -> DataFrame:
    """One day's student rows shaped as summary changes: today values, totals equal to today."""
    rows = day_rows.select(
        *STUDENT_SUMMARY_KEYS,
        F.col("lesson_num").alias("today_lesson_num"),
        F.col("lesson_distinct_num").alias("today_lesson_distinct_num"),
        F.col("listen_time").alias("today_listen_time"),
        F.col("lesson_num").alias("total_lesson_num"),
        F.col("lesson_distinct_num").alias("total_lesson_distinct_num"),
        F.col("listen_time").alias("total_listen_time"),
    )
    return with_profile(rows, profiles, institutions, grade=True).select(*STUDENT_SUMMARY_COLUMNS)


# -------------------------------------------------------------------- teachers

TEACHER_METRICS = [
    "lesson_num", "lesson_distinct_num", "lesson_time", "student_num",
    "study_play_num", "study_play_time", "study_live_num", "study_live_time",
]


def teacher_day(facts: DataFrame, lessons: DataFrame, s: MetricSettings) -> DataFrame:
    """Per (teacher, institution, day): lessons taught, teaching time and the audience of their lessons.

    Teaching time sums whole seconds from each ``startpublish`` to the
    teacher's next start or stop on that stream, if that is a ``stoppublish``.
    Other actions and events without a real time don't count between them; at
    the same instant a start comes before a stop.  Only starts and stops are
    put in order; other events are counted before.  The audience comes from
    viewer events on the streams lesson_dim assigns to the teacher; they are first
    reduced to one row per (day, institution, stream, viewer), and a stream
    watched by many is spread over several tasks for the join.
    """
    at = F.when(
        F.col("action").isin("startpublish", "stoppublish") & (F.unix_millis("event_time") != MISSING_TIME_MS), F.col("event_time")
    )
    keys = ["dt", "id", "institution_id"]
    teach = facts.where(is_publisher(s) & (F.col("uid") != "-")).withColumnRenamed("uid", "id")
    teach = teach.groupBy(*keys, "stream_id", "action", at.alias("at")).agg(F.count("*").alias("events"))
    w = Window.partitionBy(*keys, "stream_id", F.col("at").isNull()).orderBy("at", "action")
    teach = teach.withColumns({"_next_action": F.lead("action").over(w), "_next_at": F.lead("at").over(w)})
    taught = F.col("at").isNotNull() & _action("startpublish") & (F.col("_next_action") == "stoppublish")
    seconds = F.floor((F.unix_millis("_next_at") - F.unix_millis("at")) / 1000)
    teacher_rows = teach.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(_action("startpublish"), F.col("events"))), F.lit(0)).alias("lesson_num"),
        F.count_distinct(F.when(_action("startpublish"), F.col("stream_id"))).alias("lesson_distinct_num"),
        F.coalesce(F.sum(F.when(taught, seconds)), F.lit(0)).cast("bigint").alias("lesson_time"),
    )

    v = viewer_facts(facts, s)
    per_viewer = v.groupBy("dt", "institution_id", "stream_id", "uid").agg(
        _count_if(_action("startplay") & (F.col("play_type") == 1)).alias("live_plays"),
        _count_if(_action("startplay") & (F.col("play_type") == 2)).alias("vod_plays"),
        _count_if(_action("heartbeat") & (F.col("play_type") == 1)).alias("live_beats"),
        _count_if(_action("heartbeat") & (F.col("play_type") == 2)).alias("vod_beats"),
    )
    assigned = lessons.where(F.col("teacher_id").isNotNull()).select("institution_id", "stream_id", "teacher_id").distinct()
    audience = join_hot_keys(per_viewer, assigned, ["institution_id", "stream_id"], "uid", lessons.count()).groupBy(
        "dt", F.col("teacher_id").alias("id"), "institution_id"
    ).agg(
        F.count_distinct("uid").alias("student_num"),
        F.sum("vod_plays").cast("bigint").alias("study_play_num"),
        (F.sum("vod_beats") * s.heartbeat_seconds).cast("bigint").alias("study_play_time"),
        F.sum("live_plays").cast("bigint").alias("study_live_num"),
        (F.sum("live_beats") * s.heartbeat_seconds).cast("bigint").alias("study_live_time"),
    )
    joined = teacher_rows.join(audience, ["dt", "id", "institution_id"], "left")
    return joined.fillna(0, subset=["student_num", "study_play_num", "study_play_time", "study_live_num", "study_live_time"])


def teacher_action_day(facts: DataFrame, lessons: DataFrame, profiles: DataFrame, s: MetricSettings) -> DataFrame:
    """Teacher day metrics with the teachers' names."""
    named = with_profile_name(teacher_day(facts, lessons, s), profiles)
    return named.select("id", "name", "institution_id", *TEACHER_METRICS, "dt")


TEACHER_SUMMARY_COLUMNS = [
    "id", "name", "institution_id", "institution_name", "sex", "location", "phone", "register_date",
    *[f"today_{m}" for m in TEACHER_METRICS],
    *[f"total_{m}" for m in TEACHER_METRICS],
]
TEACHER_KEYS = ["id", "institution_id"]


def teacher_summary_from_days(days: DataFrame, last_day, profiles: DataFrame, institutions: DataFrame) -> DataFrame:
    """The teacher summary after every landing day up to ``last_day``.

    ``today_*`` are the metrics of ``last_day`` (0 for a teacher without a row
    that day); ``total_*`` sum every day.
    """
    is_last = F.col("dt") == F.lit(str(last_day)).cast("date")
    acc = days.groupBy(*TEACHER_KEYS).agg(
        *[F.coalesce(F.sum(F.when(is_last, F.col(m))), F.lit(0)).cast("bigint").alias(f"today_{m}") for m in TEACHER_METRICS],
        *[F.sum(m).cast("bigint").alias(f"total_{m}") for m in TEACHER_METRICS],
    )
    return with_profile(acc, profiles, institutions, grade=False).select(*TEACHER_SUMMARY_COLUMNS)
