"""Audience jobs over decoded events: sessions, retention, regions, attendance and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators import attendance, audience
from classpulse.operators.facts import typed_facts
from classpulse.plans.common import decoded_lines, facts, metric_settings
from classpulse.plans.merges import replace_lesson_dim
from classpulse.sources.tables import read_table


def viewing_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """When and how long each student really watched each stream; repeated lines count once."""
    lines = decoded_lines(spark, base_dir).withColumn("line_digest", F.sha2("value", 256))
    return audience.viewing_sessions(typed_facts(lines, keep=("line_digest",)), metric_settings(), gap_seconds)


def student_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of an institution's new students come back on each later day."""
    return audience.student_retention(facts(spark, base_dir), metric_settings())


def audience_by_region_day(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Where lessons are watched: the daily audience of each institution by country and province."""
    return audience.audience_by_region(facts(spark, base_dir, day), read_table(spark, base_dir, "ip_ranges"), metric_settings())


def lesson_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance list of every scheduled live lesson, after rescheduled lessons took their newest times."""
    return attendance.lesson_attendance(facts(spark, base_dir), replace_lesson_dim(spark, base_dir), metric_settings())


def concurrent_account_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts' counted and really covered listening time, and how many lessons they watch at once."""
    return attendance.concurrent_use(facts(spark, base_dir), metric_settings())


def fill_missing_users(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Decoded events with the users that lines without one most likely belong to."""
    return attendance.fill_missing_users(decoded_lines(spark, base_dir), gap_seconds)
