"""Sessionize device contacts per user and detect inactivity gaps.

Contacts are stored as *spans*: intervals in which the time between consecutive contacts never
exceeds the inactivity threshold. Spans can be merged in any order, so a late-arriving contact
closes or splits the gap that it falls into.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearily.functions.dates import timestamp_ntz_literal, seconds_between


def build_contact_spans(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate received_at timestamps into spans of userid, first_contact and last_contact.

    Rows are grouped into time buckets of length ``max_gap``, which are too short to contain an
    inactivity gap. Each user has at most one span per bucket, regardless of row count.
    """
    epoch_seconds = seconds_between(
        timestamp_ntz_literal("1970-01-01"), F.col("received_at")
    )
    time_bucket = F.floor(epoch_seconds / int(max_gap.total_seconds())).alias("slot")
    spans = df.groupBy("userid", time_bucket).agg(
        F.min("received_at").alias("first_contact"),
        F.max("received_at").alias("last_contact"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("userid").orderBy("first_contact", "last_contact")
    prev_end = F.max("last_contact").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_silence", F.col("first_contact") > prev_end + F.lit(max_gap)
    )
    numbered = flagged.withColumn("span_no", F.count_if("after_silence").over(window))
    merged = numbered.groupBy("userid", "span_no").agg(
        F.min("first_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
    )
    return merged.drop("span_no")


def find_inactivity_gaps(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the userid, silent_since and resumed_at of each inactivity gap between merged spans.

    A user's last span is followed by an open gap (resumed_at is null) once the latest contact
    across all users is more than ``max_gap`` later.
    """
    latest_ts = spans.agg(F.max("last_contact")).scalar()
    next_start = F.lead("first_contact").over(
        Window.partitionBy("userid").orderBy("first_contact")
    )
    gaps = spans.select(
        "userid",
        F.col("last_contact").alias("silent_since"),
        next_start.alias("resumed_at"),
    )
    return gaps.where(
        F.coalesce("resumed_at", latest_ts) > F.col("silent_since") + F.lit(max_gap)
    )
