"""Reconcile daily features computed from messages with those computed from ingested feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.frames import create_small_df, union_by_name

# Maximum absolute difference at which two values are considered equal.
TOLERANCE = 1e-6


def join_daily_features(
    message_days: DataFrame, feed_days: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Full outer join on userid and day, with each side's features as an array (null if absent)."""

    def pack_features(days: DataFrame, side: str) -> DataFrame:
        return days.select(
            "userid", "day", F.array(*names).cast("array<double>").alias(side)
        )

    messages = pack_features(message_days, "messages")
    feeds = pack_features(feed_days, "feeds")
    return messages.join(feeds, ["userid", "day"], "full")


def find_mismatches(joined: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return userid, day, feature and both values where they differ by more than ``TOLERANCE``."""
    return _unpivot_features(joined, names).where(
        _difference_above_tolerance().isNotNull()
    )


def summarize_agreement(joined: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute coverage and difference statistics per feature, including features without values."""
    messages = F.col("messages")
    feeds = F.col("feeds")
    in_both = messages.isNotNull() & feeds.isNotNull()
    spine = create_small_df(
        joined.sparkSession, [{"feature": name} for name in names], "feature string"
    )
    aggregations = [
        F.count_if(in_both).alias("n_both"),
        F.count_if(messages.isNotNull() & ~in_both).alias("n_only_messages"),
        F.count_if(feeds.isNotNull() & ~in_both).alias("n_only_feeds"),
        F.count(_difference_above_tolerance()).alias("n_differ"),
        F.avg(F.when(in_both, messages)).alias("mean_messages"),
        F.avg(F.when(in_both, feeds)).alias("mean_feeds"),
        F.avg(_difference_above_tolerance()).alias("mean_abs_diff"),
        F.max(_difference_above_tolerance()).alias("max_abs_diff"),
    ]
    return (
        union_by_name([_unpivot_features(joined, names), spine])
        .groupBy("feature")
        .agg(*aggregations)
    )


def _unpivot_features(joined: DataFrame, names: Sequence[str]) -> DataFrame:
    exploded = joined.select(
        "*", F.posexplode(F.lit(list(names))).alias("position", "feature")
    )
    values = [
        F.col(side)[F.col("position")].alias(side) for side in ("messages", "feeds")
    ]
    return exploded.select("userid", "day", "feature", *values)


def _difference_above_tolerance() -> Column:
    abs_diff = F.abs(F.col("messages") - F.col("feeds"))
    return F.when(abs_diff > TOLERANCE, abs_diff)
