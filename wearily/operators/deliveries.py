"""Aggregations over each wearer's successive payloads.

Payloads are ordered by their message's received_at, then message_id, then user_pos. The data may
be heavily skewed toward one account, so this module uses aggregations with a map-side combine
instead of windows over a wearer's payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import TOTAL_METRICS
from wearily.frames import salted_join
from wearily.sources.folders import checkpoint_dataframe
from wearily.statuses import OK

ARRIVAL_ORDER = ("received_at", "message_id", "user_pos")


def latest_day_rows(days: DataFrame, key: Sequence[str] = ("userid",)) -> DataFrame:
    """Return the full row from the latest payload for each key and day, including nulls."""
    value_cols = [
        name for name in days.columns if name not in (*key, "day", *ARRIVAL_ORDER)
    ]
    latest = days.groupBy(*key, "day").agg(
        F.max(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("row")
    )
    return latest.select(*key, "day", "row.*")


def find_revised_totals(days: DataFrame) -> DataFrame:
    """Find daily totals with more than one distinct value across a wearer's payloads."""
    reports = days.unpivot(
        ["userid", "day", *ARRIVAL_ORDER], list(TOTAL_METRICS), "metric", "value"
    ).where(F.col("value").isNotNull())
    report_struct = F.struct(*ARRIVAL_ORDER, "value")
    totals = reports.groupBy("userid", "day", "metric").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("value").alias("n_distinct"),
        F.min(report_struct)["value"].alias("first_reported"),
        F.max(report_struct)["value"].alias("last_reported"),
    )
    return totals.where(F.col("n_distinct") > 1)


def find_rejection_streaks(results: DataFrame, min_length: int = 2) -> DataFrame:
    """Find wearers with at least ``min_length`` rejections since their last score, if any."""
    arrival_key = F.struct(*ARRIVAL_ORDER)
    wearer_results = checkpoint_dataframe(
        results.select("userid", *ARRIVAL_ORDER, "status")
    ).dropna(subset="userid")
    last_ok = wearer_results.groupBy("userid").agg(
        F.max(F.when(_is_ok(), arrival_key)).alias("last_ok")
    )
    rejections = salted_join(
        wearer_results.where(~_is_ok()), last_ok, ["userid"], ARRIVAL_ORDER
    )
    streaks = (
        rejections.where(F.col("last_ok").isNull() | (arrival_key > F.col("last_ok")))
        .groupBy("userid")
        .agg(
            F.count("*").alias("n_rejected"),
            F.min("received_at").alias("rejected_since"),
            F.max_by("status", arrival_key).alias("last_status"),
            F.max("last_ok.received_at").alias("last_ok_at"),
        )
    )
    return streaks.where(F.col("n_rejected") >= min_length)


def to_wearer_states(results: DataFrame) -> DataFrame:
    """Convert each scored payload with a userid to a wearer state: count, status and any score."""
    return results.dropna(subset="userid").select(
        "userid",
        F.lit(1).cast("long").alias("n_payloads"),
        F.struct(*ARRIVAL_ORDER, "status").alias("last"),
        F.when(_is_ok(), F.struct("latest_day", *ARRIVAL_ORDER, "fas")).alias(
            "freshest"
        ),
    )


def merge_wearer_states(states: DataFrame) -> DataFrame:
    """Merge states per userid, keeping the score for the latest day regardless of arrival time."""
    return states.groupBy("userid").agg(
        F.sum("n_payloads").alias("n_payloads"),
        F.max("last").alias("last"),
        F.max("freshest").alias("freshest"),
    )


def count_outcomes(results: DataFrame) -> DataFrame:
    """Return received_day, outcome, n_messages (always 1) and n_payloads per message and outcome.

    A payload's outcome is its status. Messages without payloads get empty_array or no_array.
    """
    outcome = (
        F.when(F.col("user_pos").isNotNull(), F.col("status"))
        .when(F.col("reason").isNull(), "empty_array")
        .otherwise("no_array")
    )
    received_day = F.col("received_at").cast("date").alias("received_day")
    per_message = results.groupBy(
        "message_id", received_day, outcome.alias("outcome")
    ).agg(
        F.lit(1).cast("long").alias("n_messages"),
        F.count("user_pos").alias("n_payloads"),
    )
    return per_message.drop("message_id")


def merge_outcome_counts(counts: DataFrame) -> DataFrame:
    """Sum the message and payload counts per received_day and outcome."""
    return counts.groupBy("received_day", "outcome").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_payloads").alias("n_payloads")
    )


def _is_ok() -> Column:
    return F.col("status") == OK
