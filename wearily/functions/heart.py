"""Features derived from a daily heart rate record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearily.functions.arrays import array_mean, bind


def resting_rate(reported: Column, is_reported: Column, bpm: Column) -> Column:
    """Return the reported resting heart rate, or the daily minimum if none was reported."""
    return F.when(is_reported, reported).otherwise(F.array_min(bpm)).cast("double")


def heart_measures(
    reported_resting: Column, is_reported: Column, bpm: Column
) -> dict[str, Column]:
    """Compute a record's four heart rate features. The ``bpm`` array may contain nulls."""
    return {
        "resting_heart_rate": resting_rate(reported_resting, is_reported, bpm),
        "heart_rate_bpm_min": F.array_min(bpm).cast("double"),
        "heart_rate_bpm_max": F.array_max(bpm).cast("double"),
        "heart_rate_bpm_mean": bind(F.array_compact(bpm), array_mean),
    }
