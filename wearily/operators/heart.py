"""Transformations for landed heart entries, each holding one day's samples in an array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import HEART, HEART_FEATURES
from wearily.functions.columns import built_once, named_struct
from wearily.functions.heart import heart_measures
from wearily.functions.parsing import read_clock, read_day

# The state column that holds the day's entry with the lowest entry_id.
FIRST_ENTRY = f"{HEART}_first"


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Add a day column and keep entries with a valid date and at least one sample.

    Entries with only a resting heart rate are dropped.
    """
    dated_entries = entries.withColumn("day", read_day(F.col("date_time")))
    return dated_entries.where(
        F.col("day").isNotNull() & (F.array_size("dataset.bpm") > 0)
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return entry_id, userid, day and dataset for valid entries, deduplicated by entry_id."""
    valid_entries = filter_valid_entries(entries).select(
        "entry_id", "userid", "day", "dataset"
    )
    return valid_entries.dropDuplicates(["entry_id"])


def heart_samples(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per sample: entry_id, seq, userid, day, ts and bpm.

    Entries are deduplicated before the explode. ``ts`` is null if the clock value is invalid.
    """
    samples = deduplicate_entries(entries).select(
        "entry_id",
        "userid",
        "day",
        F.posexplode_outer("dataset").alias("seq", "sample"),
    )
    time_of_day = read_clock(F.col("sample.clock")).cast("interval second")
    ts = F.col("day").cast("timestamp_ntz") + time_of_day
    return samples.select(
        "entry_id", "seq", "userid", "day", ts.alias("ts"), "sample.bpm"
    )


def heart_states(
    entries: DataFrame,
    measures: Sequence[str] = HEART_FEATURES,
    key: Sequence[str] = ("userid",),
) -> DataFrame:
    """Convert each valid entry to a daily state, aggregating its sample array before any shuffle.

    ``measures`` may contain heart feature names and ``resting_imputed``.
    """
    return filter_valid_entries(entries).select(
        *key, "day", _entry_state(tuple(measures))
    )


def daily_heart_stats(entries: DataFrame) -> DataFrame:
    """Return the valid entry count and the first entry's statistics per userid and day."""
    resting_feature, *rate_features = HEART_FEATURES
    measures = [*rate_features, resting_feature, "resting_imputed"]
    daily_stats = (
        heart_states(entries, measures)
        .distinct()
        .groupBy("userid", "day")
        .agg(F.count("*").alias("n_entries"), F.min(FIRST_ENTRY).alias("entry"))
    )
    measure_cols = [f"entry.{name}" for name in measures]
    return daily_stats.select(
        "userid", "day", "entry.entry_id", "n_entries", *measure_cols
    )


@built_once
def _entry_state(measures: tuple[str, ...]) -> Column:
    resting_rate = F.col("resting_heart_rate")
    measure_exprs = heart_measures(
        resting_rate, resting_rate.isNotNull(), F.col("dataset.bpm")
    )
    measure_exprs["resting_imputed"] = resting_rate.isNull()
    entry = named_struct(
        entry_id=F.col("entry_id"), **{name: measure_exprs[name] for name in measures}
    )
    return entry.alias(FIRST_ENTRY)
