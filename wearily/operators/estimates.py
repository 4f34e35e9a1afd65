"""Population statistics computed from bounded-size sketches and histograms."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearily.frames import salted_join, with_computed
from wearily.functions.columns import alias_columns
from wearily.functions.dates import seconds_between, week_start
from wearily.functions.parsing import read_clock
from wearily.functions.profile import age_band
from wearily.operators.activity import parse_dated_samples, deduplicate_rows
from wearily.operators.heart import deduplicate_entries

# HLL sketches with 2**15 buckets count distinct wearers with a standard error below 0.6%.
SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEART_RATE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_active_wearers(samples: DataFrame, trailing_days: int = 10) -> DataFrame:
    """Estimate the distinct wearers with a value per metric and day, both for that day and over
    the trailing window.

    Samples are read once to build one HLL sketch per metric and day. Trailing counts come from
    unions of those sketches.
    """
    valid_samples = parse_dated_samples(samples).where(F.col("value").isNotNull())
    # Hash the userid because HLL sketches ignore the empty string, which is a valid userid.
    sketch = F.hll_sketch_agg(F.xxhash64("userid"), SKETCH_BITS)
    daily_sketches = valid_samples.groupBy("metric", "day").agg(sketch.alias("sketch"))
    window_ends = F.sequence("day", F.date_add("day", trailing_days - 1))
    exploded = daily_sketches.select(
        "metric", "sketch", F.posexplode(window_ends).alias("age", "day")
    )
    counts = exploded.groupBy("metric", "day").agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "wearers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            f"wearers_{trailing_days}d"
        ),
    )
    return counts.where(F.col("wearers").isNotNull())


def estimate_arrival_delays(
    samples: DataFrame, quantiles: Mapping[str, float] = DELAY_QUANTILES
) -> DataFrame:
    """Compute the sample count, maximum delay and approximate delay quantiles per metric and
    arrival week. Delays are in seconds."""
    delays = parse_dated_samples(samples).withColumns(
        {
            "week_start": week_start(F.col("received_at")),
            "delay": seconds_between(F.col("ts"), F.col("received_at")),
        }
    )
    weekly_stats = (
        deduplicate_rows(
            delays.select("sample_id", "metric", "week_start", "delay"), samples.count()
        )
        .groupBy("metric", "week_start")
        .agg(
            F.count("*").alias("n_samples"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx(
                "delay", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("q"),
        )
    )
    return weekly_stats.withColumns(
        {name: F.col("q")[i] for i, name in enumerate(quantiles)}
    ).drop("q")


def compute_heart_rate_quantiles(
    entries: DataFrame,
    profiles: DataFrame,
    quantiles: Mapping[str, float] = HEART_RATE_QUANTILES,
) -> DataFrame:
    """Compute the sample count and heart rate quantiles per age band and hour of day.

    Heart rates are integers with a few hundred distinct values, so a histogram is both exact and
    smaller than a sketch. Age bands are joined before the sample arrays are exploded.
    """
    age_bands = (
        entries.select("userid")
        .distinct()
        .join(profiles, "userid", "left")
        .select("userid", age_band(F.col("age")).alias("age_band"))
    )
    joined = salted_join(
        deduplicate_entries(entries), age_bands, ["userid"], ["entry_id"]
    )
    group_cols = ["age_band", "hour_of_day"]
    hour = F.floor(read_clock(F.col("clock")) / 3600).cast("int")
    samples = with_computed(
        joined.select("age_band", F.inline_outer("dataset")), hour_of_day=hour
    )
    histogram = (
        samples.dropna(subset=["hour_of_day", "bpm"])
        .groupBy(*group_cols, "bpm")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(group_window.orderBy("bpm")) / F.sum("count").over(
        group_window
    )
    quantile_exprs = {
        n: F.min(F.when(F.col("share") >= q, F.col("bpm")))
        for n, q in quantiles.items()
    }
    return (
        histogram.withColumn("share", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("n_samples"), *alias_columns(quantile_exprs))
    )
