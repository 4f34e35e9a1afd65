"""Parse and deduplicate landed activity samples and convert them to daily aggregation states."""

from collections.abc import Sequence
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import (
    ACTIVITY_FEEDS,
    CALENDAR_METRIC,
    METRICS,
    Feature,
    group_by_series,
)
from wearily.frames import with_computed
from wearily.functions.columns import built_once, lookup, alias_columns
from wearily.functions.parsing import is_bad_number, read_number, read_time
from wearily.operators.ledger import filter_new_samples
from wearily.operators.resample import COUNTING_RULES, sample_state

# State column that is true on days with a dated sample of the calendar metric.
CALENDAR_MARKER = "calendar_max"

# A block spans 2**12 = 4,096 consecutive sample IDs.
ID_BLOCK_BITS = 12
# Approximate number of samples held by each task during deduplication.
SAMPLES_PER_TASK = 500_000


def parse_samples(samples: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Filter samples to ``metrics`` and add metric, ts, day and value (null if unparseable)."""
    feeds = {
        feed: metric for feed, metric in ACTIVITY_FEEDS.items() if metric in metrics
    }
    timestamped = with_computed(
        samples.where(F.col("feed").isin(list(feeds))), ts=read_time(F.col("date_time"))
    )
    return timestamped.select(
        "*",
        lookup(F.col("feed"), feeds).alias("metric"),
        F.col("ts").cast("date").alias("day"),
        read_number(F.col("reading")).alias("value"),
    )


def sample_error_reason() -> Column:
    """Return the first validation error for a parsed sample, or ``none``."""
    return (
        F.when(F.col("date_time").isNull(), "no_time")
        .when(F.col("ts").isNull(), "bad_time")
        .when(is_bad_number(F.col("reading"), F.col("value")), "bad_number")
        .when(F.col("value").isNull(), "no_value")
        .otherwise("none")
    )


def parse_dated_samples(
    samples: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Parse samples and keep those with a valid timestamp. Duplicates are not removed."""
    return parse_samples(samples, metrics).where("ts IS NOT NULL")


def deduplicate_rows(df: DataFrame, n_samples: int) -> DataFrame:
    """Deduplicate up to ``n_samples`` rows with a sample_id, using fixed-size partitions.

    A plain ``distinct`` holds a whole input split in memory before the shuffle, and samples
    compress so well that a split has many millions of rows. To avoid this, the rows are first
    repartitioned, with the partition count scaled to the row count. The partition key is the ID
    block, since rows with adjacent IDs also compress well in the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, ceil(n_samples / SAMPLES_PER_TASK))
    with_block = df.withColumn("id_block", F.shiftright("sample_id", ID_BLOCK_BITS))
    return with_block.repartition(n_partitions, "id_block").distinct().drop("id_block")


def deduplicate_samples(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    key: Sequence[str] = ("userid",),
    with_time: bool = False,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Return distinct dated samples with the key, day, sample_id, metric, value and optional ts.

    Samples are deduplicated per key, day and ID block, so the block size bounds each set even for
    hot keys. Samples that arrive together have nearby IDs, so a typical day is shuffled as one row
    and stays in one task for the downstream aggregation.

    Samples recorded in ``ledger`` were counted by an earlier load and are also dropped.
    """
    fields = ["sample_id", "metric", "value", *(["ts"] if with_time else [])]
    id_block = F.shiftright("sample_id", ID_BLOCK_BITS)
    deduplicated = (
        parse_dated_samples(samples, metrics)
        .groupBy(*key, "day", id_block)
        .agg(F.collect_set(F.struct(*fields)).alias("samples"))
        .select(*key, "day", F.inline_outer("samples"))
    )
    return deduplicated if ledger is None else filter_new_samples(deduplicated, ledger)


def get_duplicate_sensitive_metrics(features: Sequence[Feature]) -> list[str]:
    """Return the metrics whose features would change if a sample were counted twice."""
    return list(dict.fromkeys(f.source for f in features if f.rule in COUNTING_RULES))


def activity_states(
    samples: DataFrame,
    features: Sequence[Feature],
    key: Sequence[str] = ("userid",),
    ledger: DataFrame | None = None,
) -> list[DataFrame]:
    """Build unmerged daily states for the activity features in ``features`` and for the calendar.

    Deduplication is the only step that shuffles every sample. Duplicate-insensitive metrics skip it
    and are returned in a separate DataFrame: a second filtered scan is cheaper than that shuffle.
    """
    rules = {CALENDAR_METRIC: []}
    for series, series_features in group_by_series(features).items():
        if series in METRICS:
            rules[series] = [feature.rule for feature in series_features]
        elif series_features[0].source in METRICS:
            raise ValueError(
                f"landed samples have one value each, so there is no series {series}"
            )
    dedup_metrics = get_duplicate_sensitive_metrics(features)
    other_metrics = [metric for metric in rules if metric not in dedup_metrics]

    def select_states(df: DataFrame, metrics: list[str]) -> DataFrame:
        columns = (_metric_state(metric, tuple(rules[metric])) for metric in metrics)
        return df.select(*key, "day", *chain.from_iterable(columns))

    dfs = (
        [select_states(parse_dated_samples(samples, other_metrics), other_metrics)]
        if other_metrics
        else []
    )
    if dedup_metrics:
        dfs.append(
            select_states(
                deduplicate_samples(samples, dedup_metrics, key, ledger=ledger),
                dedup_metrics,
            )
        )
    return dfs


@built_once
def _metric_state(metric: str, rules: tuple[str, ...]) -> list[Column]:
    """Build the per-sample state columns for ``metric``; they are empty for other metrics."""
    matches_metric = F.col("metric") == metric
    value = F.when(matches_metric, F.col("value"))
    calendar = {CALENDAR_MARKER: matches_metric} if metric == CALENDAR_METRIC else {}
    return alias_columns(
        calendar | sample_state(metric, rules, value, F.col("ts"), F.col("sample_id"))
    )
