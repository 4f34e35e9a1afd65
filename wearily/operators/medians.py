"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearily.sources.folders import checkpoint_dataframe


def range_partition_histogram(
    counts: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Split rows of key, distinct ``value_col`` and ``count`` into similar-sized range partitions.

    The partition ID is stored in ``slice``. Range bounds are sampled, so the result is
    checkpointed to keep the partitions stable across readers and retries.
    """
    partitioned = counts.repartitionByRange(*key, value_col).withColumn(
        "slice", F.spark_partition_id()
    )
    return checkpoint_dataframe(partitioned)


def exact_medians(
    histogram: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of the non-null values for each non-null key.

    ``histogram`` is the output of ``range_partition_histogram``. Spark's built-in median collects
    all of a group's values in one task. Instead, this uses partition totals to find the partitions
    containing the median ranks, and ranks only those, each independently.
    """
    non_null = histogram.where(F.col(value_col).isNotNull())
    key_window = Window.partitionBy(*key)
    size = F.col("size")
    total = F.sum("size").over(key_window)
    partition_stats = (
        non_null.groupBy(*key, "slice")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(key_window.orderBy("slice")) - size,
                "lower_rank": F.shiftright(total + 1, 1),
                "upper_rank": F.shiftright(total, 1) + 1,
            }
        )
    )

    def contains_median_rank(offset, count):
        return (offset < F.col("upper_rank")) & (offset + count >= F.col("lower_rank"))

    candidates = non_null.join(
        partition_stats.where(contains_median_rank(F.col("before"), size)),
        [*key, "slice"],
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*key, "slice").orderBy(value_col)
    )
    ranked = candidates.withColumn(
        "before", F.col("before") + running_count - F.col("count")
    )
    median_rows = ranked.where(contains_median_rank(F.col("before"), F.col("count")))
    return median_rows.groupBy(*key).agg(F.avg(value_col).alias("median"))
