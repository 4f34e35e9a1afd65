"""Global row numbering and prefix sums without an unpartitioned window over the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.llm.tables import stored

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_INDEX_BITS = 33


def with_ordinals(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a unique ``ordinal`` that increases with ``order_by``, and materialize the result.

    Ordinals are not consecutive. Tied rows go to the same task, so ``order_by`` should be nearly
    unique to avoid skew.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stored(
        sorted_df.withColumn("ordinal", F.monotonically_increasing_id()), "ordered"
    )


def with_index(df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``index`` to the output of :func:`with_ordinals`."""
    local_index = F.col("ordinal").bitwiseAND(2**_INDEX_BITS - 1)
    with_offsets = _with_partition_offsets(df, {"index": F.lit(1)})
    return with_offsets.withColumn("index", F.col("index") + local_index).drop("range")


def with_prefix_sums(df: DataFrame, **weights: Column) -> DataFrame:
    """Add the exclusive prefix sum of each weight to the output of :func:`with_ordinals`."""
    window = _preceding_rows_window(Window.partitionBy("range").orderBy("ordinal"))
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(weight).over(window))
        for name, weight in weights.items()
    }
    return _with_partition_offsets(df, weights).withColumns(prefix_sums).drop("range")


def _with_partition_offsets(df: DataFrame, weights: dict[str, Column]) -> DataFrame:
    """Add the partition id as ``range``, and each weight's total over all preceding partitions."""
    with_range = df.withColumn("range", F.shiftright("ordinal", _INDEX_BITS))
    totals = with_range.groupBy("range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    # The totals have one row per partition, so they are small enough for one task and a broadcast.
    window = _preceding_rows_window(Window.orderBy("range"))
    offsets = [F.zeroifnull(F.sum(name).over(window)).alias(name) for name in weights]
    return with_range.join(F.broadcast(totals.select("range", *offsets)), "range")


def _preceding_rows_window(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
