"""Split a dataset into contiguous shards of roughly equal byte size using global prefix sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.llm.ordering import with_ordinals, with_prefix_sums

# Bytes per record for the id, in addition to the text.
RECORD_OVERHEAD = 8


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, shards: int, order_by: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the consecutive row index within the shard.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each row
    goes to the shard containing its midpoint, so no shard deviates from the mean size by more than
    the largest row. The work runs over range partitions, so the shard count doesn't limit
    parallelism.

    ``size`` defaults to :func:`record_size`; sizes that are null or below 1 count as 1. Null keys
    sort first. Tied and duplicate rows each get their own slot in input order and, like identical
    texts, may be split across a shard boundary. A row larger than the target size is not split and
    may leave some shards empty. Empty input produces empty output. Other columns are preserved, but
    existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    with_sizes = df.select(
        F.col(order_by).alias("key"),
        F.monotonically_increasing_id().alias("arrival"),
        F.greatest(record_size() if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
        F.struct("*").alias("row"),
    )
    ordered = with_ordinals(with_sizes, ["key", "arrival"])
    total_size = ordered.agg(F.sum("size")).first()[0] or 1
    with_offsets = with_prefix_sums(
        ordered, bytes_before=F.col("size"), rows_before=F.lit(1)
    )
    # Use a decimal because the byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = (2 * F.col("bytes_before") + F.col("size")).cast(
        "decimal(20, 0)"
    )
    shard = F.call_function(
        "div", doubled_midpoint * shards, F.lit(2 * total_size)
    ).cast("int")
    sharded = with_offsets.withColumn("shard", shard)
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = F.col("rows_before") - F.col("first_row")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        sharded.join(F.broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` as Parquet partitioned by shard. ``path`` must not already exist."""
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
