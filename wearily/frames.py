"""General DataFrame helpers: evaluation, parallelism and skew."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearily.functions.columns import named_struct

# Number of salt buckets in a salted join, which caps the number of tasks per hot key.
JOIN_SALTS = 1024


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Predicate pushdown inlines projected expressions into filters, which evaluates them again.
    Wrapping them in a generator prevents this.
    """
    return rows.select("*", F.inline(F.array(named_struct(**columns))))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive processing if many would otherwise be idle.

    Streaming inputs and inputs that already have enough partitions are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > 0.75 * parallelism:
        return rows
    return rows.repartition(parallelism)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as fitted coefficients.

    Uses Arrow, so no Python worker is needed.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join to distribute hot keys across tasks.

    ``lookup_df`` has one row per join key, replicated only for the salts that occur for that key,
    so non-skewed keys add little overhead. ``rows`` is scanned twice and should be cheap to read.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*id_columns), F.lit(JOIN_SALTS))
    )
    replicated_df = salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    return salted_df.join(replicated_df, [*key, "salt"]).drop("salt")
