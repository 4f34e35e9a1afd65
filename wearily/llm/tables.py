"""Helpers for reading corpus tables, materializing intermediate tables and keying documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.sources.folders import Folder, new_folder_path
from wearily.sources.tables import table_path

# Lower than Spark's 64 MiB default because several copies of each text batch are held off-heap.
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Minimum and maximum bytes per core for which repartitioning a single file is worthwhile.
_REPARTITION_BYTES_RANGE = (2 * 2**20, 128 * 2**20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and set the session's Arrow batch limit to ``BATCH_BYTES`` if unset.

    A single file may contain only one row group, so it is repartitioned to avoid idle cores.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    docs = read_corpus_table(spark, data_dir, "documents")
    source = Folder(spark, table_path(data_dir, "documents"))
    file_size = source.size() if source.is_file() else 0
    num_cores = spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = _REPARTITION_BYTES_RANGE
    if 2 * min_bytes <= file_size <= num_cores * max_bytes:
        return docs.repartition(min(num_cores, file_size // min_bytes), "doc_id")
    return docs


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new table under ``spark.checkpoint.dir`` and read them from there.

    That cuts the lineage and outlives any executor. Later reads take only the columns they need,
    and in a join of such tables adaptive execution can split a hot key over many tasks, which it
    can't do while one side is still an aggregation.
    """
    path = new_folder_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Build a non-null key that sorts by ``doc_id``, with null ids last.

    Rows with duplicate or null ids get distinct keys unless their texts are also equal.
    """
    key = F.struct(F.isnull("doc_id"), F.zeroifnull("doc_id"), F.xxhash64("text"))
    # Match the type read back from Parquet so that joins avoid a cast and an extra shuffle.
    return key.cast("struct<unnamed: boolean, id: bigint, text_hash: bigint>")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))
