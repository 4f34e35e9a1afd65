"""Input table schemas and readers. Table NAME is stored at ``data_dir/NAME.parquet``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process large backlogs in batches so that only the last batch is reprocessed after a failure.
BYTES_PER_BATCH = 256 * 2**30

_SLEEP_STAGE_SCHEMA = "struct<episodes: int, minutes: int>"

SCHEMAS = {
    "topic_messages": "message_id bigint, received_at timestamp_ntz, body string",
    "message_files": "file_name string, body string",
    "activity_samples": """
        sample_id bigint, userid string, feed string, date_time string, reading string,
        received_at timestamp_ntz""",
    "heart_days": """
        entry_id bigint, userid string, date_time string, resting_heart_rate int,
        dataset array<struct<clock: string, bpm: int>>, received_at timestamp_ntz""",
    "sleep_logs": f"""
        log_id bigint, userid string, date_of_sleep string, is_main_sleep boolean,
        minutes_asleep int, efficiency int,
        levels struct<
            summary: struct<deep: {_SLEEP_STAGE_SCHEMA}, light: {_SLEEP_STAGE_SCHEMA}, rem: {_SLEEP_STAGE_SCHEMA}, wake: {_SLEEP_STAGE_SCHEMA}>,
            stages: array<struct<stage: string, secs: int>>>,
        received_at timestamp_ntz""",
    "wearer_profiles": """
        profile_id bigint, userid string, date_of_birth string, gender string, weight double,
        height double, received_at timestamp_ntz""",
    "fatigue_surveys": "survey_id bigint, userid string, survey_date date, fas int",
    "model_configs": """
        model_name string, window_size int, max_data_staleness int, deep_learning boolean""",
    "model_features": """
        model_name string, feature_pos int, feature string, scale_mul double, scale_add double""",
    "model_units": """
        model_name string, layer_no int, unit_no int, weights array<double>, bias double,
        activation string""",
    "model_nodes": """
        model_name string, tree_no int, node_no int, input_pos int, threshold double,
        left_node int, right_node int, leaf_value double""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests each file once, even if its modification time is old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # Streaming sources require a directory or a glob. This glob also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return build_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        pattern
    )


@dataclass(frozen=True)
class Feeds:
    """The raw, record-level feed tables. Heart and sleep may be omitted if unused.

    Rows with the same record ID are duplicates.
    """

    activity_samples: DataFrame
    wearer_profiles: DataFrame
    heart_days: DataFrame | None = None
    sleep_logs: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read all four feed tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """Return new feeds with ``func`` applied to each table."""
        return Feeds(**{name: func(df) for name, df in self._tables().items()})

    def where(self, condition: Column) -> "Feeds":
        """Filter each table by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def wearers(self, key: Sequence[str] = ("userid",)) -> DataFrame:
        """Return the distinct keys across all tables, including keys with no valid records."""
        key_dfs = [df.select(*key) for df in self._tables().values()]
        return reduce(DataFrame.union, key_dfs).distinct()

    def _tables(self) -> dict[str, DataFrame]:
        return {name: df for name, df in vars(self).items() if df is not None}
