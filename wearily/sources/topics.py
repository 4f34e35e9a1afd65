"""Topics of unkeyed UTF-8 messages, backed by Kafka or a directory.

Both backends are read as rows of message_id, received_at and body. When publishing, ``body`` is the
message value and all other columns are sent as headers.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.functions.columns import lookup, named_struct
from wearily.sources.folders import Folder
from wearily.sources.stored import append_idempotent, read_appended
from wearily.sources.tables import SCHEMAS, build_file_stream_reader

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# A Kafka record's message_id packs its offset in the low bits and its partition in the high bits.
OFFSET_BITS = 48
# Without a limit, the first micro-batch would read the entire topic.
RECORDS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class Handover:
    """The last offsets processed by a previous consumer, for some or all partitions.

    For non-Kafka topics, the offset is the message_id and the partition is the message_id
    modulo ``partitions``.
    """

    partitions: int
    finished: Mapping[int, int]

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.finished.keys() - range(self.partitions):
            raise ValueError(
                f"positions must be for partitions 0 to {self.partitions - 1}"
            )

    def partition(self) -> Column:
        """Return the partition of a non-Kafka message."""
        return F.pmod("message_id", F.lit(self.partitions)).cast("int")

    def is_handled(self) -> Column:
        """Return whether the previous consumer already processed a non-Kafka message."""
        last_offset = lookup(self.partition(), self.finished).cast("long")
        return F.coalesce(F.col("message_id") <= last_offset, F.lit(False))

    def starting_offsets(self, topic: str) -> str:
        """Build the Kafka ``startingOffsets`` JSON, where -2 means the earliest offset."""
        next_offsets = {
            partition: offset + 1 for partition, offset in self.finished.items()
        }
        return json.dumps(
            {topic: dict.fromkeys(range(self.partitions), -2) | next_offsets}
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Each batch is written exactly once."""

    path: str

    def read(self, spark: SparkSession, headers: str | None = None) -> DataFrame:
        """All messages so far. ``headers`` declares further columns, as in ``file_name string``."""
        schema = f"{MESSAGE_SCHEMA}, {headers}" if headers else MESSAGE_SCHEMA
        return read_appended(spark, self.path, schema)

    def subscribe(
        self,
        spark: SparkSession,
        batch_limit: int | None = None,
        after: Handover | None = None,
    ) -> DataFrame:
        """Stream messages from the beginning, with at most ``batch_limit`` files per batch."""
        Folder(spark, self.path).create()
        reader = build_file_stream_reader(spark, MESSAGE_SCHEMA, batch_limit)
        messages = reader.parquet(self.path, recursiveFileLookup=True)
        return messages.where(~after.is_handled()) if after else messages

    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Append messages unless the batch named ``delivery`` has already been published.

        If the message_id column is missing, IDs are generated above the topic's current maximum.
        If received_at is missing, it defaults to the current timestamp.
        """
        if "message_id" not in messages.columns:
            max_id = (
                self.read(messages.sparkSession).agg(F.max("message_id")).first()[0]
            )
            message_ids = F.monotonically_increasing_id() + (max_id or 0) + 1
            messages = messages.withColumn("message_id", message_ids)
        if "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", F.localtimestamp())
        append_idempotent(messages, self.path, delivery)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath.

    ``options`` are passed to the connector and override the defaults.
    """

    broker: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, batch_limit: int | None = None, after: Handover | None = None
    ) -> dict[str, str]:
        """Return the source options. Checkpointed offsets override the starting offsets."""
        return {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "startingOffsets": (
                after.starting_offsets(self.name) if after else "earliest"
            ),
            "maxOffsetsPerTrigger": str(batch_limit or RECORDS_PER_BATCH),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the sink options, forwarding only the ``kafka.*`` entries of ``options``."""
        client_opts = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.name,
            **client_opts,
        }

    def subscribe(
        self,
        spark: SparkSession,
        batch_limit: int | None = None,
        after: Handover | None = None,
    ) -> DataFrame:
        """Stream messages, with at most ``batch_limit`` records per batch."""
        options = self.source_options(batch_limit, after)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Publish messages at least once. Retries may produce duplicates with identical headers."""
        records = to_kafka_records(messages.withColumn("delivery", F.lit(delivery)))
        records.write.format("kafka").options(**self.sink_options()).save()


Topic = FolderTopic | KafkaTopic


def open_topic(
    broker: str | None, name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic if ``broker`` is set, otherwise a directory-backed topic at ``name``."""
    return KafkaTopic(broker, name, options or {}) if broker else FolderTopic(name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    partition_bits = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS)
    return records.select(
        partition_bits.bitwiseOR(F.col("offset")).alias("message_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("body"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed records for Spark's Kafka sink."""
    headers = [
        named_struct(key=F.lit(name), value=F.col(name).cast("string").cast("binary"))
        for name in messages.columns
        if name != "body"
    ]
    return messages.select(
        F.col("body").cast("binary").alias("value"), F.array(*headers).alias("headers")
    )
