"""Streaming jobs that score, archive and relay messages from the input topic."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.functions.dates import received_between
from wearily.models.spec import Model
from wearily.operators.payload_days import score_messages
from wearily.operators.replies import payload_results, quarantine_rows, reply_messages
from wearily.sources.folders import Folder
from wearily.sources.stored import append_idempotent, read_appended
from wearily.sources.topics import MESSAGE_SCHEMA, Handover, Topic
from wearily.streaming.runner import (
    get_delivery_name,
    for_each_batch,
    build_checkpointed_writer,
)

RESULT_SCHEMA = """
    model_name string, message_id bigint, user_pos int, userid string, status string, fas double,
    latest_day date"""
QUARANTINE_SCHEMA = """
    message_id bigint, received_at timestamp_ntz, reason string, n_bytes bigint, body string"""


def build_scoring_service(
    messages: DataFrame,
    model: Model,
    reply_topic: Topic,
    base_path: str,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Build a stream writer that scores messages and publishes one reply per message.

    Each reply carries the input's message_id as a header. Messages whose body is not a JSON array
    get no reply and are written to ``base_path/quarantine``.

    Each micro-batch's outcomes are first persisted to ``base_path/outcomes``, and all other outputs
    are derived from them. Each message is therefore scored exactly once, even if the service stops
    mid-batch and restarts with a different model.
    """
    options.features(model.features)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_name = get_delivery_name(batch_df, batch_id)
        scored_df = score_messages(batch_df, [model], options)
        cast_df = scored_df.withColumn("fas", F.col("fas").cast("double"))
        outcomes_df = append_idempotent(cast_df, f"{base_path}/outcomes", delivery_name)
        reply_topic.publish(reply_messages(outcomes_df, ["message_id"]), delivery_name)
        append_idempotent(
            quarantine_rows(outcomes_df), f"{base_path}/quarantine", delivery_name
        )

    return for_each_batch(messages, base_path, process_batch)


def get_initial_handover(
    spark: SparkSession, base_path: str, proposed_offsets: Handover | None
) -> Handover | None:
    """Return the handover offsets the service at ``base_path`` first started with, if any.

    ``proposed_offsets`` is persisted only when no saved handover or checkpoint exists, so a
    restart cannot change the initial offsets.
    """
    state_dir = Folder(spark, base_path)
    filename = "handover.json"
    if (
        proposed_offsets
        and not state_dir.exists(filename)
        and not state_dir.exists("checkpoint")
    ):
        state_dir.write_text(
            filename,
            json.dumps(
                [proposed_offsets.partitions, list(proposed_offsets.finished.items())]
            ),
        )
    if not state_dir.exists(filename):
        return None
    partitions, finished_offsets = json.loads(state_dir.read_text(filename))
    return Handover(partitions, dict(finished_offsets))


def read_results(spark: SparkSession, base_path: str) -> DataFrame:
    """Read one result per processed payload, including the name of the model that scored it."""
    outcomes_df = read_appended(spark, f"{base_path}/outcomes", RESULT_SCHEMA)
    return payload_results(outcomes_df, ["model_name", "message_id"])


def read_quarantine(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the quarantined messages that the service could not reply to."""
    return read_appended(spark, f"{base_path}/quarantine", QUARANTINE_SCHEMA)


def archive(messages: DataFrame, base_path: str) -> DataStreamWriter:
    """Build a stream writer that archives messages to Parquet, partitioned by received date.

    Each message is written unchanged and exactly once, without a shuffle.
    """
    dated_df = messages.withColumn("received_day", F.col("received_at").cast("date"))
    writer = (
        build_checkpointed_writer(dated_df, base_path)
        .format("parquet")
        .partitionBy("received_day")
    )
    return writer.option("path", f"{base_path}/messages")


def read_archive(
    spark: SparkSession,
    base_path: str,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Read archived messages received from ``since`` (inclusive) to ``until`` (exclusive).

    Partitions outside this date range are pruned.
    """
    archive_df = spark.read.schema(f"{MESSAGE_SCHEMA}, received_day date").parquet(
        f"{base_path}/messages"
    )
    return archive_df.where(received_between(since, until, "received_day"))


def relay_messages(
    messages: DataFrame, target_topic: Topic, base_path: str
) -> DataStreamWriter:
    """Build a stream writer that copies messages to a topic, e.g. to rescore archived messages."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_topic.publish(batch_df, get_delivery_name(batch_df, batch_id))

    return for_each_batch(messages, base_path, publish_batch)
