"""Queries that run a streaming job on all available data in a folder and return its stored
output. Rerunning with the same ``output`` resumes the job and processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.functions.columns import lookup
from wearily.functions.dates import timestamp_ntz_literal, received_between
from wearily.jobs.incremental import CurrentScoreStore
from wearily.models.registry import load_model
from wearily.operators.landing import summarize_landed_feeds
from wearily.operators.replies import decode_replies
from wearily.sources.folders import resolve_output_folder
from wearily.sources.tables import read_table, read_table_stream
from wearily.sources.topics import FolderTopic, Handover
from wearily.streaming import live_tables, service
from wearily.streaming.landing import LandedFeeds
from wearily.streaming.runner import drain


def read_message_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume the input topic from the earliest offset and relay each message exactly once."""
    folder = resolve_output_folder(spark, output)
    target = FolderTopic(f"{folder}/topic")
    drain(
        service.relay_messages(
            read_table_stream(spark, data_dir, "topic_messages"), target, folder
        )
    )
    return target.read(spark)


def write_result_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Run the scoring service and return its output topic: one reply body per answered message."""
    model = load_model(spark, data_dir, model_name)
    folder = resolve_output_folder(spark, output)
    replies = FolderTopic(f"{folder}/replies")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    drain(service.build_scoring_service(messages, model, replies, folder))
    return replies.read(spark).select("message_id", "body")


def fatigue_scores_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Run the scoring service and return the decoded elements of its published replies."""
    published = write_result_stream(
        spark, data_dir, model_name=model_name, output=output
    )
    return decode_replies(published, ["message_id"])


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    old_model: str = "linear",
    new_model: str = "neural",
    cut: str = "2024-03-15",
    output: str | None = None,
) -> DataFrame:
    """Run the scoring service up to ``cut``, resume with ``new_model`` and return all results."""
    folder = resolve_output_folder(spark, output)
    messages = read_table(spark, data_dir, "topic_messages")
    requests = FolderTopic(f"{folder}/requests")
    replies = FolderTopic(f"{folder}/replies")
    for period, model_name, in_period in (
        ("before", old_model, received_between(None, cut)),
        ("after", new_model, received_between(cut, None)),
    ):
        requests.publish(messages.where(in_period), delivery=period)
        model = load_model(spark, data_dir, model_name)
        drain(
            service.build_scoring_service(
                requests.subscribe(spark), model, replies, folder
            )
        )
    return service.read_results(spark, folder).select(
        "message_id", "user_pos", "model_name", "userid", "status", "fas", "latest_day"
    )


def stream_take_over(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    finished_before: Sequence[str | None] = ("2024-03-01", "2024-03-15", None),
    output: str | None = None,
) -> DataFrame:
    """Run the scoring service from a previous consumer's offsets and report each message's outcome.

    That consumer processed each partition through the last message received before the
    partition's date in ``finished_before``.
    """
    folder = resolve_output_folder(spark, output)
    messages = read_table(spark, data_dir, "topic_messages")
    partition = Handover(len(finished_before), {}).partition()
    cutoff = lookup(
        partition,
        {n: timestamp_ntz_literal(day) for n, day in enumerate(finished_before) if day},
    )
    offsets = (
        messages.where(F.col("received_at") < cutoff)
        .groupBy(partition)
        .max("message_id")
    )
    proposed_handover = Handover(len(finished_before), dict(offsets.collect()))
    handover = service.get_initial_handover(spark, folder, proposed_handover)

    model = load_model(spark, data_dir, model_name)
    replies = FolderTopic(f"{folder}/replies")
    pending = read_table_stream(spark, data_dir, "topic_messages").where(
        ~handover.is_handled()
    )
    drain(service.build_scoring_service(pending, model, replies, folder))

    elements = decode_replies(replies.read(spark), ["message_id"])
    reply_stats = elements.groupBy("message_id").agg(
        F.count_if(F.col("user_pos") <= 0).cast("int").alias("n_replies"),
        F.count_if(F.col("user_pos") >= 0).cast("int").alias("n_results"),
        F.avg("fas").alias("fas_mean"),
    )
    quarantined = service.read_quarantine(spark, folder).select("message_id", "reason")
    outcome = F.when(handover.is_handled(), "handled_before").when(
        F.isnull("reason"), "answered"
    )
    report = messages.join(reply_stats, "message_id", "left").join(
        quarantined, "message_id", "left"
    )
    return report.fillna(0, ["n_replies", "n_results"]).select(
        "message_id",
        handover.partition().alias("partition_no"),
        outcome.otherwise("set_aside").alias("outcome"),
        *reply_stats.columns[1:],
    )


def stream_land_feeds(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the input topic into the four feed tables; return totals per wearer, feed and day."""
    landed = LandedFeeds(spark, resolve_output_folder(spark, output))
    drain(landed.follow(read_table_stream(spark, data_dir, "topic_messages")))
    return summarize_landed_feeds(landed.publish())


def stream_archive_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive the input topic by arrival date; return each stored body's size and SHA-256."""
    folder = resolve_output_folder(spark, output)
    drain(service.archive(read_table_stream(spark, data_dir, "topic_messages"), folder))
    return service.read_archive(spark, folder).select(
        "message_id",
        "received_day",
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Maintain a serving table of each wearer's latest score from the message stream."""
    model = load_model(spark, data_dir, model_name)
    table = live_tables.LatestScores(spark, resolve_output_folder(spark, output), model)
    drain(table.follow(read_table_stream(spark, data_dir, "topic_messages")))
    return table.read()


def stream_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Maintain running counts of scores, rejections and unprocessable messages per arrival date."""
    model = load_model(spark, data_dir, model_name, fitted=False)
    table = live_tables.OutcomeCounts(
        spark, resolve_output_folder(spark, output), model
    )
    drain(table.follow(read_table_stream(spark, data_dir, "topic_messages")))
    return table.read()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain daily activity aggregates, handling late, duplicate and out-of-order samples."""
    table = live_tables.DailyActivity(spark, resolve_output_folder(spark, output))
    drain(table.follow(read_table_stream(spark, data_dir, "activity_samples")))
    return table.read()


def stream_feed_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "linear",
    output: str | None = None,
) -> DataFrame:
    """Compute each wearer's current score from a stream of individual activity samples."""
    folder = resolve_output_folder(spark, output)
    score_store = CurrentScoreStore(
        spark, folder, load_model(spark, data_dir, model_name)
    )
    samples = read_table_stream(spark, data_dir, "activity_samples")
    profiles = read_table(spark, data_dir, "wearer_profiles")
    drain(
        live_tables.stream_samples_to_scoreboard(samples, profiles, score_store, folder)
    )
    return score_store.read().drop("first_load", "last_load")


def stream_align_heart_sleep(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join the heart and sleep streams into one row per wearer and day, in any arrival order."""
    table = live_tables.HeartAndSleep(spark, resolve_output_folder(spark, output))
    entries, logs = (
        read_table_stream(spark, data_dir, name)
        for name in ("heart_days", "sleep_logs")
    )
    drain(table.follow(entries, logs))
    return table.read()


def stream_silent_wearers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Detect device sync gaps longer than 72 hours, both ongoing and ended."""
    table = live_tables.SyncGaps(spark, resolve_output_folder(spark, output))
    drain(table.follow(read_table_stream(spark, data_dir, "activity_samples")))
    return table.read()
