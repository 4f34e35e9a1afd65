"""Queries over the message_files table, whose rows are first unpacked to files in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.frames import spread, union_by_name
from wearily.functions.json_pieces import array_length
from wearily.jobs.files import replay_folder, score_folder
from wearily.models.artifacts import export_model_files, load_model_files
from wearily.models.registry import load_model
from wearily.operators.replies import decode_replies
from wearily.sources.documents import (
    read_documents,
    restore_file_names,
    unpack_documents,
)
from wearily.sources.folders import new_folder_path, resolve_output_folder
from wearily.sources.tables import read_table
from wearily.sources.topics import FolderTopic


def scan_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each message file as a single message, including empty files."""
    files_df, folder = _unpack_message_files(spark, data_dir)
    return restore_file_names(read_documents(spark, folder), files_df)


def score_message_files(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Write one reply file per message file, and return the elements of the written replies."""
    model = load_model(spark, data_dir, model_name)
    files_df, folder = _unpack_message_files(spark, data_dir)
    output = resolve_output_folder(spark, output)
    score_folder(spark, folder, output, model)
    replies_df = read_documents(spark, f"{output}/replies")
    return restore_file_names(decode_replies(replies_df, ["file_name"]), files_df)


def score_message_files_float32(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Score the message files in single precision, and return one result per payload."""
    deployed_model = load_model(spark, data_dir, model_name)
    model_files = export_model_files(
        spark, deployed_model, new_folder_path(spark, "model")
    )
    model = load_model_files(spark, model_files, single_precision=True)
    files_df, folder = _unpack_message_files(spark, data_dir)
    return restore_file_names(
        score_folder(spark, folder, resolve_output_folder(spark, output), model),
        files_df,
    )


def replay_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish well-formed message files to ``output/topic``, and return each file's status."""
    files_df, folder = _unpack_message_files(spark, data_dir)
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/topic")
    rejected_df = replay_folder(spark, folder, topic, output, delivery="replay")
    report_df = union_by_name(
        [topic.read(spark, headers="file_name string"), rejected_df]
    ).select(
        "file_name",
        F.col("body").isNotNull().alias("published"),
        F.col("body").alias("message"),
        array_length(F.col("body")).alias("n_payloads"),
    )
    return restore_file_names(report_df, files_df)


def _unpack_message_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    files_df = read_table(spark, data_dir, "message_files")
    return files_df, unpack_documents(
        spread(files_df), new_folder_path(spark, "message-files")
    )
