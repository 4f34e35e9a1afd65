"""Batch jobs on a folder of message files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.frames import cached, with_computed
from wearily.functions.json_pieces import is_well_formed
from wearily.functions.json_text import allow_duplicate_keys, on_one_line
from wearily.models.spec import Model
from wearily.operators.payload_days import score_messages
from wearily.operators.replies import payload_results, reply_messages
from wearily.sources.documents import read_documents, write_documents
from wearily.sources.folders import Folder
from wearily.sources.stored import replace_folder, save_table
from wearily.sources.topics import Topic


def score_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    model: Model,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score each file in ``folder`` as one message, and return one result per payload.

    Each JSON array file gets a reply file of the same name in ``output/replies``. Other files are
    listed with their rejection reason in the table ``output/unanswered``, and the results are saved
    to the table ``output/scores``. A rerun overwrites all three.
    """
    options.features(model.features)
    scored = score_messages(read_documents(spark, folder), [model], options).drop(
        "body"
    )
    with cached(scored) as results:
        scores = save_table(payload_results(results, ["file_name"]), f"{output}/scores")
        save_table(
            results.select("file_name", "reason").dropna(), f"{output}/unanswered"
        )
        replies = reply_messages(results, ["file_name"])
        replace_folder(
            Folder(spark, output), "replies", partial(write_documents, replies)
        )
    return scores


def replay_folder(
    spark: SparkSession, folder: str, topic: Topic, output: str, delivery: str
) -> DataFrame:
    """Publish each well-formed JSON file in ``folder`` as a single-line message.

    The file name is sent in the file_name header. The names of skipped files are returned and
    saved to the table ``output/left_out``. ``delivery`` identifies this replay; a folder-backed
    topic uses it as an idempotency key.
    """
    allow_duplicate_keys(spark)
    body = F.col("body")
    line = F.when(is_well_formed(body), on_one_line(body))
    validated = with_computed(read_documents(spark, folder), line=line)
    with cached(validated.select("file_name", F.col("line").alias("body"))) as files:
        topic.publish(files.where(body.isNotNull()), delivery)
        return save_table(files.where(body.isNull()).drop("body"), f"{output}/left_out")
