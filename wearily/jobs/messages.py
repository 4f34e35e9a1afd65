"""Batch jobs on a table of messages. Each scans the table once."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.frames import cached, create_small_df
from wearily.models.spec import Model, get_required_features
from wearily.operators.payload_days import score_messages, score_with_coverage
from wearily.operators.payloads import drop_empty_messages
from wearily.operators.replies import encode_replies, payload_results, quarantine_rows
from wearily.operators.validation import validate_messages
from wearily.sources.stored import append_idempotent, read_appended, save_table
from wearily.statuses import ACCEPTED


def set_aside(messages: DataFrame, path: str) -> DataFrame:
    """Quarantine messages that have a ``reason``, skipping duplicates, and return the table."""
    spark = messages.sparkSession
    rejected = quarantine_rows(messages).dropDuplicates(["message_id"])
    newly_rejected = rejected.join(
        read_appended(spark, path, rejected.schema), "message_id", "left_anti"
    )
    append_idempotent(newly_rejected, path, uuid.uuid4().hex)
    return read_appended(spark, path, rejected.schema)


def validate_to_tables(messages: DataFrame, output: str) -> DataFrame:
    """Write each payload's validation status to ``output/statuses`` and return that table.

    Rejected payloads are written to ``output/rejected_payloads`` with their text, for repair.
    """
    status = F.col("verdict")
    payloads = drop_empty_messages(validate_messages(messages, with_text=True)).select(
        "message_id",
        "user_pos",
        "userid",
        status.alias("status"),
        F.when(status != ACCEPTED, F.col("payload_text")).alias("payload_text"),
    )
    with cached(payloads):
        save_table(
            payloads.where(F.col("status") != ACCEPTED), f"{output}/rejected_payloads"
        )
        return save_table(payloads.drop("payload_text"), f"{output}/statuses")


def score_to_tables(
    messages: DataFrame,
    models: Sequence[Model],
    output: str,
    options: FeatureOptions = DEFAULT_OPTIONS,
    with_replies: bool = False,
) -> DataFrame:
    """Write one result per model and payload to ``output/scores`` and return that table.

    Bodies that are not JSON arrays go to ``output/quarantine``. ``with_replies`` also writes one
    reply per model and answered message to ``output/replies``. A rerun overwrites these tables.
    """
    key_columns = ["model_name", "message_id"]
    with cached(score_messages(messages, models, options)) as results:
        scores = save_table(payload_results(results, key_columns), f"{output}/scores")
        first_model_results = results.where(F.col("model_name") == models[0].name)
        save_table(quarantine_rows(first_model_results), f"{output}/quarantine")
        if with_replies:
            save_table(encode_replies(results, key_columns), f"{output}/replies")
    return scores


def score_and_report_features(
    messages: DataFrame,
    models: Sequence[Model],
    output: str,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write each model's results and complete-day coverage to ``output/scores`` and return them.

    Intended for feature lists that reference undeclared fields, where a typo can only be detected
    from the data: ``output/unseen_features`` lists the features for which no payload has a value.
    """
    scores = save_table(
        score_with_coverage(messages, models, options), f"{output}/scores"
    )
    feature_rows = [{"feature": name} for name in get_required_features(models)]
    observed_features = scores.select(F.explode("present").alias("feature")).distinct()
    required_features = create_small_df(
        messages.sparkSession, feature_rows, "feature string"
    )
    save_table(
        required_features.join(observed_features, "feature", "left_anti"),
        f"{output}/unseen_features",
    )
    return scores.drop("present")
