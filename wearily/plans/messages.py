"""Queries on the stored messages of the input topic."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearily.catalog import (
    DEFAULT_OPTIONS,
    TOTAL_METRICS,
    FeatureOptions,
    resolve_feature_name,
)
from wearily.functions.dates import received_between
from wearily.jobs.erasure import erase_inactive_wearers
from wearily.jobs.incremental import DailyFeatureStore
from wearily.jobs.messages import (
    score_and_report_features,
    score_to_tables,
    set_aside,
    validate_to_tables,
)
from wearily.models.artifacts import ModelFiles, export_model_files, load_model_files
from wearily.models.registry import load_model, load_models
from wearily.models.spec import Model
from wearily.operators import deliveries, json_paths, payload_series, payloads, replies
from wearily.operators.payload_days import (
    evaluate_messages,
    payload_daily_features,
    score_messages,
)
from wearily.operators.quality import find_payload_issues
from wearily.sources.folders import new_folder_path, resolve_output_folder
from wearily.sources.stored import save_lines, save_table
from wearily.sources.tables import read_table

PAYLOAD_KEY = ("message_id", "user_pos")
CANDIDATE_FEATURES = (
    "minutesAsleep",
    "timeInBed",
    "levels.summary.deep.count",
    "levels.summary.restless.minutes",
    "distance_km_mean",
    "moderately_active_minutes_tracker",
)


def decode_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Write one typed record per payload, including feeds, and return profiles and feed sizes."""
    payloads_df = payloads.build_payload_table(
        _read_messages(spark, data_dir), ["message_id"], options.sleep_schema
    )
    saved_df = save_table(payloads_df, resolve_output_folder(spark, output))
    return saved_df.drop("gender", "activity", "heart", "sleep")


def quarantine_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be replied to: empty, malformed or not a JSON array."""
    malformed_df = payloads.find_malformed_messages(_read_messages(spark, data_dir))
    return set_aside(malformed_df, resolve_output_folder(spark, output))


def validate_payloads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each payload independently so an invalid one does not fail the whole message."""
    return validate_to_tables(
        _read_messages(spark, data_dir), resolve_output_folder(spark, output)
    )


def unnest_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the seven activity arrays of all payloads, valid or not, into a typed long table."""
    decoded_df = payloads.decode_messages(_read_messages(spark, data_dir))
    return payload_series.explode_activity_series(decoded_df, PAYLOAD_KEY)


def expand_value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features from accepted activity feeds that have multiple value fields."""
    return payload_series.multi_value_features(
        _read_messages(spark, data_dir), PAYLOAD_KEY
    )


def flatten_sleep_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``levels`` field of accepted main sleep logs into dotted paths and values."""
    return json_paths.extract_sleep_level_leaves(
        _read_messages(spark, data_dir), PAYLOAD_KEY
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all payload fields and their JSON types to detect schema drift."""
    return json_paths.profile_json_fields(_read_messages(spark, data_dir))


def message_daily_features(
    spark: SparkSession, data_dir: str, *, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute daily features for each accepted payload from its nine feeds and profile."""
    return payload_daily_features(
        _read_messages(spark, data_dir).drop("received_at"), options=options
    )


def upsert_daily_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: str = "2024-03-15",
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Upsert overlapping message histories into the feature store, one row per wearer and day.

    Messages received before ``cut`` form the initial load; the rest are merged incrementally.
    """
    messages_df = _read_messages(spark, data_dir)
    store = DailyFeatureStore(
        spark, resolve_output_folder(spark, output), options=options
    )
    store.add(messages_df.where(received_between(None, cut)))
    store.add(messages_df.where(received_between(cut, None)))
    return store.read()


def resent_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals that changed between a wearer's payloads, e.g. for partial days."""
    daily_totals_df = payload_daily_features(
        _read_messages(spark, data_dir), TOTAL_METRICS
    )
    return deliveries.find_revised_totals(daily_totals_df)


def fatigue_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Write one fatigue score or rejection per payload and quarantine malformed messages."""
    models = load_models(spark, data_dir, [model_name])
    output_dir = resolve_output_folder(spark, output)
    return score_to_tables(
        _read_messages(spark, data_dir), models, output_dir, options
    ).drop("model_name")


def fatigue_scores_estimator(
    spark: SparkSession,
    data_dir: str,
    *,
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Write scores and replies for all non-deep-learning models in a single pass."""
    models = [
        model for model in load_models(spark, data_dir) if not model.deep_learning
    ]
    output_dir = resolve_output_folder(spark, output)
    return score_to_tables(
        _read_messages(spark, data_dir), models, output_dir, options, with_replies=True
    )


def score_with_supplied_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    files: ModelFiles | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score each payload using the supplied scaler and model artifacts and their loaders.

    If ``files`` is omitted, export the deployed neural model and use its artifacts.
    """
    if files is None:
        deployed_model = load_model(spark, data_dir, "neural")
        files = export_model_files(
            spark, deployed_model, new_folder_path(spark, "model")
        )
    results_df = score_messages(
        _read_messages(spark, data_dir), [load_model_files(spark, files)], options
    )
    return replies.payload_results(results_df, ["message_id"])


def score_listed_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "linear",
    replaced: str = "calories_mean",
    candidates: Sequence[str] = CANDIDATE_FEATURES,
    options: FeatureOptions = FeatureOptions(age_year=None),
    output: str | None = None,
) -> DataFrame:
    """Score payloads with each undeclared field in ``candidates`` substituted for ``replaced``."""
    model = load_model(spark, data_dir, model_name)

    def build_model_variant(candidate: str) -> Model:
        mapping = {replaced: resolve_feature_name(candidate, any_field=True)}
        return replace(
            model,
            name=candidate,
            features=tuple(mapping.get(f, f) for f in model.features),
        )

    models = list(map(build_model_variant, candidates))
    output_dir = resolve_output_folder(spark, output)
    scores_df = score_and_report_features(
        _read_messages(spark, data_dir), models, output_dir, options
    )
    return scores_df.withColumnRenamed("model_name", "feature")


def format_results(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Format each payload's score and latest day as the strings used in its reply."""
    models = load_models(spark, data_dir, [model_name])
    results_df = payloads.drop_empty_messages(
        score_messages(_read_messages(spark, data_dir), models)
    )
    formatted_df = replies.with_reply_fields(results_df)
    return formatted_df.select(*PAYLOAD_KEY, "userid", "fas_text", "timestamp_text")


def encode_result_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Write the reply to each well-formed message, both as a table and as line-delimited text."""
    models = load_models(spark, data_dir, [model_name])
    output_dir = resolve_output_folder(spark, output)
    results_df = score_messages(_read_messages(spark, data_dir), models)
    replies_df = save_table(
        replies.encode_replies(results_df, ["message_id"]), f"{output_dir}/table"
    )
    save_lines(replies_df.select("reply"), f"{output_dir}/lines")
    return replies_df


def data_quality_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Write each payload's data quality issues, including its skip reason, if any."""
    models = load_models(spark, data_dir, [model_name], fitted=False)
    issues_df = find_payload_issues(
        evaluate_messages(_read_messages(spark, data_dir), models), PAYLOAD_KEY
    )
    return save_table(issues_df, resolve_output_folder(spark, output))


def repeatedly_rejected_users(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Find wearers whose latest payloads were consecutively rejected, for support follow-up."""
    models = load_models(spark, data_dir, [model_name], fitted=False)
    return deliveries.find_rejection_streaks(
        evaluate_messages(_read_messages(spark, data_dir), models)
    )


def erase_departed_wearers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2024-03-25",
    output: str | None = None,
) -> DataFrame:
    """Copy all personal data, excluding inactive wearers, and count remaining rows per wearer."""
    return erase_inactive_wearers(
        spark, data_dir, resolve_output_folder(spark, output), cutoff
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
