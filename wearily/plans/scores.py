"""Queries that compute fatigue scores from the daily feature table of the landed feeds."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.functions.dates import received_between
from wearily.functions.windows import (
    day_count,
    input_vector,
    latest_day,
    oldest_day,
    span_days,
)
from wearily.jobs.incremental import CurrentScoreStore
from wearily.models.artifacts import export_model_files, load_model_files
from wearily.models.registry import load_inputs, load_model, load_models
from wearily.models.spec import Model
from wearily.operators import scoring
from wearily.operators.daily import History
from wearily.operators.windows import model_days, window_days
from wearily.plans.inputs import read_history
from wearily.sources.folders import new_folder_path, resolve_output_folder
from wearily.sources.stored import save_table
from wearily.sources.tables import Feeds, read_table


def select_features(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Return a model's features, in input order, for each wearer and calendar day."""
    return read_history(
        spark, data_dir, load_inputs(spark, data_dir, [model_name])
    ).daily()


def drop_incomplete_days(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Return a model's features for days with no missing values. Nothing is imputed."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    daily = read_history(spark, data_dir, [model]).daily(
        fill_gaps=model.reads_profile_only
    )
    return daily.where(model.is_complete())


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's fitted scaler to every complete day."""
    models = load_inputs(spark, data_dir)
    days = model_days(read_history(spark, data_dir, models), models)
    return days.withColumnRenamed("values", "scaled")


def latest_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled scoring inputs: the latest complete days per model and wearer."""
    models = load_models(spark, data_dir, fitted=False)
    days = model_days(read_history(spark, data_dir, models), models, scaled=False)
    latest = window_days(days, ["userid"], models)
    features = F.col("values").alias("features")
    return latest.select("model_name", "userid", "day", "recency", features)


def window_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window's date range and scoring eligibility per model and wearer."""
    models = load_models(spark, data_dir, fitted=False)
    window = F.col("window")
    return scoring.windows_with_status(
        read_history(spark, data_dir, models), models
    ).select(
        "model_name",
        "userid",
        day_count(window).alias("n_days"),
        oldest_day(window).alias("oldest_day"),
        latest_day(window).alias("latest_day"),
        span_days(window).alias("span_days"),
        "status",
    )


def flatten_window(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save and return the input vector for each model and wearer with a scorable window."""
    models = load_models(spark, data_dir, fitted=False)
    window = F.col("window")
    vectors = scoring.scorable_windows(
        read_history(spark, data_dir, models), models
    ).select(
        "model_name",
        "userid",
        oldest_day(window).alias("oldest_day"),
        latest_day(window).alias("latest_day"),
        input_vector(window).alias("vector"),
    )
    return save_table(vectors, resolve_output_folder(spark, output))


def latest_fatigue_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Save and return the current score or rejection reason for every wearer in any feed."""
    model = load_model(spark, data_dir, model_name)
    scores = scoring.current_scores(
        read_history(spark, data_dir, [model], options), model
    )
    return save_table(scores, resolve_output_folder(spark, output))


def score_linear(
    spark: SparkSession, data_dir: str, *, model_name: str = "linear"
) -> DataFrame:
    """Return the current score for every wearer with activity samples, using a model that
    requires only activity and profile features."""
    model = load_model(spark, data_dir, model_name)
    samples = read_table(spark, data_dir, "activity_samples")
    feeds = Feeds(samples, read_table(spark, data_dir, "wearer_profiles"))
    history = History.of(feeds, model.features).about(
        samples.select("userid").distinct()
    )
    return scoring.current_scores(history, model)


def score_tree_ensemble(
    spark: SparkSession, data_dir: str, *, model_name: str = "forest"
) -> DataFrame:
    """Return each wearer's current tree ensemble score and the range of per-tree predictions."""
    model = load_model(spark, data_dir, model_name)
    return scoring.current_tree_ranges(read_history(spark, data_dir, [model]), model)


def score_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each eligible window with every deep learning model."""
    models = [model for model in load_models(spark, data_dir) if model.deep_learning]
    return _score_valid_windows(spark, data_dir, models)


def score_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each eligible window with every classical model."""
    models = [
        model for model in load_models(spark, data_dir) if not model.deep_learning
    ]
    return _score_valid_windows(spark, data_dir, models)


def score_float32(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Score each eligible window in single precision to match on-device inference."""
    stored_model = load_model(spark, data_dir, model_name)
    model_files = export_model_files(
        spark, stored_model, new_folder_path(spark, "model")
    )
    model = load_model_files(spark, model_files, single_precision=True)
    return _score_valid_windows(spark, data_dir, [model]).drop("model_name")


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one outcome (a score or a rejection) per model and wearer."""
    models = load_models(spark, data_dir)
    windows = scoring.windows_with_status(read_history(spark, data_dir, models), models)
    scored = scoring.with_scores(windows, models)
    return scored.select("model_name", "userid", "status", "fas", "latest_day")


def score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Backfill and save a score or rejection for every complete day of each wearer."""
    model = load_model(spark, data_dir, model_name)
    scores = scoring.daily_scores(read_history(spark, data_dir, [model]), model)
    return save_table(scores, resolve_output_folder(spark, output))


def point_in_time_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    cutoffs: Sequence[str] = ("2024-02-26", "2024-03-11", "2024-03-25", "2024-04-08"),
) -> DataFrame:
    """Score each wearer as of each cutoff date, using only records received before that date."""
    model = load_model(spark, data_dir, model_name)
    history = History.as_known_at(Feeds.read(spark, data_dir), cutoffs, model.features)
    return scoring.current_scores(history, model)


def rescore_changed_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    cuts: Sequence[str] = ("2024-03-11", "2024-04-09"),
    output: str | None = None,
) -> DataFrame:
    """Load the feeds incrementally and return the stored current scores.

    ``cuts`` splits the feeds into loads by arrival time. Each load rescores only the wearers in it.
    """
    feeds = Feeds.read(spark, data_dir)
    model = load_model(spark, data_dir, model_name)
    score_store = CurrentScoreStore(spark, resolve_output_folder(spark, output), model)
    for load_no, (start, end) in enumerate(
        pairwise([None, *sorted(cuts), None]), start=1
    ):
        score_store.add(feeds.where(received_between(start, end)), load_no)
    return score_store.read()


def explain_scores(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Explain each current score by ablation: rescore with one feature neutralized at a time."""
    model = load_model(spark, data_dir, model_name)
    return scoring.feature_effects(read_history(spark, data_dir, [model]), model)


def _score_valid_windows(
    spark: SparkSession, data_dir: str, models: Sequence[Model]
) -> DataFrame:
    windows = scoring.scorable_windows(read_history(spark, data_dir, models), models)
    return scoring.with_scores(windows, models).select(
        "model_name", "userid", "fas", "latest_day"
    )
