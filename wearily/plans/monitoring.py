"""Monitoring queries for data quality, model behavior and the wearer population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.models.registry import load_inputs, load_model, load_models
from wearily.operators import coverage, estimates, reconciling, scoring, summaries
from wearily.operators.daily import History
from wearily.operators.deliveries import latest_day_rows
from wearily.operators.payload_days import payload_daily_features
from wearily.operators.profiles import current_profiles
from wearily.operators.windows import model_days
from wearily.plans.inputs import read_history
from wearily.sources.folders import checkpoint_dataframe, resolve_output_folder
from wearily.sources.stored import save_table
from wearily.sources.tables import Feeds, read_table
from wearily.statuses import OK


def wear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each wearer's daily calories data, which interrupt scoring windows."""
    samples_df = read_table(spark, data_dir, "activity_samples")
    return coverage.find_date_gaps(coverage.get_wear_days(samples_df))


def days_lost_in_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days dropped per feed for falling outside a wearer's calories date range."""
    table_names = ("activity_samples", "heart_days", "sleep_logs")
    return coverage.count_days_outside_calendar(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and wearers excluded by missing values, per model and feature."""
    models = load_inputs(spark, data_dir)
    return coverage.count_missing_features(
        read_history(spark, data_dir, models).daily(), models
    )


def window_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    sizes: Sequence[int] = (3, 5, 7, 10, 14),
    staleness_limits: Sequence[int] = (7, 10, 14, 21),
) -> DataFrame:
    """Count scorable wearers for each combination of window size and staleness limit."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    history = read_history(spark, data_dir, [model])
    return coverage.sweep_window_parameters(history, model, sizes, staleness_limits)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wearer coverage and scores for each pair of deployed models."""
    models = load_models(spark, data_dir)
    windows_df = scoring.scorable_windows(read_history(spark, data_dir, models), models)
    model_names = [model.name for model in models]
    return summaries.model_agreement(
        scoring.with_scores(windows_df, models), model_names
    )


def cohort_fatigue_summary(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Summarize current scores and score coverage by age band and gender code, with totals."""
    model = load_model(spark, data_dir, model_name)
    history = read_history(spark, data_dir, [model])
    return summaries.cohort_summary(
        scoring.current_scores(history, model), history.profiles
    )


def weekly_fatigue_trend(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Compute each wearer's week-over-week fatigue trend."""
    model = load_model(spark, data_dir, model_name)
    scores_df = scoring.daily_scores(read_history(spark, data_dir, [model]), model)
    return summaries.weekly_trend(scores_df.where(F.col("status") == OK))


def fatigue_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    limit: float = 22.0,
    min_days: int = 3,
) -> DataFrame:
    """Find each wearer's episodes of sustained high fatigue and how they ended, for follow-up."""
    model = load_model(spark, data_dir, model_name)
    scores_df = scoring.daily_scores(read_history(spark, data_dir, [model]), model)
    return summaries.find_high_score_streaks(
        scores_df.where(F.col("status") == OK), limit, min_days
    )


def reconcile_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Measure training-serving skew per feature by reconciling scoring messages with training
    feeds. All mismatches are written to the table ``output/differences``."""
    feature_names = [feature.name for feature in options.features()]
    message_features_df = payload_daily_features(
        read_table(spark, data_dir, "topic_messages"), feature_names, options
    )
    feed_features_df = History.of(
        Feeds.read(spark, data_dir), feature_names, options
    ).daily()
    joined_df = checkpoint_dataframe(
        reconciling.join_daily_features(
            latest_day_rows(message_features_df), feed_features_df, feature_names
        )
    )
    save_table(
        reconciling.find_mismatches(joined_df, feature_names),
        f"{resolve_output_folder(spark, output)}/differences",
    )
    return reconciling.summarize_agreement(joined_df, feature_names)


def feature_drift(
    spark: SparkSession, data_dir: str, *, model_name: str = "neural"
) -> DataFrame:
    """Measure weekly feature drift relative to the scaler the model was trained with."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    daily_df = model_days(read_history(spark, data_dir, [model]), [model])
    return summaries.weekly_drift(daily_df, model)


def approx_active_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active wearers per metric, daily and over a trailing ten-day window."""
    return estimates.estimate_active_wearers(
        read_table(spark, data_dir, "activity_samples")
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity sample arrival delays to decide when a day is complete enough to score."""
    return estimates.estimate_arrival_delays(
        read_table(spark, data_dir, "activity_samples")
    )


def approx_heart_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heart rate quantiles by age band and hour of day, to range-check new samples."""
    profiles_df = current_profiles(read_table(spark, data_dir, "wearer_profiles"))
    return estimates.compute_heart_rate_quantiles(
        read_table(spark, data_dir, "heart_days"), profiles_df
    )
