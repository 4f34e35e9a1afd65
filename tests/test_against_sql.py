"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import pytest

from tests.helpers import assert_same_rows
from wearily.plans import (
    feeds,
    feeds_sql,
    files,
    files_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

SQL_BY_QUERY = {
    feeds.type_series: feeds_sql.TYPED_SAMPLES,
    feeds.resample_daily_stats: feeds_sql.DAILY_RATE_STATS,
    feeds.resample_daily_first: feeds_sql.DAILY_FIRST_VALUES,
    feeds.resample_daily_sum: feeds_sql.DAILY_SUMS,
    feeds.densify_calendar: feeds_sql.DENSE_SERIES,
    feeds.refresh_daily_stats: feeds_sql.REFRESHED_RATE_STATS,
    feeds.unnest_heart_samples: feeds_sql.HEART_SAMPLES,
    feeds.heart_daily_stats: feeds_sql.DAILY_HEART_STATS,
    feeds.impute_resting_rate: feeds_sql.RESTING_RATES,
    feeds.filter_main_sleep: feeds_sql.MAIN_SLEEPS,
    feeds.profile_features: feeds_sql.CURRENT_PROFILES,
    feeds.profile_age: feeds_sql.AGES,
    feeds.profile_gender: feeds_sql.GENDER_CODES,
    feeds.profile_bmi: feeds_sql.BODY_MASS_INDEXES,
    feeds.align_daily: feeds_sql.ALIGNED_DAYS,
    feeds.attach_profile: feeds_sql.PROFILE_DAYS,
    feeds.daily_feature_table: feeds_sql.DAILY_FEATURES,
    scores.select_features: scores_sql.SELECTED_FEATURES,
    scores.drop_incomplete_days: scores_sql.COMPLETE_DAYS,
    scores.scale_features: scores_sql.SCALED_DAYS,
    scores.latest_n_days: scores_sql.LATEST_DAYS,
    scores.window_eligibility: scores_sql.WINDOW_STATUSES,
    scores.flatten_window: scores_sql.INPUT_VECTORS,
    scores.latest_fatigue_scores: scores_sql.CURRENT_NEURAL_SCORES,
    scores.score_linear: scores_sql.CURRENT_LINEAR_SCORES,
    scores.score_tree_ensemble: scores_sql.CURRENT_FOREST_SCORES,
    scores.score_neural: scores_sql.DEEP_LEARNING_SCORES,
    scores.score_estimator: scores_sql.CLASSICAL_SCORES,
    scores.merge_outcomes: scores_sql.ALL_OUTCOMES,
    scores.score_history: scores_sql.DAILY_SCORES,
    scores.point_in_time_scores: scores_sql.SCORES_AT_CUTOFFS,
    scores.rescore_changed_users: scores_sql.SCORES_WITH_LOADS,
    scores.explain_scores: scores_sql.FEATURE_EFFECTS,
    monitoring.wear_gaps: monitoring_sql.WEAR_GAPS,
    monitoring.days_lost_in_alignment: monitoring_sql.DAYS_OUTSIDE_CALENDAR,
    monitoring.feature_coverage: monitoring_sql.MISSING_FEATURES,
    monitoring.window_parameter_sweep: monitoring_sql.WINDOW_SWEEP,
    monitoring.compare_models: monitoring_sql.MODEL_AGREEMENT,
    monitoring.cohort_fatigue_summary: monitoring_sql.COHORT_SUMMARY,
    monitoring.weekly_fatigue_trend: monitoring_sql.WEEKLY_TREND,
    monitoring.fatigue_episodes: monitoring_sql.HIGH_SCORE_STREAKS,
    monitoring.reconcile_deliveries: monitoring_sql.DELIVERY_AGREEMENT,
    monitoring.feature_drift: monitoring_sql.WEEKLY_DRIFT,
    messages.decode_payloads: messages_sql.PAYLOAD_SIZES,
    messages.quarantine_messages: messages_sql.MALFORMED_MESSAGES,
    messages.validate_payloads: messages_sql.PAYLOAD_STATUSES,
    messages.unnest_activity_series: messages_sql.ACTIVITY_SERIES,
    messages.expand_value_columns: messages_sql.MULTI_VALUE_FEATURES,
    messages.flatten_sleep_levels: messages_sql.SLEEP_LEVEL_LEAVES,
    messages.payload_field_census: messages_sql.JSON_FIELD_PROFILE,
    messages.message_daily_features: messages_sql.PAYLOAD_DAYS,
    messages.upsert_daily_features: messages_sql.LATEST_DAY_ROWS,
    messages.resent_day_revisions: messages_sql.REVISED_TOTALS,
    messages.fatigue_scores: messages_sql.NEURAL_RESULTS,
    messages.fatigue_scores_estimator: messages_sql.CLASSICAL_RESULTS,
    messages.score_with_supplied_artifacts: messages_sql.NEURAL_RESULTS,
    messages.data_quality_issues: messages_sql.PAYLOAD_ISSUES,
    messages.repeatedly_rejected_users: messages_sql.REJECTION_STREAKS,
    messages.score_listed_features: messages_sql.LISTED_FEATURE_RESULTS,
    messages.erase_departed_wearers: messages_sql.ERASURE_COUNTS,
    files.scan_message_files: files_sql.FILE_BODIES,
    files.score_message_files: files_sql.FILE_REPLY_ELEMENTS,
    streams.read_message_stream: streams_sql.RELAYED_MESSAGES,
    streams.fatigue_scores_stream: streams_sql.REPLY_ELEMENTS,
    streams.stream_model_rollover: streams_sql.ROLLOVER_RESULTS,
    streams.stream_archive_messages: streams_sql.ARCHIVE_DIGESTS,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
    streams.stream_outcome_counts: streams_sql.DAILY_OUTCOME_COUNTS,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_feed_scores: scores_sql.CURRENT_LINEAR_SCORES,
    streams.stream_align_heart_sleep: streams_sql.HEART_AND_SLEEP,
    streams.stream_silent_wearers: streams_sql.INACTIVITY_GAPS,
    streams.stream_take_over: streams_sql.HANDOVER_OUTCOMES,
    streams.stream_land_feeds: streams_sql.LANDED_TOTALS,
    training.fit_feature_scaler: training_sql.MOMENT_SCALERS,
    training.evaluate_models: training_sql.MODEL_ERRORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    assert_same_rows(query(spark, data_dir), duck.sql(SQL_BY_QUERY[query]))


def test_float32_file_scores_match_float64_within_tolerance(spark, data_dir, duck):
    results = files.score_message_files_float32(spark, data_dir)
    assert dict(results.dtypes)["fas"] == "float"
    assert_same_rows(results, duck.sql(files_sql.FILE_RESULTS), tolerance=1e-5)


def test_float32_feed_scores_match_float64_within_tolerance(spark, data_dir, duck):
    results = scores.score_float32(spark, data_dir)
    expected = duck.sql(scores_sql.DEEP_LEARNING_SCORES).select(
        "userid, fas, latest_day"
    )
    assert dict(results.dtypes)["fas"] == "float"
    assert_same_rows(results, expected, tolerance=1e-5)
