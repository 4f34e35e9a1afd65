"""Rerun the sample data checks against small tables of edge-case rows."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests import test_estimates, test_replies, test_training
from tests.helpers import assert_same_rows, open_duckdb, collect_dicts
from tests.test_against_sql import SQL_BY_QUERY
from wearily.plans import feeds, files, monitoring, scores, training, training_sql
from wearily.sources.tables import table_path

QUERIES = [
    feeds.type_series,
    feeds.densify_calendar,
    feeds.unnest_heart_samples,
    feeds.heart_daily_stats,
    feeds.filter_main_sleep,
    feeds.daily_feature_table,
    scores.merge_outcomes,
    scores.point_in_time_scores,
    monitoring.wear_gaps,
    monitoring.days_lost_in_alignment,
    files.score_message_files,
    training.evaluate_models,
]


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return open_duckdb(odd_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, odd_duck, query):
    assert_same_rows(query(spark, odd_dir), odd_duck.sql(SQL_BY_QUERY[query]))


def test_estimates_are_within_tolerance(spark, odd_dir, odd_duck, tmp_path):
    test_estimates.test_active_wearers_are_within_five_percent(spark, odd_dir, odd_duck)
    test_estimates.test_arrival_delay_quantiles_are_close_in_rank(
        spark, odd_dir, odd_duck
    )
    test_estimates.test_heart_rate_quantiles_are_exact(spark, odd_dir, odd_duck)
    test_training.test_robust_scaler_rests_on_good_quartiles(
        spark, odd_dir, odd_duck, tmp_path
    )


def test_replay_preserves_all_values(spark, odd_dir, odd_duck):
    test_replies.test_replayed_messages_equal_their_files(spark, odd_dir, odd_duck)


def test_fits_minimise_their_loss(spark, odd_dir, odd_duck, tmp_path):
    examples = collect_dicts(odd_duck.sql(training_sql.NEURAL_EXAMPLES))
    assert (
        len(examples)
        > len({(example["userid"], example["day"]) for example in examples})
        > 30
    )
    test_training.test_ridge_coefficients_are_the_exact_minimum(
        spark, odd_dir, examples, tmp_path
    )
    test_training.test_robust_fit_reaches_the_huber_minimum(
        spark, odd_dir, examples, tmp_path
    )
    test_training.test_calibration_solves_the_penalised_least_squares(
        spark, odd_dir, examples
    )


@pytest.mark.parametrize(
    "emptied", ["activity_samples", "heart_days", "wearer_profiles"]
)
def test_queries_handle_empty_source_table(spark, odd_dir, tmp_path, emptied):
    input_dir = shutil.copytree(odd_dir, str(tmp_path / "data"))
    path = table_path(input_dir, emptied)
    pq.write_table(pq.read_schema(path).empty_table(), path)
    for query in (feeds.align_daily, scores.window_eligibility):
        assert_same_rows(
            query(spark, input_dir), open_duckdb(input_dir).sql(SQL_BY_QUERY[query])
        )
