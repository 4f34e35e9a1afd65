"""Tests for the operators on landed feeds, using small synthetic datasets."""

import random
import statistics
from collections import Counter
from datetime import date, datetime

import pytest

from tests.builders import example_payload, messages, samples, table
from tests.helpers import collect_dicts, collect_sorted_tuples
from wearily.catalog import FeatureOptions
from wearily.frames import create_small_df
from wearily.jobs.incremental import (
    DailyFeatureStore,
    DailyRateStats,
    CurrentScoreStore,
)
from wearily.models.network import DenseNetwork
from wearily.models.spec import Model
from wearily.operators import estimates, ledger, medians, resample, summaries
from wearily.operators.activity import parse_dated_samples
from wearily.operators.daily import History
from wearily.operators.scoring import current_scores
from wearily.operators.sleep import flatten_structs
from wearily.sources.merged import MergedTable
from wearily.sources.tables import Feeds

TWO_DAY_MODEL = Model(
    "two_days",
    features=("calories_mean", "weight"),
    scale_mul=(1, 1),
    scale_add=(0, 0),
    window_size=2,
    max_data_staleness=1,
    predictor=DenseNetwork.linear([100, 0, 1, 0.001], 0),
)


def march(day):
    return date(2024, 3, day)


def sample(sample_id, day, reading, feed="calories", **overrides):
    return {
        "sample_id": sample_id,
        "userid": "ann",
        "feed": f"activities-{feed}",
        "date_time": str(march(day)),
        "reading": str(reading),
    } | overrides


def profile(profile_id, weight, **overrides):
    return {
        "profile_id": profile_id,
        "userid": "ann",
        "weight": float(weight),
    } | overrides


def feeds(spark, activity_rows, profile_rows=()):
    activity_df = table(spark, "activity_samples", activity_rows)
    return Feeds(activity_df, table(spark, "wearer_profiles", profile_rows))


def test_resampling_supports_custom_columns(spark):
    noon = datetime(2024, 3, 1, 12)
    night = datetime(2024, 3, 3, 23, 59, 59)
    events = [(3, noon, 5.0), (2, noon, 1.0), (1, noon, None), (4, night, None)]
    rows = [
        {"machine": 1, "line": n, "at": t, "day": t.date(), "load": x}
        for n, t, x in events
    ]
    schema = "machine int, line int, at timestamp_ntz, day date, load double"
    df = create_small_df(spark, rows, schema)
    rules = ("min", "mean", "sum", "first")
    columns = {"tie_break": "line", "time": "at", "value": "load"}
    daily_df = resample.resample_daily(df, ["machine"], rules, **columns)
    filled_df = resample.fill_calendar(daily_df, ["machine"]).select(
        "day", *resample.value_columns(*rules)
    )
    assert collect_sorted_tuples(filled_df) == [
        (march(1), 2, 1, 3, 6, 1),
        (march(2), None, None, None, None, None),
        (march(3), 0, None, None, None, None),
    ]


def test_summed_totals_exclude_duplicates_and_days_outside_calendar(spark):
    steps = [sample(3, 2, 10, "steps")] * 3 + [
        sample(4, 2, 5, "steps"),
        sample(5, 9, 7, "steps"),
    ]
    input_feeds = feeds(spark, [sample(1, 1, "n/a"), sample(2, 3, 80), *steps])
    history = History.of(input_feeds, ["steps"], FeatureOptions(totals_rule="sum"))
    assert collect_sorted_tuples(history.daily(), "day", "steps") == [
        (march(1), None),
        (march(2), 15),
        (march(3), None),
    ]


def test_profile_only_model_counts_gap_days(spark):
    model = Model(
        "m", ("weight",), (1,), (0,), 3, 2, predictor=DenseNetwork.linear([1, 1, 1], 0)
    )
    input_feeds = feeds(spark, [sample(1, 1, 0), sample(2, 9, 0)], [profile(1, 70)])
    scores_df = current_scores(History.of(input_feeds, model.features), model)
    assert collect_sorted_tuples(scores_df) == [("ann", "ok", 210, march(9))]


def test_rejects_features_unavailable_in_feeds(spark):
    with pytest.raises(ValueError, match="need the sleep feed"):
        History.of(feeds(spark, []), ["efficiency"])
    options = FeatureOptions(value_keys=(("distance", "value.km"),))
    with pytest.raises(ValueError, match="one value each"):
        History.of(feeds(spark, []), ["distance_km_max"], options)


def test_point_in_time_history_excludes_records_received_at_cutoff(spark):
    at_cutoff = {"received_at": datetime(2024, 3, 10)}
    late_samples = [
        sample(3, 2, 4, **at_cutoff),
        sample(4, 1, 1, userid="bo", **at_cutoff),
    ]
    profiles = [profile(1, 0), profile(2, 500, **at_cutoff)]
    input_feeds = feeds(
        spark, [sample(1, 1, 1), sample(2, 2, 2), *late_samples], profiles
    )
    cutoffs = ["2024-03-11", "2024-03-08", "2024-03-10"]
    history = History.as_known_at(input_feeds, cutoffs, TWO_DAY_MODEL.features)
    assert collect_sorted_tuples(
        current_scores(history, TWO_DAY_MODEL), "cutoff", "userid", "fas"
    ) == [
        (march(10), "ann", 102),
        (march(11), "ann", 103.5),
        (march(11), "bo", None),
    ]


def test_incremental_load_rescores_only_affected_wearers_and_is_idempotent(
    spark, tmp_path
):
    unusable_sample = sample(3, 1, 1, "floors", userid="bo")
    initial_load = feeds(
        spark, [sample(1, 1, 1), sample(2, 2, 2), unusable_sample], [profile(1, 0)]
    )

    def apply_load(load, load_no):
        store = CurrentScoreStore(spark, str(tmp_path), TWO_DAY_MODEL)
        store.add(load, load_no)
        return collect_sorted_tuples(
            store.read(), "userid", "status", "fas", "first_load", "last_load"
        )

    bo_row = ("bo", "insufficient_days", None, 1, 1)
    assert apply_load(initial_load, 1) == [("ann", "ok", 102, 1, 1), bo_row]
    for _ in range(2):
        assert apply_load(feeds(spark, [sample(4, 2, 4)] * 2), 2) == [
            ("ann", "ok", 103, 1, 2),
            bo_row,
        ]
    assert apply_load(feeds(spark, [sample(5, 9, 1)]), 3) == [
        ("ann", "stale_window", None, 1, 3),
        bo_row,
    ]


def test_retrying_interrupted_load_with_dirty_records_updates_all_wearers(
    spark, tmp_path, monkeypatch
):
    samples_with_nulls = [
        sample(3, 1, 1, userid=None),
        sample(4, 1, 1, userid="bo", date_time=None),
    ]
    duplicated_samples = [sample(1, 1, 1), sample(2, 2, 2), *samples_with_nulls] * 2
    load = feeds(spark, duplicated_samples, [profile(1, 0), profile(2, 0, userid="cy")])
    store = CurrentScoreStore(spark, str(tmp_path), TWO_DAY_MODEL)
    store.add(feeds(spark, []), 1)
    original_merge = MergedTable.merge

    def fail_on_daily_merge(target_table, df, load_id):
        if "day" in df.columns:
            raise InterruptedError
        original_merge(target_table, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedTable, "merge", fail_on_daily_merge)
        store.add(load, 2)
    assert collect_sorted_tuples(store.read()) == []
    store.add(load, 2)
    assert collect_sorted_tuples(
        store.read(), "userid", "status", "fas", "first_load", "last_load"
    ) == [
        (None, "insufficient_days", None, 2, 2),
        ("ann", "ok", 102, 2, 2),
        ("bo", "insufficient_days", None, 2, 2),
        ("cy", "insufficient_days", None, 2, 2),
    ]


def test_score_store_keeps_latest_profile_across_loads(spark, tmp_path):
    def apply_load(load_no, new_samples, new_profiles):
        store = CurrentScoreStore(spark, str(tmp_path), TWO_DAY_MODEL)
        store.add(feeds(spark, new_samples, new_profiles), load_no)
        return collect_sorted_tuples(store.read(), "fas", "last_load")

    assert apply_load(1, [sample(1, 1, 1), sample(2, 2, 2)], []) == [(None, 1)]
    assert apply_load(2, [], [profile(2, 500)]) == [(102.5, 2)]
    assert apply_load(3, [], [profile(1, 0)]) == [(102.5, 3)]
    all_profiles_df = table(spark, "wearer_profiles", [profile(2, 500), profile(3, 0)])
    CurrentScoreStore(spark, str(tmp_path), TWO_DAY_MODEL).learn_profiles(
        all_profiles_df
    )
    assert apply_load(4, [sample(3, 2, 2)], []) == [(102, 4)]


def test_rate_stats_apply_each_load_once_in_any_order(spark, tmp_path):
    loads = {
        1: [sample(1, 1, 1), sample(2, 2, 2)],
        2: [sample(3, 2, 4), sample(4, 20, "NaN")],
    }
    stats = DailyRateStats(spark, str(tmp_path))
    for load_no in (2, 1, 2):
        stats.add(table(spark, "activity_samples", loads[load_no]), load_no)
    assert collect_sorted_tuples(
        stats.read(since_load=2), "day", "n_values", "value_mean", "merge_action"
    ) == [
        (march(1), 1, 1, "kept"),
        (march(2), 2, 3, "updated"),
        (march(20), 0, None, "inserted"),
    ]


def test_ledger_filters_out_only_recorded_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**63 - 1]
    samples_df = parse_dated_samples(
        table(spark, "activity_samples", [sample(n, 1, 1) for n in ids])
    )
    for recorded_ids, new_ids in ((ids[::2], ids[1::2]), (ids[1::2], ids[::2])):
        entries_df = ledger.build_ledger_entries(
            samples_df.where(samples_df.sample_id.isin(recorded_ids))
        )
        new_samples_df = ledger.filter_new_samples(
            samples_df, ledger.combine_entries(entries_df)
        )
        assert collect_sorted_tuples(new_samples_df, "sample_id") == [
            (n,) for n in new_ids
        ]


def test_feature_store_keeps_latest_payload_per_day_in_any_load_order(spark, tmp_path):
    resent_feeds = {
        "activities-calories": samples(("2024-03-04", None), ("2024-03-05", 9))
    }
    older_df = messages(spark, [example_payload()])
    newer_df = messages(spark, [example_payload(**resent_feeds)], first_id=1)
    store = DailyFeatureStore(spark, str(tmp_path), ["calories_max"])
    for load_df in (newer_df, older_df, older_df):
        store.add(load_df)
    assert collect_sorted_tuples(store.read(), "day", "message_id", "calories_max") == [
        (march(1), 0, 1800),
        (march(2), 0, 3000),
        (march(3), 0, None),
        (march(4), 1, None),
        (march(5), 1, 9),
    ]


def test_flatten_structs_expands_nested_fields_and_rejects_name_collisions(spark):
    schema = "a struct<b: struct<c: int>, d: array<int>>"
    nested_df = create_small_df(spark, [{"a": {"b": {"c": 1}}}], schema)
    assert collect_dicts(flatten_structs(nested_df)) == [{"a_b_c": 1, "a_d": None}]
    with pytest.raises(ValueError, match="a_b_c"):
        flatten_structs(
            create_small_df(spark, [], "a struct<b: struct<c: int>, b_c: int>")
        )


def test_exact_medians_across_range_partitions(spark):
    rng = random.Random(0)
    sizes = (1, 2, 3, 400, 901)
    groups = {f"size {n}": [float(rng.randint(0, n)) for _ in range(n)] for n in sizes}
    groups["two heaps"] = [1.0] * 50 + [9.0] * 50
    rows = [
        {"group": group, "x": x, "count": count}
        for group, values in groups.items()
        for x, count in Counter([*values, None]).items()
    ]
    counts_df = create_small_df(spark, rows, "group string, x double, count bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        histogram_df = medians.range_partition_histogram(counts_df, ["group"], "x")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        histogram_df.where("group = 'size 901'").select("slice").distinct().count() > 3
    )
    actual = dict(
        collect_sorted_tuples(medians.exact_medians(histogram_df, ["group"], "x"))
    )
    assert actual == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_model_agreement_with_no_overlap_or_zero_variance(spark):
    scores = [
        ("a", "x", 0.1),
        ("a", "y", 0.1),
        ("b", "x", 1.1),
        ("b", "y", 3.1),
        ("c", "z", 5.0),
    ]
    rows = [dict(zip(("model_name", "userid", "fas"), score)) for score in scores]
    df = create_small_df(spark, rows, "model_name string, userid string, fas double")
    assert collect_sorted_tuples(summaries.model_agreement(df, ["c", "a", "b"])) == [
        pytest.approx(("a", "b", 2, 0, 0, 0.1, 2.1, 2, None)),
        ("a", "c", 0, 2, 1, None, None, None, None),
        ("b", "c", 0, 2, 1, None, None, None, None),
    ]


def test_empty_userid_counts_as_active_wearer(spark):
    rows = [
        sample(1, 1, 1, userid=""),
        sample(2, 10, 1),
        sample(3, 11, 1),
        sample(4, 12, ""),
    ]
    counts_df = estimates.estimate_active_wearers(
        table(spark, "activity_samples", rows)
    )
    assert collect_sorted_tuples(counts_df, "day", "wearers", "wearers_10d") == [
        (march(1), 1, 1),
        (march(10), 1, 2),
        (march(11), 1, 1),
    ]
