"""Test query boundary conditions on a few synthetic wearers against hand-computed results.

The model's inputs are steps / 1,000 and bmi - 20 for two days at most two days apart. The score is
10 + the earlier day's scaled steps + 2 * the later day's scaled steps + the scaled bmi.

    ann (bmi 20)   March 2   3   5   8   18   19     bo (bmi 25)   March 3   4
    steps / 1000         1   2   3   4    1    1                         2   2
    score                -  15  18   -    -   13                         -  21

Ann also has a step count on March 1, before her first calorie reading, and an unparseable one on
March 4. Cy has no calorie readings.
"""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests.builders import START, example_payload, message_rows, samples, table
from tests.helpers import collect_sorted_tuples
from wearily.plans import feeds, messages, monitoring, scores, streams, training
from wearily.sources.tables import table_path

march = partial(date, 2024, 3)
STEPS = {"ann": {2: 1, 3: 2, 5: 3, 8: 4, 18: 1, 19: 1}, "bo": {3: 2, 4: 2}}


def timestamp_at_hour(hour_offset):
    return START + timedelta(hours=hour_offset)


def records(fields, *rows):
    return [dict(zip(fields.split(), row)) for row in rows]


def activity():
    readings = [
        ("ann", "steps", 1, "9000"),
        ("ann", "steps", 4, "x"),
        ("cy", "steps", 7, "1"),
    ]
    readings.append(("ann", "calories", 4, "NaN"))
    for userid, steps_by_day in STEPS.items():
        for day, steps in steps_by_day.items():
            readings += [
                (userid, "calories", day, "0"),
                (userid, "steps", day, f"{steps}000"),
            ]
    rows = [
        (sample_id, userid, f"activities-{feed}", str(march(day)), reading)
        for sample_id, (userid, feed, day, reading) in enumerate(readings)
    ]
    return records("sample_id userid feed date_time reading", *rows, rows[-1])


def heart():
    make_heart_samples = partial(records, "clock bpm")
    edge_case_samples = make_heart_samples(
        ("02:30:00", 0), ("24:00:00", 90), (None, None)
    )
    first_entry = (1, "ann", "2024-03-10 23:00:00", None, edge_case_samples)
    return records(
        "entry_id userid date_time resting_heart_rate dataset",
        (2, "ann", "2024-03-10", 55, make_heart_samples(("23:59:59", 70))),
        first_entry,
        first_entry,
        (0, "ann", "2024-03-10", 50, []),
        (3, "ann", "10.03.2024", 50, make_heart_samples(("01:00:00", 60))),
        (4, "bo", "2024-03-05", 48, make_heart_samples(("00:00:00", None))),
    )


def sleep():
    levels = {"summary": {"deep": {"minutes": 70}}, "stages": []}
    return records(
        "log_id userid date_of_sleep is_main_sleep minutes_asleep levels",
        (2, "ann", "2024-03-10", True, 400, levels),
        *[(1, "ann", "2024-03-10T07:00:00", True, None, None)] * 2,
        (0, "ann", "2024-03-10", False, 20, levels),
        (3, "ann", "2024-03-11", True, 410, levels),
        (4, "bo", "2024-03-09", None, 300, levels),
    )


def payload(userid, **steps_by_day):
    step_samples = samples(
        *((f"2024-03-0{day[1:]}", value) for day, value in steps_by_day.items())
    )
    return example_payload(userid=userid) | {"activities-steps": step_samples}


BODIES = [
    [payload("ann", d3=1000, d4=2000), {"userid": "bo"}, {"userid": "cy"}],
    [payload("ann", d3="1e3", d4=3000), payload("ann", d4=2000, d3=1000)],
    [payload("ann", d1=5000, d2=5000), {"userid": "ann"}, {"userid": "bo"}, {}],
    [payload("ann", d1=5000)],
    [],
    "{}",
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("by-hand"))
    survey = (0, "ann", march(3), 10)
    rows_by_table = {
        "activity_samples": activity(),
        "heart_days": heart(),
        "sleep_logs": sleep(),
        "wearer_profiles": records(
            "profile_id userid weight height", (0, "ann", 80, 200), (1, "bo", 100, 200)
        ),
        "topic_messages": message_rows(BODIES) + message_rows([None], first_id=24),
        "fatigue_surveys": records(
            "survey_id userid survey_date fas",
            survey,
            survey,
            (1, "bo", march(4), 22),
            (2, "ann", march(6), 50),
            (3, "Ann", march(3), 20),
            (4, "ann", march(5), 51),
        ),
        "model_configs": records(
            "model_name window_size max_data_staleness deep_learning",
            ("neural", 2, 2, True),
        ),
        "model_features": records(
            "model_name feature_pos feature scale_mul scale_add",
            ("neural", 0, "steps", 0.001, 0),
            ("neural", 1, "bmi", 1, -20),
        ),
        "model_units": records(
            "model_name layer_no unit_no weights bias activation",
            ("neural", 0, 0, [1, 0, 2, 1], 10, "identity"),
        ),
    }
    for name, rows in rows_by_table.items():
        table(spark, name, rows).write.parquet(table_path(input_dir, name))
    return lambda query, *columns, **kwargs: collect_sorted_tuples(
        query(spark, input_dir, **kwargs), *columns
    )


def test_heart_samples_keep_rows_with_invalid_times_and_ignore_time_zone(result):
    assert result(feeds.unnest_heart_samples, "entry_id", "seq", "ts", "bpm") == [
        (1, 0, datetime(2024, 3, 10, 2, 30), 0),
        (1, 1, None, 90),
        (1, 2, None, None),
        (2, 0, datetime(2024, 3, 10, 23, 59, 59), 70),
        (4, 0, datetime(2024, 3, 5), None),
    ]


def test_heart_stats_use_first_entry_with_samples(result):
    assert result(feeds.heart_daily_stats) == [
        ("ann", march(10), 1, 2, 0, 90, 45, 0, True),
        ("bo", march(5), 4, 1, None, None, None, 48, False),
    ]


def test_keeps_first_main_sleep_and_preserves_nulls(result):
    columns = (
        "log_id",
        "day",
        "n_main_logs",
        "levels_summary_deep_minutes",
        "levels_stages",
    )
    assert result(feeds.filter_main_sleep, *columns) == [
        (1, march(10), 2, None, None),
        (3, march(11), 1, 70, []),
    ]


def test_heart_and_sleep_streams_are_full_outer_joined(result):
    assert result(streams.stream_align_heart_sleep) == [
        ("ann", march(10), 1, 0, 45, 1, None, None),
        ("ann", march(11), None, None, None, 3, 410, 70),
        ("bo", march(5), 4, 48, None, None, None, None),
    ]


def test_wear_gaps_include_missing_calories_but_not_zero_calories(result):
    assert result(monitoring.wear_gaps) == [
        ("ann", march(4), march(4), 1, 1),
        ("ann", march(6), march(7), 2, 1),
        ("ann", march(9), march(17), 9, 2),
    ]


def test_alignment_drops_days_outside_calorie_date_range(result):
    assert result(monitoring.days_lost_in_alignment) == [
        ("ann", "steps", 8, 1, march(1), march(1)),
        ("bo", "heartrate", 1, 1, march(5), march(5)),
        ("cy", "steps", 1, 1, march(7), march(7)),
    ]


def test_feature_coverage_includes_gap_days(result):
    assert result(monitoring.feature_coverage) == [
        ("neural", "bmi", 20, 0, 0, 0),
        ("neural", "steps", 20, 12, 12, 0),
    ]


def test_parameter_sweep_counts_every_wearer(result):
    counts_by_params = {
        row[:2]: row[2:] for row in result(monitoring.window_parameter_sweep)
    }
    assert len(counts_by_params) == 20
    # Ann's latest three days of data span 11 days; her latest five span 16 days.
    assert counts_by_params[3, 10] == counts_by_params[5, 14] == (0, 1, 2)
    assert counts_by_params[3, 14] == counts_by_params[5, 21] == (1, 0, 2)
    assert counts_by_params[7, 21] == (0, 0, 3)


def test_window_at_staleness_limit_is_scored(result):
    assert result(scores.score_history) == [
        ("ann", march(2), march(2), "insufficient_days", None),
        ("ann", march(3), march(2), "ok", 15),
        ("ann", march(5), march(3), "ok", 18),
        ("ann", march(8), march(5), "stale_window", None),
        ("ann", march(18), march(8), "stale_window", None),
        ("ann", march(19), march(18), "ok", 13),
        ("bo", march(3), march(3), "insufficient_days", None),
        ("bo", march(4), march(3), "ok", 21),
    ]


def test_weeks_end_on_sunday_and_missing_previous_week_is_null(result):
    assert result(monitoring.weekly_fatigue_trend) == [
        ("ann", date(2024, 2, 26), 1, 15, 15, None),
        ("ann", march(4), 1, 18, 18, 15),
        ("ann", march(18), 1, 13, 13, None),
        ("bo", march(4), 1, 21, 21, None),
    ]


def test_unscored_day_ends_fatigue_episode(result):
    assert result(monitoring.fatigue_episodes, limit=15, min_days=1) == [
        ("ann", march(3), march(3), 1, 15, 15, "interrupted"),
        ("ann", march(5), march(5), 1, 18, 18, "interrupted"),
        ("bo", march(4), march(4), 1, 21, 21, "open"),
    ]


def test_reconciliation_uses_latest_payload_including_nulls(result):
    by_feature = {row[0]: row[1:] for row in result(monitoring.reconcile_deliveries)}
    assert len(by_feature) == 26
    assert by_feature["steps"] == (0, 1, 8, 0, None, None, None, None)
    assert by_feature["calories_mean"] == (1, 2, 7, 1, 2000, 0, 2000, 2000)
    assert by_feature["efficiency"] == (0, 0, 0, 0, None, None, None, None)


def test_scaled_value_of_three_is_not_an_outlier(result):
    assert [
        row[1:] for row in result(monitoring.feature_drift) if row[0] == march(4)
    ] == [
        pytest.approx(("bmi", 3, 5 / 3, (25 / 3) ** 0.5, 1)),
        pytest.approx(("steps", 3, 3, (29 / 3) ** 0.5, 1)),
    ]


def test_feature_ablation_applies_to_all_days_in_window(result):
    assert result(scores.explain_scores) == [
        ("ann", "bmi", 20, 13, 13),
        ("ann", "steps", 1000, 13, 10),
        ("bo", "bmi", 25, 21, 16),
        ("bo", "steps", 2000, 21, 15),
    ]


def test_scalers_use_population_standard_deviation(result):
    columns = ("method", "feature", "n_days", "center", "spread")
    assert result(training.fit_feature_scaler, *columns) == [
        ("min_max", "bmi", 8, 20, 5),
        ("min_max", "steps", 8, 1000, 3000),
        pytest.approx(("standard", "bmi", 8, 21.25, 4.6875**0.5)),
        pytest.approx(("standard", "steps", 8, 2000, 1000)),
    ]


def test_only_surveys_on_a_scored_day_are_evaluated(result):
    assert result(training.evaluate_models) == [
        pytest.approx(("neural", 4, 2, 16, 18, 3, 13**0.5))
    ]


def test_reports_revisions_that_revert_to_original_value(result):
    assert result(messages.resent_day_revisions) == [
        ("ann", march(4), "steps", 3, 2, 2000, 2000)
    ]


def test_rejection_streak_starts_after_last_score_in_same_message(result):
    assert result(messages.repeatedly_rejected_users) == [
        ("ann", 2, timestamp_at_hour(2), "insufficient_days", timestamp_at_hour(2)),
        ("bo", 2, timestamp_at_hour(0), "missing_data", None),
    ]


def test_older_exports_and_rejections_do_not_overwrite_latest_score(result):
    assert result(streams.stream_latest_scores) == [
        ("ann", 6, "insufficient_days", 15, march(4), 1),
        ("bo", 2, "missing_data", None, None, None),
        ("cy", 1, "missing_data", None, None, None),
    ]


def test_message_is_counted_once_per_outcome(result):
    assert result(streams.stream_outcome_counts) == [
        (march(8), "empty_array", 1, 0),
        (march(8), "insufficient_days", 1, 1),
        (march(8), "invalid", 1, 1),
        (march(8), "missing_data", 2, 4),
        (march(8), "no_array", 1, 0),
        (march(8), "ok", 3, 4),
        (march(9), "no_array", 1, 0),
    ]
