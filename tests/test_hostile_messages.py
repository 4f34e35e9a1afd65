"""Check that synthetic edge-case JSON payloads neither fail a job nor affect other payloads."""

import json

import pytest

from tests.builders import (
    EXAMPLE_MODEL,
    example_payload,
    heart_entry,
    messages,
    samples,
    sleep_log,
)
from tests.helpers import collect_dicts, collect_sorted_tuples
from wearily.jobs.messages import validate_to_tables
from wearily.operators import json_paths, payload_series
from wearily.operators.payload_days import payload_daily_features, score_messages
from wearily.operators.payloads import build_payload_table
from wearily.operators.replies import encode_replies

KEY = ["message_id", "user_pos"]
EXTREME_JSON_VALUES = [
    "[" * 900 + "]" * 900,
    '{"a":' * 900 + "1" + "}" * 900,
    '{"\\ud800": 1, "\\ud801": "\\udfff"}',
    '"\\u0000\\ud800"',
    "1e999999999",
    "-1e-999999999",
    "9" * 900,
    "0." + "0" * 900 + "1",
    json.dumps({f"key {n}\N{SLEEPING FACE}": n for n in range(70_000)}),
]
VALID_PAYLOAD_JSON = json.dumps(example_payload())
# Substitute each extreme JSON value for each of these targets, one at a time.
REPLACEMENT_TARGETS = (
    "u1",
    "FEMALE",
    "1800",
    "08:00:00",
    {"minutes": 70},
    {"restingHeartRate": 58},
)
BODIES = [
    f"[{VALID_PAYLOAD_JSON.replace(json.dumps(old), new, 1)}, {VALID_PAYLOAD_JSON}]"
    for old in REPLACEMENT_TARGETS
    for new in EXTREME_JSON_VALUES
]


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hostile") / "messages")
    messages(spark, *BODIES).write.parquet(path)
    return spark.read.parquet(path)


def test_valid_payload_is_scored_in_every_message(hostile):
    replies = collect_dicts(
        encode_replies(score_messages(hostile, [EXAMPLE_MODEL]), ["message_id"])
    )
    scores = [float(json.loads(row["reply"])[1]["fas"]) for row in replies]
    assert scores == pytest.approx([29.04] * len(BODIES))


def test_non_scoring_jobs_handle_extreme_values(hostile, tmp_path):
    assert validate_to_tables(hostile, str(tmp_path)).count() == 2 * len(BODIES)
    assert len(collect_dicts(build_payload_table(hostile, ["message_id"]))) == 2 * len(
        BODIES
    )
    assert collect_dicts(payload_series.multi_value_features(hostile, KEY)) == []
    leaf_counts_df = (
        json_paths.extract_sleep_level_leaves(hostile, KEY).groupBy("user_pos").count()
    )
    assert dict(collect_sorted_tuples(leaf_counts_df))[1] == 3 * len(BODIES)
    payload_counts = dict(
        collect_sorted_tuples(
            json_paths.profile_json_fields(hostile), "path", "n_payloads"
        )
    )
    assert payload_counts["sleep"] == 2 * len(BODIES)


def test_sleep_level_arrays_preserve_key_order(spark):
    body = f"[{VALID_PAYLOAD_JSON}]".replace(
        '{"minutes": 70}', '[{"z": 1.0, "a": null}]'
    )
    leaves_df = json_paths.extract_sleep_level_leaves(messages(spark, body), KEY)
    arrays = collect_sorted_tuples(leaves_df.dropna(subset="n_items"), "json_value")
    assert arrays == [('[{"z":1.0,"a":null}]',)]


def test_field_profiling_counts_irregular_and_duplicate_payloads(spark):
    sparse_objects = [{f"k{n}": n, "k0": None} for n in range(50)]
    mixed_values = [[], [[1], {}], {"": None}, {}, "1"]
    payload = {
        "a.b": 1,
        "a": {"b": 2},
        "x[]": [],
        "x": mixed_values,
        "w": sparse_objects,
    }
    messages_df = messages(
        spark, [payload, payload, None, 7, {}], None, "", "[]", '{"a": 1}'
    )
    field_stats_df = json_paths.profile_json_fields(messages_df.union(messages_df))
    counts_per_payload = {
        ("a", "object"): 1,
        ("a.b", "number"): 2,
        ("x", "array"): 1,
        ("x[]", "array"): 3,
        ("x[]", "object"): 2,
        ("x[]", "string"): 1,
        ("x[].", "null"): 1,
        ("x[][]", "array"): 1,
        ("x[][]", "object"): 1,
        ("x[][][]", "number"): 1,
        ("w", "array"): 1,
        ("w[]", "object"): 50,
        ("w[].k0", "null"): 50,
    } | {(f"w[].k{n}", "number"): 1 for n in range(1, 50)}
    expected = sorted(
        (*field, 4 * count, 4) for field, count in counts_per_payload.items()
    )
    assert (
        collect_sorted_tuples(field_stats_df, "path", "kind", "n_values", "n_payloads")
        == expected
    )


def test_daily_features_use_first_reading_of_irregular_and_duplicate_payloads(spark):
    day, last_day = "2024-03-01", "2024-03-03"
    steps = samples((f"{day} 09:00:00", 1), (day, None), (day, 3), (day, 2), (None, 4))
    payload = example_payload(
        heartrate=[heart_entry(day, {}, rates) for rates in ([], [70], [60])],
        sleep=[
            sleep_log(*log)
            for log in ((day, 5, False), (day, "x"), (day, 7), (last_day, 8))
        ],
    ) | {
        "activities-calories": samples((day, None), (last_day, 1)),
        "activities-steps": steps,
    }
    messages_df = messages(
        spark, [payload, payload | {"userid": None}, None], None, "", "[]"
    )
    daily_df = payload_daily_features(messages_df.union(messages_df))
    actual = collect_sorted_tuples(
        daily_df, "day", "steps", "resting_heart_rate", "levels_summary_deep_minutes"
    )
    expected = [(3, 70, None)] * 2 + [(None, None, None)] * 2 + [(None, None, 8)] * 2
    assert [row[1:] for row in actual] == expected


def test_json_traversal_reaches_deeply_nested_leaves(spark):
    body = f"[{VALID_PAYLOAD_JSON}]".replace(
        '{"minutes": 70}', '{"a":' * 990 + "5" + "}" * 990
    )
    path = "levels.summary.deep" + ".a" * 990
    leaves_df = json_paths.extract_sleep_level_leaves(messages(spark, body), KEY)
    assert (path, 5) in collect_sorted_tuples(leaves_df, "path", "number_value")
    field_stats_df = json_paths.profile_json_fields(messages(spark, body))
    assert (f"sleep[].{path}", "number") in collect_sorted_tuples(
        field_stats_df, "path", "kind"
    )
