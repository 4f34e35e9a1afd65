"""Compare the message operators with a pure-Python reference on corrupted synthetic payloads."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests import brute_force
from tests.builders import (
    EXAMPLE_MODEL,
    SMALL_NETWORK,
    make_corrupted_bodies,
    message_rows,
    table,
)
from tests.helpers import assert_same_rows
from wearily.catalog import ACTIVITY_FEEDS
from wearily.models.network import DenseNetwork
from wearily.operators import json_paths, payload_series
from wearily.operators.payload_days import (
    evaluate_messages,
    payload_daily_features,
    score_messages,
)
from wearily.operators.payloads import decode_messages, build_payload_table
from wearily.operators.quality import find_payload_issues
from wearily.operators.replies import payload_results

KEY = ["message_id", "user_pos"]
ROWS = message_rows(make_corrupted_bodies(600))
PAYLOADS = [
    ({"message_id": row["message_id"], "user_pos": position}, payload)
    for row in ROWS
    for position, payload in enumerate(brute_force.parse_json(row["body"]))
]
ACCEPTED = [pair for pair in PAYLOADS if brute_force.verdict(pair[1]) == "accepted"]


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("damaged") / "messages")
    table(spark, "topic_messages", ROWS).write.parquet(path)
    return spark.read.parquet(path)


def with_userid(key, payload):
    return key | {"userid": brute_force.get_userid(payload)}


def test_multi_model_scoring(damaged):
    profile_only_model = replace(
        EXAMPLE_MODEL,
        name="profile",
        features=("bmi",),
        scale_mul=(1,),
        scale_add=(0,),
        window_size=6,
        predictor=DenseNetwork.linear([1] * 6, 0),
    )
    models = [EXAMPLE_MODEL, SMALL_NETWORK, profile_only_model]
    expected = [
        with_userid(key, payload)
        | {"model_name": model.name}
        | brute_force.result(payload, model)
        for key, payload in PAYLOADS
        for model in models
    ]
    status_counts = Counter(row["status"] for row in expected)
    assert len(status_counts) == 5 and min(status_counts.values()) > 50
    scores_df = score_messages(damaged, models)
    assert_same_rows(payload_results(scores_df, ["model_name", "message_id"]), expected)


def test_daily_features(damaged):
    expected = [
        with_userid(k, p) | row
        for k, p in ACCEPTED
        for row in brute_force.daily_features(p)
    ]
    assert_same_rows(payload_daily_features(damaged.drop("received_at")), expected)


def test_payload_issues(damaged):
    expected = [
        with_userid(key, payload) | issue
        for key, payload in PAYLOADS
        for issue in brute_force.find_issues(payload, SMALL_NETWORK)
    ]
    assert len({row["issue"] for row in expected}) == 7
    assert_same_rows(
        find_payload_issues(evaluate_messages(damaged, [SMALL_NETWORK]), KEY), expected
    )


def test_decoded_profiles_and_feed_sizes(damaged):
    def extract_expected_fields(payload):
        feeds = {feed: brute_force.at(payload, feed) for feed in brute_force.ALL_FEEDS}
        sizes = {
            feed: len(records)
            for feed, records in feeds.items()
            if isinstance(records, list)
        }
        date_of_birth = brute_force.at(payload, "user", "dateOfBirth")
        return {
            "date_of_birth": date_of_birth if isinstance(date_of_birth, str) else None,
            "weight": brute_force.number_of(brute_force.at(payload, "user", "weight")),
            "height": brute_force.number_of(brute_force.at(payload, "user", "height")),
            "n_activity_samples": sum(sizes.get(feed, 0) for feed in ACTIVITY_FEEDS),
            "n_heart_entries": sizes.get("heartrate"),
            "n_sleep_logs": sizes.get("sleep"),
        }

    expected = [
        with_userid(key, payload) | extract_expected_fields(payload)
        for key, payload in PAYLOADS
    ]
    assert_same_rows(
        build_payload_table(damaged, ["message_id"]).select(*expected[0]), expected
    )


def test_activity_series(damaged):
    expected = [
        with_userid(key, payload)
        | {
            "metric": metric,
            "seq": seq,
            "ts": brute_force.time_of(brute_force.at(sample, "dateTime")),
            "value": brute_force.number_of(brute_force.at(sample, "value")),
        }
        for key, payload in PAYLOADS
        for feed, metric in ACTIVITY_FEEDS.items()
        if isinstance(brute_force.at(payload, feed), list)
        for seq, sample in enumerate(payload[feed])
    ]
    assert_same_rows(
        payload_series.explode_activity_series(decode_messages(damaged), KEY), expected
    )


def test_multi_value_features(damaged):
    expected = [
        key | row for key, p in ACCEPTED for row in brute_force.multi_value_features(p)
    ]
    assert len({row["value_key"] for row in expected}) == 4
    assert_same_rows(payload_series.multi_value_features(damaged, KEY), expected)


def test_sleep_level_leaves(damaged):
    expected = [
        key | row for key, p in ACCEPTED for row in brute_force.flatten_sleep_levels(p)
    ]
    assert len({row["kind"] for row in expected}) >= 4
    assert_same_rows(json_paths.extract_sleep_level_leaves(damaged, KEY), expected)


def test_json_field_profiling(damaged):
    occurrences = defaultdict(list)
    for key, payload in PAYLOADS:
        for name, child in payload.items() if isinstance(payload, dict) else ():
            for path, value in brute_force.walk_json(child, name):
                occurrences[path, brute_force.get_json_type(value)].append(
                    tuple(key.values())
                )
    expected = [
        {
            "path": path,
            "kind": json_type,
            "n_values": len(payload_keys),
            "n_payloads": len(set(payload_keys)),
            "first_seen": ROWS[min(payload_keys)[0]]["received_at"],
            "last_seen": ROWS[max(payload_keys)[0]]["received_at"],
        }
        for (path, json_type), payload_keys in occurrences.items()
    ]
    assert_same_rows(json_paths.profile_json_fields(damaged), expected)
