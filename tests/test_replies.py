"""Round-trip tests that parse the replies and replayed messages built from the sample data."""

import json
from collections import defaultdict

import pytest

from tests import brute_force
from tests.helpers import collect_dicts
from wearily.plans import files, messages, messages_sql, streams


@pytest.fixture(scope="module")
def expected_replies(duck):
    bodies = duck.sql("SELECT message_id, body FROM topic_messages").fetchall()
    parsed = {message_id: brute_force.parse_json(body) for message_id, body in bodies}
    replies = {
        message_id: [] for message_id, body in parsed.items() if isinstance(body, list)
    }
    for row in collect_dicts(duck.sql(messages_sql.NEURAL_RESULTS).order("user_pos")):
        payload = parsed[row["message_id"]][row["user_pos"]]
        is_scored = row["status"] == "ok"
        replies[row["message_id"]].append(
            {
                "userid": None if row["userid"] is None else payload["userid"],
                "fas": pytest.approx([row["fas"]]) if is_scored else "nan",
                "timestamp": f"{row['latest_day']} 00:00:00" if is_scored else "nan",
            }
        )
    return replies


def parse_score(text):
    return text if text == "nan" else json.loads(text)


def parse_reply(text):
    return [result | {"fas": parse_score(result["fas"])} for result in json.loads(text)]


def test_replies_are_encoded_and_written_to_text_files(
    spark, data_dir, expected_replies, tmp_path
):
    rows = collect_dicts(
        messages.encode_result_messages(spark, data_dir, output=tmp_path)
    )
    assert {
        row["message_id"]: parse_reply(row["reply"]) for row in rows
    } == expected_replies
    for row in rows:
        results = json.loads(row["reply"])
        assert row["n_results"] == len(results)
        assert row["n_scored"] == sum(result["fas"] != "nan" for result in results)
    part_files = tmp_path.glob("lines/current/part-*")
    lines = [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row["reply"] for row in rows)


def test_result_stream_publishes_expected_replies(spark, data_dir, expected_replies):
    rows = collect_dicts(streams.write_result_stream(spark, data_dir))
    assert len(rows) == len(expected_replies)
    assert {
        row["message_id"]: parse_reply(row["body"]) for row in rows
    } == expected_replies


def test_formatted_fields_match_expected_replies(spark, data_dir, expected_replies):
    actual = defaultdict(list)
    for row in collect_dicts(messages.format_results(spark, data_dir).sort("user_pos")):
        actual[row["message_id"]].append(
            (parse_score(row["fas_text"]), row["timestamp_text"])
        )
    assert actual == {
        message_id: [(result["fas"], result["timestamp"]) for result in results]
        for message_id, results in expected_replies.items()
        if results
    }


def test_replayed_messages_equal_their_files(spark, data_dir, duck):
    bodies_by_file = dict(duck.sql("FROM message_files").fetchall())
    rows = collect_dicts(files.replay_messages(spark, data_dir))
    assert sorted(row["file_name"] for row in rows) == sorted(bodies_by_file)
    for row in rows:
        expected = brute_force.parse_json(bodies_by_file[row["file_name"]])
        assert row["published"] == (expected is not brute_force.MALFORMED)
        assert brute_force.parse_json(row["message"]) == expected
        assert len((row["message"] or "none").splitlines()) == 1
        assert row["n_payloads"] == (
            len(expected) if isinstance(expected, list) else None
        )
