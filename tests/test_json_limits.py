"""Tests for synthetic messages that exceed Spark's JSON parser limits and userids it would round."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    EXAMPLE_MODEL,
    make_corrupted_bodies,
    example_payload,
    messages,
)
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.test_parsing import DOCUMENTS, apply
from wearily.functions.json_pieces import array_length, is_well_formed, take_apart
from wearily.jobs.messages import validate_to_tables
from wearily.operators import json_paths
from wearily.operators.payload_days import score_messages
from wearily.operators.payloads import build_payload_table, find_malformed_messages
from wearily.operators.replies import decode_replies, reply_messages

KEY = ["message_id", "user_pos"]
VALID_PAYLOAD_JSON = json.dumps(example_payload())
OVER_LIMIT_VALUES = [
    "9" * 1001,
    "-0." + "3" * 5000,
    "[" * 1000 + "]" * 1000,
    '{"a":[' * 3000 + "1" + "]}" * 3000,
    '{"' + "k" * 50_001 + '":1}',
    json.dumps("s" * 20_100_000),
]


def with_note(value):
    return f'{VALID_PAYLOAD_JSON[:-1]}, "note": {value}}}'


def write_and_read_messages(spark, base_dir, *bodies):
    messages(spark, *bodies).write.parquet(f"{base_dir}/messages")
    return spark.read.parquet(f"{base_dir}/messages")


def plain_elements(text):
    value = brute_force.parse_json(text)
    return (
        None
        if value is brute_force.MALFORMED
        else value if isinstance(value, list) else []
    )


def parse_array_elements(spark, texts):
    arrays = apply(spark, take_apart, texts)
    return [
        elements and [json.loads(element["text"]) for element in elements]
        for elements in arrays
    ]


def test_array_parsing_accepts_only_strict_json(spark):
    texts = [
        *DOCUMENTS,
        "[1 2]",
        "[1}",
        '["a":1]',
        '[{"a"}]',
        '[ "],[" , [{"a" : [1]}] ,-0.5e3 ]',
    ]
    assert parse_array_elements(spark, texts) == list(map(plain_elements, texts))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('[]{},:"\\1 ', max_size=6), min_size=200, max_size=300))
def test_array_parsing_matches_reference_on_fuzzed_input(spark, fragments):
    texts = [*fragments, *(f"[{fragment}]" for fragment in fragments)]
    assert parse_array_elements(spark, texts) == list(map(plain_elements, texts))


def test_array_parsing_matches_reference_on_single_character_mutations(spark):
    rng = random.Random(0)
    flat_object = {f"key {n}": n for n in range(120)}
    document = json.dumps(
        [
            {
                "flat": [flat_object],
                "text": 'a "b" \\' * 130,
                "rest": [[], {}, [None, 1e-7]],
            }
        ]
    )
    texts = [
        document[:pos]
        + rng.choice(["", *'[]{},:"\\ 0'])
        + document[pos + rng.randint(0, 1) :]
        for pos in rng.choices(range(len(document)), k=1500)
    ]
    assert parse_array_elements(spark, texts) == list(map(plain_elements, texts))


def test_over_limit_value_does_not_affect_other_values(spark, tmp_path):
    bodies = [
        f"[{with_note(value)}, {value}, {VALID_PAYLOAD_JSON}]"
        for value in OVER_LIMIT_VALUES
    ]
    messages_df = write_and_read_messages(spark, tmp_path, *bodies)
    ok_result = ("ok", pytest.approx(29.04))
    results = collect_sorted_tuples(
        score_messages(messages_df, [EXAMPLE_MODEL]), *KEY, "status", "fas"
    )
    assert [result[2:] for result in results] == [
        ok_result,
        ("invalid", None),
        ok_result,
    ] * len(bodies)
    assert collect_dicts(find_malformed_messages(messages_df)) == []
    assert collect_sorted_tuples(
        messages_df.select(array_length(F.col("body")).alias("n"))
    ) == [(3,)] * len(bodies)
    assert json_paths.extract_sleep_level_leaves(
        messages_df, KEY
    ).count() == 2 * 3 * len(bodies)
    note_stats_df = json_paths.profile_json_fields(messages_df).where("path = 'note'")
    assert dict(collect_sorted_tuples(note_stats_df, "kind", "n_values")) == dict(
        number=2, array=1, object=2, string=1
    )

    validate_to_tables(messages_df, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_payloads/current")
    assert [
        text
        for _, text in collect_sorted_tuples(rejected_df, "message_id", "payload_text")
    ] == OVER_LIMIT_VALUES


def test_detects_syntax_errors_beyond_parser_limits(spark, tmp_path):
    invalid_values = [
        "0" * 2000,
        "[" * 2000 + "1 2" + "]" * 2000,
        "[" * 2000 + "}" + "]" * 1999,
    ]
    bodies = [f"[{VALID_PAYLOAD_JSON}, {value}]" for value in invalid_values] + [
        f"[{'9' * 1001}] x",
        "9" * 1001,
    ]
    malformed_df = find_malformed_messages(
        write_and_read_messages(spark, tmp_path, *bodies)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(malformed_df, "message_id", "reason")
    ]
    assert reasons == ["malformed"] * 4 + ["not_array"]
    assert apply(spark, is_well_formed, bodies) == [False] * 4 + [True]


def test_per_payload_fallback_matches_whole_message_parsing(spark, tmp_path):
    bodies = [body for body in make_corrupted_bodies(150, seed=3) if body != "[]"]
    over_limit_bodies = [f"[{'9' * 1001},{body[1:]}" for body in bodies]
    over_limit_df = write_and_read_messages(spark, tmp_path / "a", *over_limit_bodies)
    actual_df = build_payload_table(over_limit_df, ["message_id"]).withColumn(
        "user_pos", F.col("user_pos") - 1
    )
    expected_df = build_payload_table(
        write_and_read_messages(spark, tmp_path / "b", *bodies), ["message_id"]
    )
    assert_same_rows(actual_df.where("user_pos >= 0"), expected_df)


def test_numbers_are_validated_by_their_json_literal(spark, tmp_path):
    integer_ids = ["7", "-12345678901234567890", "1" * 39, "2" * 1500]
    float_ids = ["7.0", "12345678901234567890.0", "1e20", "3" * 1500 + ".0"]
    high_precision_payload = VALID_PAYLOAD_JSON.replace(
        '"weight": 80', '"weight": 80.' + "0" * 1500
    )
    bodies = [
        f"[{VALID_PAYLOAD_JSON}]".replace('"u1"', userid)
        for userid in integer_ids + float_ids
    ]
    bodies.append(f"[{high_precision_payload}]")
    scores_df = score_messages(
        write_and_read_messages(spark, tmp_path, *bodies), [EXAMPLE_MODEL]
    )
    replies_df = reply_messages(scores_df, ["message_id"])
    reply_prefixes = [
        body.split(",")[0] for _, body in collect_sorted_tuples(replies_df)
    ]
    assert reply_prefixes == [
        f'[{{"userid":{userid}' for userid in [*integer_ids, *["null"] * 4, '"u1"']
    ]
    decoded_replies = collect_sorted_tuples(
        decode_replies(replies_df, ["message_id"]), "message_id", "userid", "fas"
    )
    assert [reply[1:] for reply in decoded_replies] == [
        (userid, userid and pytest.approx(29.04))
        for userid in [*integer_ids, *[None] * 4, "u1"]
    ]
