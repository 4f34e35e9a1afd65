"""Tests for timestamp, number and JSON parsing. The malformed inputs are synthetic."""

import json
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import EDGE_CASE_VALUES
from tests.helpers import collect_dicts
from wearily.frames import create_small_df
from wearily.functions import json_text, parsing, profile
from wearily.functions.dates import timestamp_ntz_literal, seconds_between

TEXTS = [
    *(value for value in EDGE_CASE_VALUES if isinstance(value, str)),
    *(
        None,
        "5.",
        "+5",
        "-0",
        "1E-400",
        "\t5",
        "5\n",
        "5 5",
        ".",
        "e5",
        "\N{FULLWIDTH DIGIT FIVE}",
    ),
    *("2024-3-1", "2024-03", " 2024-03-01", "2024-03-01 12:00", "2024-03-01 12:00:60"),
    *(
        "2024-03-01 12:00:00.5",
        "2024-02-29",
        "2023-02-29",
        "1900-01-01",
        "2199-12-31T23:59:59",
    ),
    *(
        "2200-01-01",
        "0000-00-00",
        "2024-13-01",
        "2024-11-03 01:30:00",
        "9" * 5000 + "x",
    ),
]
DOCUMENTS = [
    *(
        "[]",
        " [1]\r\n",
        "{}",
        "null",
        "7",
        '"[]"',
        '{"a": 1, "a": 2}',
        '["\\ud83d\\ude34"]',
    ),
    *(
        None,
        "",
        " \n",
        "[1",
        "[1] x",
        "[1]]",
        "[1],2",
        "[1][2]",
        "1,2",
        "[1,]",
        "['a']",
        "[NaN]",
    ),
    *(
        "[01]",
        "[+1]",
        "[1.]",
        '["a\tb"]',
        '["\\x"]',
        "[1] // note",
        "[1]\f",
        "{a: 1}",
        '"open',
    ),
    *(
        "\N{BYTE ORDER MARK}[]",
        "1]",
        "1],",
        "<html></html>",
        "nul",
        "[Infinity]",
        "true",
    ),
]


def apply(spark, column_fn, texts):
    df = create_small_df(spark, [{"text": text} for text in texts], "text string")
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(F.col("text")).alias("result")))
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    json_text.allow_duplicate_keys(spark)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_timestamp_date_and_number_parsing_matches_reference(either_mode):
    assert apply(either_mode, parsing.read_time, TEXTS) == list(
        map(brute_force.time_of, TEXTS)
    )
    assert apply(either_mode, parsing.read_day, TEXTS) == list(
        map(brute_force.day_of, TEXTS)
    )
    assert apply(either_mode, parsing.read_number, TEXTS) == list(
        map(brute_force.number_of, TEXTS)
    )


def test_parse_document_requires_single_strict_json_value(either_mode):
    actual = apply(
        either_mode, lambda text: json_text.parse_document(text).isNotNull(), DOCUMENTS
    )
    expected = [
        brute_force.parse_json(text) is not brute_force.MALFORMED for text in DOCUMENTS
    ]
    assert dict(zip(DOCUMENTS, actual)) == dict(zip(DOCUMENTS, expected))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eEdf x", max_size=7), min_size=50, max_size=100))
def test_number_parsing_matches_reference_on_fuzzed_input(spark, texts):
    assert apply(spark, parsing.read_number, texts) == list(
        map(brute_force.number_of, texts)
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('[]{},:"\\1 ', max_size=7), min_size=50, max_size=100))
def test_json_validation_matches_reference_on_fuzzed_input(spark, texts):
    actual = apply(
        spark, lambda text: json_text.parse_document(text).isNotNull(), texts
    )
    assert actual == [
        brute_force.parse_json(text) is not brute_force.MALFORMED for text in texts
    ]


def test_unpaired_surrogates_become_question_marks(spark):
    high, low = chr(0xD83D), chr(0xDE34)
    text = json.dumps(
        f"{chr(92)}ud800 {high}{low} {high}\n{chr(92)}{low}{high}{high}{low} ü"
    )
    (actual,) = apply(
        spark, lambda t: json_text.parse_document(t).cast("array<string>")[0], [text]
    )
    assert actual == json.loads(text).encode(errors="replace").decode()


def test_parses_time_of_day_to_seconds(spark):
    times = [
        "00:00:00",
        "23:59:59",
        "24:00:00",
        "7:00:00",
        "07:00",
        "07:00:00.000",
        None,
    ]
    assert apply(spark, parsing.read_clock, times) == [
        0,
        86399,
        None,
        None,
        None,
        None,
        None,
    ]


def test_single_line_json_preserves_value(spark):
    value = [{"note": "two\nlines  \N{LINE SEPARATOR}\\\N{NEXT LINE}"}, 1.50, []]
    text = json.dumps(value, indent=2, ensure_ascii=False).replace("\n", "\r\n")
    (line,) = apply(spark, json_text.on_one_line, [text])
    assert line.splitlines() == [line] and json.loads(line) == value


def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10)
    offsets = [-1.5, -1, -0.001, 0, 0.999, 86400]
    times = [
        (start + timedelta(seconds=s)).isoformat(timespec="milliseconds")
        for s in offsets
    ]
    actual = apply(
        spark,
        lambda t: seconds_between(
            timestamp_ntz_literal(str(start)), parsing.read_time(t)
        ),
        times,
    )
    assert actual == [-2, -1, -1, 0, 0, 86400]


def test_encodes_gender(spark):
    genders = [
        '["FEMALE"]',
        ' [ "FEMALE", 1 ] ',
        "FEMALE",
        '["female"]',
        '["FEMALE"',
        "[]",
        None,
    ]
    assert apply(spark, profile.gender_code, genders) == [0, 0, 1, 1, 1, 1, None]
    assert apply(spark, lambda g: profile.gender_code(g, True), genders) == [
        0,
        0,
        0,
        1,
        1,
        1,
        None,
    ]


def test_derives_age_and_age_band_from_birth_date(spark):
    birth_dates = [
        "1990-12-31",
        "1984",
        "2031-01-01",
        "31.12.1990",
        " 1990",
        "+199",
        "",
        None,
    ]
    assert apply(spark, lambda text: profile.age(text, 2025), birth_dates) == [
        35,
        41,
        -6,
        *[None] * 5,
    ]
    bands = apply(
        spark, lambda text: profile.age_band(profile.age(text, 2024)), birth_dates
    )
    assert bands == ["30", "40", "-10", *["unknown"] * 5]
