"""Test data builders. All users, readings and faults are synthetic."""

import copy
import json
import random
from datetime import datetime, timedelta

import numpy as np

from wearily.catalog import ACTIVITY_FEEDS
from wearily.frames import create_small_df
from wearily.models.network import DenseNetwork, Layer
from wearily.models.spec import Model
from wearily.sources.tables import SCHEMAS

START = datetime(2024, 3, 8)

EXAMPLE_MODEL = Model(
    name="example",
    features=(
        "calories_mean",
        "steps",
        "resting_heart_rate",
        "levels_summary_deep_minutes",
        "bmi",
    ),
    scale_mul=(0.001, 0.001, 0.1, 0.1, 0.1),
    scale_add=(0, 0, -5, 0, -1),
    window_size=2,
    max_data_staleness=10,
    predictor=DenseNetwork.linear([n / 10 for n in range(1, 11)], 10),
)

SMALL_NETWORK = Model(
    name="network",
    features=(
        "distance_max",
        "sedentary_minutes",
        "heart_rate_bpm_mean",
        "age",
        "gender",
    ),
    scale_mul=(0.01, 0.02, 0.1, 0.1, 2.0),
    scale_add=(-1, -1, -7, -4, -1),
    window_size=3,
    max_data_staleness=3,
    deep_learning=True,
    predictor=DenseNetwork(
        (
            Layer(
                np.sin(np.arange(60.0)).reshape(15, 4), np.zeros(4), np.full(4, True)
            ),
            Layer(
                np.array([[1.0], [-2.0], [0.5], [3.0]]),
                np.array([20.0]),
                np.array([False]),
            ),
        )
    ),
)

EDGE_CASE_VALUES = [
    *(None, True, False, 0, 7, -2.5, 7.0, 1e300, 12345678901234567890123),
    *(
        "",
        " 12 ",
        "1e3",
        ".5",
        "NaN",
        "nan",
        "1e999",
        "Infinity",
        "0x10",
        "1d",
        "1,5",
        "true",
    ),
    *(
        "2024-03-10",
        "2024-03-10 02:30:00",
        "2024-03-11T23:59:59.999",
        "2024-02-20",
        "1990",
    ),
    *(
        "2024-02-30",
        "2024-03-10T24:00:00",
        "2024-03-10T08:00:00Z",
        "2024-03-10\n",
        "1899-12-31",
    ),
    *(
        "FEMALE",
        '["FEMALE"]',
        'a "quoted"\\ name',
        "trött \N{SLEEPING FACE}\N{LINE SEPARATOR}",
    ),
    *(
        [],
        {},
        [None],
        [{}],
        [1, "two"],
        ["FEMALE"],
        {"value": 5},
        {"errors": ["quota"]},
    ),
]
EDGE_CASE_KEYS = [
    "value",
    "value.km",
    "value.a.mi",
    "valueX",
    "Value",
    "dateTime",
    "time",
    "note",
    "",
]


def table(spark, name, rows):
    """Build a DataFrame with the named input table's schema; missing fields are null."""
    return create_small_df(
        spark, [{"received_at": START, **row} for row in rows], SCHEMAS[name]
    )


def message_rows(bodies, first_id=0):
    """Build one message row per body, an hour apart. Lists become JSON; strings pass through."""
    return [
        {
            "message_id": message_id,
            "received_at": START + timedelta(hours=message_id),
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for message_id, body in enumerate(bodies, first_id)
    ]


def messages(spark, *bodies, first_id=0):
    return table(spark, "topic_messages", message_rows(bodies, first_id))


def samples(*pairs):
    return [{"dateTime": time, "value": value} for time, value in pairs]


def heart_entry(day, summary, rates):
    return {
        "activities-heart": [{"dateTime": day, "value": summary}],
        "activities-heart-intraday": {
            "dataset": [{"time": "08:00:00", "value": r} for r in rates]
        },
    }


def sleep_log(day, deep_minutes, is_main=True, **extra_fields):
    levels = {"summary": {"deep": {"minutes": deep_minutes}}}
    return {
        "dateOfSleep": day,
        "isMainSleep": is_main,
        "levels": levels,
        **extra_fields,
    }


def example_payload(**overrides):
    """Build a payload with a hand-computed ``EXAMPLE_MODEL`` score of 29.04 (March 2 and 4)."""
    payload = {feed: samples(("2024-03-02", "30")) for feed in ACTIVITY_FEEDS} | {
        "userid": "u1",
        "user": {
            "dateOfBirth": "1990-12-31",
            "gender": "FEMALE",
            "weight": 80,
            "height": 200,
        },
        "activities-calories": samples(
            ("2024-03-01 12:00:00", "1800"),
            ("2024-03-02 08:00:00", "1000"),
            ("2024-03-02 20:00:00", "3000"),
            ("2024-03-04 12:00:00", "2400"),
        ),
        "activities-steps": samples(
            ("2024-03-01 12:00:00", "4000"),
            ("2024-03-02 09:00:00", "5000"),
            ("2024-03-02 18:00:00", "9000"),
            ("2024-03-03 12:00:00", "6000"),
            ("2024-03-04 12:00:00", "8000"),
            ("2024-03-05 12:00:00", "7000"),
        ),
        "heartrate": [
            heart_entry("2024-03-01", {"restingHeartRate": 58}, [60, 80]),
            heart_entry("2024-03-02", {"restingHeartRate": 60}, [62, 90]),
            heart_entry("2024-03-03", {"restingHeartRate": 61}, []),
            heart_entry("2024-03-04", {}, [55, 85]),
        ],
        "sleep": [
            sleep_log("2024-03-01", 70),
            sleep_log("2024-03-02", 80),
            sleep_log("2024-03-02", 5, is_main=False),
            sleep_log("2024-03-04", 60),
        ],
    }
    return payload | overrides


def random_payload(rng: random.Random):
    """Generate a valid, unsorted multi-day payload with gaps, timestamp ties and duplicate days."""

    def random_days(count):
        return [f"2024-03-{rng.randint(8, 13):02}" for _ in range(count)]

    def random_series():
        time_suffixes = ("", " 00:00:00", "T02:30:00", " 02:30:00.000", " 17:05:00")
        times = [day + rng.choice(time_suffixes) for day in random_days(9)]
        return samples(
            *((t, rng.choice((str, int))(rng.randint(0, 99))) for t in times)
        )

    def random_heart_entry(day):
        summary = rng.choice(({}, {"restingHeartRate": None}, {"restingHeartRate": 61}))
        return heart_entry(day, summary, rng.sample(range(50, 99), rng.randint(0, 3)))

    def random_sleep_log(day):
        return sleep_log(
            day, rng.randint(0, 99), rng.random() < 0.8, minutesAsleep="400"
        )

    return {feed: random_series() for feed in ACTIVITY_FEEDS} | {
        "userid": rng.choice(("ann", "Ann", "ann ", "", 7, "7", "bo")),
        "user": {
            "dateOfBirth": "1980-01-02",
            "gender": ["FEMALE"],
            "weight": 70.5,
            "height": 170,
        },
        "heartrate": [random_heart_entry(day) for day in random_days(9)],
        "sleep": [random_sleep_log(day) for day in random_days(rng.choice((1, 8)))],
    }


def inject_fault(value, rng: random.Random):
    """Return ``value`` with one fault: an edge-case value, or a dropped, added or renamed key."""
    if not isinstance(value, (dict, list)) or not value or rng.random() < 0.05:
        return copy.deepcopy(rng.choice(EDGE_CASE_VALUES))
    if isinstance(value, list):
        if rng.random() < 0.3:
            seed = rng.random()
            return [inject_fault(item, random.Random(seed)) for item in value]
        position = rng.randrange(len(value))
        return [
            inject_fault(item, rng) if i == position else item
            for i, item in enumerate(value)
        ]
    nested_keys = [key for key in ("user", "heartrate", "sleep") if key in value]
    key = rng.choice([*value, *nested_keys * 2])
    fault_selector = rng.random()
    other_fields = {name: child for name, child in value.items() if name != key}
    if fault_selector < 0.05:
        return other_fields
    if fault_selector < 0.1:
        return other_fields | {rng.choice(EDGE_CASE_KEYS): value[key]}
    if fault_selector < 0.25:
        return value | {rng.choice(EDGE_CASE_KEYS): rng.choice((None, 3, "4.5", "x"))}
    return value | {key: inject_fault(value[key], rng)}


def make_corrupted_bodies(count, seed=0):
    """Generate bodies of up to five payloads with up to three faults each, in varied JSON styles."""
    rng = random.Random(seed)
    bodies = []
    for _ in range(count):
        payloads = [random_payload(rng) for _ in range(rng.randint(0, 5))]
        for position in range(len(payloads)):
            for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
                payloads[position] = inject_fault(payloads[position], rng)
        json_options = {
            "indent": rng.choice((None, 1)),
            "ensure_ascii": rng.random() < 0.5,
        }
        text = json.dumps(payloads, sort_keys=rng.random() < 0.5, **json_options)
        if rng.random() < 0.2:
            key = rng.choice(
                ("value", "dateTime", "userid", "sleep", "isMainSleep", "minutes")
            )
            shadowed_value = json.dumps(rng.choice(EDGE_CASE_VALUES))
            text = text.replace(f'"{key}":', f'"{key}": {shadowed_value}, "{key}":')
        if rng.random() < 0.2:
            letter = rng.choice("value")
            text = text.replace(
                '"value', '"value'.replace(letter, f"{chr(92)}u{ord(letter):04x}")
            )
        bodies.append(text)
    return bodies
