"""Generate a small synthetic dataset with deliberate nulls, duplicates, ties and malformed text."""

import json
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import example_payload, message_rows
from wearily.catalog import ACTIVITY_FEEDS
from wearily.sources.tables import SCHEMAS, table_path

USERIDS = [
    "",
    "ann",
    "Ann",
    "ann ",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "7",
    "shared",
]
DAYS = [datetime(2024, 3, 1) + timedelta(days) for days in range(30)]
EDGE_CASE_TIMES = [
    None,
    "",
    "unknown",
    "2024-02-30",
    "2024-03-10T02:30:00",
    "2023-12-31 23:59:59.999",
]
EDGE_CASE_NUMBERS = [None, "", "nan", " 12 ", "-3", "0", "1e3", "1e999", "1,5", "7d"]


def write_edge_case_tables(output_dir, sample_dir, seed=0):
    """Write all tables to ``output_dir``, reusing the models and schemas from ``sample_dir``."""
    rng = random.Random(seed)
    bodies = [
        None,
        " ",
        "[]",
        "[null]",
        "{}",
        "[{",
        json.dumps([example_payload()], indent=1),
    ]
    tables = {
        "topic_messages": message_rows(bodies * 2),
        "message_files": [
            {"file_name": f"_{n}/", "body": body or ""} for n, body in enumerate(bodies)
        ],
        "activity_samples": _generate_landed_records(
            rng, "sample_id", _generate_activity_samples
        ),
        "heart_days": _generate_landed_records(
            rng, "entry_id", _generate_heart_entries
        ),
        "sleep_logs": _generate_landed_records(rng, "log_id", _generate_sleep_logs),
        "wearer_profiles": _generate_landed_records(rng, "profile_id", _profiles),
        "fatigue_surveys": _generate_landed_records(
            rng, "survey_id", _generate_survey_responses
        ),
    }
    for name in SCHEMAS:
        source = table_path(sample_dir, name)
        target = table_path(output_dir, name)
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(tables[name], pq.read_schema(source)), target
            )
        else:
            shutil.copyfile(source, target)
    return str(output_dir)


def _generate_landed_records(chance, id_column, generate_records):
    """Generate records per wearer and day with random IDs and arrival times, plus duplicates."""
    rows = [
        {"userid": userid, "received_at": day + timedelta(hours=delay_hours), **record}
        for userid in [*USERIDS, *["shared"] * 2, f"only {id_column}"]
        for day in DAYS
        if chance.random() < 0.95
        for record in generate_records(chance, day)
        for delay_hours in [chance.choice((-0.0001, 0, 24, 30, 24 * 14))]
    ]
    for row, record_id in zip(rows, chance.sample(range(-20_000, 20_000), len(rows))):
        row[id_column] = record_id
    return rows + chance.choices(rows, k=len(rows) // 10)


def _maybe_edge_case(chance, default, *edge_cases):
    return default if chance.random() < 0.985 else chance.choice(edge_cases)


def _generate_activity_samples(chance, day):
    for feed in [*ACTIVITY_FEEDS, "activities-floors"] * 2:
        timestamp = f"{day:%Y-%m-%d}" + chance.choice(
            ("", " 00:00:00", "T08:00:00", " 08:00:00.500")
        )
        yield {
            "feed": feed,
            "date_time": _maybe_edge_case(chance, timestamp, *EDGE_CASE_TIMES),
            "reading": chance.choice(
                [str(chance.randint(1, 200))] * 60 + EDGE_CASE_NUMBERS
            ),
        }


def _generate_heart_entries(chance, day):
    times_of_day = ("00:00:00", "02:30:00", "23:59:59", "24:00:00", "7:00:00", None)
    dataset = [
        {"clock": chance.choice(times_of_day), "bpm": chance.randint(50, 99)}
        for _ in range(4)
    ]
    dataset += [
        chance.choice((None, {"clock": "02:30:00"}, {"clock": "02:30:00", "bpm": 0}))
    ]
    yield {
        "date_time": _maybe_edge_case(chance, f"{day:%Y-%m-%d}", *EDGE_CASE_TIMES),
        "resting_heart_rate": chance.choice((None, 55, 65)),
        "dataset": _maybe_edge_case(chance, dataset, None, [], [None]),
    }


def _generate_sleep_logs(chance, day):
    for is_main in (True, chance.choice((True, False, None))):
        stage_summary = {"minutes": chance.randint(40, 99)}
        stages = chance.choice((None, [], [{}]))
        levels = {
            "summary": {"deep": stage_summary, "rem": stage_summary},
            "stages": stages,
        }
        yield {
            "date_of_sleep": _maybe_edge_case(
                chance, f"{day:%Y-%m-%d}", *EDGE_CASE_TIMES
            ),
            "is_main_sleep": is_main,
            "minutes_asleep": _maybe_edge_case(chance, chance.randint(300, 500), None),
            "efficiency": chance.randint(80, 99),
            "levels": _maybe_edge_case(
                chance, levels, None, {}, {"summary": {"deep": {}}}
            ),
        }


def _profiles(chance, day):
    yield {
        "date_of_birth": chance.choice(
            ["1970-01-01", "1999", "2030-01-01"] * 3 + ["1.1.70", None]
        ),
        "gender": chance.choice(['["FEMALE"]', "FEMALE", "[", ""] * 3 + [None]),
        "weight": _maybe_edge_case(chance, chance.uniform(50, 99), None),
        "height": chance.choice([170.0] * 9 + [0.0]),
    }


def _generate_survey_responses(chance, day):
    fas = chance.choice([*range(10, 51), None, 9, 51])
    yield {"survey_date": _maybe_edge_case(chance, day.date(), None), "fas": fas}
    yield {"survey_date": day.date(), "fas": 30} | chance.choice(({}, {"userid": None}))
