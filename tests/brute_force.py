"""Pure-Python reference implementation of the per-message rules, favouring clarity over speed."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta

from wearily.catalog import ACTIVITY_FEEDS

ALL_FEEDS = [*ACTIVITY_FEEDS, "heartrate", "sleep"]
MALFORMED = object()


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def at(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = value[segment] if isinstance(value, list) and value else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def time_of(value):
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if 1900 <= timestamp.year <= 2199 else None


def day_of(value):
    return time_of(value) and time_of(value).date()


def number_of(value):
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch(pattern, value)
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def unreadable_number(value):
    return (
        number_of(value) is None and value is not None and str(value).lower() != "nan"
    )


def get_userid(payload):
    userid = at(payload, "userid")
    return str(userid) if type(userid) in (str, int) else None


def value_fields(sample):
    fields = sample if isinstance(sample, dict) else {}
    return {key: value for key, value in fields.items() if key.startswith("value")}


def has_non_null_field(records, key):
    return any(at(record, key) is not None for record in records)


def dataset_of(entry):
    return at(entry, "activities-heart-intraday", "dataset")


def get_heart_summary_field(entry, *path):
    return at(entry, "activities-heart", 0, *path)


def verdict(payload):
    if get_userid(payload) is None:
        return "invalid"
    if not all(isinstance(at(payload, feed), list) for feed in ALL_FEEDS):
        return "missing_data"
    logs = payload["sleep"]
    entries = payload["heartrate"]
    if not has_non_null_field(logs, "dateOfSleep") or not has_non_null_field(
        logs, "levels"
    ):
        return "missing_data"
    times, numbers = [at(log, "dateOfSleep") for log in logs], []
    for samples in (payload[feed] for feed in ACTIVITY_FEEDS):
        keys = {
            k
            for sample in samples
            for k, v in value_fields(sample).items()
            if v is not None
        }
        if (keys and not has_non_null_field(samples, "dateTime")) or (
            len(keys) == 1 and keys != {"value"}
        ):
            return "missing_data"
        times += [at(sample, "dateTime") for sample in samples]
        numbers += [
            value for sample in samples for value in value_fields(sample).values()
        ]
    for entry in entries:
        summaries, dataset = at(entry, "activities-heart"), dataset_of(entry)
        if not isinstance(summaries, list) or not isinstance(dataset, list):
            return "missing_data"
        if summaries and get_heart_summary_field(entry, "dateTime") is None:
            return "missing_data"
        if has_non_null_field(dataset, "time") != has_non_null_field(dataset, "value"):
            return "missing_data"
        times.append(get_heart_summary_field(entry, "dateTime"))
        numbers.append(get_heart_summary_field(entry, "value", "restingHeartRate"))
        numbers += [at(sample, "value") for sample in dataset]
    birth_date = at(payload, "user", "dateOfBirth")
    violations = [
        any(time is not None and time_of(time) is None for time in times),
        any(map(unreadable_number, numbers)),
        any(entry["activities-heart"] == [] for entry in entries),
        not has_non_null_field(logs, "isMainSleep"),
        not (isinstance(birth_date, str) and re.match("[0-9]{4}", birth_date)),
        at(payload, "user", "gender") is None,
        number_of(at(payload, "user", "weight")) is None,
        not number_of(at(payload, "user", "height")),
    ]
    return "invalid" if any(violations) else "accepted"


def get_date_range(samples):
    days = [day for sample in samples if (day := day_of(at(sample, "dateTime")))]
    n_days = (max(days) - min(days)).days + 1 if days else 0
    return [min(days) + timedelta(offset) for offset in range(n_days)]


def compute_stats(name, values):
    return {
        f"{name}_max": max(values, default=None),
        f"{name}_min": min(values, default=None),
        f"{name}_mean": sum(values) / len(values) if values else None,
    }


def series_features(samples, metric, name, key, day):
    day_samples = [
        sample for sample in samples if day_of(at(sample, "dateTime")) == day
    ]
    ordered = sorted(day_samples, key=lambda sample: time_of(sample["dateTime"]))
    values = [
        value for sample in ordered if (value := number_of(at(sample, key))) is not None
    ]
    return (
        compute_stats(name, values)
        if metric in ("calories", "distance")
        else {name: at(values, 0)}
    )


def heart_features(entries, day):
    day_entries = [
        entry
        for entry in entries
        if day_of(get_heart_summary_field(entry, "dateTime")) == day
    ]
    entry = next(filter(dataset_of, day_entries), None)
    rates = [number_of(at(sample, "value")) for sample in dataset_of(entry) or []]
    row = compute_stats("heart_rate_bpm", [rate for rate in rates if rate is not None])
    reported_rate = number_of(
        get_heart_summary_field(entry, "value", "restingHeartRate")
    )
    return row | {
        "resting_heart_rate": (
            reported_rate if resting_sent(entry) else row["heart_rate_bpm_min"]
        )
    }


def resting_sent(entry):
    value = get_heart_summary_field(entry, "value")
    return isinstance(value, dict) and "restingHeartRate" in value


def get_main_sleep_logs(payload):
    return [log for log in payload["sleep"] if at(log, "isMainSleep") is True]


def daily_features(payload):
    user, rows = payload["user"], []
    weight = number_of(user["weight"])
    height = number_of(user["height"])
    bmi = weight / ((height / 100) * (height / 100))
    for day in get_date_range(payload["activities-calories"]):
        row = {"day": day} | heart_features(payload["heartrate"], day)
        for feed, metric in ACTIVITY_FEEDS.items():
            row |= series_features(payload[feed], metric, metric, "value", day)
        log = at(
            [
                log
                for log in get_main_sleep_logs(payload)
                if day_of(at(log, "dateOfSleep")) == day
            ],
            0,
        )
        row["minutes_asleep"] = number_of(at(log, "minutesAsleep"))
        row["efficiency"] = number_of(at(log, "efficiency"))
        for stage in ("deep", "light", "rem", "wake"):
            minutes = at(log, "levels", "summary", stage, "minutes")
            row[f"levels_summary_{stage}_minutes"] = number_of(minutes)
        row["age"] = 2024 - int(user["dateOfBirth"][:4])
        row["gender"] = int(at(user, "gender", 0) != "FEMALE")
        rows.append(row | {"weight": weight, "height": height, "bmi": bmi})
    return rows


def multi_value_features(payload):
    for feed, metric in ACTIVITY_FEEDS.items():
        keys = {key for sample in payload[feed] for key in value_fields(sample)}
        for key in keys if len(keys) > 1 else ():
            for day in get_date_range(payload[feed]):
                name = f"{metric}_{key.split('.')[-1]}"
                features = series_features(payload[feed], metric, name, key, day)
                for feature, value in features.items():
                    yield {
                        "value_key": key,
                        "feature": feature,
                        "day": day,
                        "value": value,
                    }


def result(payload, model):
    rejected = {"fas": None, "latest_day": None}
    if verdict(payload) != "accepted":
        return rejected | {"status": verdict(payload)}
    days = [
        d
        for d in daily_features(payload)
        if all(d[f] is not None for f in model.features)
    ]
    if len(days) < model.window_size:
        return rejected | {"status": "insufficient_days"}
    window = days[-model.window_size :]
    if (window[-1]["day"] - window[0]["day"]).days > model.max_data_staleness:
        return rejected | {"status": "stale_window"}
    scaler = list(zip(model.features, model.scale_mul, model.scale_add))
    values = [day[name] * mul + add for day in window for name, mul, add in scaler]
    for layer in model.predictor.layers:
        pre_activations = (values @ layer.weights + layer.biases).tolist()
        values = [
            max(z, 0.0) if relu else z for z, relu in zip(pre_activations, layer.relu)
        ]
    return {"status": "ok", "fas": values[0], "latest_day": window[-1]["day"]}


def find_issues(payload, model):
    issues = set()
    for feed in ALL_FEEDS if isinstance(payload, dict) else ():
        if not isinstance(payload.get(feed), list):
            issues.add(("missing_feed", feed))
        elif feed in ACTIVITY_FEEDS and not has_non_null_field(
            payload[feed], "dateTime"
        ):
            issues.add(("no_series_time", feed))
        elif feed == "sleep" and not has_non_null_field(payload[feed], "dateOfSleep"):
            issues.add(("no_sleep_date", feed))
    if verdict(payload) == "accepted":
        entries = [entry for entry in payload["heartrate"] if dataset_of(entry)]
        heart_days = [
            day_of(get_heart_summary_field(entry, "dateTime")) for entry in entries
        ]
        sleep_days = [
            day_of(at(log, "dateOfSleep")) for log in get_main_sleep_logs(payload)
        ]
        imputed_days = [
            day for day, entry in zip(heart_days, entries) if not resting_sent(entry)
        ]
        issues |= {("resting_imputed", str(day)) for day in imputed_days}
        days_by_issue = {
            "duplicate_heart_day": heart_days,
            "duplicate_main_sleep": sleep_days,
        }
        for issue, days in days_by_issue.items():
            issues |= {
                (issue, str(day)) for day, n in Counter(days).items() if day and n > 1
            }
    if (status := result(payload, model)["status"]) != "ok":
        issues.add(("skipped", status))
    return [{"issue": issue, "subject": subject} for issue, subject in issues]


def get_json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def walk_json(value, path):
    """Recursively yield ``(path, value)`` for ``value`` and all of its descendants."""
    yield path, value
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json(child, f"{path}.{key}")
    if isinstance(value, list):
        for child in value:
            yield from walk_json(child, f"{path}[]")


def flatten_sleep_levels(payload):
    for position, log in enumerate(payload["sleep"]):
        day = day_of(at(log, "dateOfSleep"))
        levels = at(log, "levels")
        if (
            at(log, "isMainSleep") is not True
            or not day
            or not isinstance(levels, dict)
        ):
            continue
        for path, value in walk_json(levels, "levels"):
            if (json_type := get_json_type(value)) != "object" and "[]" not in path:
                yield {
                    "log_pos": position,
                    "day": day,
                    "path": path,
                    "kind": json_type,
                    "number_value": float(value) if json_type == "number" else None,
                    "text_value": {"string": value, "boolean": json.dumps(value)}.get(
                        json_type
                    ),
                    "n_items": len(value) if json_type == "array" else None,
                    "json_value": json.dumps(value) if json_type == "array" else None,
                }
