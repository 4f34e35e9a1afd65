"""Compute daily features and scores for the payloads in each message.

Each payload contains its own history and is scored independently, so daily features are computed
within its row: records from all feeds are sorted once and grouped by day. No shuffle is needed
between parsing and scoring, and an account that sends many payloads does not cause skew.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wearily.catalog import (
    CALENDAR_METRIC,
    DEFAULT_OPTIONS,
    HEART,
    METRICS,
    PROFILE,
    PROFILE_FEATURES,
    SLEEP,
    Feature,
    FeatureOptions,
    group_by_series,
)
from wearily.functions.arrays import (
    array_mean,
    array_sum,
    bind,
    last_items,
    sort_and_group,
)
from wearily.functions.columns import built_once, named_struct
from wearily.functions.heart import heart_measures
from wearily.functions.parsing import read_number
from wearily.models.spec import Model, get_required_features
from wearily.operators.payloads import (
    decode_messages,
    drop_empty_messages,
    sleep_field,
    sleep_measure,
    resolve_value_key,
)
from wearily.operators.profiles import profile_columns
from wearily.operators.scoring import status_of_window, with_scores
from wearily.operators.validation import accepted_payloads, payload_verdict
from wearily.operators.windows import per_model
from wearily.statuses import ACCEPTED

_REDUCERS = {
    "max": F.array_max,
    "min": F.array_min,
    "mean": array_mean,
    "sum": array_sum,
}


def payload_daily_features(
    messages: DataFrame,
    feature_names: Iterable[str] | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per accepted payload and calendar day, including days without data.

    The output has all message columns except body, plus user_pos, userid, day and the requested
    features (all features by default).
    """
    features = options.features(feature_names)
    accepted = accepted_payloads(messages, _needs_text(features))
    payloads = accepted.withColumn("constants", _profile_struct(options))
    days = payloads.select("*", F.inline(_days(features, fill_gaps=True)))
    return days.select(
        *(name for name in messages.columns if name != "body"),
        "user_pos",
        "userid",
        "day",
        *(f"constants.{f.name}" if f.source == PROFILE else f.name for f in features),
    )


def evaluate_messages(
    messages: DataFrame,
    models: Sequence[Model],
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return each ``decode_messages`` row per model, with verdict, model_name, window and status.

    A rejected payload uses its verdict as the status for every model. An accepted payload also
    includes its full ``days`` array and its profile features in ``constants``.
    """
    features = options.features(get_required_features(models))
    fill_gaps = any(model.reads_profile_only for model in models)
    is_accepted = F.col("verdict") == ACCEPTED
    decoded = decode_messages(messages, _needs_text(features))
    payloads = decoded.withColumn("verdict", payload_verdict()).withColumns(
        {
            "days": F.when(is_accepted, _days(features, fill_gaps)),
            "constants": _profile_struct(options),
        }
    )
    windows = payloads.select("*", F.inline(F.array(*map(_latest_window, models))))
    status = F.when(is_accepted, status_of_window(models)).otherwise(F.col("verdict"))
    return windows.withColumn("status", status)


def score_messages(
    messages: DataFrame,
    models: Sequence[Model],
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return message *outcomes*: one row per model and payload, with status, fas and latest_day.

    As in ``split_messages``, a message without payloads keeps a placeholder row. The
    transformation is stateless, so it also supports streaming DataFrames.
    """
    scored = with_scores(evaluate_messages(messages, models, options), models)
    result_columns = (
        "user_pos",
        "userid",
        "userid_json",
        "status",
        "fas",
        "latest_day",
    )
    is_deep_learning = per_model(models, lambda model: model.deep_learning).alias(
        "deep_learning"
    )
    return scored.select(
        "model_name", is_deep_learning, *messages.columns, "reason", *result_columns
    )


def score_with_coverage(
    messages: DataFrame,
    models: Sequence[Model],
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one result per model and payload, along with its feature coverage.

    ``n_complete`` counts the days that have all of the model's features, and ``present`` lists the
    features that are non-null on at least one day. Both are null for a rejected payload.
    """

    def present_features(model: Model) -> Column:
        def if_present(name: str) -> Column:
            return F.when(
                F.exists("days", lambda day: _feature_getter(day)(name).isNotNull()),
                name,
            )

        return F.when(
            F.isnotnull("days"),
            F.array_compact(F.array(*map(if_present, model.features))),
        )

    return drop_empty_messages(
        with_scores(evaluate_messages(messages, models, options), models)
    ).select(
        "model_name",
        "message_id",
        "user_pos",
        "userid",
        per_model(models, lambda model: F.array_size(_complete_days(model))).alias(
            "n_complete"
        ),
        "status",
        "fas",
        "latest_day",
        per_model(models, present_features).alias("present"),
    )


def _needs_text(features: Sequence[Feature]) -> bool:
    return any(feature.source in METRICS and not feature.path for feature in features)


def _profile_struct(options: FeatureOptions) -> Column:
    return F.struct(*profile_columns(options))


def _feature_getter(day: Column) -> Callable[[str], Column]:
    return lambda name: (F.col("constants") if name in PROFILE_FEATURES else day)[name]


def _complete_days(model: Model) -> Column:
    return F.filter("days", lambda day: model.is_complete(_feature_getter(day)))


@built_once
def _latest_window(model: Model) -> Column:
    window = F.transform(
        last_items(_complete_days(model), model.window_size),
        lambda day: named_struct(
            day=day["day"], values=model.scaled(_feature_getter(day))
        ),
    )
    return named_struct(model_name=F.lit(model.name), window=window)


@built_once
def _days(features: tuple[Feature, ...], fill_gaps: bool) -> Column:
    """Build an array with one struct of the date and daily features per payload day, oldest first."""
    series = list(group_by_series(features).values())

    def readings_in_range(date_range: Column) -> Column:
        first = date_range["first"]
        last = date_range["last"]
        readings = [
            _readings(index, series_features)
            for index, series_features in enumerate(series)
        ]
        if fill_gaps:
            readings.append(
                F.transform(F.sequence(first, last), lambda day: _reading(day, -1, []))
            )
        return F.filter(
            F.concat(*readings), lambda reading: reading["day"].between(first, last)
        )

    def aggregate_day(readings: Column) -> Column:
        def series_values(index: int) -> Column:
            # Readings are sorted, so stop at the first match when every feature uses "first".
            if all(feature.rule == "first" for feature in series[index]):
                position = F.array_position(readings["series"], index).cast("int")
                return F.get(readings, position - 1)["values"]
            return F.flatten(
                F.filter(readings, lambda r: r["series"] == index)["values"]
            )

        def aggregate_features(values: Column) -> Column:
            aggregates = {
                feature.name: _reduce(values[index], feature.rule, position)
                for index, series_features in enumerate(series)
                for position, feature in enumerate(series_features)
            }
            return named_struct(day=readings[0]["day"], **aggregates)

        return bind(
            F.array(*map(series_values, range(len(series)))), aggregate_features
        )

    times = F.col("activity")[CALENDAR_METRIC]["ts"]
    bounds = named_struct(
        first=F.array_min(times).cast("date"), last=F.array_max(times).cast("date")
    )
    return F.transform(
        sort_and_group(bind(bounds, readings_in_range), "day"), aggregate_day
    )


def _reduce(values: Column, rule: str, position: int) -> Column:
    """Aggregate a day's series values into a feature. The first record's values must come first."""
    return F.get(values, position) if rule == "first" else _REDUCERS[rule](values)


def _reading(
    day: Column,
    series_index: int,
    values: list[Column],
    seq: Column | int = 0,
    ts: Column | None = None,
) -> Column:
    """Build one record's reading for a series. Readings sort by day, series, time and position."""
    return named_struct(
        day=day,
        series=F.lit(series_index),
        ts=F.lit(ts).cast("timestamp_ntz"),
        seq=F.lit(seq),
        values=F.array(*values).cast("array<double>"),
    )


def _readings(series_index: int, features: list[Feature]) -> Column:
    """Extract the readings for one series. Records to be excluded get a null day."""

    def from_heart(entry: Column, seq: Column) -> Column:
        measures = heart_measures(entry["resting"], entry["resting_sent"], entry["bpm"])
        day = F.when(F.array_size(entry["bpm"]) > 0, entry["day"])
        return _reading(
            day, series_index, [measures[feature.name] for feature in features], seq
        )

    def from_sleep(log: Column, seq: Column) -> Column:
        measures = [
            (
                sleep_measure(log, f.path, DoubleType())
                if f.path
                else sleep_field(log, f.field)
            )
            for f in features
        ]
        return F.when(log["is_main"], _reading(log["day"], series_index, measures, seq))

    def from_activity(get_value: Callable[[Column], Column]) -> Column:
        def to_reading(sample: Column, seq: Column) -> Column:
            value = get_value(sample)
            day = F.when(value.isNotNull(), sample["ts"].cast("date"))
            return _reading(day, series_index, [value], seq, sample["ts"])

        return F.transform(F.col("activity")[source], to_reading)

    def from_field(key: Column | str) -> Column:
        return from_activity(lambda sample: read_number(sample["fields"][key]))

    source = features[0].source
    path = features[0].path
    if source == HEART:
        return F.transform("heart", from_heart)
    if source == SLEEP:
        return F.transform("sleep", from_sleep)
    if path == ("value",):
        return from_activity(lambda sample: sample["value"])
    return (
        from_field(*path)
        if path
        else bind(resolve_value_key(source, features[0].field), from_field)
    )
