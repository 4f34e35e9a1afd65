"""Catalog of wearable data feeds and the daily features derived from them."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Maps each activity feed's payload key to its metric name.
ACTIVITY_FEEDS = {
    "activities-calories": "calories",
    "activities-distance": "distance",
    "activities-steps": "steps",
    "activities-minutesLightlyActive": "lightly_active_minutes",
    "activities-minutesFairlyActive": "moderately_active_minutes",
    "activities-minutesVeryActive": "very_active_minutes",
    "activities-minutesSedentary": "sedentary_minutes",
}
METRICS = tuple(ACTIVITY_FEEDS.values())

# Rates are sampled throughout the day; the other metrics arrive as daily totals.
RATE_METRICS = ("calories", "distance")
TOTAL_METRICS = tuple(metric for metric in METRICS if metric not in RATE_METRICS)
RATE_AGGREGATIONS = ("max", "min", "mean")

# The first and last dated samples of this metric define a wearer's date range.
CALENDAR_METRIC = "calories"

HEART = "heartrate"
SLEEP = "sleep"
PROFILE = "user"

HEART_FEATURES = (
    "resting_heart_rate",
    "heart_rate_bpm_min",
    "heart_rate_bpm_max",
    "heart_rate_bpm_mean",
)
PROFILE_FEATURES = ("age", "gender", "weight", "height", "bmi")

# Matches camelCase boundaries and non-word characters, which become underscores in column names.
WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|\W"


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STAGE = _struct(minutes=DoubleType())

# Schema of the sleep log measures in a payload. Every numeric leaf field is a daily feature.
SLEEP_MEASURES = _struct(
    minutesAsleep=DoubleType(),
    efficiency=DoubleType(),
    levels=_struct(
        summary=_struct(deep=_STAGE, light=_STAGE, rem=_STAGE, wake=_STAGE),
        data=ArrayType(_struct(level=StringType(), seconds=DoubleType())),
    ),
)

# Other common numeric sleep log fields. Models can use these without declaring them in the schema.
OTHER_SLEEP_FIELDS = (
    "duration",
    "time_in_bed",
    "minutes_to_fall_asleep",
    "minutes_awake",
    "minutes_after_wakeup",
)
# Names with this prefix reference any sleep log field by its exact, slash-separated path.
SLEEP_PREFIX = f"{SLEEP}/"


@dataclass(frozen=True)
class Feature:
    """One column of the daily feature table.

    ``source`` is a metric, ``HEART``, ``SLEEP`` or ``PROFILE``. Features in the same ``series``
    are derived from the same records. ``rule`` is the daily aggregation, and ``path`` locates the
    measure within a record. If ``path`` is empty, ``field`` is matched against the record's keys.
    """

    name: str
    source: str
    series: str
    rule: str = "first"
    path: tuple[str, ...] = ()

    @property
    def field(self) -> str:
        """The flattened sleep measure name, or the last segment of an activity feed's value key."""
        return (
            self.name
            if self.source == SLEEP
            else self.series.removeprefix(f"{self.source}_")
        )


@dataclass(frozen=True)
class FeatureOptions:
    """Configuration for computing daily features.

    Attributes:
        age_year: Reference year; age is this value minus the birth year. A fixed year makes scores
            reproducible. None uses the current year, re-evaluated for each micro-batch.
        plain_gender: Encode the plain string FEMALE as 0, in addition to the array ["FEMALE"].
        totals_rule: ``first`` takes the earliest value of a day's steps and activity minutes;
            ``sum`` adds them up, for devices that send increments.
        sleep_schema: Schema of the sleep log measures in a payload.
        value_keys: Pairs that declare additional series for samples with multiple value fields.
            For example, ``("distance", "value.km")`` declares ``distance_km``.
    """

    age_year: int | None = 2024
    plain_gender: bool = False
    totals_rule: str = "first"
    sleep_schema: StructType = SLEEP_MEASURES
    value_keys: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if self.totals_rule not in ("first", "sum"):
            raise ValueError(
                f"totals_rule must be 'first' or 'sum', not {self.totals_rule!r}"
            )
        for metric, value_key in self.value_keys:
            if metric not in METRICS or not value_key.startswith("value"):
                raise ValueError(
                    f"{metric}:{value_key} is no value field of an activity metric"
                )
        require_distinct(feature.name for feature in self._all_features())

    def features(self, names: Iterable[str] | None = None) -> tuple[Feature, ...]:
        """Return the named features, deduplicated, or all declared features if ``names`` is None.

        A name can also reference an undeclared sleep log field (``time_in_bed``,
        ``levels_summary_deep_count``, ``sleep/infoCode``) or an activity feed's value field
        (``distance_km_mean``, ``steps_left``). Any other name raises ValueError.
        """
        declared = {feature.name: feature for feature in self._all_features()}
        requested = declared if names is None else names
        resolved = {
            name: declared.get(name) or self.undeclared(name) for name in requested
        }
        if unknown := [name for name, feature in resolved.items() if feature is None]:
            raise ValueError(
                f"unknown features {unknown}; choose from {list(declared)}, "
                f"or name a further field as in {SLEEP}.FIELD or distance_FIELD_mean"
            )
        return tuple(resolved.values())

    def undeclared(self, name: str) -> Feature | None:
        """Infer a feature from its name, or return None if no naming pattern matches."""
        if re.search('[."`]', name):
            return None
        if name.startswith(SLEEP_PREFIX):
            return Feature(name, SLEEP, SLEEP, path=tuple(name.split("/")[1:]))
        if name in OTHER_SLEEP_FIELDS or name.startswith("levels_"):
            return Feature(name, SLEEP, SLEEP)
        series, _, aggregation = name.rpartition("_")
        for metric in RATE_METRICS:
            if series.startswith(f"{metric}_") and aggregation in RATE_AGGREGATIONS:
                return Feature(name, metric, series, aggregation)
        for metric in TOTAL_METRICS:
            if name.startswith(f"{metric}_") and aggregation not in RATE_AGGREGATIONS:
                return Feature(name, metric, name, self.totals_rule)
        return None

    def _all_features(self) -> Iterator[Feature]:
        series = [(metric, metric, "value") for metric in METRICS]
        series += [
            (m, f"{m}_{to_column_name(key.split('.')[-1])}", key)
            for m, key in self.value_keys
        ]
        for metric, name, value_key in series:
            if metric in RATE_METRICS:
                for aggregation in RATE_AGGREGATIONS:
                    yield Feature(
                        f"{name}_{aggregation}", metric, name, aggregation, (value_key,)
                    )
            else:
                yield Feature(name, metric, name, self.totals_rule, (value_key,))
        for name in HEART_FEATURES:
            yield Feature(name, HEART, HEART)
        for path, data_type in iter_leaf_fields(self.sleep_schema):
            if isinstance(data_type, NumericType):
                yield Feature(to_column_name(*path), SLEEP, SLEEP, path=path)
        for name in PROFILE_FEATURES:
            yield Feature(name, PROFILE, PROFILE)


def group_by_series(features: Iterable[Feature]) -> dict[str, list[Feature]]:
    """Group time-varying features by series, excluding profile features."""
    groups: dict[str, list[Feature]] = {}
    for feature in features:
        if feature.source != PROFILE:
            groups.setdefault(feature.series, []).append(feature)
    return groups


def iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and type of each non-struct field. Arrays count as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name), field.dataType


def to_column_name(*path: str) -> str:
    """Convert a field path to a snake_case column name: ``levels.summary`` becomes
    ``levels_summary`` and ``minutesAsleep`` becomes ``minutes_asleep``."""
    return re.sub(WORD_BOUNDARY_PATTERN, "_", ".".join(path)).lower()


def resolve_feature_name(raw_name: str, any_field: bool = False) -> str:
    """Resolve a feature list entry to its canonical feature name.

    An unrecognised entry is treated as a sleep log path if it looks like one (dots or uppercase
    letters) or if ``any_field`` is set. Otherwise it is returned unchanged and fails on lookup.
    """
    column_name = to_column_name(raw_name)
    for feature in DEFAULT_OPTIONS.features():
        is_valid_spelling = feature.source != SLEEP or raw_name in (
            column_name,
            ".".join(feature.path),
        )
        if feature.name == column_name and is_valid_spelling:
            return column_name
    if DEFAULT_OPTIONS.undeclared(raw_name) or (
        raw_name == column_name and not any_field
    ):
        return raw_name
    return SLEEP_PREFIX + raw_name.removeprefix(f"{SLEEP}.").replace(".", "/")


def require_distinct(names: Iterable[str]) -> None:
    """Raise ValueError if there are duplicate column names."""
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"colliding column names: {duplicates}")


DEFAULT_OPTIONS = FeatureOptions()
