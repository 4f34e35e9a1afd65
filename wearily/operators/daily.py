"""Build one feature row per wearer and day from the landed feeds.

Feeds are aggregated and aligned by wearer *and day*, which spreads a skewed userid over many tasks.
Only then are rows partitioned by wearer. Parseable dates range from 1900 to 2199, so at that point
a wearer has at most 110,000 rows regardless of input volume. The final shuffle is reused by the
calendar, the profile join and downstream windows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.catalog import (
    DEFAULT_OPTIONS,
    HEART,
    PROFILE,
    SLEEP,
    Feature,
    FeatureOptions,
)
from wearily.frames import union_by_name
from wearily.functions.columns import built_once, alias_columns
from wearily.functions.dates import timestamp_ntz_literal, received_between
from wearily.operators.activity import CALENDAR_MARKER, activity_states
from wearily.operators.heart import heart_states
from wearily.operators.profiles import current_profiles
from wearily.operators.resample import combine_states, fill_calendar, state_value
from wearily.operators.sleep import sleep_states
from wearily.sources.tables import Feeds


def build_daily_states(
    feeds: Feeds, features: Sequence[Feature], key: Sequence[str] = ("userid",)
) -> list[DataFrame]:
    """Aggregate each feed into states by key and day, reading only the fields ``features`` need."""
    state_dfs = activity_states(feeds.activity_samples, features, key)
    for source, table, to_states in (
        (HEART, feeds.heart_days, heart_states),
        (SLEEP, feeds.sleep_logs, sleep_states),
    ):
        if names := [feature.name for feature in features if feature.source == source]:
            if table is None:
                raise ValueError(f"features {names} need the {source} feed")
            state_dfs.append(to_states(table, names, key))
    return [combine_states(df, key) for df in state_dfs]


def finalize_daily_states(
    states: DataFrame, features: Sequence[Feature], key: Sequence[str] = ("userid",)
) -> DataFrame:
    """Compute the ``features`` available in the combined states, keeping any calendar marker."""
    available_series = {name.rpartition("_")[0] for name in states.columns}
    feature_cols = [
        _feature_value(feature)
        for feature in features
        if feature.series in available_series
    ]
    return states.select(
        *key, "day", *{CALENDAR_MARKER}.intersection(states.columns), *feature_cols
    )


def align_feeds(
    feeds: Iterable[DataFrame], key: Sequence[str] = ("userid",)
) -> DataFrame:
    """Merge the daily values of several feeds into one row per key and day.

    Equivalent to a full outer join on key and day, but implemented as a single aggregation. It
    needs no extra shuffle because each feed was just aggregated by those columns.
    """
    unioned = union_by_name(feeds)
    agg_exprs = {
        name: F.max(name) for name in unioned.columns if name not in (*key, "day")
    }
    return unioned.groupBy(*key, "day").agg(*alias_columns(agg_exprs))


def restrict_to_calendar(
    days: DataFrame, key: Sequence[str], fill_gaps: bool = True
) -> DataFrame:
    """Keep only the days from each key's first to last calendar marker, inclusive.

    If ``fill_gaps`` is false, days with no record in any feed are omitted.
    """
    marked_day = F.when(F.col(CALENDAR_MARKER), F.col("day"))
    key_window = Window.partitionBy(*key)
    in_calendar = F.col("day").between(
        F.min(marked_day).over(key_window), F.max(marked_day).over(key_window)
    )
    calendar_days = (
        days.withColumn("inside", in_calendar)
        .where("inside")
        .drop("inside", CALENDAR_MARKER)
    )
    return fill_calendar(calendar_days, key) if fill_gaps else calendar_days


def join_profiles(
    days: DataFrame, profiles: DataFrame, names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Left join the profile features ``names`` to the daily rows on ``key``.

    There is no broadcast hint because the profile table grows with the number of wearers.
    """
    return (
        days.join(profiles.select(*key, *names), list(key), "left") if names else days
    )


@dataclass(frozen=True)
class History:
    """Daily values, profiles and the full set of keys for a group of wearers."""

    days: DataFrame
    profiles: DataFrame
    wearers: DataFrame
    features: tuple[Feature, ...]
    key: tuple[str, ...] = ("userid",)

    @classmethod
    def of(
        cls,
        feeds: Feeds,
        names: Iterable[str] | None = None,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> "History":
        """Build the history of the named features (default: all). Fail fast on unknown names."""
        features = options.features(names)
        profiles = current_profiles(feeds.wearer_profiles, options)
        days = align_feeds(
            finalize_daily_states(states, features)
            for states in build_daily_states(feeds, features)
        )
        return cls(days, profiles, feeds.wearers(), features)

    @classmethod
    def as_known_at(
        cls,
        feeds: Feeds,
        cutoffs: Sequence[str],
        names: Iterable[str] | None = None,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> "History":
        """Build a point-in-time history per cutoff date from records received before that date.

        Feeds are read and aggregated once, with each record assigned to the earliest cutoff that
        includes it. Only the aggregated states are replicated to later cutoffs.
        """
        cutoffs = sorted(set(cutoffs))
        cutoff_timestamps = [timestamp_ntz_literal(cutoff) for cutoff in cutoffs]
        first_cutoff = F.coalesce(
            *(F.when(F.col("received_at") < ts, ts) for ts in cutoff_timestamps)
        )
        received_feeds = feeds.where(received_between(None, cutoffs[-1])).transform(
            lambda table: table.withColumn("cutoff", first_cutoff.cast("date"))
        )

        def explode_cutoffs(df: DataFrame) -> DataFrame:
            cutoff_dates = F.array(*cutoff_timestamps).cast("array<date>")
            applicable_cutoffs = F.filter(
                cutoff_dates, lambda date: date >= F.col("cutoff")
            )
            return df.withColumn("cutoff", F.explode(applicable_cutoffs))

        key = ("cutoff", "userid")
        features = options.features(names)
        increments = combine_states(
            union_by_name(build_daily_states(received_feeds, features, key)), key
        )
        return cls(
            finalize_daily_states(
                combine_states(explode_cutoffs(increments), key), features, key
            ),
            current_profiles(
                explode_cutoffs(received_feeds.wearer_profiles), options, key
            ),
            explode_cutoffs(received_feeds.wearers(key)).distinct(),
            features,
            key,
        )

    def about(self, wearers: DataFrame) -> "History":
        """Return a copy that requests outcomes only for the distinct keys in ``wearers``."""
        return replace(self, wearers=wearers)

    def daily(self, fill_gaps: bool = True) -> DataFrame:
        """Return the daily feature table: key, day and the feature columns in order."""
        days = restrict_to_calendar(self.days, self.key, fill_gaps)
        profile_features = [
            feature.name for feature in self.features if feature.source == PROFILE
        ]
        joined = join_profiles(days, self.profiles, profile_features, self.key)
        return joined.select(
            *self.key, "day", *(feature.name for feature in self.features)
        )


@built_once
def _feature_value(feature: Feature) -> Column:
    if feature.source in (HEART, SLEEP):
        return (
            F.col(f"{feature.series}_first.{feature.name}")
            .cast("double")
            .alias(feature.name)
        )
    return state_value(feature.series, feature.rule).alias(feature.name)
