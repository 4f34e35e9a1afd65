"""Diagnostics for unscorable wearers: gaps, dropped days, missing features, window parameters."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearily.catalog import CALENDAR_METRIC, HEART, METRICS, SLEEP
from wearily.frames import union_by_name
from wearily.functions.columns import alias_columns, named_struct
from wearily.models.spec import ModelInputs, get_required_features
from wearily.operators.activity import parse_dated_samples
from wearily.operators.daily import History
from wearily.operators.heart import filter_valid_entries
from wearily.operators.sleep import filter_main_sleeps
from wearily.operators.windows import latest_days, model_days


def get_wear_days(samples: DataFrame) -> DataFrame:
    """Return the distinct (userid, day) pairs that have a calories value."""
    valid_samples = parse_dated_samples(samples, [CALENDAR_METRIC]).where(
        F.col("value").isNotNull()
    )
    return valid_samples.select("userid", "day").distinct()


def find_date_gaps(days: DataFrame, key: Sequence[str] = ("userid",)) -> DataFrame:
    """Find the gaps in each key's distinct days and count the consecutive days after each gap."""
    key_window = Window.partitionBy(*key)
    ordered_window = key_window.orderBy("day")
    lagged_days = days.withColumns(
        {
            "previous": F.lag("day").over(ordered_window),
            "last": F.max("day").over(key_window),
        }
    )
    gap_boundaries = lagged_days.where(F.datediff("day", "previous") > 1)
    run_end = F.coalesce(F.lead("previous").over(ordered_window), "last")
    return gap_boundaries.select(
        *key,
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "previous") - 1).alias("gap_days"),
        (F.datediff(run_end, "day") + 1).alias("worn_days_after"),
    )


def count_days_outside_calendar(
    samples: DataFrame, entries: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the days with records outside the wearer's calendar, per userid and source.

    Each day is shuffled as a single row with one flag per source.
    """
    sources = [*METRICS, HEART, SLEEP]
    source_dfs = [
        parse_dated_samples(samples).select(
            "userid", F.col("metric").alias("source"), "day"
        ),
        filter_valid_entries(entries).select(
            "userid", F.lit(HEART).alias("source"), "day"
        ),
        filter_main_sleeps(logs).select("userid", F.lit(SLEEP).alias("source"), "day"),
    ]
    source_flags = {source: F.bool_or(F.col("source") == source) for source in sources}
    day = F.col("day")
    wearer_window = Window.partitionBy("userid")
    calendar_day = F.when(F.col(CALENDAR_METRIC), day)
    in_calendar = day.between(
        F.min(calendar_day).over(wearer_window), F.max(calendar_day).over(wearer_window)
    )
    source_days = (
        union_by_name(source_dfs)
        .groupBy("userid", "day")
        .agg(*alias_columns(source_flags))
        .withColumn("lost", F.when(in_calendar, None).otherwise(day))
        .unpivot(["userid", "lost"], sources, "source", "present")
        .where("present")
    )
    day_counts = source_days.groupBy("userid", "source").agg(
        F.count("*").alias("n_days"),
        F.count("lost").alias("n_lost"),
        F.min("lost").alias("first_lost"),
        F.max("lost").alias("last_lost"),
    )
    return day_counts.where(F.col("n_lost") > 0)


def count_missing_features(
    daily: DataFrame, models: Sequence[ModelInputs]
) -> DataFrame:
    """For each model and feature, count the days where it is null, the days where it is the only
    null feature, and the wearers for whom it is always null.

    Days are pre-aggregated by null pattern, since each wearer has few distinct patterns.
    """
    feature_names = get_required_features(models)
    null_patterns = daily.groupBy(
        "userid", *(F.col(n).isNull().alias(n) for n in feature_names)
    ).count()
    model_features = [
        (model_idx, name)
        for model_idx, m in enumerate(models)
        for name in get_required_features([m])
    ]
    n_nulls = [
        reduce(add, (F.col(n).cast("int") for n in get_required_features([m])))
        for m in models
    ]

    def count_days_if(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def sum_or_zero(column):
        return F.coalesce(F.sum(column), F.lit(0))

    wearer_counts = null_patterns.groupBy("userid").agg(
        F.sum("count").alias("n_days"),
        *alias_columns({name: count_days_if(F.col(name)) for name in feature_names}),
        *alias_columns(
            {
                f"{n}_alone_{i}": count_days_if(F.col(n) & (n_nulls[i] == 1))
                for i, n in model_features
            }
        ),
    )
    summary_structs = [
        named_struct(
            model_name=F.lit(models[model_idx].name),
            feature=F.lit(name),
            n_days=sum_or_zero("n_days"),
            n_missing=sum_or_zero(name),
            n_sole_blocker=sum_or_zero(f"{name}_alone_{model_idx}"),
            n_users_never=F.count_if(F.col(name) == F.col("n_days")),
        )
        for model_idx, name in model_features
    ]
    return wearer_counts.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )


def sweep_window_parameters(
    history: History,
    model: ModelInputs,
    sizes: Sequence[int],
    staleness_limits: Sequence[int],
) -> DataFrame:
    """Count wearers with ok, stale or insufficient data for each window size and staleness limit.

    A single pass selects each wearer's latest days for the largest window size. All parameter
    combinations are evaluated on those days.
    """
    key = list(history.key)
    recent_days = latest_days(model_days(history, [model]), key, max(sizes))
    spans = {
        f"span_{size}": F.datediff(
            F.max("day"), F.max(F.when(F.col("recency") == size, F.col("day")))
        )
        for size in sizes
    }
    wearer_spans = history.wearers.join(
        recent_days.groupBy(*key).agg(*alias_columns(spans)), key, "left"
    )
    summary_structs = [
        named_struct(
            window_size=F.lit(size),
            max_data_staleness=F.lit(limit),
            n_ok=F.count_if(span <= limit),
            n_stale=F.count_if(span > limit),
            n_insufficient=F.count_if(span.isNull()),
        )
        for size, span in ((size, F.col(f"span_{size}")) for size in sizes)
        for limit in staleness_limits
    ]
    return wearer_spans.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )
