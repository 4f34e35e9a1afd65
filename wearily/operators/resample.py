"""Resample any keyed time series to one row per day.

Each day is reduced to a *state*: partial aggregate columns that can be merged with any other state
for the same day, in any order. A single sample is also a state, so the same aggregation handles
resampling, feed alignment, late-arriving data and streaming. A state column's suffix determines
its merge function.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.functions.columns import built_once, alias_columns, named_struct

_MERGE_FUNCTIONS = {
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.sum,
    "first": F.min,
}

# Aggregation rules that are sensitive to duplicate samples.
COUNTING_RULES = frozenset({"count", "sum", "mean"})


def sample_state(
    series: str, rules: Iterable[str], value: Column, time: Column, tie_break: Column
) -> dict[str, Column]:
    """Build the state columns that ``rules`` require for a single sample.

    Supported rules are max, min, mean, sum, count and first; all ignore null values. ``first``
    selects the value with the earliest ``time``, breaking ties by the lowest ``tie_break``.
    """
    partials = [
        agg
        for rule in rules
        for agg in (("sum", "count") if rule == "mean" else (rule,))
    ]
    state = dict.fromkeys(partials, value)
    if "count" in state:
        state["count"] = value.isNotNull().cast("long")
    if "first" in state:
        sortable_value = named_struct(time=time, tie_break=tie_break, value=value)
        state["first"] = F.when(value.isNotNull(), sortable_value)
    return {f"{series}_{agg}": column for agg, column in state.items()}


def combine_states(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge states into one per key and day. Map-side aggregation limits skew from hot keys."""
    state_columns = [name for name in states.columns if name not in (*key, "day")]
    return states.groupBy(*key, "day").agg(*map(_merge_state_column, state_columns))


def state_value(series: str, rule: str) -> Column:
    """Return the result of ``rule`` from a daily state, or null (0 for count) if it has no values."""
    if rule == "mean":
        return F.try_divide(f"{series}_sum", f"{series}_count")
    return F.col(f"{series}_first.value" if rule == "first" else f"{series}_{rule}")


def series_states(
    samples: DataFrame,
    key: Sequence[str],
    rules: Iterable[str],
    tie_break: str = "sample_id",
    time: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Convert each sample to a ``value`` series state and a sample_count. Requires a ``day`` column."""
    state = sample_state("value", rules, F.col(value), F.col(time), F.col(tie_break))
    return samples.select(
        *key, "day", F.lit(1).cast("long").alias("sample_count"), *alias_columns(state)
    )


def resample_daily(
    samples: DataFrame, key: Sequence[str], rules: Iterable[str], **columns: str
) -> DataFrame:
    """Aggregate to one state per key and day with samples. See ``series_states`` for column names."""
    return combine_states(series_states(samples, key, rules, **columns), key)


def value_columns(*rules: str) -> list[Column]:
    """Build the ``n_values`` and ``value_<rule>`` columns from ``resample_daily`` states."""
    values = {f"value_{rule}": state_value("value", rule) for rule in rules}
    return alias_columns({"n_values": state_value("value", "count"), **values})


def fill_calendar(daily: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing day between a key's first and last day.

    The input has one row per key and day, so the date range bounds the size of each window
    partition that a task has to sort.
    """
    next_day = F.lead("day").over(Window.partitionBy(*key).orderBy("day"))
    ranges = daily.withColumn("run_end", F.coalesce(F.date_sub(next_day, 1), "day"))
    days = ranges.select(
        "*", F.posexplode(F.sequence("day", "run_end")).alias("step", "run_day")
    )
    is_observed = F.col("step") == 0
    values = {
        c: F.when(is_observed, F.col(c))
        for c in daily.columns
        if c not in (*key, "day")
    }
    return days.select(*key, F.col("run_day").alias("day"), *alias_columns(values))


@built_once
def _merge_state_column(state_column: str) -> Column:
    return _MERGE_FUNCTIONS[state_column.rpartition("_")[2]](state_column).alias(
        state_column
    )
