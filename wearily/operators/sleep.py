"""Select each day's main sleep from the raw sleep logs and flatten its nested levels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.catalog import (
    SLEEP,
    SLEEP_PREFIX,
    to_column_name,
    require_distinct,
    iter_leaf_fields,
)
from wearily.functions.parsing import read_day

# The state column that holds the day's main sleep with the lowest log_id.
FIRST_LOG = f"{SLEEP}_first"

_NON_MEASURE_COLUMNS = (
    "log_id",
    "userid",
    "day",
    "date_of_sleep",
    "is_main_sleep",
    "received_at",
)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays are left intact.

    Fields whose flattened names would collide, such as ``a.b`` and ``a_b``, raise an error.
    """
    paths = [path for path, _ in iter_leaf_fields(df.schema)]
    names = [to_column_name(*path) for path in paths]
    require_distinct(names)
    leaves = (reduce(lambda parent, field: parent[field], path, df) for path in paths)
    return df.select(*(leaf.alias(name) for leaf, name in zip(leaves, names)))


def filter_main_sleeps(logs: DataFrame) -> DataFrame:
    """Return flattened sleep logs with a parsed ``day``, excluding naps and undated logs."""
    flat_df = flatten_structs(logs.where("is_main_sleep"))
    return flat_df.withColumn("day", read_day(F.col("date_of_sleep"))).where(
        "day IS NOT NULL"
    )


def sleep_states(
    logs: DataFrame, measures: Sequence[str], key: Sequence[str] = ("userid",)
) -> DataFrame:
    """Convert each main sleep to a daily state struct of its log_id and ``measures``."""
    main_df = filter_main_sleeps(logs)
    columns = {
        name: to_column_name(name.removeprefix(SLEEP_PREFIX)) for name in measures
    }
    if missing := [
        name for name, column in columns.items() if column not in main_df.columns
    ]:
        raise ValueError(
            f"the landed sleep logs have no fields for the features {missing}"
        )
    state = F.struct(
        "log_id", *(F.col(column).alias(name) for name, column in columns.items())
    )
    return main_df.select(*key, "day", state.alias(FIRST_LOG))


def daily_main_sleep(logs: DataFrame) -> DataFrame:
    """Return the main sleep count and the lowest log_id's measures per userid and day."""
    main_df = filter_main_sleeps(logs)
    measures = [name for name in main_df.columns if name not in _NON_MEASURE_COLUMNS]
    daily_df = main_df.groupBy("userid", "day").agg(
        F.min("log_id").alias("log_id"),
        F.count_distinct("log_id").alias("n_main_logs"),
        F.min_by(F.struct(*measures), "log_id").alias("log"),
    )
    return daily_df.select("userid", "day", "log_id", "n_main_logs", "log.*")
