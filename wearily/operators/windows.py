"""Build model input windows from daily feature rows.

All inputs have one row per key and day, so the date range bounds the size of every window
partition. Multiple models are processed in one pass, with ``model_name`` as an extra key column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.functions.columns import built_once, lookup
from wearily.models.spec import Model, ModelInputs
from wearily.operators.daily import History


def per_model(
    models: Sequence[ModelInputs], get_value: Callable[[Model], object]
) -> Column:
    """Return a column that maps each row's model_name to ``get_value(model)``."""
    if len(models) == 1:
        return F.lit(get_value(models[0]))
    return lookup(
        F.col("model_name"), {model.name: get_value(model) for model in models}
    )


def complete_days(
    daily_df: DataFrame,
    key: Sequence[str],
    models: Sequence[ModelInputs],
    scaled: bool = True,
) -> DataFrame:
    """Return model_name, key, day and ``values`` for days that have all of a model's features."""
    projections = [_model_columns(model, scaled) for model in models]
    if len(projections) == 1:
        features_df = daily_df.select(*key, "day", *projections[0])
    else:
        features_df = daily_df.select(
            *key, "day", F.inline(F.array(*map(F.struct, projections)))
        )
    return features_df.where("complete").select("model_name", *key, "day", "values")


def model_days(
    history: History, models: Sequence[ModelInputs], scaled: bool = True
) -> DataFrame:
    """Return each model's complete days from ``history``.

    A day with no records can only be complete for a profile-only model, so date gaps are filled
    only when ``models`` includes one.
    """
    fill_gaps = any(model.reads_profile_only for model in models)
    return complete_days(history.daily(fill_gaps), history.key, models, scaled)


def latest_days(days: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Return the latest ``size`` complete days per model and key; ``recency`` 1 is the latest."""
    recency_window = Window.partitionBy(*key, "model_name").orderBy(F.desc("day"))
    ranked_df = days.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.where(F.col("recency") <= size)


def window_days(
    days: DataFrame, key: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Return the :func:`latest_days` within each model's window size.

    Spark only pushes down a constant rank limit, so the largest window size is applied first.
    """
    latest_df = latest_days(days, key, max(model.window_size for model in models))
    return latest_df.where(
        F.col("recency") <= per_model(models, lambda model: model.window_size)
    )


def latest_windows(
    days: DataFrame, key: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Collect the :func:`window_days` into one sorted ``window`` array per model and key."""
    window = F.sort_array(F.collect_list(F.struct("day", "values")))
    return (
        window_days(days, key, models)
        .groupBy(*key, "model_name")
        .agg(window.alias("window"))
    )


def trailing_windows(
    days: DataFrame, key: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Replace each complete day's ``values`` with the trailing ``window`` ending on that day."""
    max_size = max(model.window_size for model in models)
    frame = (
        Window.partitionBy(*key, "model_name")
        .orderBy("day")
        .rowsBetween(1 - max_size, 0)
    )
    windows = days.withColumn(
        "window", F.collect_list(F.struct("day", "values")).over(frame)
    )
    if any(model.window_size < max_size for model in models):
        size = F.least(
            per_model(models, lambda m: m.window_size), F.array_size("window")
        )
        windows = windows.withColumn("window", F.slice("window", -size, size))
    return windows.drop("values")


def include_all_wearers(
    windows: DataFrame, wearers: DataFrame, models: Sequence[ModelInputs]
) -> DataFrame:
    """Return exactly one row per model and wearer, with a null window if no day is complete.

    Each wearer's windows are collected into one row before the join, so the join uses only the
    wearer key, by which both sides are already partitioned.
    """
    key = wearers.columns
    if len(models) == 1:
        joined = wearers.join(windows.drop("model_name"), key, "left")
        return joined.select(F.lit(models[0].name).alias("model_name"), *key, "window")
    by_model = F.map_from_entries(F.collect_list(F.struct("model_name", "window")))
    joined = wearers.join(
        windows.groupBy(*key).agg(by_model.alias("windows")), key, "left"
    )
    exploded = joined.withColumn(
        "model_name", F.explode(F.lit([model.name for model in models]))
    )
    return exploded.select(
        "model_name", *key, F.col("windows")[F.col("model_name")].alias("window")
    )


def current_windows(
    history: History, models: Sequence[Model], scaled: bool = True
) -> DataFrame:
    """Return the latest window for each model and wearer with at least one complete day."""
    return latest_windows(model_days(history, models, scaled), history.key, models)


@built_once
def _model_columns(model: ModelInputs, scaled: bool) -> list[Column]:
    return [
        F.lit(model.name).alias("model_name"),
        (model.scaled() if scaled else model.unscaled()).alias("values"),
        model.is_complete().alias("complete"),
    ]
