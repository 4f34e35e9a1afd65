"""Validate feature windows and score the valid ones."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wearily.functions.windows import (
    input_vector,
    latest_day,
    oldest_day,
    window_status,
)
from wearily.models.batches import map_vectors
from wearily.models.spec import Model
from wearily.operators.daily import History
from wearily.operators.windows import (
    current_windows,
    include_all_wearers,
    model_days,
    per_model,
    trailing_windows,
)
from wearily.statuses import OK


def status_of_window(models: Sequence[Model]) -> Column:
    """Return the status of a row's ``window`` given its model's window size and staleness limit."""
    return window_status(
        F.col("window"),
        per_model(models, lambda model: model.window_size),
        per_model(models, lambda model: model.max_data_staleness),
    )


def if_ok(value: Column) -> Column:
    """Return ``value`` where the status is ok, otherwise null."""
    return F.when(F.col("status") == OK, value)


def with_scores(windows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``fas`` and ``latest_day`` to a DataFrame with model_name, window and status columns.

    Both are null unless the status is ok. Rejected rows are passed to the predictor as nulls, so
    scored and rejected rows do not need separate branches.
    """
    if unfitted := [model.name for model in models if model.predictor is None]:
        raise ValueError(f"models {unfitted} have no predictor")
    vector = if_ok(input_vector(F.col("window")))
    scores = [
        m.predictor.predict(F.when(F.col("model_name") == m.name, vector))
        for m in models
    ]
    return windows.withColumns(
        {"fas": F.coalesce(*scores), "latest_day": if_ok(latest_day(F.col("window")))}
    )


def windows_with_status(history: History, models: Sequence[Model]) -> DataFrame:
    """Return the latest window and its status for each model and each wearer in ``history``."""
    windows = include_all_wearers(
        current_windows(history, models), history.wearers, models
    )
    return windows.withColumn("status", status_of_window(models))


def scorable_windows(
    history: History, models: Sequence[Model], scaled: bool = True
) -> DataFrame:
    """Return the latest windows, filtered to those whose status is ok."""
    windows = current_windows(history, models, scaled)
    return windows.withColumn("status", status_of_window(models)).where(
        F.col("status") == OK
    )


def current_scores(history: History, model: Model) -> DataFrame:
    """Return one row per wearer in ``history``, with status, fas and latest_day."""
    scored = with_scores(windows_with_status(history, [model]), [model])
    return scored.select(*history.key, "status", "fas", "latest_day")


def current_tree_ranges(history: History, model: Model) -> DataFrame:
    """Return a tree ensemble's current scores with the minimum and maximum per-tree predictions."""
    window = F.col("window")
    predictions = model.predictor.predict_with_range(if_ok(input_vector(window)))
    scored = windows_with_status(history, [model]).withColumn("answers", predictions)
    return scored.select(
        *history.key,
        "status",
        *(
            F.col("answers")[i].alias(n)
            for i, n in enumerate(("fas", "tree_min", "tree_max"))
        ),
        if_ok(latest_day(window)).alias("latest_day"),
    )


def daily_scores(history: History, model: Model) -> DataFrame:
    """Score the trailing window ending on each complete day, returning oldest_day, status and fas."""
    windows = trailing_windows(model_days(history, [model]), history.key, [model])
    scored = with_scores(
        windows.withColumn("status", status_of_window([model])), [model]
    )
    first_day = oldest_day(F.col("window")).alias("oldest_day")
    return scored.select(*history.key, "day", first_day, "status", "fas")


def feature_effects(history: History, model: Model) -> DataFrame:
    """Run feature ablation, returning feature_mean, fas and fas_without per scored wearer and feature.

    A feature is ablated by setting its scaled value to 0 on every day. Each window is transferred
    to Python once, where all its variants are scored. The model must be a neural network or a tree
    ensemble.
    """
    n_features = len(model.features)
    feature_idx = np.arange(model.width) % n_features
    scale = np.array(model.scale_mul)[feature_idx]
    offset = np.array(model.scale_add)[feature_idx]
    predict = model.predictor.outputs

    def compute_means_and_scores(unscaled: np.ndarray) -> np.ndarray:
        means = unscaled.reshape(len(unscaled), -1, n_features).mean(axis=1)
        scaled = unscaled * scale + offset
        ablated_scores = [
            predict(np.where(feature_idx == pos, 0.0, scaled))
            for pos in range(n_features)
        ]
        return np.column_stack([means, *ablated_scores, predict(scaled)])

    vectors = input_vector(F.col("window"))
    results = map_vectors(
        vectors, lambda: compute_means_and_scores, ArrayType(DoubleType())
    )
    scored = scorable_windows(history, [model], scaled=False).withColumn(
        "results", results
    )
    exploded = scored.select(
        "*", F.posexplode(F.lit(list(model.features))).alias("pos", "feature")
    )
    result, pos = F.col("results"), F.col("pos")
    return exploded.select(
        *history.key,
        "feature",
        result[pos].alias("feature_mean"),
        result[2 * n_features].alias("fas"),
        result[n_features + pos].alias("fas_without"),
    )
