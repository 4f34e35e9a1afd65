"""Fit feature scalers on all complete days of a population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.functions.columns import named_struct
from wearily.models.spec import ModelInputs
from wearily.operators.estimates import QUANTILE_ACCURACY
from wearily.operators.summaries import feature_name, explode_feature_values


def fit_moment_scalers(days: DataFrame, model: ModelInputs) -> DataFrame:
    """Fit standard and min_max scalers for each feature in one pass over unscaled days.

    Constant features get a spread of 1.
    """
    min_value = F.min("value")
    max_value = F.max("value")

    def build_scaler(method: str, center: Column, spread: Column) -> Column:
        spread = F.when(min_value < max_value, spread).otherwise(1.0)
        return named_struct(
            method=F.lit(method), n_days=F.count("*"), center=center, spread=spread
        )

    scalers = F.array(
        build_scaler("standard", F.avg("value"), F.stddev_pop("value")),
        build_scaler("min_max", min_value, max_value - min_value),
    )
    stats_df = (
        explode_feature_values(days)
        .groupBy("feature_pos")
        .agg(scalers.alias("scalers"))
    )
    scalers_df = stats_df.select(
        "feature_pos", feature_name(model), F.inline("scalers")
    )
    return scalers_df.select(
        "method",
        "feature_pos",
        "feature",
        "n_days",
        "center",
        "spread",
        *_scaler_coefficients(F.col("center"), F.col("spread")),
    )


def fit_robust_scaler(days: DataFrame, model: ModelInputs) -> DataFrame:
    """Fit an outlier-robust scaler from each feature's approximate median and quartiles."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats_df = (
        explode_feature_values(days)
        .groupBy("feature_pos")
        .agg(F.count("*").alias("n_days"), quartiles.alias("quartiles"))
    )
    q25, q50, q75 = (F.col("quartiles")[i] for i in range(3))
    return stats_df.select(
        "feature_pos",
        feature_name(model),
        "n_days",
        q25.alias("q25"),
        q50.alias("q50"),
        q75.alias("q75"),
        *_scaler_coefficients(q50, F.when(q25 < q75, q75 - q25).otherwise(1.0)),
    )


def as_model_features(scaler: DataFrame, model_name: Column) -> DataFrame:
    """Convert a fitted scaler to the model_features schema."""
    return scaler.select(
        model_name.alias("model_name"),
        "feature_pos",
        "feature",
        "scale_mul",
        "scale_add",
    )


def _scaler_coefficients(center: Column, spread: Column) -> list[Column]:
    return [
        F.try_divide(F.lit(1.0), spread).alias("scale_mul"),
        F.try_divide(0.0 - center, spread).alias("scale_add"),
    ]
