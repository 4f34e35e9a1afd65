"""Aggregate scores and features by wearer, week and model."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.functions.columns import named_struct
from wearily.functions.dates import week_start
from wearily.functions.profile import age_band
from wearily.models.spec import ModelInputs
from wearily.operators.medians import exact_medians, range_partition_histogram
from wearily.sources.folders import checkpoint_dataframe


def explode_feature_values(days: DataFrame) -> DataFrame:
    """Explode a model's complete days into one (day, feature_pos, value) row per feature."""
    return days.select(
        "day", F.posexplode_outer("values").alias("feature_pos", "value")
    )


def feature_name(model: ModelInputs) -> Column:
    """Look up the feature name for each row's feature_pos."""
    return F.lit(list(model.features))[F.col("feature_pos")].alias("feature")


def weekly_drift(
    scaled_days: DataFrame, model: ModelInputs, threshold: float = 3.0
) -> DataFrame:
    """Compute drift statistics on the scaled values per week and feature.

    n_outside counts values whose magnitude exceeds ``threshold``. As long as a standard scaler
    still fits the data, the mean is near 0 and the root mean square is near 1.
    """
    value = F.col("value")
    weekly_df = (
        explode_feature_values(scaled_days)
        .groupBy(week_start(F.col("day")).alias("week_start"), "feature_pos")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(value).alias("scaled_mean"),
            F.sqrt(F.avg(value * value)).alias("scaled_rms"),
            F.count_if(F.abs(value) > threshold).alias("n_outside"),
        )
    )
    return weekly_df.select("week_start", feature_name(model), *weekly_df.columns[2:])


def weekly_trend(scores: DataFrame) -> DataFrame:
    """Aggregate daily scores per wearer and week, and add the previous calendar week's mean."""
    weekly_df = scores.groupBy(
        "userid", week_start(F.col("day")).alias("week_start")
    ).agg(
        F.count("*").alias("n_scores"),
        F.avg("fas").alias("fas_mean"),
        F.max("fas").alias("fas_max"),
    )
    window = Window.partitionBy("userid").orderBy("week_start")
    is_adjacent = F.lag("week_start").over(window) == F.date_sub("week_start", 7)
    return weekly_df.withColumn(
        "previous_mean", F.when(is_adjacent, F.lag("fas_mean").over(window))
    )


def find_high_score_streaks(
    scores: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days scoring ``threshold`` or more.

    ``ending`` is ``recovered`` if the next day has a score, ``interrupted`` if the next score
    follows a gap, and ``open`` if there is no later score.
    """
    window = Window.partitionBy("userid").orderBy("day")
    gap_days = F.datediff(F.lead("day").over(window), "day")
    ending = (
        F.when(gap_days == 1, "recovered")
        .when(gap_days > 1, "interrupted")
        .otherwise("open")
    )
    high_scores = scores.withColumn("ending", ending).where(F.col("fas") >= threshold)
    streak_days = high_scores.withColumn(
        "spell", F.date_sub("day", F.row_number().over(window))
    )
    streaks = streak_days.groupBy("userid", "spell").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.avg("fas").alias("fas_mean"),
        F.max("fas").alias("fas_max"),
        F.max_by("ending", "day").alias("ending"),
    )
    return streaks.where(F.col("n_days") >= min_days).drop("spell")


def cohort_summary(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute total and scored wearer counts and the mean and exact median score per cohort.

    A cohort is an age band and gender code. In either column, ``all`` marks a total and
    ``unknown`` marks a missing value or profile.
    """
    keys = ["age_band", "gender"]
    cohort_scores = scores.join(profiles, "userid", "left").select(
        age_band(F.col("age")).alias("age_band"),
        F.coalesce(F.col("gender").cast("string"), F.lit("unknown")).alias("gender"),
        "fas",
    )
    grouping_sets = [
        [*columns, "fas"] for size in range(3) for columns in combinations(keys, size)
    ]
    # Checkpoint because scores become shuffle keys and may differ in the last digit if recomputed.
    checkpointed_df = checkpoint_dataframe(cohort_scores)
    counts = (
        checkpointed_df.groupingSets(grouping_sets, *keys, "fas")
        .count()
        .fillna("all", keys)
    )
    histogram = range_partition_histogram(counts, keys, "fas")
    n_scored = F.sum(F.when(F.col("fas").isNotNull(), F.col("count")).otherwise(0))
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_users"),
        n_scored.alias("n_scored"),
        F.try_divide(F.sum(F.col("fas") * F.col("count")), n_scored).alias("fas_mean"),
    )
    medians = exact_medians(histogram, keys, "fas").withColumnRenamed(
        "median", "fas_median"
    )
    return totals.join(medians, keys, "left")


def model_agreement(scores: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compare each pair of models on wearer coverage and on the scores of shared wearers.

    ``scores`` has one (model_name, userid, fas) row per score. It is pivoted to one row per
    wearer so that all pairs are computed in a single aggregation.
    """
    names = sorted(model_names)
    if len(names) < 2:
        raise ValueError("a comparison needs at least two models")
    columns = {name: f"score_{index}" for index, name in enumerate(names)}
    pivoted_df = scores.groupBy("userid").agg(
        *(
            F.max(F.when(F.col("model_name") == n, F.col("fas"))).alias(columns[n])
            for n in names
        )
    )
    pairs = [
        named_struct(
            model_a=F.lit(a),
            model_b=F.lit(b),
            **_agreement_metrics(F.col(columns[a]), F.col(columns[b])),
        )
        for a, b in combinations(names, 2)
    ]
    return pivoted_df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _agreement_metrics(score_a: Column, score_b: Column) -> dict[str, Column]:
    both_scored = score_a.isNotNull() & score_b.isNotNull()
    a = F.when(both_scored, score_a)
    b = F.when(both_scored, score_b)
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return {
        "n_both": F.count_if(both_scored),
        "n_only_a": F.count(score_a) - F.count_if(both_scored),
        "n_only_b": F.count(score_b) - F.count_if(both_scored),
        "mean_a": F.avg(a),
        "mean_b": F.avg(b),
        "mean_abs_diff": F.avg(F.abs(a - b)),
        "correlation": F.when(both_vary, pearson),
    }
