"""Evaluate models against self-reported fatigue and calibrate scores per wearer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.functions.columns import alias_columns, named_struct
from wearily.learning.examples import get_windows_with_responses, get_valid_responses
from wearily.models.spec import Model
from wearily.operators.daily import History
from wearily.operators.scoring import with_scores
from wearily.sources.folders import checkpoint_dataframe


def join_scores_to_responses(
    history: History, responses: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return the score ``fas`` and the response ``count`` per model, userid, day and label.

    Aggregating before the join leaves at most one row per wearer, day and label.
    """
    scores = with_scores(get_windows_with_responses(history, responses, models), models)
    counts = responses.groupBy("userid", "day", "label").count()
    return counts.join(
        scores.select("model_name", "userid", "day", "fas"), ["userid", "day"]
    )


def compute_model_errors(
    history: History, surveys: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return one row per model with the number of surveys it can score and its error metrics."""
    responses = get_valid_responses(surveys)
    error = F.col("fas") - F.col("label")

    def build_summary(model: Model):
        count = F.when(F.col("model_name") == model.name, F.col("count"))

        def weighted_mean(value):
            return F.sum(count * value) / F.sum(count)

        return named_struct(
            model_name=F.lit(model.name),
            n_scored=F.coalesce(F.sum(count), F.lit(0)),
            mean_label=weighted_mean(F.col("label")),
            mean_score=weighted_mean(F.col("fas")),
            mae=weighted_mean(F.abs(error)),
            rmse=F.sqrt(weighted_mean(error * error)),
        )

    summaries = F.array(*map(build_summary, models)).alias("summaries")
    metrics = (
        join_scores_to_responses(history, responses, models)
        .agg(summaries)
        .select(F.inline("summaries"))
    )
    n_surveys = responses.agg(F.count("*")).scalar().alias("n_surveys")
    return metrics.select("model_name", n_surveys, *metrics.columns[1:])


def calibrate(scored_responses: DataFrame, prior_weight: float = 3.0) -> DataFrame:
    """Fit label = user_level + slope * (fas - mean_score) on ``join_scores_to_responses`` output.

    Each wearer's intercept is shrunk towards the global intercept as if they had ``prior_weight``
    extra responses at that value. The least squares solution has a closed form: the slope and
    global intercept follow from sums over wearers, then each wearer's intercept from their means.
    """
    moments = checkpoint_dataframe(_compute_wearer_moments(scored_responses))
    n = F.col("n_examples")
    score = F.col("score")
    label = F.col("label")
    weight = prior_weight * n / (n + prior_weight)
    global_stats = moments.agg(
        (F.sum(n * score) / F.sum(n)).alias("mean_score"),
        (F.sum(weight * score) / F.sum(weight)).alias("score"),
        (F.sum(weight * label) / F.sum(weight)).alias("label"),
        (F.min("least") < F.max("greatest")).alias("scores_vary"),
    ).first()
    slope = 1.0
    if global_stats.scores_vary:
        score_offset = score - global_stats.score
        label_offset = label - global_stats.label
        sum_of_products = F.sum(
            F.col("covariation") + weight * score_offset * label_offset
        )
        sum_of_squares = F.sum(
            F.col("variation") + weight * score_offset * score_offset
        )
        slope = moments.agg(
            F.coalesce(F.try_divide(sum_of_products, sum_of_squares), F.lit(1.0))
        ).first()[0]
    mean_score = F.lit(global_stats.mean_score).cast("double")
    global_intercept = F.lit(global_stats.label) - slope * (
        F.lit(global_stats.score) - mean_score
    )
    unpooled_intercept = label - slope * (score - mean_score)
    fitted_params = {
        "user_level": (n * unpooled_intercept + prior_weight * global_intercept)
        / (n + prior_weight),
        "common_level": global_intercept,
        "slope": F.lit(slope),
        "mean_score": mean_score,
    }
    return moments.select("userid", "n_examples", *alias_columns(fitted_params))


def _compute_wearer_moments(scored_responses: DataFrame) -> DataFrame:
    """Compute each wearer's mean score and label, and centred sums of squares and products."""
    count = F.col("count")
    fas = F.col("fas")
    label = F.col("label")
    n = F.sum(count)
    mean_score = F.sum(count * fas) / n
    mean_label = F.sum(count * label) / n
    return scored_responses.groupBy("userid").agg(
        n.alias("n_examples"),
        mean_score.alias("score"),
        mean_label.alias("label"),
        (F.sum(count * fas * fas) - n * mean_score * mean_score).alias("variation"),
        (F.sum(count * fas * label) - n * mean_score * mean_label).alias("covariation"),
        F.min(fas).alias("least"),
        F.max(fas).alias("greatest"),
    )
