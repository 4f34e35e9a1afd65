"""Labelled examples: survey responses joined to the window that ends on the survey date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.frames import salted_join
from wearily.functions.windows import input_vector
from wearily.models.spec import Model
from wearily.operators.daily import History
from wearily.operators.scoring import status_of_window
from wearily.operators.windows import model_days, trailing_windows
from wearily.statuses import OK

# The range of the Fatigue Assessment Scale.
FAS_MIN, FAS_MAX = 10, 50
FAS_MIDPOINT = (FAS_MIN + FAS_MAX) / 2


def get_valid_responses(surveys: DataFrame) -> DataFrame:
    """Return the survey_id, userid, day and label of valid survey responses, deduplicated."""
    responses = surveys.where(F.col("fas").between(FAS_MIN, FAS_MAX)).select(
        "survey_id",
        "userid",
        F.col("survey_date").alias("day"),
        F.col("fas").alias("label"),
    )
    return responses.where(
        F.col("userid").isNotNull() & F.col("day").isNotNull()
    ).distinct()


def get_windows_with_responses(
    history: History, responses: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return the scorable windows that end on a day with a survey response.

    Each wearer's response dates (at most one per calendar day) are joined on userid alone. The
    daily rows are already partitioned by it, so the many other windows are dropped with no shuffle.
    """
    response_days = responses.groupBy("userid").agg(
        F.collect_set("day").alias("answer_days")
    )
    days = model_days(history, models).join(response_days, "userid")
    flagged_days = days.withColumn(
        "answered", F.array_contains("answer_days", F.col("day"))
    )
    windows = trailing_windows(flagged_days.drop("answer_days"), ["userid"], models)
    windows_with_status = windows.withColumn("status", status_of_window(models))
    return windows_with_status.where(F.col("answered") & (F.col("status") == OK)).drop(
        "answered"
    )


def build_labelled_vectors(
    history: History, surveys: DataFrame, model: Model
) -> DataFrame:
    """Build one example per valid response with a window: survey_id, day, label and vector."""
    responses = get_valid_responses(surveys)
    vectors = get_windows_with_responses(history, responses, [model]).select(
        "userid", "day", input_vector(F.col("window")).alias("vector")
    )
    examples = salted_join(responses, vectors, ["userid", "day"], ["survey_id"])
    return examples.select("survey_id", "day", "label", "vector")
