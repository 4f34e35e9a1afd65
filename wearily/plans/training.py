"""Queries that fit, evaluate and calibrate scalers and models.

Fitted parameters are saved under ``output`` using the model table layout. After training, that
folder contains a complete model that the scoring jobs can load by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.frames import create_small_df
from wearily.learning import clustering, evaluation, scalers
from wearily.learning.examples import (
    FAS_MAX,
    FAS_MIN,
    build_labelled_vectors,
    get_valid_responses,
)
from wearily.learning.linear import fit_huber, fit_ridge
from wearily.learning.neural import fit_network
from wearily.learning.trees import fit_forest
from wearily.models.network import DenseNetwork
from wearily.models.registry import (
    load_inputs,
    load_model,
    load_models,
    model_table,
    save_model,
)
from wearily.models.spec import Model
from wearily.operators.windows import model_days
from wearily.plans.inputs import read_history
from wearily.sources.folders import checkpoint_dataframe, resolve_output_folder
from wearily.sources.stored import save_table
from wearily.sources.tables import read_table


def fit_feature_scaler(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Fit standard and min-max scalers for a model's features on the whole population."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    days = model_days(read_history(spark, data_dir, [model]), [model], scaled=False)
    fitted = checkpoint_dataframe(scalers.fit_moment_scalers(days, model))
    features = scalers.as_model_features(
        fitted, F.concat(F.lit(f"{model.name}_"), "method")
    )
    save_table(features, f"{resolve_output_folder(spark, output)}/model_features")
    return fitted.drop("feature_pos")


def approx_robust_scaler(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Fit an outlier-robust scaler from the approximate quartiles of a model's features."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    days = model_days(read_history(spark, data_dir, [model]), [model], scaled=False)
    fitted = checkpoint_dataframe(scalers.fit_robust_scaler(days, model))
    features = scalers.as_model_features(fitted, F.lit(f"{model.name}_robust"))
    save_table(features, f"{resolve_output_folder(spark, output)}/model_features")
    return fitted.drop("feature_pos")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's error metrics against self-reported fatigue."""
    models = load_models(spark, data_dir)
    surveys = read_table(spark, data_dir, "fatigue_surveys")
    return evaluation.compute_model_errors(
        read_history(spark, data_dir, models), surveys, models
    )


def calibrate_wearer_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Calibrate a model's scores to each wearer's survey responses and save the calibration.

    Estimates shrink toward the population for wearers with few responses.
    """
    models = load_models(spark, data_dir, [model_name])
    responses = get_valid_responses(read_table(spark, data_dir, "fatigue_surveys"))
    scored = evaluation.join_scores_to_responses(
        read_history(spark, data_dir, models), responses, models
    )
    return save_table(
        evaluation.calibrate(scored), resolve_output_folder(spark, output)
    )


def train_linear_model(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs_of: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Fit a ridge model on all survey responses and return its coefficients; input_pos -1 is the
    intercept. The model uses the same input vector as the model named by ``inputs_of``.
    """
    model, examples = _load_labelled_examples(spark, data_dir, inputs_of)
    rows = []
    if fit := fit_ridge(examples, model.width):
        _save_network(
            spark,
            model,
            "trained_linear",
            fit.network,
            resolve_output_folder(spark, output),
        )
        rows = [
            {"input_pos": position, "weight": weight, "n_examples": fit.n_examples}
            for position, weight in enumerate([fit.intercept, *fit.weights], start=-1)
        ]
    return create_small_df(
        spark, rows, "input_pos int, weight double, n_examples bigint"
    )


def train_robust_linear_model(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs_of: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Fit a Huber regression, robust to outlier responses, and return each example's prediction.

    The ``output/report`` table records whether the fit converged and the number of iterations.
    """
    model, examples = _load_labelled_examples(spark, data_dir, inputs_of)
    examples = checkpoint_dataframe(examples)
    folder = resolve_output_folder(spark, output)
    predicted = F.lit(None).cast("double")
    if fit := fit_huber(examples, model.width):
        saved_model = _save_network(
            spark, model, "trained_robust_linear", fit.network, folder
        )
        report = create_small_df(
            spark, [vars(fit)], "converged boolean, passes int, n_examples bigint"
        )
        save_table(report, f"{folder}/report")
        predicted = saved_model.predictor.predict(F.col("vector"))
    return examples.select("survey_id", "label", predicted.alias("predicted"))


def train_neural_model(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs_of: str = "neural",
    test_from: str = "2024-03-25",
    output: str | None = None,
) -> DataFrame:
    """Train a neural network on responses before ``test_from`` and predict on all examples."""
    model, examples = _load_labelled_examples(spark, data_dir, inputs_of)
    examples = checkpoint_dataframe(_with_train_test_split(examples, test_from))
    network = fit_network(examples.where(F.col("split") == "train"), model.width)
    saved_model = _save_network(
        spark, model, "trained_neural", network, resolve_output_folder(spark, output)
    )
    return _predict_examples(examples, saved_model)


def train_tree_model(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs_of: str = "neural",
    test_from: str = "2024-03-25",
    output: str | None = None,
) -> DataFrame:
    """Train a tree ensemble on responses before ``test_from`` and predict on all examples."""
    model, examples = _load_labelled_examples(spark, data_dir, inputs_of)
    examples = checkpoint_dataframe(_with_train_test_split(examples, test_from))
    nodes = fit_forest(examples.where(F.col("split") == "train"), "trained_forest")
    saved_model = save_model(
        model, "trained_forest", nodes, resolve_output_folder(spark, output)
    )
    return _predict_examples(examples, saved_model)


def cluster_wearers(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "neural",
    output: str | None = None,
) -> DataFrame:
    """Cluster wearers by their mean activity, heart and sleep features and save the centroids."""
    (model,) = load_inputs(spark, data_dir, [model_name])
    days = model_days(read_history(spark, data_dir, [model]), [model])
    clusters = clustering.cluster_points(
        clustering.compute_wearer_feature_means(days, model)
    )
    save_table(clusters.centres, f"{resolve_output_folder(spark, output)}/centres")
    return clusters.members


def _load_labelled_examples(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[Model, DataFrame]:
    model = load_model(spark, data_dir, model_name, fitted=False)
    surveys = read_table(spark, data_dir, "fatigue_surveys")
    return model, build_labelled_vectors(
        read_history(spark, data_dir, [model]), surveys, model
    )


def _with_train_test_split(examples: DataFrame, test_from: str) -> DataFrame:
    is_train = F.col("day") < F.lit(test_from).cast("date")
    return examples.withColumn("split", F.when(is_train, "train").otherwise("test"))


def _save_network(
    spark: SparkSession, like: Model, name: str, network: DenseNetwork, folder: str
) -> Model:
    return save_model(
        like, name, model_table(spark, "model_units", name, network.units()), folder
    )


def _predict_examples(examples: DataFrame, model: Model) -> DataFrame:
    prediction = model.predictor.predict(F.col("vector"))
    clipped = F.least(F.greatest(prediction, F.lit(FAS_MIN)), F.lit(FAS_MAX))
    return examples.select("survey_id", "label", "split", clipped.alias("predicted"))
