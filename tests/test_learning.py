"""Tests for the learning algorithms on small synthetic datasets with known ground truth."""

import numpy as np
import pytest

from tests.helpers import collect_sorted_tuples
from wearily.frames import create_small_df
from wearily.learning.clustering import cluster_points
from wearily.learning.evaluation import calibrate
from wearily.learning.linear import fit_huber, fit_ridge
from wearily.learning.neural import NetworkTrainingOptions, fit_network
from wearily.learning.trees import fit_forest
from wearily.models.forest import TreeEnsemble


def make_examples(spark, inputs, labels):
    rows = [
        {"survey_id": survey_id, "label": float(label), "vector": list(vector)}
        for survey_id, (vector, label) in enumerate(zip(inputs, labels))
    ]
    df = create_small_df(
        spark, rows, "survey_id bigint, label double, vector array<double>"
    )
    return df.repartition(4, "survey_id")


def test_huber_is_less_sensitive_to_label_outliers_than_ridge(spark):
    inputs = np.random.default_rng(0).normal(size=(300, 2))
    labels = 15 + inputs @ [2, -1]
    labels[:30] = 50
    noisy_df = make_examples(spark, inputs, labels)
    huber_fit = fit_huber(noisy_df, 2)
    assert huber_fit.converged and huber_fit.n_examples == 300
    assert (
        abs(huber_fit.intercept - 15)
        < 0.5
        < 3
        < abs(fit_ridge(noisy_df, 2).intercept - 15)
    )
    assert not fit_huber(noisy_df, 2, max_passes=2).converged


def test_huber_converges_with_feature_outlier_or_only_large_residuals(spark):
    outlier_fit = fit_huber(
        make_examples(spark, [[1e7], [0.0], [1.0], [-1.0]], [30, 10, 50, 12]), 1
    )
    large_residual_fit = fit_huber(make_examples(spark, [[0.0]] * 3, [10, 10, 50]), 1)
    assert outlier_fit.converged and large_residual_fit.converged
    assert outlier_fit.intercept + 1e7 * outlier_fit.weights[0] == pytest.approx(
        30, abs=1e-4
    )
    assert large_residual_fit.intercept == pytest.approx(11.5)


def test_network_learns_nonlinear_function(spark):
    inputs = np.random.default_rng(0).normal(size=(2500, 3))
    labels = 20 + 6 * np.abs(inputs[:, 0])
    inputs[0] = 1e9
    train_df = make_examples(spark, inputs[:2000], labels[:2000])
    network = fit_network(train_df, 3, NetworkTrainingOptions(prior_examples=10))
    mae = np.abs(network.outputs(inputs[2000:]) - labels[2000:]).mean()
    assert mae < 0.2 * np.abs(labels - labels.mean()).mean()


def test_fit_is_independent_of_parallelism_batch_size_and_partitioning(
    spark, monkeypatch
):
    inputs = np.random.default_rng(1).normal(size=(1500, 5))
    train_df = make_examples(
        spark, inputs, 30 + 5 * np.sin(inputs[:, 0]) + inputs[:, 1]
    )

    def fit_and_predict(parallelism, batch_size):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        try:
            repartitioned_df = train_df.repartition(parallelism)
            forest = TreeEnsemble.from_nodes(
                fit_forest(repartitioned_df, "m").collect()
            )
            return [
                fit_network(repartitioned_df, 5).outputs(inputs),
                forest.outputs(inputs),
            ]
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    assert np.allclose(
        fit_and_predict(4, 10_000), fit_and_predict(64, 50), rtol=0, atol=1e-8
    )


@pytest.mark.parametrize("labels, expected", [([], 30), ([17], 17)])
def test_learners_handle_zero_or_one_example(spark, labels, expected):
    train_df = make_examples(spark, [[0.0, 0.0]], labels)
    origin = np.zeros((1, 2))
    assert fit_network(train_df, 2).outputs(origin) == pytest.approx(
        [expected], abs=0.1
    )
    assert TreeEnsemble.from_nodes(fit_forest(train_df, "m").collect()).outputs(
        origin
    ) == [expected]
    fit = fit_huber(train_df, 2)
    assert fit.intercept == pytest.approx(expected) if labels else fit is None


@pytest.mark.parametrize("places", [[], [1.0], [1.0, 1.0, 4.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, places):
    rows = [{"userid": str(i), "point": [x, 0.0]} for i, x in enumerate(places)]
    clusters = cluster_points(
        create_small_df(spark, rows, "userid string, point array<double>")
    )
    assert collect_sorted_tuples(clusters.members, "distance") == [(0,)] * len(places)
    assert clusters.centres.count() == len(set(places))


def test_calibration_when_all_scores_are_equal(spark):
    schema = "userid string, label int, count bigint, fas double"
    rows = [
        {"userid": u, "label": y, "count": 3, "fas": 0.1}
        for u, y in (("a", 10), ("b", 30))
    ]
    assert collect_sorted_tuples(calibrate(create_small_df(spark, rows, schema))) == [
        pytest.approx(("a", 3, 15, 20, 1, 0.1)),
        pytest.approx(("b", 3, 25, 20, 1, 0.1)),
    ]
    assert collect_sorted_tuples(calibrate(create_small_df(spark, [], schema))) == []
