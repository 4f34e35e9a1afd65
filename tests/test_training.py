"""Validate training jobs on the sample data using NumPy reference solutions and holdout error."""

from datetime import date

import numpy as np
import pytest

from tests.helpers import assert_is_quantile, assert_same_rows, collect_dicts
from wearily.models.registry import load_model
from wearily.operators.scoring import current_scores
from wearily.plans import monitoring_sql, scores_sql, training, training_sql
from wearily.plans.inputs import read_history
from wearily.sources.stored import StoredTable
from wearily.sources.tables import read_table


@pytest.fixture(scope="module")
def examples(duck):
    return collect_dicts(duck.sql(training_sql.NEURAL_EXAMPLES))


def design_and_labels(examples):
    design = np.array([[1.0, *example["vector"]] for example in examples])
    return design, np.array([example["label"] for example in examples], dtype=float)


def solve_weighted_ridge(design, labels, weights):
    penalty = np.diag([0.0] + [0.1] * (design.shape[1] - 1)) * len(labels)
    weighted_transpose = design.T * weights
    return np.linalg.solve(
        weighted_transpose @ design + penalty, weighted_transpose @ labels
    )


def assert_saved_schema_matches(spark, data_dir, output_dir, table):
    saved_df = StoredTable(spark, f"{output_dir}/{table}").read()
    assert saved_df.dtypes == read_table(spark, data_dir, table).dtypes
    return saved_df


def test_ridge_coefficients_are_the_exact_minimum(spark, data_dir, examples, tmp_path):
    coefficients = solve_weighted_ridge(*design_and_labels(examples), 1.0)
    expected = [
        {"input_pos": position, "weight": weight, "n_examples": len(examples)}
        for position, weight in enumerate(coefficients.tolist(), start=-1)
    ]
    assert_same_rows(
        training.train_linear_model(spark, data_dir, output=tmp_path), expected, 1e-8
    )
    assert (
        assert_saved_schema_matches(spark, data_dir, tmp_path, "model_units").count()
        == 1
    )


def test_robust_fit_reaches_the_huber_minimum(spark, data_dir, examples, tmp_path):
    design, labels = design_and_labels(examples)
    weights = np.ones(len(labels))
    for _ in range(500):
        predicted = design @ solve_weighted_ridge(design, labels, weights)
        weights = 3 / np.maximum(np.abs(labels - predicted), 3)
    expected = [
        {
            "survey_id": example["survey_id"],
            "label": example["label"],
            "predicted": value,
        }
        for example, value in zip(examples, predicted.tolist())
    ]
    predictions_df = training.train_robust_linear_model(
        spark, data_dir, output=tmp_path
    )
    assert_same_rows(predictions_df, expected, 1e-8)
    (report,) = collect_dicts(StoredTable(spark, f"{tmp_path}/report").read())
    assert report["converged"] and report["passes"] <= 12


@pytest.mark.parametrize(
    "train, table",
    [
        (training.train_neural_model, "model_units"),
        (training.train_tree_model, "model_nodes"),
    ],
)
def test_trained_models_beat_mean_baseline_on_holdout(
    spark, data_dir, examples, tmp_path, train, table
):
    rows = collect_dicts(train(spark, data_dir, output=tmp_path).sort("survey_id"))
    assert [
        (row["survey_id"], row["label"], row["split"] == "train") for row in rows
    ] == [(e["survey_id"], e["label"], e["day"] < date(2024, 3, 25)) for e in examples]
    assert all(10 <= row["predicted"] <= 50 for row in rows)
    mean_label = np.mean([row["label"] for row in rows if row["split"] == "train"])
    test_rows = [row for row in rows if row["split"] == "test"]
    mae = np.mean([abs(row["predicted"] - row["label"]) for row in test_rows])
    assert mae <= 0.75 * np.mean([abs(mean_label - row["label"]) for row in test_rows])
    assert assert_saved_schema_matches(spark, data_dir, tmp_path, table).count() > 1


def test_a_trained_model_can_be_deployed(spark, data_dir, duck, tmp_path):
    rows = collect_dicts(
        training.train_linear_model(spark, data_dir, output=tmp_path).sort("input_pos")
    )
    intercept, *weights = (row["weight"] for row in rows)
    model = load_model(spark, str(tmp_path), "trained_linear")
    assert not model.deep_learning
    scores_df = current_scores(read_history(spark, data_dir, [model]), model).dropna()
    vectors = collect_dicts(
        duck.sql(scores_sql.INPUT_VECTORS).filter("model_name = 'neural'")
    )
    expected = [
        {
            "userid": row["userid"],
            "fas": float(intercept + np.dot(weights, row["vector"])),
        }
        for row in vectors
    ]
    assert_same_rows(scores_df.select("userid", "fas"), expected)


def test_calibration_solves_the_penalised_least_squares(spark, data_dir, examples):
    users = sorted({example["userid"] for example in examples})
    mean_score = float(np.mean([example["fas"] for example in examples]))
    design = np.zeros((len(examples) + len(users), len(users) + 2))
    for row, example in zip(design, examples):
        row[users.index(example["userid"])], row[-1] = 1, example["fas"] - mean_score
    for user_index, row in enumerate(design[len(examples) :]):
        row[user_index], row[-2] = np.sqrt(3), -np.sqrt(3)
    targets = [example["label"] for example in examples] + [0] * len(users)
    *user_intercepts, global_intercept, slope = np.linalg.lstsq(design, targets)[
        0
    ].tolist()
    expected = [
        {
            "userid": user,
            "n_examples": sum(example["userid"] == user for example in examples),
            "user_level": user_intercept,
            "common_level": global_intercept,
            "slope": slope,
            "mean_score": mean_score,
        }
        for user, user_intercept in zip(users, user_intercepts)
    ]
    assert_same_rows(training.calibrate_wearer_scores(spark, data_dir), expected)


def test_clustering_converges_with_low_inertia(spark, data_dir, duck, tmp_path):
    habits = {
        row["userid"]: row for row in collect_dicts(duck.sql(training_sql.HABIT_POINTS))
    }
    assignments = collect_dicts(
        training.cluster_wearers(spark, data_dir, output=tmp_path)
    )
    assert {row["userid"]: row["n_days"] for row in assignments} == {
        userid: row["n_days"] for userid, row in habits.items()
    }
    points = np.array(
        [habits[assignment["userid"]]["point"] for assignment in assignments]
    )
    cluster_ids = np.array([assignment["cluster_no"] for assignment in assignments])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert [row["distance"] for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    saved_rows = collect_dicts(
        StoredTable(spark, f"{tmp_path}/centres").read().sort("cluster_no")
    )
    assert np.allclose([row["centre"] for row in saved_rows], centroids)


def test_robust_scaler_rests_on_good_quartiles(spark, data_dir, duck, tmp_path):
    values = duck.sql(monitoring_sql.NEURAL_FEATURE_VALUES).aggregate(
        "feature, list(value)"
    )
    values_by_feature = dict(values.fetchall())
    rows = collect_dicts(
        training.approx_robust_scaler(spark, data_dir, output=tmp_path)
    )
    assert {row["feature"] for row in rows} == values_by_feature.keys()
    for row in rows:
        assert row["n_days"] == len(values_by_feature[row["feature"]])
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert_is_quantile(
                row[name], values_by_feature[row["feature"]], quantile, 0.01
            )
        assert row["scale_mul"] == pytest.approx(1 / (row["q75"] - row["q25"] or 1))
        assert row["scale_add"] == pytest.approx(-row["q50"] * row["scale_mul"])
    assert (
        assert_saved_schema_matches(spark, data_dir, tmp_path, "model_features").count()
        == 13
    )
