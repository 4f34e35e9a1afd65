"""Tests for predictors, model tables and file-based model artifacts."""

import json
import sys
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.builders import EXAMPLE_MODEL, SMALL_NETWORK, example_payload, messages
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from wearily.frames import create_small_df
from wearily.models import loaders, registry
from wearily.models.artifacts import export_model_files, load_model_files
from wearily.models.forest import TreeEnsemble
from wearily.models.network import DenseNetwork
from wearily.models.spec import Model
from wearily.operators.payload_days import score_messages
from wearily.plans import scores

NODE_FIELDS = (
    "tree_no node_no input_pos threshold left_node right_node leaf_value".split()
)
NODES = [
    dict(zip(NODE_FIELDS, values))
    for values in (
        (1, 0, None, None, None, None, 30.0),
        (0, 0, 1, 0.5, 2, 1, None),
        (0, 1, None, None, None, None, 20.0),
        (0, 2, None, None, None, None, 0.0),
    )
]


def collect_predictions(spark, predict, vectors):
    df = create_small_df(
        spark, [{"vector": vector} for vector in vectors], "vector array<double>"
    )
    return [
        row["y"]
        for row in collect_dicts(df.select(predict(F.col("vector")).alias("y")))
    ]


def score_example(spark, model_files, single_precision=False):
    model = load_model_files(spark, model_files, single_precision)
    scored_df = score_messages(messages(spark, [{}, example_payload()]), [model])
    (_, rejected_fas), (_, fas) = collect_sorted_tuples(scored_df, "user_pos", "fas")
    assert rejected_fas is None
    return fas


@pytest.fixture
def files(spark, tmp_path):
    return export_model_files(spark, EXAMPLE_MODEL, str(tmp_path / "exported"))


def test_value_equal_to_threshold_takes_left_branch(spark):
    forest = TreeEnsemble.from_nodes(NODES)
    vectors = [[9.0, 0.5], None, [0.0, 0.6]]
    assert collect_predictions(spark, forest.predict, vectors) == [15, None, 25]
    ranges = collect_predictions(spark, forest.predict_with_range, vectors)
    assert ranges == [[15, 0, 30], None, [25, 20, 30]]
    assert collect_predictions(spark, forest.predict_with_range, [None]) == [None]


def test_tree_is_excluded_from_prediction_when_no_leaf_is_reached(spark, caplog):
    root_leaf, split, *leaves = NODES
    incomplete_nodes = [split | {"left_node": None}, *leaves]
    forest = TreeEnsemble.from_nodes([root_leaf, *incomplete_nodes])
    vectors = [[0.0, 0.0], [0.0, 1.0]]
    assert "1 of 4 tree nodes are incomplete" in caplog.text
    assert collect_predictions(spark, forest.predict, vectors) == [30, 25]
    single_tree = TreeEnsemble.from_nodes(incomplete_nodes)
    assert collect_predictions(spark, single_tree.predict, vectors) == [None, 20]
    assert collect_predictions(spark, single_tree.predict_with_range, vectors) == [
        [None] * 3,
        [20] * 3,
    ]


def test_invalid_trees_are_rejected():
    with pytest.raises(ValueError, match="length 1"):
        TreeEnsemble.from_nodes(NODES).check_width(1)
    with pytest.raises(ValueError, match="cycle"):
        TreeEnsemble.from_nodes([NODES[1] | {"left_node": 0}, NODES[2]]).check_width(2)


def test_network_round_trips_through_table_rows_and_ignores_batch_position(spark):
    network = DenseNetwork.from_units(SMALL_NETWORK.predictor.units()[::-1])
    vectors = np.random.default_rng(0).normal(size=(37, 15))
    expected = [SMALL_NETWORK.predictor.outputs(vector[None])[0] for vector in vectors]
    assert collect_predictions(spark, network.predict, [None, *vectors.tolist()]) == [
        None,
        *expected,
    ]
    assert collect_predictions(spark, network.predict, [None]) == [None]


def test_unknown_and_oversized_models_are_rejected(spark, data_dir, monkeypatch):
    with pytest.raises(ValueError, match="unknown models"):
        registry.load_model(spark, data_dir, "retired")
    monkeypatch.setattr(registry, "MAX_MODEL_ROWS", 100)
    with pytest.raises(ValueError, match="too large"):
        registry.load_model(spark, data_dir, "forest")
    monkeypatch.setattr(registry, "MAX_MODEL_WEIGHTS", 9)
    assert registry.load_model(spark, data_dir, "linear").width == 9
    with pytest.raises(ValueError, match="too large"):
        registry.load_model(spark, data_dir, "neural")


def test_forest_float32_scores_are_close_to_float64(spark, data_dir):
    float32_df = scores.score_float32(spark, data_dir, model_name="forest")
    float64_df = scores.score_tree_ensemble(spark, data_dir).dropna()
    assert_same_rows(float32_df, float64_df.select(float32_df.columns), 1e-5)


def test_saving_forest_overwrites_saved_network(spark, tmp_path):
    rows_by_table = {
        "model_units": SMALL_NETWORK.predictor.units(),
        "model_nodes": NODES,
    }
    tables = [
        registry.model_table(spark, table, "m", rows)
        for table, rows in rows_by_table.items()
    ]
    network, forest = (
        registry.save_model(SMALL_NETWORK, "m", t, str(tmp_path)) for t in tables
    )
    assert network == replace(SMALL_NETWORK, name="m")
    assert isinstance(forest.predictor, TreeEnsemble) and not forest.deep_learning


def test_feature_list_supports_json_paths(spark, files, tmp_path):
    features_path = tmp_path / "columns.csv"
    csv_text = "calories_mean,x\r\nsteps\r\n\r\nrestingHeartRate\r\nlevels.summary.deep.minutes\r\nbmi"
    features_path.write_text(csv_text, encoding="utf-8-sig")
    assert score_example(
        spark, replace(files, features=str(features_path))
    ) == pytest.approx(29.04)


def test_supports_custom_scaler_and_model_loaders(spark, files, tmp_path):
    def load_clipping_scaler(path):
        return lambda daily_features: np.minimum(daily_features, np.loadtxt(path))

    def load_stub_model(path):
        return lambda inputs: np.column_stack(
            [inputs.sum(axis=1) + inputs.itemsize, inputs[:, 0]]
        )

    limits_path = tmp_path / "limits.txt"
    custom_files = replace(
        files,
        scaler=str(limits_path),
        scaler_loader=load_clipping_scaler,
        model_loader=load_stub_model,
    )
    limits_path.write_text("1 1 1 1 1")
    assert score_example(spark, custom_files) == 10 + 8
    limits_path.write_text("0 0 58 0 0")
    assert score_example(spark, custom_files, single_precision=True) == 58 + 55 + 4


def test_loads_pickled_artifacts(spark, files, tmp_path):
    scaler_path = tmp_path / "scaler.pkl"
    model_path = tmp_path / "model.pkl"
    scaler_path.write_bytes(cloudpickle.dumps(SimpleNamespace(transform=np.sign)))
    model_path.write_bytes(
        cloudpickle.dumps(SimpleNamespace(predict=lambda x: x.sum(axis=1)))
    )
    assert (
        score_example(
            spark, replace(files, scaler=str(scaler_path), model=str(model_path))
        )
        == 10
    )


def test_loads_onnx_graph_as_scaler(spark, tmp_path):
    # This sample graph multiplies a 3x2 input (days x features) element-wise by the values 1 to 6.
    graph_path = pytest.importorskip("onnxruntime.datasets").get_example("mul_1.onnx")
    sum_predictor = DenseNetwork.linear([1] * 6, 0)
    model = Model("m", ("steps", "bmi"), (1, 1), (0, 0), 3, 10, predictor=sum_predictor)
    files = replace(export_model_files(spark, model, str(tmp_path)), scaler=graph_path)
    assert score_example(spark, files) == np.dot(
        [5000, 20, 6000, 20, 8000, 20], range(1, 7)
    )


def test_loads_json_forest_and_rejects_unknown_format(tmp_path):
    (tmp_path / "forest.json").write_text(json.dumps({"nodes": NODES}))
    assert loaders.load_json(tmp_path / "forest.json")(np.zeros((1, 2))) == [15]
    with pytest.raises(ValueError, match="give a loader"):
        loaders.get_loader("model.bin")


def test_import_error_names_missing_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "joblib", None)
    with pytest.raises(ImportError, match="needs joblib on the executors"):
        loaders.get_loader("scaler.z")("scaler.z")
