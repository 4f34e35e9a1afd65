"""Loaders for fitted artifacts that are supplied as files.

A loader takes the path of a local copy of the file and returns a function from a matrix to a
matrix. It runs on the executors, so the library that it imports is needed only there, and only
if that format is used.
"""

import importlib
import json
import os
import pickle
from collections.abc import Callable
from types import ModuleType

import numpy as np

from wearily.models.batches import MatrixFunction
from wearily.models.forest import TreeEnsemble
from wearily.models.network import DenseNetwork

Loader = Callable[[str], MatrixFunction]


def load_json(path: str) -> MatrixFunction:
    """Load a JSON scaler (``scale_mul`` and ``scale_add``) or model (``units`` or ``nodes`` with
    the model table schema). Models compute in the precision of their input."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if "scale_mul" in content:
        mul = np.array(content["scale_mul"])
        add = np.array(content["scale_add"])
        return lambda inputs: inputs * mul + add
    if "units" in content:
        model = DenseNetwork.from_units(content["units"])
    else:
        model = TreeEnsemble.from_nodes(content["nodes"])
    return model.outputs


def load_pickle(path: str) -> MatrixFunction:
    """Load a pickled estimator or scaler and return ``predict``, falling back to ``transform``.

    Unpickling can execute arbitrary code, so only load trusted files.
    """
    with open(path, "rb") as file:
        return _get_inference_method(pickle.load(file))


def load_joblib(path: str) -> MatrixFunction:
    """Load a joblib-serialized estimator or scaler; see :func:`load_pickle`. Requires joblib."""
    return _get_inference_method(_import_runtime("joblib").load(path))


def load_onnx(path: str) -> MatrixFunction:
    """Load an ONNX graph, mapping its first input to its first output. Requires onnxruntime."""
    onnxruntime = _import_runtime("onnxruntime")
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        path, options, providers=["CPUExecutionProvider"]
    )
    input_spec = session.get_inputs()[0]
    dtype = np.float64 if input_spec.type == "tensor(double)" else np.float32
    return lambda inputs: session.run(None, {input_spec.name: inputs.astype(dtype)})[0]


LOADERS_BY_SUFFIX: dict[str, Loader] = {
    ".json": load_json,
    ".joblib": load_joblib,
    ".pkl": load_pickle,
    ".z": load_joblib,
    ".onnx": load_onnx,
}


def get_loader(path: str) -> Loader:
    """Return the loader registered for the file's extension."""
    suffix = os.path.splitext(path)[1].lower()
    if suffix not in LOADERS_BY_SUFFIX:
        raise ValueError(
            f"give a loader for {path}; known suffixes are {list(LOADERS_BY_SUFFIX)}"
        )
    return LOADERS_BY_SUFFIX[suffix]


def _get_inference_method(estimator: object) -> MatrixFunction:
    return estimator.predict if hasattr(estimator, "predict") else estimator.transform


def _import_runtime(name: str) -> ModuleType:
    try:
        return importlib.import_module(name)
    except ImportError as error:
        raise ImportError(f"this file format needs {name} on the executors") from error
