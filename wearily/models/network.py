"""Dense neural networks. A linear model is a network with one unit."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wearily.models.batches import map_vectors

RELU = "relu"
IDENTITY = "identity"


class Layer(NamedTuple):
    """A dense layer. ``weights`` has shape (inputs, units), and ``relu`` is a boolean mask of the
    units with ReLU activation."""

    weights: np.ndarray
    biases: np.ndarray
    relu: np.ndarray


@dataclass(frozen=True, eq=False)
class DenseNetwork:
    """A feedforward network of dense layers with a single output unit."""

    layers: tuple[Layer, ...]

    @classmethod
    def linear(cls, weights: Iterable[float], intercept: float) -> "DenseNetwork":
        """Build the linear model ``intercept + dot(weights, inputs)``."""
        weight_matrix = np.array(list(weights), dtype=float).reshape(-1, 1)
        return cls(
            (Layer(weight_matrix, np.array([float(intercept)]), np.array([False])),)
        )

    @classmethod
    def from_units(cls, units: Iterable[Row | dict]) -> "DenseNetwork":
        """Build a network from rows with the model_units schema, in any order."""
        ordered = sorted(units, key=lambda unit: (unit["layer_no"], unit["unit_no"]))
        if unknown := {unit["activation"] for unit in ordered} - {RELU, IDENTITY}:
            raise ValueError(f"unknown activations {sorted(unknown)}")
        layers = [
            list(layer) for _, layer in groupby(ordered, lambda unit: unit["layer_no"])
        ]
        return cls(
            tuple(
                Layer(
                    np.array([unit["weights"] for unit in layer], dtype=float).T.copy(),
                    np.array([unit["bias"] for unit in layer], dtype=float),
                    np.array([unit["activation"] == RELU for unit in layer]),
                )
                for layer in layers
            )
        )

    def units(self) -> list[dict]:
        """Serialize the network to rows with the model_units schema, excluding model_name."""
        return [
            {
                "layer_no": layer_no,
                "unit_no": unit_no,
                "weights": layer.weights[:, unit_no].tolist(),
                "bias": float(bias),
                "activation": RELU if layer.relu[unit_no] else IDENTITY,
            }
            for layer_no, layer in enumerate(self.layers)
            for unit_no, bias in enumerate(layer.biases)
        ]

    def check_width(self, width: int) -> None:
        """Raise ValueError unless the layer shapes map ``width`` inputs to one output."""
        actual = [width, *(layer.weights.shape[1] for layer in self.layers)]
        expected = [*(layer.weights.shape[0] for layer in self.layers), 1]
        if not self.layers or actual != expected:
            raise ValueError(
                f"the layers need widths {expected} but are given {actual}"
            )

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass in the dtype of ``inputs`` and return one output per row."""
        activations = inputs
        for weights, biases, relu in self.layers:
            # Unlike BLAS, einsum gives identical results regardless of a row's batch position.
            activations = np.einsum(
                "ri,iu->ru", activations, weights.astype(inputs.dtype)
            )
            activations += biases.astype(inputs.dtype)
            np.maximum(activations, 0, out=activations, where=relu)
        return activations[:, 0]

    def predict(self, vectors: Column) -> Column:
        """Return the prediction for each vector. Linear models run entirely in the JVM."""
        if len(self.layers) > 1 or self.layers[0].relu.any():
            return map_vectors(vectors, lambda: self.outputs, DoubleType())
        weights, biases, _ = self.layers[0]
        terms = F.zip_with(vectors, F.lit(weights[:, 0].tolist()), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(float(biases[0])), lambda acc, term: acc + term)
