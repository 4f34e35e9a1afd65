"""Ensembles of regression trees whose predictions are averaged."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.types import ArrayType, DoubleType

from wearily.models.batches import map_vectors

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in parallel arrays.

    A split goes left if its input is at most its threshold, and right otherwise. The output is the
    mean of the leaf values reached, excluding trees with a missing node on the decision path.
    """

    roots: np.ndarray
    is_split: np.ndarray
    input_pos: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Iterable[Row | dict]) -> "TreeEnsemble":
        """Build an ensemble from rows with the model_nodes schema, in any order."""
        ordered = sorted(nodes, key=lambda node: (node["tree_no"], node["node_no"]))
        index = {
            (node["tree_no"], node["node_no"]): i for i, node in enumerate(ordered)
        }
        # Missing children point to an extra sentinel leaf that has no value.
        sentinel = len(ordered)

        def get_field_values(field: str) -> np.ndarray:
            return np.array([*(node[field] for node in ordered), None], dtype=float)

        def get_children(side: str) -> np.ndarray:
            children = (
                index.get((node["tree_no"], node[side]), sentinel) for node in ordered
            )
            return np.array([*children, sentinel])

        is_split = np.array([*(node["leaf_value"] is None for node in ordered), False])
        input_pos = get_field_values("input_pos")
        left = get_children("left_node")
        right = get_children("right_node")
        threshold = np.where(np.isnan(input_pos), np.nan, get_field_values("threshold"))
        incomplete = is_split & (
            np.isnan(threshold) | (left == sentinel) | (right == sentinel)
        )
        if incomplete.any():
            log.warning(
                "%d of %d tree nodes are incomplete", incomplete.sum(), len(ordered)
            )
        return cls(
            roots=np.array(
                [i for (_, node_no), i in index.items() if node_no == 0], dtype=int
            ),
            is_split=is_split,
            input_pos=np.nan_to_num(input_pos).astype(int),
            threshold=threshold,
            left=left,
            right=right,
            leaf_value=get_field_values("leaf_value"),
        )

    def nodes(self) -> list[dict]:
        """Serialize the ensemble to rows with the model_nodes schema, excluding model_name."""
        sentinel = len(self.is_split) - 1

        def serialize_node(i: int, root: int) -> dict:
            split = {
                "input_pos": int(self.input_pos[i]),
                "threshold": (
                    None if np.isnan(self.threshold[i]) else float(self.threshold[i])
                ),
                "left_node": (
                    None if self.left[i] == sentinel else int(self.left[i] - root)
                ),
                "right_node": (
                    None if self.right[i] == sentinel else int(self.right[i] - root)
                ),
            }
            if self.is_split[i]:
                return split | {"leaf_value": None}
            return dict.fromkeys(split) | {"leaf_value": float(self.leaf_value[i])}

        return [
            {"tree_no": tree_no, "node_no": i - root, **serialize_node(i, root)}
            for tree_no, (root, end) in enumerate(
                pairwise([*self.roots.tolist(), sentinel])
            )
            for i in range(root, end)
        ]

    def check_width(self, width: int) -> None:
        """Raise ValueError if the ensemble is empty, cyclic or indexes outside ``width`` inputs."""
        if (
            not len(self.roots)
            or self.input_pos.min() < 0
            or self.input_pos.max() >= width
        ):
            raise ValueError(f"the trees don't fit input vectors of length {width}")
        self.depth()

    def depth(self) -> int:
        """Return the maximum number of splits between a root and a leaf."""
        level = self.roots
        for depth in range(len(self.is_split)):
            splits = level[self.is_split[level]]
            if not len(splits):
                return depth
            level = np.union1d(self.left[splits], self.right[splits])
        raise ValueError("the nodes of a tree form a cycle")

    def answers(self, inputs: np.ndarray) -> np.ma.MaskedArray:
        """Return each tree's prediction for each input row, using a vectorized traversal."""
        nodes = np.tile(self.roots, (len(inputs), 1))
        for _ in range(self.depth()):
            values = np.take_along_axis(inputs, self.input_pos[nodes], axis=1)
            child = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
            nodes = np.where(self.is_split[nodes], child, nodes)
        return np.ma.masked_invalid(self.leaf_value[nodes])

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Return the mean tree prediction for each row of ``inputs``."""
        return self.answers(inputs).mean(axis=1)

    def predict(self, vectors: Column) -> Column:
        """Return the mean tree prediction for each vector."""
        return map_vectors(vectors, lambda: self.outputs, DoubleType())

    def predict_with_range(self, vectors: Column) -> Column:
        """Return an array of the mean, minimum and maximum tree prediction for each vector."""

        def summarize_predictions(inputs: np.ndarray) -> np.ndarray:
            predictions = self.answers(inputs)
            return np.ma.column_stack(
                [predictions.mean(1), predictions.min(1), predictions.max(1)]
            )

        return map_vectors(
            vectors, lambda: summarize_predictions, ArrayType(DoubleType())
        )
