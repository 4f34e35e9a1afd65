"""Models that the caller supplies as four files: scaler, model, feature list and parameters."""

import csv
import json
import os
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DoubleType, FloatType

from wearily.catalog import resolve_feature_name
from wearily.models.batches import MatrixFunction, map_vectors
from wearily.models.forest import TreeEnsemble
from wearily.models.loaders import Loader, get_loader
from wearily.models.spec import Model
from wearily.sources.folders import Folder, split_file_path, new_folder_path


@dataclass(frozen=True)
class ModelFiles:
    """Paths to a model's files, on any file system accessible to Spark.

    Attributes:
        scaler: A fitted scaler that maps a (days, features) matrix to one of the same shape.
        model: A fitted model that maps a matrix of input vectors to one score per row.
        features: A headerless CSV file whose first column lists the features in order.
        parameters: A JSON object with window_size, max_data_staleness and deep_learning.
        scaler_loader: Loader for the scaler; inferred from the file extension by default.
        model_loader: Loader for the model; inferred from the file extension by default.
    """

    scaler: str
    model: str
    features: str
    parameters: str
    scaler_loader: Loader | None = None
    model_loader: Loader | None = None


@dataclass(frozen=True)
class ShippedArtifact:
    """A file that Spark copies once to each executor, with the loader that reads it."""

    name: str
    loader: Loader

    @classmethod
    def ship(
        cls, spark: SparkSession, path: str, loader: Loader | None
    ) -> "ShippedArtifact":
        """Distribute a snapshot under a unique name, since Spark never refreshes an added file."""
        loader = loader or get_loader(path)
        name = uuid.uuid4().hex + os.path.splitext(path)[1]
        snapshot_folder = Folder(spark, new_folder_path(spark, "artifact"))
        snapshot_folder.copy_from(*split_file_path(spark, path), name)
        spark.sparkContext.addFile(snapshot_folder.child(name))
        return cls(name, loader)

    def load(self) -> MatrixFunction:
        """Load the artifact from the executor's local copy."""
        return self.loader(SparkFiles.get(self.name))


@dataclass(frozen=True)
class ArtifactPredictor:
    """Predictor that applies a scaler artifact per day, then scores with a model artifact."""

    scaler: ShippedArtifact
    model: ShippedArtifact
    n_features: int
    single_precision: bool = False

    def check_width(self, width: int) -> None:
        """Raise ValueError unless ``width`` is a multiple of the feature count.

        The artifacts are opaque, so their own input shapes can't be validated.
        """
        if width % self.n_features:
            raise ValueError(
                f"{width} inputs are no whole days of {self.n_features} features"
            )

    def predict(self, vectors: Column) -> Column:
        """Return the model's first output per unscaled vector, loading the files once per task."""
        result_type = FloatType() if self.single_precision else DoubleType()
        return map_vectors(vectors, self._load, result_type)

    def _load(self) -> MatrixFunction:
        scale = self.scaler.load()
        score = self.model.load()
        dtype = np.float32 if self.single_precision else np.float64

        def predict_batch(inputs: np.ndarray) -> np.ndarray:
            scaled_days = scale(inputs.reshape(-1, self.n_features).copy())
            vectors = np.asarray(scaled_days, dtype=dtype).reshape(len(inputs), -1)
            return np.asarray(score(vectors), dtype=dtype).reshape(len(inputs), -1)[
                :, 0
            ]

        return predict_batch


def load_model_files(
    spark: SparkSession,
    files: ModelFiles,
    single_precision: bool = False,
    any_field: bool = False,
) -> Model:
    """Load a model from its files and validate it before any data is read.

    Features may be named by their JSON paths, as in ``levels.summary.deep.minutes``; for
    ``any_field`` see :func:`resolve_feature_name`. With ``single_precision``, vectors are scaled in
    double precision and then cast to float32 for the model.
    """
    parameters = json.loads(_read_text(spark, files.parameters))
    if missing_keys := {"window_size", "max_data_staleness"} - parameters.keys():
        raise ValueError(f"{files.parameters} lacks {sorted(missing_keys)}")
    rows = csv.reader(_read_text(spark, files.features).splitlines())
    raw_names = [row[0].strip() for row in rows if row and row[0].strip()]
    features = tuple(
        resolve_feature_name(raw_name, any_field) for raw_name in raw_names
    )
    return Model(
        name=os.path.splitext(os.path.basename(files.model))[0],
        features=features,
        scale_mul=(1.0,) * len(features),
        scale_add=(0.0,) * len(features),
        window_size=parameters["window_size"],
        max_data_staleness=parameters["max_data_staleness"],
        deep_learning=single_precision or bool(parameters.get("deep_learning")),
        predictor=ArtifactPredictor(
            ShippedArtifact.ship(spark, files.scaler, files.scaler_loader),
            ShippedArtifact.ship(spark, files.model, files.model_loader),
            len(features),
            single_precision,
        ),
    )


def export_model_files(spark: SparkSession, model: Model, path: str) -> ModelFiles:
    """Export a model from the model tables to standalone files in a new folder."""
    folder = Folder(spark, path)
    predictor = model.predictor
    is_forest = isinstance(predictor, TreeEnsemble)
    coefficients = (
        {"nodes": predictor.nodes()} if is_forest else {"units": predictor.units()}
    )
    parameters = {
        "window_size": model.window_size,
        "max_data_staleness": model.max_data_staleness,
        "deep_learning": model.deep_learning,
    }
    contents = {
        "scaler.json": json.dumps(
            {"scale_mul": model.scale_mul, "scale_add": model.scale_add}
        ),
        "model.json": json.dumps(coefficients),
        "features.csv": "".join(f"{name}\n" for name in model.features),
        "parameters.json": json.dumps(parameters),
    }
    for name, text in contents.items():
        folder.write_text(name, text)
    return ModelFiles(*map(folder.child, contents))


def _read_text(spark: SparkSession, path: str) -> str:
    folder, name = split_file_path(spark, path)
    return folder.read_text(name).removeprefix("\N{BYTE ORDER MARK}")
