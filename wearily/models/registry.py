"""Model registry backed by the four model tables in a folder.

The tables are either input tables or, in a folder written by ``save_model``, stored tables.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wearily.frames import create_small_df, union_by_name
from wearily.models.forest import TreeEnsemble
from wearily.models.network import DenseNetwork
from wearily.models.spec import Model, ModelInputs, Predictor
from wearily.sources.folders import Folder
from wearily.sources.stored import StoredTable
from wearily.sources.tables import SCHEMAS, read_table, table_path

# Coefficients loaded from tables are serialized with every task, so their count is capped.
# Larger models are supplied as files; see wearily.models.artifacts.
MAX_MODEL_ROWS = 500_000
MAX_MODEL_WEIGHTS = 4_000_000


def load_inputs(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[ModelInputs]:
    """Load features and scalers for the named models (default: all) from model_features only."""
    features = _collect_model_tables(spark, folder, ["model_features"], names)[
        "model_features"
    ]
    return [
        _build_model_inputs(name, features[name])
        for name in _resolve_model_names(names, features, folder)
    ]


def load_models(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    *,
    fitted: bool = True,
) -> list[Model]:
    """Load the named models, or all in alphabetical order, validating them before any data is read.

    With ``fitted=False`` predictors are not loaded; they aren't needed to determine which users
    can be scored.
    """
    table_names = [
        "model_configs",
        "model_features",
        *(["model_units"] if fitted else []),
    ]
    tables = _collect_model_tables(spark, folder, table_names, names)
    configs = {name: rows[0] for name, rows in tables["model_configs"].items()}
    names = _resolve_model_names(names, configs, folder)
    predictors = (
        _load_predictors(spark, folder, names, tables["model_units"]) if fitted else {}
    )
    return [
        Model(
            **vars(_build_model_inputs(name, tables["model_features"].get(name, []))),
            window_size=configs[name].window_size,
            max_data_staleness=configs[name].max_data_staleness,
            deep_learning=configs[name].deep_learning,
            predictor=predictors.get(name),
        )
        for name in names
    ]


def load_model(
    spark: SparkSession, folder: str, name: str, *, fitted: bool = True
) -> Model:
    """Load a single model; see ``load_models``."""
    return load_models(spark, folder, [name], fitted=fitted)[0]


def save_model(
    template: Model, name: str, coefficients: DataFrame, folder: str
) -> Model:
    """Save a fitted model to ``folder`` for the scoring jobs and return the reloaded model.

    ``coefficients`` holds its model_units or model_nodes rows. The features, scaler and window
    settings are copied from ``template``. Any existing model in the folder is overwritten.
    """
    spark = coefficients.sparkSession
    is_network = "weights" in coefficients.columns
    deep_learning = is_network and not coefficients.where("layer_no > 0").isEmpty()
    features = [
        {
            "feature_pos": position,
            "feature": feature,
            "scale_mul": mul,
            "scale_add": add,
        }
        for position, (feature, mul, add) in enumerate(template.scaler_terms)
    ]
    config = vars(template) | {"deep_learning": deep_learning}
    target, unused = (
        ("model_units", "model_nodes") if is_network else ("model_nodes", "model_units")
    )
    if (stale_table := StoredTable(spark, f"{folder}/{unused}")).exists():
        stale_table.replace(model_table(spark, unused, name, []))
    tables = {
        target: coefficients,
        "model_features": model_table(spark, "model_features", name, features),
        "model_configs": model_table(spark, "model_configs", name, [config]),
    }
    for table, df in tables.items():
        StoredTable(spark, f"{folder}/{table}").replace(df)
    return load_model(spark, folder, name)


def model_table(
    spark: SparkSession, table: str, name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from the rows of model ``name``."""
    return create_small_df(
        spark, [{"model_name": name, **row} for row in rows], SCHEMAS[table]
    )


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    if Folder(spark, table_path(folder, table)).exists():
        return read_table(spark, folder, table)
    stored = StoredTable(spark, f"{folder}/{table}")
    return (
        stored.read() if stored.exists() else create_small_df(spark, [], SCHEMAS[table])
    )


def _collect_model_tables(
    spark: SparkSession, folder: str, tables: list[str], names: Sequence[str] | None
) -> dict[str, dict[str, list[Row]]]:
    """Collect model table rows in one size-limited job, grouped by table and model name."""
    df = union_by_name(
        _read(spark, folder, t).withColumn("table", F.lit(t)) for t in tables
    )
    if names:
        df = df.where(F.col("model_name").isin(list(names)))
    rows = _apply_weight_limit(df.coalesce(1)).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS or any(row.too_heavy for row in rows):
        raise ValueError(
            "the model is too large to load from tables; supply it as a file"
        )
    rows_by_table: dict[str, dict[str, list[Row]]] = {table: {} for table in tables}
    for row in rows:
        rows_by_table[row.table].setdefault(row.model_name, []).append(row)
    return rows_by_table


def _apply_weight_limit(rows: DataFrame) -> DataFrame:
    """Add a ``too_heavy`` flag and null out oversized weights so they never reach the driver."""
    if "weights" not in rows.columns:
        return rows.withColumn("too_heavy", F.lit(False))
    n_weights = F.sum(F.array_size("weights")).over(Window.partitionBy("table"))
    flagged = rows.withColumn("too_heavy", n_weights > MAX_MODEL_WEIGHTS)
    return flagged.withColumn("weights", F.when(~F.col("too_heavy"), F.col("weights")))


def _resolve_model_names(
    names: Sequence[str] | None, known: Collection[str], folder: str
) -> Sequence[str]:
    if unknown := [name for name in names or () if name not in known]:
        raise ValueError(f"unknown models {unknown} in {folder}")
    if not known:
        raise ValueError(f"there are no models in {folder}")
    return names or sorted(known)


def _build_model_inputs(name: str, rows: list[Row]) -> ModelInputs:
    ordered = sorted(rows, key=lambda row: row.feature_pos)
    return ModelInputs(
        name,
        features=tuple(row.feature for row in ordered),
        scale_mul=tuple(row.scale_mul for row in ordered),
        scale_add=tuple(row.scale_add for row in ordered),
    )


def _load_predictors(
    spark: SparkSession, folder: str, names: Sequence[str], units: dict[str, list[Row]]
) -> dict[str, Predictor]:
    """Build a network for each model that has units, and a tree ensemble for each of the others."""
    predictors: dict[str, Predictor] = {
        n: DenseNetwork.from_units(u) for n, u in units.items()
    }
    if forest_names := [name for name in names if name not in predictors]:
        nodes = _collect_model_tables(spark, folder, ["model_nodes"], forest_names)[
            "model_nodes"
        ]
        predictors |= {
            name: TreeEnsemble.from_nodes(rows) for name, rows in nodes.items()
        }
    if unfitted := [name for name in names if name not in predictors]:
        raise ValueError(f"models {unfitted} have neither units nor nodes")
    return predictors
