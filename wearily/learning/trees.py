"""Train a random forest with Spark ML."""

from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.learning.examples import FAS_MIDPOINT
from wearily.models.registry import model_table
from wearily.sources.folders import checkpoint_dataframe, new_folder_path

# Bootstrap sampling runs per partition, so the partitioning must depend only on the data.
PARTITION_ROWS = 100_000

# Schema of the node data in a saved Spark ML forest.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, leftChild: int,
    rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def fit_forest(
    examples: DataFrame, name: str, n_trees: int = 30, max_depth: int = 6, seed: int = 0
) -> DataFrame:
    """Fit a random forest on all examples and return it in the model_nodes schema.

    Each tree is trained on a bootstrap sample with labels centred on their rounded mean, so a tree
    with an empty sample predicts that mean. With no examples, the forest is a single leaf that
    predicts the FAS midpoint.
    """
    spark = examples.sparkSession
    n_examples, mean_label = examples.agg(F.count("*"), F.avg("label")).first()
    if not n_examples:
        leaf = {"tree_no": 0, "node_no": 0, "leaf_value": FAS_MIDPOINT}
        return model_table(spark, "model_nodes", name, [leaf])
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.2",
        seed=seed,
    )
    # An integer offset keeps sums of integer labels exact, which preserves ties between splits.
    label_offset = round(mean_label)
    partitioned_df = examples.repartition(
        ceil(n_examples / PARTITION_ROWS), "survey_id"
    )
    training_df = partitioned_df.sortWithinPartitions("survey_id", "label").select(
        (F.col("label") - label_offset).alias("label"),
        array_to_vector("vector").alias("features"),
    )
    model_path = new_folder_path(spark, "forest")
    estimator.fit(checkpoint_dataframe(training_df)).write().save(model_path)
    node = F.col("nodeData")
    is_split = node["leftChild"] >= 0
    return (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{model_path}/data")
        .select(
            F.lit(name).alias("model_name"),
            F.col("treeID").alias("tree_no"),
            node["id"].alias("node_no"),
            F.when(is_split, node["split"]["featureIndex"]).alias("input_pos"),
            F.when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).alias(
                "threshold"
            ),
            F.when(is_split, node["leftChild"]).alias("left_node"),
            F.when(is_split, node["rightChild"]).alias("right_node"),
            F.when(~is_split, node["prediction"] + label_offset).alias("leaf_value"),
        )
    )
