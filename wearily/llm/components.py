"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearily.llm.tables import stored


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``high`` and ``low`` with ``low < high``. Two steps alternate until each
    component is a star around its root, which takes a logarithmic number of passes: replace each
    edge's ``low`` with that node's smallest lower neighbour, then connect each node's lower
    neighbours to the smallest of them. Edges are partitioned only by ``high``, so a large star
    never skews a single task, and adaptive query execution can split the join on ``low``.
    """
    high_window = Window.partitionBy("high")
    min_neighbour = F.min("low").over(high_window)
    while True:
        flagged_edges = edges.distinct().withColumn(
            "is_least", F.col("low") == min_neighbour
        )
        stored_edges = stored(flagged_edges, "component-links")
        parents = stored_edges.where("is_least").select(
            F.col("high").alias("low"), F.col("low").alias("lower")
        )
        joined_edges = stored_edges.join(parents, "low", "left")
        if joined_edges.where(~F.col("is_least") | F.isnotnull("lower")).isEmpty():
            return stored_edges.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
        shortcut_edges = joined_edges.select(
            "high", F.coalesce("lower", "low").alias("low")
        )
        edges = shortcut_edges.withColumn("least", min_neighbour).select(
            F.coalesce(F.nullif(F.col("low"), F.col("least")), "high").alias("high"),
            F.col("least").alias("low"),
        )
