"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which is partially aggregated, and a join, whose skewed partitions Spark splits. No
task needs all the neighbours of a node, and the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from weekahead.llm.staging import stage, with_group_aggregates


def connected_components(pairs: DataFrame, staging_dir: str) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, the smallest connected node. Roots are omitted."""
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high != low")
    edges = stage(edges, staging_dir)
    while not _is_forest_of_stars(edges):
        edges = stage(
            _small_star(_large_star(edges, staging_dir), staging_dir), staging_dir
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Replace the low endpoint of each edge with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return edges.join(stage(min_neighbours, staging_dir), "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges = with_group_aggregates(
        edges, ["high"], staging_dir, F.min("low").alias("smallest")
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return edges.select(new_high.alias("high"), col("smallest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: the high endpoint of every edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
