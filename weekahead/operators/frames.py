"""General DataFrame utilities shared by the other operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from weekahead.sources.shared import materialize

# Ordered steps mapping column names to SQL expressions. A step may reference columns from earlier steps.
Recipe = Sequence[Mapping[str, str]]

# Maximum row count for broadcasting a narrow summary table.
BROADCAST_ROW_LIMIT = 200_000


def with_columns(df: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: _column(expression) for name, expression in expressions.items()}
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], /, **expressions: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single global row."""
    return df.groupBy(*keys).agg(
        *(_column(expression, name) for name, expression in expressions.items())
    )


def merge_recipes(*recipes: Recipe) -> Recipe:
    """Merge recipes step by step so that their window functions share a pass."""
    return [
        {name: expression for step in steps for name, expression in step.items()}
        for steps in zip_longest(*recipes, fillvalue={})
    ]


def apply_recipes(df: DataFrame, *recipes: Recipe) -> DataFrame:
    """Add the columns defined by the recipes, skipping any that already exist."""
    existing_cols = set(df.columns)
    pending_recipes = [
        [
            new_cols
            for step in recipe
            if (
                new_cols := {
                    name: step[name] for name in step if name not in existing_cols
                }
            )
        ]
        for recipe in recipes
    ]
    for step in merge_recipes(*pending_recipes):
        df = df.selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in step.items())
        )
    return df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts highest by ``version_cols``.

    Spark plans this as a partial group limit: every task sends at most one row per key into the shuffle,
    so a hot key with millions of duplicates costs no more than any other.
    """
    newest_first = [f"{column} DESC" for column in version_cols]
    return (
        add_row_number(df, "recency", newest_first, within=keys)
        .filter("recency = 1")
        .drop("recency")
    )


def add_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ``order_by``. Omit ``within`` only for small model or feature summaries."""
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order_by)}) AS {output_col}",
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with each column's index in ``columns`` as ``slot`` alongside its ``value``.

    Grouping by ``slot`` summarises any number of columns in one pass with one small aggregate.
    """
    return df.selectExpr(
        *keep, f"posexplode(array({', '.join(columns)})) AS (slot, value)"
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back onto each row.

    The summary is counted and broadcast if small, so that a skewed group stays distributed across tasks.
    A larger summary uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    summary_df = materialize(summary_df)
    if summary_df.count() <= BROADCAST_ROW_LIMIT:
        summary_df = broadcast(summary_df)
    return df.join(summary_df, list(join_keys))


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work that AQE would coalesce into too few partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, with a minimum of one per core."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _column(expression: str | Column, name: str | None = None) -> Column:
    if isinstance(expression, str):
        return expr(f"{expression} AS {name}" if name else expression)
    return expression.alias(name) if name else expression
