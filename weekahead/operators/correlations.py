"""Pearson correlations of features with a target and with each other."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from weekahead.errors import MissingInputError
from weekahead.functions.aggregates import correlation, has_multiple_values
from weekahead.functions.text import string_array_literal
from weekahead.operators.frames import aggregate, unpivot_columns, add_row_number
from weekahead.operators.matrices import triangular_factor
from weekahead.operators.samples import Samples
from weekahead.sources.tables import create_small_dataframe
from weekahead.study import LABEL_COLUMN

# Without a label column, the target is the first numeric column whose name contains one of these substrings.
TARGET_HINTS = ("target", "return")


def infer_target_and_features(df: DataFrame) -> tuple[str, list[str]]:
    """Return the inferred numeric target column and the remaining numeric columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    candidates = [
        name
        for name in numeric_cols
        if any(hint in name.lower() for hint in TARGET_HINTS)
    ]
    if not candidates:
        raise MissingInputError(
            f"none of the numeric columns {numeric_cols} looks like a target"
        )
    target = LABEL_COLUMN if LABEL_COLUMN in candidates else candidates[0]
    return target, [name for name in numeric_cols if name != target]


def correlate_with_target(
    df: DataFrame, target: str, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Correlate each feature with the target per group, using rows where neither is null.

    Undefined correlations (fewer than two pairs, or either side constant) are omitted.
    """
    pairs_df = unpivot_columns(
        df.filter(f"{target} IS NOT NULL"), features, keep=(*group_cols, target)
    ).filter("value IS NOT NULL")
    corr_df = aggregate(
        pairs_df,
        [*group_cols, "slot"],
        pair_count="count(*)",
        correlation=correlation("value", target),
    )
    return corr_df.filter("correlation IS NOT NULL").selectExpr(
        *group_cols,
        f"{string_array_literal(features)}[slot] AS feature_name",
        "pair_count",
        "correlation",
    )


def rank_correlations(
    corr_df: DataFrame, group_cols: Sequence[str] = (), decimals: int = 9
) -> DataFrame:
    """Add ``corr_rank`` by descending correlation, rounded so that near ties are broken by feature name."""
    return add_row_number(
        corr_df,
        "corr_rank",
        [f"round(correlation, {decimals}) DESC", "feature_name"],
        group_cols,
    )


def select_extreme_correlations(
    corr_df: DataFrame,
    group_cols: Sequence[str] = (),
    top_n: int = 10,
    decimals: int = 6,
) -> DataFrame:
    """Return the highest (side 'top') and lowest ('bottom') correlations per group. The two sides may overlap."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    ranked_df = rank_correlations(corr_df, group_cols, decimals).selectExpr(
        "*", f"count(*) OVER ({partition_clause}) AS size"
    )
    stacked_df = ranked_df.selectExpr(
        *group_cols,
        "stack(2, 'top', corr_rank, 'bottom', int(size + 1 - corr_rank)) AS (side, side_rank)",
        "feature_name",
        "pair_count",
        "correlation",
    )
    return stacked_df.filter(f"side_rank <= {top_n}")


def strongest_correlation_matrix(samples: Samples, top_n: int = 20) -> DataFrame:
    """Compute the training-set correlation matrix of the label and its ``top_n`` most strongly correlated features."""
    train_df = samples.subset("train")
    schema = "feature_a string, feature_b string, correlation double"
    if not train_df.selectExpr(has_multiple_values(LABEL_COLUMN)).first()[0]:
        return create_small_dataframe(train_df.sparkSession, [], schema)

    z_scores = samples.scale.standard_scores()
    features = [
        name
        for name, stddev in zip(samples.features, samples.scale.deviations)
        if stddev
    ]
    # Factoring out a leading column of ones centres the remaining columns.
    centred = triangular_factor(
        train_df, ["1D", *(z_scores[name] for name in features), LABEL_COLUMN]
    )[1:, 1:]
    normalized = centred / np.linalg.norm(centred, axis=0)
    matrix = np.clip(normalized.T @ normalized, -1, 1)
    np.fill_diagonal(matrix, 1)

    ranked_indices = sorted(
        range(len(features)), key=lambda i: (-round(abs(matrix[i, -1]), 9), features[i])
    )
    selected = {
        **{features[i]: i for i in ranked_indices[:top_n]},
        LABEL_COLUMN: len(features),
    }
    entries = [
        (a, b, float(matrix[row, column]))
        for a, row in selected.items()
        for b, column in selected.items()
    ]
    return create_small_dataframe(train_df.sparkSession, entries, schema)
