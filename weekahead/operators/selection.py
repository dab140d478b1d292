"""Exact order statistics and quantiles for groups of any size, without sorting a group or moving it to one partition.

Each target rank starts with a bracket (search interval) from its group's minimum to its maximum. An iteration splits
every unresolved bracket into equal-width buckets and counts the rows in each, using map-side aggregation. The bracket
then narrows to the minimum and maximum of the bucket containing the rank, until the two are equal. Rows outside all
brackets are pruned, so few remain after the first iteration, and a billion rows usually take three or four iterations.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from weekahead.errors import JobError
from weekahead.functions.numeric import is_finite
from weekahead.operators.frames import aggregate, join_summary, with_columns
from weekahead.sources.shared import materialize

NUM_BUCKETS = 4096

_BRACKET_KEY = ["grouped", "low", "high"]
# A number with this many digits, multiplied by any row count, still fits in a Spark decimal.
_QUANTILE_DIGITS = 18


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks_expr: str,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return each group's ``value_count`` and ``ordered``, a map from each requested ascending rank to its value.

    ``ranks_expr`` is an array expression of 0-based ranks over ``value_count``. Non-finite values are ignored, and
    groups with no finite values are omitted. ``df`` is scanned three times, so it should be materialized.
    """
    candidates = df.filter(is_finite(column)).selectExpr(
        f"struct({', '.join(keys)}) AS grouped", f"double({column}) AS value"
    )
    group_bounds = aggregate(
        candidates,
        ["grouped"],
        value_count="count(*)",
        low="min(value)",
        high="max(value)",
    )
    # ``rest`` is the target's 0-based rank within its current bracket.
    targets = group_bounds.selectExpr(
        "*", f"explode(array_distinct({ranks_expr})) AS place"
    ).selectExpr("*", "place AS rest")
    targets = materialize(targets.filter("place BETWEEN 0 AND value_count - 1"))
    is_first_iteration = True
    while not (
        brackets := targets.filter("low < high").select(_BRACKET_KEY).distinct()
    ).isEmpty():
        in_range_df = join_summary(candidates, brackets, ["grouped"]).filter(
            "value BETWEEN low AND high"
        )
        if not is_first_iteration:
            in_range_df = materialize(in_range_df)
            candidates = in_range_df.select("grouped", "value")
        targets = materialize(_narrow_brackets(targets, in_range_df, num_buckets))
        is_first_iteration = False
    stats_df = aggregate(
        targets,
        ["grouped", "value_count"],
        ordered="map_from_entries(collect_list(struct(place, low)))",
    )
    return stats_df.select("grouped.*", "value_count", "ordered")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return each group's ``value_count``, named quantiles and ``<name>_floor``, the value at the rounded-down rank.

    A quantile lies at rank ``probability * (value_count - 1)`` and is linearly interpolated. Probabilities are
    treated as exact decimals, to 18 places, so that floating-point error cannot shift a rank.
    """
    quantile_exprs, rank_exprs = {}, []
    for name, probability in probabilities.items():
        if not 0 <= probability <= 1:
            raise JobError(f"the share of {name} must be from 0 to 1")
        numerator, denominator = round(
            Fraction(str(probability)), _QUANTILE_DIGITS
        ).as_integer_ratio()
        scaled_rank = f"((value_count - 1) * {numerator}BD)"
        rank_exprs += [
            f"{scaled_rank} div {denominator}",
            f"({scaled_rank} + {denominator - 1}) div {denominator}",
        ]
        low, high = (f"ordered[{rank}]" for rank in rank_exprs[-2:])
        quantile_exprs |= {
            name: f"{low} + {scaled_rank} % {denominator} / {denominator}D * ({high} - {low})",
            f"{name}_floor": low,
        }
    stats_df = order_statistics(
        df, keys, column, f"array({', '.join(rank_exprs)})", num_buckets
    )
    return with_columns(stats_df, **quantile_exprs).drop("ordered")


def _narrow_brackets(
    targets: DataFrame, in_range_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Narrow each bracket to the bucket containing its rank. The maximum gets its own bucket to guarantee progress."""
    # Halve the operands first, since the difference between two doubles can overflow.
    position = "coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0D)"
    bucketed_df = with_columns(
        in_range_df,
        cell=f"IF(value = high, {num_buckets + 1}, floor({num_buckets} * {position}))",
    )
    histogram = aggregate(
        bucketed_df,
        [*_BRACKET_KEY, "cell"],
        size="count(*)",
        least="min(value)",
        greatest="max(value)",
    )
    cumulative_df = with_columns(
        histogram,
        before=f"sum(size) OVER (PARTITION BY {', '.join(_BRACKET_KEY)} ORDER BY cell) - size",
    )
    target_buckets = targets.join(cumulative_df, _BRACKET_KEY, "left").filter(
        "low = high OR rest BETWEEN before AND before + size - 1"
    )
    update_exprs = {
        "low": "coalesce(least, low)",
        "high": "coalesce(greatest, high)",
        "rest": "rest - coalesce(before, 0)",
    }
    return with_columns(target_buckets, **update_exprs).select(targets.columns)
