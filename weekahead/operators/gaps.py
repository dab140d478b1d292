"""Detect and fill missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weekahead.functions.numeric import finite_or_default
from weekahead.functions.windows import TimeSeriesWindow
from weekahead.operators.frames import with_columns


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with nulls."""
    return with_columns(df, **{name: finite_or_default(name) for name in columns})


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    window: TimeSeriesWindow,
    backfill: bool = True,
) -> DataFrame:
    """Forward-fill nulls within each series. With ``backfill``, fill leading nulls with the first non-null value."""
    fill = window.fill if backfill else window.carry_forward
    return with_columns(df, **{name: fill(name) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    # Avoid dropna: the optimizer duplicates its single predicate for every combination of column aliases.
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing null, non-finite and non-numeric values with 0."""
    cast_exprs = {name: f"coalesce(try_cast({name} AS DOUBLE), 0D)" for name in columns}
    # x - x is 0 for finite x and NaN otherwise. This generates less code than comparing x with infinity.
    return with_columns(
        df, **{name: f"nanvl({x} - ({x} - {x}), 0D)" for name, x in cast_exprs.items()}
    )


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and the model's features in the expected order, defaulting missing feature columns to 0."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *keep,
        *(name if name in existing_cols else f"0D AS {name}" for name in features),
    )
