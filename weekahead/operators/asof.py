"""Backward as-of joins: each left row gets all values of the latest right row on or before its date, or nulls if none.

Both joins require non-null dates and at most one right row per series and date. Neither uses a range join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from weekahead.functions.dates import Period, date_literal
from weekahead.functions.windows import TimeSeriesWindow
from weekahead.operators.frames import BROADCAST_ROW_LIMIT, aggregate, union_all


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_date: str,
    right_date: str,
    period: Period | None = None,
) -> DataFrame:
    """As-of join a single time series shared by all left rows.

    The series is expanded to one row per calendar day and equi-joined. ``period`` must cover its dates
    and is computed if omitted. Its length determines the calendar size. Unless it spans centuries, the
    calendar is broadcast to avoid shuffling the left side.
    """
    period = period or _get_date_range(right_df, right_date)
    last_day = date_literal(period.last if period else None)
    next_date = TimeSeriesWindow((), right_date).lead(right_date)
    intervals_df = right_df.selectExpr(
        "*", f"coalesce(date_sub({next_date}, 1), {last_day}) AS valid_until"
    )
    calendar_df = intervals_df.selectExpr(
        "*", f"explode(sequence({right_date}, valid_until)) AS calendar_day"
    )
    can_broadcast = not period or period.days <= BROADCAST_ROW_LIMIT
    calendar_df = broadcast(calendar_df) if can_broadcast else calendar_df.hint("merge")
    joined_df = left_df.join(
        calendar_df, expr(f"least({left_date}, {last_day}) = calendar_day"), "left"
    )
    return joined_df.drop("valid_until", "calendar_day")


def asof_join_by_key(
    left_df: DataFrame, right_df: DataFrame, window: TimeSeriesWindow, right_date: str
) -> DataFrame:
    """As-of join one right series of any size per key, using a union and a forward fill in a single shuffle."""
    value_cols = [
        name for name in right_df.columns if name not in (*window.keys, right_date)
    ]
    updates_df = right_df.selectExpr(
        *window.keys,
        f"{right_date} AS {window.order}",
        f"struct({', '.join(value_cols)}) AS right_row",
    )
    updates_first = TimeSeriesWindow(window.keys, f"{window.order}, right_row IS NULL")
    merged_df = union_all([left_df, updates_df]).selectExpr(
        "*", f"{updates_first.carry_forward('right_row')} AS in_force"
    )
    return merged_df.filter("right_row IS NULL").selectExpr(
        *left_df.columns, "in_force.*"
    )


def _get_date_range(df: DataFrame, date_col: str) -> Period | None:
    first, last = aggregate(
        df, [], first_date=f"min({date_col})", last_date=f"max({date_col})"
    ).first()
    return Period(first, last) if first else None
