"""Ordered, non-random splits of labelled weeks into train, validation and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from weekahead.functions.aggregates import first_non_null, last_non_null
from weekahead.functions.dates import date_literal
from weekahead.functions.numeric import double
from weekahead.functions.windows import WEEKLY_WINDOW, TimeSeriesWindow
from weekahead.operators.frames import aggregate, unpivot_columns, with_columns
from weekahead.sources.shared import materialize

TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.2


@dataclass(frozen=True)
class WeekCounts:
    """Row counts per week, in week order. The size is bounded by the number of weeks, not the number of tickers."""

    weeks: tuple[date, ...]
    counts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "WeekCounts":
        week_counts = sorted(df.groupBy("week_end").count().collect())
        return cls(
            tuple(week for week, _ in week_counts),
            tuple(count for _, count in week_counts),
        )

    def last_week_within(self, fraction: float) -> date | None:
        """Return the last week whose cumulative row count is at most ``fraction`` of the total, or None."""
        limit = sum(self.counts) * fraction
        return max(
            (
                week
                for week, running_count in zip(self.weeks, accumulate(self.counts))
                if running_count <= limit
            ),
            default=None,
        )

    def split_name(
        self, train_frac: float = TRAIN_FRACTION, val_frac: float = VALIDATION_FRACTION
    ) -> str:
        """Return a SQL expression that assigns a row to a split by its week."""
        return _split_name_expr(
            "week_end",
            date_literal(self.last_week_within(train_frac)),
            date_literal(self.last_week_within(train_frac + val_frac)),
        )


def split_by_time(
    df: DataFrame,
    train_frac: float = TRAIN_FRACTION,
    val_frac: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split_name`` so that the splits are chronological and share no week."""
    return with_columns(
        df, split_name=WeekCounts.of(df).split_name(train_frac, val_frac)
    )


def split_by_position(
    stacked_df: DataFrame,
    train_frac: float = TRAIN_FRACTION,
    val_frac: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split_name`` using the row positions from :func:`stack_tickers`. The splits may overlap in time."""
    cutoffs = (
        f"stack_size * {double(fraction)}"
        for fraction in (train_frac, train_frac + val_frac)
    )
    return with_columns(
        stacked_df, split_name=_split_name_expr("stack_position", *cutoffs)
    )


def stack_tickers(
    df: DataFrame, ticker_order: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Concatenate the tickers' weekly series into one logical series, without a global sort.

    Adds ``stack_position`` (1-based) and ``stack_size``. Null features are forward-filled, even across ticker
    boundaries, and leading nulls are backfilled. ``ticker_order`` names sort columns that are constant
    per ticker; the ticker itself breaks ties.
    """
    ticker_prefixes = _prefix_scan_tickers(df, (*ticker_order, "ticker"), features)
    fill_exprs = {
        name: f"coalesce({WEEKLY_WINDOW.carry_forward(name)}, opening_values[{index}].value)"
        for index, name in enumerate(features)
    }
    position_expr = f"rows_before + {WEEKLY_WINDOW.position()}"
    stacked_df = with_columns(
        df.join(ticker_prefixes, "ticker"), stack_position=position_expr, **fill_exprs
    )
    return stacked_df.drop("rows_before", "opening_values")


def _prefix_scan_tickers(
    df: DataFrame, order_by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each ticker's row offset in the stacked series and the initial fill value of each feature.

    This is a two-level prefix scan. Tickers are range-partitioned into blocks that are scanned in parallel;
    only one summary row per block and feature is then scanned across blocks.
    """
    ticker_stats = aggregate(
        unpivot_columns(df, features, keep=(*order_by, "week_end")),
        (*order_by, "slot"),
        row_count="count(*)",
        first_value=first_non_null("value", "week_end"),
        last_value=last_non_null("value", "week_end"),
    )
    # Range partition bounds are sampled, so materialize to give both reads below the same blocks.
    partitioned_df = materialize(
        ticker_stats.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS block"
        )
    )

    sort_key = f"struct({', '.join(order_by)})"
    block_stats = aggregate(
        partitioned_df,
        ["block", "slot"],
        row_count="sum(row_count)",
        first_value=first_non_null("first_value", sort_key),
        last_value=last_non_null("last_value", sort_key),
    )
    global_window = TimeSeriesWindow(("slot",), "block")
    global_first_value = global_window.whole("first(first_value, true)")
    block_prefixes = block_stats.selectExpr(
        "block",
        "slot",
        f"{global_window.whole('sum(row_count)')} AS stack_size",
        f"coalesce({global_window.before('sum(row_count)')}, 0) AS block_rows",
        f"coalesce({global_window.before('last(last_value, true)')}, {global_first_value}) AS block_value",
    )

    block_window = TimeSeriesWindow(("block", "slot"), ", ".join(order_by))
    ticker_prefixes = partitioned_df.join(block_prefixes, ["block", "slot"]).selectExpr(
        "ticker",
        "slot",
        "stack_size",
        f"block_rows + coalesce({block_window.before('sum(row_count)')}, 0) AS rows_before",
        f"coalesce({block_window.before('last(last_value, true)')}, block_value) AS value",
    )
    return aggregate(
        ticker_prefixes,
        ["ticker"],
        stack_size="max(stack_size)",
        rows_before="max(rows_before)",
        opening_values="sort_array(collect_list(struct(slot, value)))",
    )


def _split_name_expr(column: str, train_end: str, validation_end: str) -> str:
    return f"""CASE WHEN {column} <= {train_end} THEN 'train'
                    WHEN {column} <= {validation_end} THEN 'validation' ELSE 'test' END"""
