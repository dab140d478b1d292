"""Data quality and coverage profiles of the raw deliveries and the model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period
from weekahead.functions.text import string, string_array_literal
from weekahead.operators.bars import HAS_CLOSE, HAS_KEY
from weekahead.operators.frames import aggregate, union_all, with_columns
from weekahead.sources.shared import materialize
from weekahead.study import BAR_KEY, SPLITS, STUDY_PERIOD, TRADING_DAYS_PER_YEAR

DAYS_PER_YEAR = 365.25


def audit_expected_series(expected_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Return the distinct day count and date range received for each expected ``(kind, series_name)``.

    ``received_df`` has those two columns and a ``day``. ``all_present`` is true if no expected series is missing.
    """
    join_keys = ["kind", "series_name"]
    series_stats = aggregate(
        received_df.distinct(),
        join_keys,
        day_count="count(*)",
        first_date="min(day)",
        last_date="max(day)",
    )
    audit_df = materialize(
        expected_df.join(series_stats, join_keys, "left").selectExpr(
            *join_keys,
            "day_count IS NOT NULL AS is_present",
            "coalesce(day_count, 0) AS day_count",
            "first_date",
            "last_date",
        )
    )
    return with_columns(
        audit_df, all_present=str(audit_df.filter("NOT is_present").isEmpty())
    )


def compute_coverage(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Compute bar counts and date ranges per ticker (kind 'ticker') and overall (kind 'all')."""
    ticker_stats = aggregate(
        bars,
        ["ticker"],
        bar_count="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    overall_stats = ticker_stats.selectExpr(
        "'all' AS kind",
        "'' AS ticker",
        "coalesce(sum(bar_count), 0) AS bar_count",
        "count(*) AS ticker_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )
    expected_bars_per_ticker = int(period.days / DAYS_PER_YEAR * TRADING_DAYS_PER_YEAR)
    return with_columns(
        overall_stats.unionByName(
            with_columns(ticker_stats, kind="'ticker'", ticker_count="1L")
        ),
        span_years=f"datediff(last_date, first_date) / {DAYS_PER_YEAR}D",
        mean_bars="try_divide(bar_count, ticker_count)",
        expected_bars=f"{expected_bars_per_ticker} * ticker_count",
    )


def estimate_monthly_coverage(
    deliveries: DataFrame, lg_sketch_size: int = 14
) -> DataFrame:
    """Compute monthly row counts and approximate distinct ticker and bar counts in one pass.

    Theta sketches of the default size count exactly up to 16,384 and are within about 1% beyond that.
    """

    def approx_distinct_expr(*columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({', '.join(columns)}), {lg_sketch_size}))"

    return aggregate(
        with_columns(deliveries, month_start="trunc(trade_date, 'month')"),
        ["month_start"],
        delivered_count="count(*)",
        ticker_count=approx_distinct_expr("ticker"),
        bar_count=approx_distinct_expr(*BAR_KEY),
    )


def profile_bar_quality(deliveries: DataFrame) -> DataFrame:
    """Count each ticker's delivered rows that were duplicates, invalid, superseded by a correction or kept.

    No sort is needed: exactly one valid version of a bar is kept and the others are superseded.
    """
    flagged_df = deliveries.selectExpr(
        *BAR_KEY, "bar_id", f"coalesce({HAS_CLOSE}, false) AS has_close"
    )
    version_counts = aggregate(
        flagged_df, [*BAR_KEY, "bar_id", "has_close"], copies="count(*)"
    )
    bar_counts = aggregate(
        version_counts,
        BAR_KEY,
        copies="sum(copies)",
        versions="count(*)",
        usable="count_if(has_close)",
    )
    return aggregate(
        with_columns(bar_counts, has_key=HAS_KEY, ticker="coalesce(ticker, '')"),
        ["ticker"],
        delivered_count="sum(copies)",
        repeated_count="sum(copies - versions)",
        no_key_count="sum(IF(has_key, 0, versions))",
        no_close_count="sum(IF(has_key, versions - usable, 0))",
        replaced_count="sum(IF(has_key, greatest(usable - 1, 0), 0))",
        kept_count="count_if(has_key AND usable > 0)",
    )


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the finite, missing (null or NaN) and infinite values per column. Empty input gives counts of 0."""
    missing_exprs = ", ".join(
        f"count_if({name} IS NULL OR isnan({name}))" for name in columns
    )
    infinite_exprs = ", ".join(
        f"count_if(abs({name}) = double('inf'))" for name in columns
    )
    counts = aggregate(
        df,
        [],
        row_count="count(*)",
        missing=f"array({missing_exprs})",
        infinite=f"array({infinite_exprs})",
    )
    return counts.selectExpr(
        "*", f"posexplode({string_array_literal(columns)}) AS (slot, feature_name)"
    ).selectExpr(
        "feature_name",
        "row_count",
        "row_count - missing[slot] - infinite[slot] AS finite_count",
        "missing[slot] AS missing_count",
        "infinite[slot] AS infinite_count",
        "aggregate(missing, 0L, (total, gaps) -> total + gaps) AS total_missing",
    )


def summarize_splits(df: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return the row, ticker and week counts and the date range of each split, including empty splits."""
    split_values = ", ".join(f"({string(split)})" for split in splits)
    all_splits_df = df.sparkSession.sql(f"VALUES {split_values} AS sets (split_name)")
    return aggregate(
        union_all([df.selectExpr("split_name", "ticker", "week_end"), all_splits_df]),
        ["split_name"],
        row_count="count(week_end)",
        ticker_count="count(DISTINCT ticker)",
        week_count="count(DISTINCT week_end)",
        first_week="min(week_end)",
        last_week="max(week_end)",
    )
