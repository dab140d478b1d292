"""Validate and deduplicate raw price records into one bar per ticker and trading day."""

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period
from weekahead.functions.numeric import is_finite
from weekahead.functions.windows import TimeSeriesWindow
from weekahead.operators.frames import apply_recipes, latest_per_key
from weekahead.study import BAR_KEY, BASE_YEAR

# Deduplication order: keep the version of each bar that sorts highest by these columns.
BAR_VERSION = ("fetched_at", "bar_id")

HAS_KEY = "(ticker IS NOT NULL AND trade_date IS NOT NULL)"
HAS_CLOSE = is_finite("close_price")


def filter_valid_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a finite close. Zero and negative closes are valid."""
    return raw_bars_df.filter(f"{HAS_KEY} AND {HAS_CLOSE}")


def get_latest_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar. An invalid correction never supersedes an earlier version."""
    return latest_per_key(filter_valid_bars(raw_bars_df), BAR_KEY, BAR_VERSION)


def get_trading_days(raw_bars_df: DataFrame) -> DataFrame:
    """Return the distinct keys of valid bars, without having to resolve their latest versions."""
    return filter_valid_bars(raw_bars_df).selectExpr(*BAR_KEY).distinct()


def select_universe(
    bars_df: DataFrame, watchlist_df: DataFrame, period: Period | None = None
) -> DataFrame:
    """Filter bars to the watchlist tickers, and to ``period`` if one is given."""
    if period:
        bars_df = bars_df.filter(period.contains("trade_date"))
    return bars_df.join(watchlist_df.select("ticker"), "ticker", "left_semi")


def rebase(
    df: DataFrame, window: TimeSeriesWindow, value_col: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add ``index_value``: the value rescaled so that the series' mean in ``base_year`` is 100.

    A series whose mean (``base_value``) is missing or not positive keeps its values, and ``is_rebased``
    is false.
    """
    steps = [
        {
            "base_value": window.whole(
                f"avg(IF(year({window.order}) = {base_year}, {value_col}, NULL))"
            )
        },
        {"is_rebased": "coalesce(base_value > 0D, false)"},
        {
            "index_value": f"IF(is_rebased, 100D * {value_col} / base_value, {value_col})"
        },
    ]
    return apply_recipes(df, steps)
