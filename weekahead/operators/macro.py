"""Macro indicators: builds a daily table from quotes and derives per-ticker features from it.

The features are computed after the join, on the ticker's own trading days: "the previous level" is the level
as of the ticker's previous bar.
"""

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period
from weekahead.functions.numeric import growth, is_finite
from weekahead.functions.windows import DAILY_WINDOW, TimeSeriesWindow
from weekahead.operators.asof import asof_join
from weekahead.operators.bars import rebase
from weekahead.operators.frames import Recipe, aggregate, latest_per_key
from weekahead.operators.gaps import fill_gaps
from weekahead.study import MACRO_INDICATORS, STUDY_PERIOD

# Map each feature name prefix to its indicator column.
RATES = {
    "yield_10y": "us_10y_yield",
    "yield_5y": "us_5y_yield",
    "tbill_3m": "us_3m_tbill",
}
MARKET_FACTORS = {"usd": "usd_index", "oil": "crude_oil", "gold": "gold"}

# Quoted as the price of an inflation-linked bond fund, and rebased to an index here.
INFLATION_INDEX = "us_cpi"


def get_latest_quotes(
    quotes: DataFrame, symbols: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the latest finite close for each indicator and quote date in the period."""
    valid_quotes = quotes.filter(
        f"{period.contains('quote_date')} AND {is_finite('close_price')}"
    )
    latest_quotes = latest_per_key(
        valid_quotes, ["symbol", "quote_date"], ["fetched_at", "quote_id"]
    )
    return latest_quotes.join(symbols, "symbol").selectExpr(
        "indicator_name", "quote_date", "close_price"
    )


def compute_indicator_levels(
    quotes: DataFrame, symbols: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the latest quotes as ``(indicator_name, macro_date, level)``, rebasing the inflation fund to an index."""
    indicator_window = TimeSeriesWindow(("indicator_name",), "quote_date")
    return rebase(
        get_latest_quotes(quotes, symbols, period), indicator_window, "close_price"
    ).selectExpr(
        "indicator_name",
        "quote_date AS macro_date",
        f"IF(indicator_name = '{INFLATION_INDEX}', index_value, close_price) AS level",
    )


def build_daily_macro(
    quotes: DataFrame, symbols: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Pivot indicators to one row per quote date and fill missing values. The period's length bounds the row count."""
    pivoted_df = aggregate(
        compute_indicator_levels(quotes, symbols, period),
        ["macro_date"],
        **{
            name: f"max(IF(indicator_name = '{name}', level, NULL))"
            for name in MACRO_INDICATORS
        },
    )
    return fill_gaps(pivoted_df, MACRO_INDICATORS, TimeSeriesWindow((), "macro_date"))


def attach_macro(
    bars: DataFrame, macro: DataFrame, period: Period | None = STUDY_PERIOD
) -> DataFrame:
    """As-of join the macro indicators to each bar. Pass None for ``period`` if the date range is unknown."""
    return asof_join(
        bars,
        macro.selectExpr("macro_date", *MACRO_INDICATORS),
        "trade_date",
        "macro_date",
        period,
    )


def rate_moves(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for each interest rate's change and 12-bar moving average, and the yield curve slopes."""
    return [
        {
            **{
                f"{prefix}_change": window.difference(rate)
                for prefix, rate in RATES.items()
            },
            **{
                f"{prefix}_ma": window.trailing_mean(rate, 12, 3)
                for prefix, rate in RATES.items()
            },
            "yield_curve_10y_3m": "us_10y_yield - us_3m_tbill",
            "yield_curve_10y_5y": "us_10y_yield - us_5y_yield",
        }
    ]


def inflation(
    window: TimeSeriesWindow = DAILY_WINDOW, long_lag: int = 12, short_lag: int = 3
) -> Recipe:
    """Return a recipe for the growth of the forward-filled inflation index over two lags, counted in bars."""
    return [
        {"known_cpi": window.carry_forward(INFLATION_INDEX)},
        {
            "inflation_rate": window.growth("known_cpi", long_lag),
            "inflation_rate_qoq": window.growth("known_cpi", short_lag),
        },
    ]


def market_factors(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for the one-bar return, moving average and rolling volatility of the dollar, oil and gold."""

    def change_expr(column: str) -> str:
        return growth(
            window.carry_forward(column), window.before(f"last({column}, true)")
        )

    return [
        {
            f"{prefix}_change": change_expr(column)
            for prefix, column in MARKET_FACTORS.items()
        },
        {
            **{
                f"{prefix}_ma": window.trailing_mean(column, 12, 3)
                for prefix, column in MARKET_FACTORS.items()
            },
            **{
                f"{prefix}_volatility": window.trailing_deviation(
                    f"{prefix}_change", 12, 3
                )
                for prefix in MARKET_FACTORS
            },
        },
    ]
