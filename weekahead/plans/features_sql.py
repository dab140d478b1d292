"""DuckDB SQL equivalents of :mod:`weekahead.plans.features`."""

from weekahead.plans.common_sql import (
    LATEST_BARS,
    LATEST_FILINGS,
    expand_template,
    with_ctes,
)
from weekahead.plans.ingest_sql import MACRO_TABLE
from weekahead.study import FINANCIAL_METRICS, MACRO_INDICATORS

_DAILY_WINDOW = "PARTITION BY ticker ORDER BY trade_date"


def _trailing_window(window_size: int) -> str:
    return f"({_DAILY_WINDOW} ROWS {window_size - 1} PRECEDING)"


def _rolling(agg_func: str, expr: str, window_size: int, min_periods: int) -> str:
    return f"if(count({expr}) OVER {_trailing_window(window_size)} >= {min_periods}, {agg_func}({expr}) OVER {_trailing_window(window_size)}, NULL)"


def _pct_change(expr: str, periods: int = 1) -> str:
    return f"{expr} / nullif(lag({expr}, {periods}) OVER ({_DAILY_WINDOW}), 0) - 1"


def _forward_fill(expr: str) -> str:
    return f"last_value({expr} IGNORE NULLS) OVER ({_DAILY_WINDOW})"


def _forward_backward_fill(expr: str) -> str:
    backfill_expr = f"first_value({expr} IGNORE NULLS) OVER ({_DAILY_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"coalesce({_forward_fill(expr)}, {backfill_expr})"


def _rolling_moment(agg_func: str, value_if_constant: int) -> str:
    return f"""
        CASE WHEN len(recent) < 5 THEN NULL
             WHEN list_min(recent) = list_max(recent) THEN {value_if_constant}
             WHEN list_var_pop(recent) > 1e-14 THEN {agg_func}([value - list_avg(recent) FOR value IN recent]) END
    """


WEEK_END = "trade_date + ((12 - isodow(trade_date)) % 7)::INT"

# One CTE per daily feature group. Each may reference ``bars``, ``filings``, ``macro_rows`` and earlier groups.
DAILY_FEATURES = {
    "returns": f"SELECT ticker, trade_date, close_price, {_pct_change('close_price')} AS daily_return FROM bars",
    "volatility": f"""
        SELECT ticker, trade_date, {_rolling("stddev_samp", "daily_return", 30, 5)} AS volatility_30d,
               {_rolling("stddev_samp", "daily_return", 20, 5)} AS vol_20,
               {_rolling("stddev_samp", "daily_return", 50, 10)} AS vol_50, vol_20 / (vol_50 + 1e-6) AS vol_ratio
        FROM returns
    """,
    "averages": f"""
        SELECT ticker, trade_date, {_rolling("avg", "close_price", 20, 5)} AS ma_20,
               {_rolling("avg", "close_price", 50, 10)} AS ma_50,
               (close_price - ma_20) / nullif(ma_20 + 1e-6, 0) AS price_to_ma20,
               (close_price - ma_50) / nullif(ma_50 + 1e-6, 0) AS price_to_ma50
        FROM bars
    """,
    "strength": f"""
        SELECT ticker, trade_date,
               100 - 100 / (1 + avg(if(step > 0, step, 0)) OVER {_trailing_window(14)}
                                / (avg(if(step < 0, -step, 0)) OVER {_trailing_window(14)} + 1e-6)) AS rsi
        FROM (SELECT *, close_price - lag(close_price) OVER ({_DAILY_WINDOW}) AS step FROM bars)
    """,
    "bands": f"""
        SELECT ticker, trade_date, if(flat, close_price, middle + 2 * deviation) AS bb_upper,
               if(flat, close_price, middle - 2 * deviation) AS bb_lower,
               (close_price - bb_lower) / (bb_upper - bb_lower + 1e-6) AS bb_position
        FROM (SELECT *, {_rolling("avg", "close_price", 20, 5)} AS middle,
                     {_rolling("stddev_samp", "close_price", 20, 5)} AS deviation,
                     {_rolling("min", "close_price", 20, 5)} = max(close_price) OVER {_trailing_window(20)} AS flat
              FROM bars)
    """,
    "shape": f"""
        SELECT ticker, trade_date, {_rolling_moment("list_skewness", 0)} AS return_skew,
               {_rolling_moment("list_kurtosis", -3)} AS return_kurt
        FROM (SELECT *, list(daily_return) FILTER (daily_return IS NOT NULL) OVER {_trailing_window(20)} AS recent
              FROM returns)
    """,
    "activity": f"""
        SELECT ticker, trade_date, volume, {_rolling("avg", "volume", 20, 5)} AS volume_ma,
               volume / nullif(volume_ma + 1e-6, 0) AS volume_ratio
        FROM bars
    """,
    "figures": f"""
        SELECT ticker, trade_date, {expand_template(_forward_backward_fill("$") + " AS $", FINANCIAL_METRICS)}
        FROM (SELECT *, year(trade_date) AS fiscal_year FROM bars) LEFT JOIN filings USING (ticker, fiscal_year)
    """,
    "ratios": f"""
        SELECT ticker, trade_date, {_forward_fill("close_price / nullif(eps + 1e-6, 0)")} AS pe_ratio,
               {_forward_fill("net_income / nullif(total_revenue + 1e-6, 0)")} AS profit_margin,
               {_pct_change("total_revenue", 4)} AS revenue_growth_yoy,
               {_pct_change("total_revenue", 12)} AS revenue_momentum, {_pct_change("eps", 4)} AS eps_growth
        FROM figures JOIN bars USING (ticker, trade_date)
    """,
    "macro_levels": f"""
        SELECT ticker, trade_date, macro_date, {expand_template("$", MACRO_INDICATORS)}
        FROM bars ASOF LEFT JOIN macro_rows ON trade_date >= macro_date
    """,
    "rates": f"""
        SELECT ticker, trade_date,
               us_10y_yield - lag(us_10y_yield) OVER ({_DAILY_WINDOW}) AS yield_10y_change,
               {_rolling("avg", "us_10y_yield", 12, 3)} AS yield_10y_ma,
               us_5y_yield - lag(us_5y_yield) OVER ({_DAILY_WINDOW}) AS yield_5y_change,
               {_rolling("avg", "us_5y_yield", 12, 3)} AS yield_5y_ma,
               us_3m_tbill - lag(us_3m_tbill) OVER ({_DAILY_WINDOW}) AS tbill_3m_change,
               {_rolling("avg", "us_3m_tbill", 12, 3)} AS tbill_3m_ma,
               us_10y_yield - us_3m_tbill AS yield_curve_10y_3m, us_10y_yield - us_5y_yield AS yield_curve_10y_5y
        FROM macro_levels
    """,
    "inflation": f"""
        SELECT ticker, trade_date, us_cpi, {_pct_change("known", 12)} AS inflation_rate,
               {_pct_change("known", 3)} AS inflation_rate_qoq
        FROM (SELECT *, {_forward_fill("us_cpi")} AS known FROM macro_levels)
    """,
    "factors": with_ctes(
        f"""
        SELECT ticker, trade_date,
               {expand_template(f"$_change, {_rolling('avg', '$', 12, 3)} AS $_ma, "
                     f"{_rolling('stddev_samp', '$_change', 12, 3)} AS $_volatility", ["usd", "oil", "gold"])}
        FROM changed
        """,
        named="SELECT ticker, trade_date, usd_index AS usd, crude_oil AS oil, gold FROM macro_levels",
        known=f"SELECT *, {expand_template(_forward_fill('$') + ' AS known_$', ['usd', 'oil', 'gold'])} FROM named",
        changed=f"SELECT *, {expand_template(_pct_change('known_$') + ' AS $_change', ['usd', 'oil', 'gold'])} FROM known",
    ),
}


def _build_feature_query(*groups: str) -> str:
    """Build the query for the last feature group over the input tables, using earlier groups as dependencies."""
    feature_ctes = {name: DAILY_FEATURES[name] for name in groups}
    return with_ctes(
        f"FROM {groups[-1]}",
        bars=LATEST_BARS,
        filings=LATEST_FILINGS,
        macro_rows=MACRO_TABLE,
        **feature_ctes,
    )


DAILY_RETURNS = _build_feature_query("returns")
ROLLING_VOLATILITY = _build_feature_query("returns", "volatility")
MOVING_AVERAGES = _build_feature_query("averages")
RELATIVE_STRENGTH = _build_feature_query("strength")
BOLLINGER_BANDS = _build_feature_query("bands")
RETURN_SHAPE = _build_feature_query("returns", "shape")
VOLUME_ACTIVITY = _build_feature_query("activity")
DAILY_FINANCIALS = _build_feature_query("figures")
FUNDAMENTAL_RATIOS = _build_feature_query("figures", "ratios")
DAILY_MACRO_LEVELS = _build_feature_query("macro_levels")
RATE_FEATURES = _build_feature_query("macro_levels", "rates")
INFLATION_FEATURES = _build_feature_query("macro_levels", "inflation")
MARKET_FACTOR_FEATURES = _build_feature_query("macro_levels", "factors")

REBASED_PRICES = f"""
    SELECT ticker, trade_date,
           avg(close_price) FILTER (year(trade_date) = 2010) OVER (PARTITION BY ticker) AS base_close,
           coalesce(base_close > 0, false) AS is_rebased,
           if(is_rebased, 100 * close_price / base_close, close_price) AS index_value
    FROM ({LATEST_BARS})
"""

WEEKLY_BARS = with_ctes(
    """
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY week_end), 0) - 1
              AS weekly_return
    FROM weeks
    """,
    days=f"SELECT *, {_pct_change('close_price')} AS daily_return FROM ({LATEST_BARS})",
    weeks=f"""
        SELECT ticker, {WEEK_END} AS week_end, count(*) AS bar_count, arg_max(close_price, trade_date) AS close_price,
               coalesce(sum(volume), 0)::BIGINT AS volume, avg(daily_return) AS mean_return
        FROM days GROUP BY ticker, week_end
    """,
)

NEXT_WEEK_LABELS = f"""
    SELECT ticker, week_end, lead(week_end) OVER weeks AS label_week,
           lead(close_price) OVER weeks / close_price - 1 AS target_next_week
    FROM ({WEEKLY_BARS})
    WINDOW weeks AS (PARTITION BY ticker ORDER BY week_end)
    QUALIFY label_week IS NOT NULL AND close_price <> 0
"""

POINT_IN_TIME_FINANCIALS = f"""
    SELECT bars.ticker, trade_date, filing_id, fiscal_year, {expand_template("if(isfinite($), $, NULL) AS $", FINANCIAL_METRICS)},
           if(isfinite(eps), close_price / nullif(eps + 1e-6, 0), NULL) AS pe_ratio
    FROM ({LATEST_BARS}) AS bars LEFT JOIN financials
        ON bars.ticker = financials.ticker AND fiscal_year IS NOT NULL
        AND epoch_us(filed_at) < epoch_us(trade_date::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY bars.ticker, trade_date ORDER BY fiscal_year DESC, filed_at DESC, filing_id DESC) = 1
"""
