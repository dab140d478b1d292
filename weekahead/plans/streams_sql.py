"""DuckDB SQL equivalents of the :mod:`weekahead.plans.streams` output tables after all input is processed."""

from weekahead.plans.common_sql import (
    LATEST_BARS,
    FORECAST_PAIRS,
    VALID_BARS,
    expand_template,
    with_ctes,
)
from weekahead.plans.features_sql import DAILY_FEATURES, WEEK_END
from weekahead.plans.forecasts_sql import ERROR_METRICS, STORED_MODEL_SCORES
from weekahead.plans.ingest_sql import IS_PRICE_FILE, MACRO_TABLE, PRICE_LINES
from weekahead.plans.trading_sql import LONG_SHORT_CURVES
from weekahead.study import MACRO_INDICATORS

PRICE_FILE_LOG = f"""
    SELECT file_name, count(*) FILTER (accepted) AS accepted_count,
           count(*) FILTER (NOT accepted AND line <> '') AS rejected_count,
           min(trade_date) FILTER (accepted) AS first_date, max(trade_date) FILTER (accepted) AS last_date
    FROM raw_files LEFT JOIN ({PRICE_LINES}) USING (file_name)
    WHERE {IS_PRICE_FILE} GROUP BY file_name
"""

LATEST_PRICES = f"""
    SELECT ticker, trade_date, bar_id, open_price, high_price, low_price, close_price, volume, version_count
    FROM ({LATEST_BARS})
    JOIN (SELECT ticker, trade_date, count(DISTINCT bar_id) AS version_count FROM ({VALID_BARS}) GROUP BY ALL)
    USING (ticker, trade_date)
"""

WEEKLY_CLOSES = f"""
    SELECT ticker, {WEEK_END} AS week_end, count(*) AS bar_count, max(trade_date) AS last_date,
           arg_max(close_price, trade_date) AS close_price, coalesce(sum(volume), 0)::BIGINT AS volume
    FROM ({LATEST_BARS}) GROUP BY ticker, week_end
"""

LATEST_INDICATORS = with_ctes(
    """
    SELECT ticker, trade_date AS last_date, close_price, ma_20, ma_50, vol_20, rsi
    FROM returns JOIN volatility USING (ticker, trade_date) JOIN averages USING (ticker, trade_date)
                 JOIN strength USING (ticker, trade_date)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
    """,
    bars=LATEST_BARS,
    **{
        group: DAILY_FEATURES[group]
        for group in ("returns", "volatility", "averages", "strength")
    },
)

ENRICHED_PRICES = f"""
    SELECT DISTINCT bar_id, ticker, trade_date, close_price, {expand_template("$", MACRO_INDICATORS)}
    FROM ({VALID_BARS}) ASOF LEFT JOIN ({MACRO_TABLE}) ON trade_date >= macro_date
"""

TRADING_SIGNALS = f"""
    SELECT model_name, ticker, week_end, prediction, sign(round(prediction, 12))::INT AS holding
    FROM ({STORED_MODEL_SCORES})
"""

WEEKLY_ERRORS = f"SELECT model_name, week_end, {ERROR_METRICS} FROM ({FORECAST_PAIRS}) GROUP BY model_name, week_end"

LATEST_EQUITY = f"""
    SELECT model_name, ticker, count(*) AS week_count, max(week_end) AS last_week,
           arg_max(holding, week_end) AS holding, arg_max(equity, week_end) AS equity,
           min(drawdown_pct) AS max_drawdown_pct
    FROM ({LONG_SHORT_CURVES}) GROUP BY model_name, ticker
"""
