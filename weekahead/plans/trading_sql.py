"""DuckDB SQL equivalents of the jobs in :mod:`weekahead.plans.trading`."""

from weekahead.plans.common_sql import FORECAST_PAIRS, LABELS, with_ctes
from weekahead.plans.features_sql import WEEKLY_BARS

_SERIES_KEY = "model_name, ticker"


def _trades(
    signals_query: str,
    holding_expr: str,
    cost_expr: str = "1e-3",
    series: str = _SERIES_KEY,
) -> str:
    return f"""
        SELECT *, abs(holding - lag(holding, 1, 0) OVER (PARTITION BY {series} ORDER BY week_end)) AS turnover,
               holding * actual AS gross_return, gross_return - {cost_expr} * turnover AS net_return
        FROM (SELECT *, ({holding_expr})::INT AS holding FROM ({signals_query}))
    """


def _equity_curves(net_returns_query: str, series: str = _SERIES_KEY) -> str:
    window_spec = f"(PARTITION BY {series} ORDER BY week_end)"
    return f"""
        SELECT *, max(equity) OVER {window_spec} AS peak, 100 * (equity - peak) / nullif(peak, 0) AS drawdown_pct
        FROM (SELECT *, product(1 + net_return) OVER {window_spec} AS equity FROM ({net_returns_query}))
    """


def _performance(net_returns_query: str, series: str) -> str:
    return f"""
        SELECT {series}, count(*) AS week_count, 100 * (product(1 + net_return) - 1) AS total_return_pct,
               CASE WHEN count(later) < 2 THEN NULL WHEN min(later) = max(later) THEN 0
                    ELSE sqrt(252) * avg(later) / stddev_samp(later) END AS sharpe,
               min(drawdown_pct) AS max_drawdown_pct
        FROM (SELECT *, if(week_end > min(week_end) OVER (PARTITION BY {series}), net_return, NULL) AS later
              FROM ({_equity_curves(net_returns_query, series)}))
        GROUP BY {series}
    """


_COSTS = "(VALUES (0), (10), (50)) AS costs (cost_bps)"
_LONG_SHORT_TRADES = _trades(FORECAST_PAIRS, "sign(prediction)")

LONG_SHORT_CURVES = _equity_curves(_LONG_SHORT_TRADES)

LONG_SHORT_RETURNS = f"""
    SELECT model_name, ticker, week_end, holding, turnover, gross_return, net_return FROM ({_LONG_SHORT_TRADES})
"""

LONG_CASH_RETURNS = f"""
    SELECT model_name, ticker, week_end, holding, turnover = 1 AS traded, gross_return, net_return
    FROM ({_trades(FORECAST_PAIRS, "prediction > 0")})
"""

EQUITY_CURVES = f"""
    SELECT model_name, ticker, week_end, equity, peak, drawdown_pct,
           product(1 + actual) OVER (PARTITION BY {_SERIES_KEY} ORDER BY week_end) AS hold_equity
    FROM ({LONG_SHORT_CURVES})
"""

BUY_AND_HOLD = _performance(
    f"SELECT *, target_next_week AS net_return FROM ({LABELS})", "ticker"
)

_RULE_SERIES_KEY = "rule_name, ticker"

RULE_BACKTEST = with_ctes(
    _performance(
        _trades(
            "FROM signals", "direction * sign(weekly_return)", series=_RULE_SERIES_KEY
        ),
        _RULE_SERIES_KEY,
    ),
    signals=f"""
        SELECT *, lead(weekly_return) OVER (PARTITION BY rule_name, ticker ORDER BY week_end) AS actual
        FROM ({WEEKLY_BARS}), (VALUES ('momentum', 1), ('reversal', -1)) AS rules (rule_name, direction)
        QUALIFY weekly_return IS NOT NULL AND actual IS NOT NULL
    """,
)

PORTFOLIO_EQUITY = with_ctes(
    f"SELECT * EXCLUDE (peak) FROM ({_equity_curves('FROM weeks', 'model_name')})",
    weeks=f"""
        SELECT model_name, week_end, count(*) AS ticker_count, count(*) FILTER (holding = 1) AS long_count,
               count(*) FILTER (holding = -1) AS short_count, avg(net_return) AS net_return
        FROM ({_LONG_SHORT_TRADES}) GROUP BY model_name, week_end
    """,
)

THRESHOLD_COST_SWEEP = with_ctes(
    """
    SELECT model_name, threshold_bps, cost_bps, count(*) AS pair_count,
           count(*) FILTER (holding = 1) AS invested_count, count(*) FILTER (turnover = 1) AS trade_count,
           avg(net_return) AS mean_net, avg(total_pct) FILTER (week_end = first_week) AS mean_total_return_pct
    FROM totalled GROUP BY model_name, threshold_bps, cost_bps
    """,
    trades=_trades(
        f"FROM ({FORECAST_PAIRS}), {_COSTS}, (VALUES (0), (10), (50), (100)) AS thresholds (threshold_bps)",
        "prediction > threshold_bps / 10000",
        "cost_bps / 10000",
        f"{_SERIES_KEY}, threshold_bps, cost_bps",
    ),
    totalled=f"""
        SELECT *, 100 * (product(1 + net_return) OVER series - 1) AS total_pct,
               min(week_end) OVER series AS first_week
        FROM trades WINDOW series AS (PARTITION BY {_SERIES_KEY}, threshold_bps, cost_bps)
    """,
)

YEARLY_LEADERBOARD = f"""
    SELECT *,
        (rank() OVER (PARTITION BY week_year ORDER BY round(rmse, 9), model_name))::INT AS accuracy_rank,
        (rank() OVER (PARTITION BY week_year ORDER BY round(mean_net, 9) DESC, model_name))::INT AS return_rank
    FROM (SELECT year(week_end)::INT AS week_year, model_name, count(*) AS pair_count,
                 sqrt(avg((actual - prediction) ** 2)) AS rmse, avg(net_return) AS mean_net
          FROM ({_LONG_SHORT_TRADES}) GROUP BY week_year, model_name)
"""

COST_SCENARIOS = with_ctes(
    """
    SELECT cost_bps, ticker, strategy, model_name, total_return_pct, sharpe, max_drawdown_pct,
           (row_number() OVER (PARTITION BY ticker, cost_bps
                               ORDER BY round(total_return_pct, 6) DESC, model_name, strategy))::INT AS strategy_rank
    FROM measured
    """,
    pairs=FORECAST_PAIRS,
    trades=_trades(
        f"FROM pairs, {_COSTS}",
        "sign(prediction)",
        "cost_bps / 10000",
        f"{_SERIES_KEY}, cost_bps",
    ),
    nets=f"""
        SELECT cost_bps, ticker, 'long_short' AS strategy, model_name, week_end, net_return FROM trades
        UNION ALL
        SELECT DISTINCT cost_bps, ticker, 'buy_and_hold', '', week_end, actual FROM pairs, {_COSTS}
    """,
    measured=_performance("FROM nets", "cost_bps, ticker, strategy, model_name"),
)
