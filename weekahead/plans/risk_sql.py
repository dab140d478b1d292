"""DuckDB SQL equivalents of the exact risk metrics in :mod:`weekahead.plans.risk`."""

from weekahead.plans.trading_sql import LONG_CASH_RETURNS

TAIL_RISK = f"""
    SELECT model_name, ticker, len(nets) AS week_count, var_95, len(tail) AS tail_count, list_avg(tail) AS cvar_95
    FROM (SELECT *, [net FOR net IN nets IF net <= nets[(len(nets) - 1) // 20 + 1]] AS tail
          FROM (SELECT model_name, ticker, list(net_return ORDER BY net_return) AS nets,
                       quantile_cont(net_return, 0.05) AS var_95
                FROM ({LONG_CASH_RETURNS}) GROUP BY model_name, ticker))
"""

POOLED_TAIL_RISK = f"""
    SELECT model_name, len(nets) AS net_count, var_95, len(tail) AS tail_count, list_avg(tail) AS cvar_95
    FROM (SELECT *, [net FOR net IN nets IF net <= nets[(len(nets) - 1) // 20 + 1]] AS tail
          FROM (SELECT model_name, list(net_return ORDER BY net_return) AS nets,
                       quantile_cont(net_return, 0.05) AS var_95
                FROM ({LONG_CASH_RETURNS}) GROUP BY model_name))
"""
