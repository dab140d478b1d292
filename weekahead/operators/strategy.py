"""Backtesting: converts forecasts to positions, net returns, equity curves and performance metrics.

A series is one model and ticker in week order; gaps between its weeks are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, product

from weekahead.functions.aggregates import mean_squared_error, sharpe_ratio
from weekahead.functions.numeric import from_basis_points, growth, sign
from weekahead.functions.windows import WEEKLY_WINDOW, TimeSeriesWindow
from weekahead.operators.frames import (
    aggregate,
    apply_recipes,
    add_row_number,
    with_columns,
)
from weekahead.study import (
    COST_BPS,
    COST_LEVELS_BPS,
    LABEL_COLUMN,
    SERIES_KEY,
    TRADING_DAYS_PER_YEAR,
    WEEK_KEY,
)

SERIES = TimeSeriesWindow(SERIES_KEY, "week_end")
THRESHOLDS_BPS = (0, 10, 50, 100)
PERFORMANCE_COLUMNS = ("total_return_pct", "sharpe", "max_drawdown_pct")
DRAWDOWN_PCT = f"100D * {growth('equity', 'peak')}"


def backtest_long_short(
    forecasts: DataFrame, cost_bps: float = COST_BPS, opening: str = "0"
) -> DataFrame:
    """Go long or short by the sign of the prediction. Entering a position costs ``cost_bps``; reversing, double."""
    return _simulate_trades(forecasts, sign("prediction"), cost_bps, opening)


def backtest_long_cash(
    forecasts: DataFrame, cost_bps: float = COST_BPS, threshold_bps: float = 0
) -> DataFrame:
    """Go long while the prediction is above the threshold, and hold cash otherwise."""
    return _simulate_trades(
        forecasts, _is_invested("prediction", threshold_bps), cost_bps, opening="0"
    )


def build_baseline_forecasts(labelled_weeks: DataFrame) -> DataFrame:
    """Build forecasts for two naive baselines: this week's return repeats ('momentum') or changes sign ('reversal')."""
    return labelled_weeks.filter("weekly_return IS NOT NULL").selectExpr(
        *WEEK_KEY,
        f"{LABEL_COLUMN} AS actual",
        "stack(2, 'momentum', weekly_return, 'reversal', -weekly_return) AS (model_name, prediction)",
    )


def compute_equity_curve(
    returns_df: DataFrame, window: TimeSeriesWindow = SERIES
) -> DataFrame:
    """Compound ``net_return`` from 1 and add the drawdown. The peak starts at the first week's equity, not at 1."""
    equity_df = with_columns(returns_df, equity=window.compound("net_return"))
    return apply_recipes(
        equity_df,
        [{"peak": window.so_far("max(equity)")}, {"drawdown_pct": DRAWDOWN_PCT}],
    )


def compute_performance(
    returns_df: DataFrame,
    window: TimeSeriesWindow = SERIES,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the week count, total return, Sharpe ratio and maximum drawdown of each series.

    The Sharpe ratio is based on the equity curve's changes, so it excludes the first week, and it uses no
    risk-free rate. By the study's convention it is annualised as if rows were daily; pass
    ``periods_per_year=52`` for a true annual figure.
    """
    equity_df = compute_equity_curve(
        with_columns(
            returns_df, later_net=f"IF({window.position()} > 1, net_return, NULL)"
        ),
        window,
    )
    return aggregate(
        equity_df,
        window.keys,
        week_count="count(*)",
        total_return_pct=f"100D * (max_by(equity, {window.order}) - 1D)",
        sharpe=sharpe_ratio("later_net", periods_per_year),
        max_drawdown_pct="min(drawdown_pct)",
    )


def total_return_pct(return_expr: str) -> Column:
    """Return an aggregate column for the group's compounded return, in percent."""
    return (product(expr(f"1D + {return_expr}")) - 1.0) * 100.0


def compute_buy_and_hold_returns(forecasts: DataFrame) -> DataFrame:
    """Compute each ticker's buy-and-hold return, with no transaction costs, for every week that has a forecast."""
    return aggregate(forecasts, WEEK_KEY, net_return="max(actual)")


def compare_cost_scenarios(
    forecasts: DataFrame, costs_bps: Sequence[float] = COST_LEVELS_BPS
) -> DataFrame:
    """Rank every model's long/short strategy and buy-and-hold by total return, per ticker and cost level."""
    returns_df = with_columns(
        _explode_parameter(backtest_long_short(forecasts), "cost_bps", costs_bps),
        net_return=_net_return("cost_bps"),
    )
    long_short_df = compute_performance(
        returns_df, TimeSeriesWindow((*SERIES_KEY, "cost_bps"), "week_end")
    )
    buy_and_hold_df = _explode_parameter(
        compute_performance(compute_buy_and_hold_returns(forecasts), WEEKLY_WINDOW),
        "cost_bps",
        costs_bps,
    )
    strategies = with_columns(long_short_df, strategy="'long_short'").unionByName(
        with_columns(buy_and_hold_df, strategy="'buy_and_hold'", model_name="''")
    )
    return add_row_number(
        strategies.selectExpr(
            "cost_bps", "ticker", "strategy", "model_name", *PERFORMANCE_COLUMNS
        ),
        "strategy_rank",
        ["round(total_return_pct, 6) DESC", "model_name", "strategy"],
        within=["ticker", "cost_bps"],
    )


def compute_strategy_curves(
    forecasts: DataFrame, cost_bps: float = COST_BPS
) -> DataFrame:
    """Compute the weekly equity curves of the strategies in :func:`compare_cost_scenarios` at one cost level."""
    columns = ("ticker", "strategy", "model_name", "week_end", "equity", "drawdown_pct")
    long_short_df = with_columns(
        compute_equity_curve(backtest_long_short(forecasts, cost_bps)),
        strategy="'long_short'",
    )
    buy_and_hold_df = with_columns(
        compute_equity_curve(compute_buy_and_hold_returns(forecasts), WEEKLY_WINDOW),
        strategy="'buy_and_hold'",
        model_name="''",
    )
    return long_short_df.selectExpr(*columns).unionByName(
        buy_and_hold_df.selectExpr(*columns)
    )


def build_equal_weight_portfolio(trades: DataFrame) -> DataFrame:
    """Combine each model's positions into an equal-weight portfolio, rebalanced weekly at no cost."""
    weekly_returns = aggregate(
        trades,
        ["model_name", "week_end"],
        ticker_count="count(*)",
        long_count="count_if(holding > 0)",
        short_count="count_if(holding < 0)",
        net_return="avg(net_return)",
    )
    return compute_equity_curve(
        weekly_returns, TimeSeriesWindow(("model_name",), "week_end")
    ).drop("peak")


def sweep_long_cash(
    forecasts: DataFrame,
    thresholds_bps: Sequence[int] = THRESHOLDS_BPS,
    costs_bps: Sequence[float] = COST_LEVELS_BPS,
) -> DataFrame:
    """Backtest each model's long/cash strategy for every combination of threshold and cost.

    The series are sorted once; rows are exploded over the parameter grid only afterwards, just before aggregation.
    """
    param_columns = ("threshold_bps", "cost_bps")
    lagged_df = with_columns(forecasts, previous=SERIES.lag("prediction"))
    steps = [
        {"holding": _is_invested("prediction", "threshold_bps")},
        {
            "turnover": f"abs(holding - coalesce({_is_invested('previous', 'threshold_bps')}, 0))",
            "gross_return": "holding * actual",
        },
    ]
    trades = apply_recipes(
        _explode_parameter(lagged_df, "threshold_bps", thresholds_bps), steps
    )
    series_stats = aggregate(
        with_columns(
            _explode_parameter(trades, "cost_bps", costs_bps),
            net_return=_net_return("cost_bps"),
        ),
        [*SERIES_KEY, *param_columns],
        weeks="count(*)",
        invested="sum(holding)",
        trades="sum(turnover)",
        net_sum="sum(net_return)",
        total_return_pct=total_return_pct("net_return"),
    )
    return aggregate(
        series_stats,
        ["model_name", *param_columns],
        pair_count="sum(weeks)",
        invested_count="sum(invested)",
        trade_count="sum(trades)",
        mean_net="sum(net_sum) / sum(weeks)",
        mean_total_return_pct="avg(total_return_pct)",
    )


def build_leaderboard(trades: DataFrame) -> DataFrame:
    """Rank the models within each year by RMSE and, separately, by mean net return."""
    yearly_stats = aggregate(
        with_columns(trades, week_year="year(week_end)"),
        ["week_year", "model_name"],
        pair_count="count(*)",
        rmse=f"sqrt({mean_squared_error()})",
        mean_net="avg(net_return)",
    )
    ranked_df = add_row_number(
        yearly_stats, "accuracy_rank", ["round(rmse, 9)", "model_name"], ["week_year"]
    )
    return add_row_number(
        ranked_df,
        "return_rank",
        ["round(mean_net, 9) DESC", "model_name"],
        ["week_year"],
    )


def _simulate_trades(
    forecasts: DataFrame, position_expr: str, cost_bps: float, opening: str
) -> DataFrame:
    """Add the position, turnover, and gross and net returns. ``opening`` is the position before the first week."""
    steps = [
        {"holding": position_expr},
        {
            "turnover": f"abs(holding - coalesce({SERIES.lag('holding')}, {opening}))",
            "gross_return": "holding * actual",
        },
        {"net_return": _net_return(cost_bps)},
    ]
    return apply_recipes(forecasts, steps)


def _net_return(cost_bps: str | float) -> str:
    return f"gross_return - turnover * {from_basis_points(cost_bps)}"


def _is_invested(prediction: str, threshold_bps: str | float) -> str:
    return f"int({prediction} > {from_basis_points(threshold_bps)})"


def _explode_parameter(df: DataFrame, name: str, values: Sequence[float]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(str, values))})) AS {name}"
    )
