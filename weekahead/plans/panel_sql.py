"""DuckDB SQL equivalents of the jobs in :mod:`weekahead.plans.panel`."""

from weekahead.plans.common_sql import (
    LATEST_BARS,
    LATEST_FILINGS,
    TIME_SPLIT_EXPR,
    VALID_BARS,
    expand_template,
    with_ctes,
)
from weekahead.plans.features_sql import DAILY_FEATURES, WEEK_END
from weekahead.plans.ingest_sql import (
    FILE_BARS,
    FILE_FILINGS,
    FILE_MACRO_ROWS,
    MACRO_TABLE,
)
from weekahead.study import FEATURES, FEATURES_WITH_FINANCIALS, PANEL_COLUMNS

_WEEKLY_WINDOW = "PARTITION BY ticker ORDER BY week_end"
_LAST_VALUE_COLUMNS = [
    name
    for name in PANEL_COLUMNS
    if name not in ("volume", "mean_return", "weekly_return")
]


def _build_panel_query(bars_query: str, filings_query: str, macro_query: str) -> str:
    first_group, *other_groups = DAILY_FEATURES
    return with_ctes(
        f"SELECT ticker, week_end, {expand_template('$', PANEL_COLUMNS)} FROM compared",
        bars=bars_query,
        filings=filings_query,
        macro_rows=macro_query,
        **DAILY_FEATURES,
        weeks=f"""
            SELECT ticker, {WEEK_END} AS week_end, coalesce(sum(volume), 0)::DOUBLE AS volume,
                   avg(daily_return) AS mean_return, {expand_template("arg_max($, trade_date) AS $", _LAST_VALUE_COLUMNS)}
            FROM (FROM {first_group} {expand_template("JOIN $ USING (ticker, trade_date)", other_groups, " ")})
            GROUP BY ticker, week_end
        """,
        compared=f"""
            SELECT *, close_price / nullif(lag(close_price) OVER ({_WEEKLY_WINDOW}), 0) - 1 AS weekly_return FROM weeks
        """,
    )


def _forward_backward_fill(window_spec: str) -> str:
    return f"""
        coalesce(last_value($ IGNORE NULLS) OVER ({window_spec}),
                 first_value($ IGNORE NULLS) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS $
    """


WEEKLY_PANEL = _build_panel_query(
    f"FROM ({LATEST_BARS}) SEMI JOIN watchlist USING (ticker)",
    LATEST_FILINGS,
    MACRO_TABLE,
)

WEEKLY_PANEL_FROM_FILES = _build_panel_query(FILE_BARS, FILE_FILINGS, FILE_MACRO_ROWS)

REFRESHED_PANEL = with_ctes(
    f"""
    SELECT ticker, week_end, was_there IS NULL AS is_new, {expand_template("$", PANEL_COLUMNS)}
    FROM ({WEEKLY_PANEL}) LEFT JOIN first_weeks USING (ticker, week_end)
    """,
    first_weeks=f"""
        SELECT DISTINCT ticker, {WEEK_END} AS week_end, true AS was_there
        FROM ({VALID_BARS}) WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    """,
)

_LABELLED_PANEL = f"""
    SELECT *, lead(weekly_return) OVER ({_WEEKLY_WINDOW}) AS target_next_week FROM ({WEEKLY_PANEL})
    QUALIFY target_next_week IS NOT NULL
"""

_STACK_ORDER = "ORDER BY list_order, ticker, week_end"

TRAINING_SET_BY_POSITION = f"""
    SELECT ticker, week_end,
           CASE WHEN row_number() OVER ({_STACK_ORDER}) <= count(*) OVER () * 0.7::DOUBLE THEN 'train'
                WHEN row_number() OVER ({_STACK_ORDER}) <= count(*) OVER () * (0.7::DOUBLE + 0.2::DOUBLE)
                    THEN 'validation'
                ELSE 'test' END AS split_name,
           target_next_week, {expand_template(_forward_backward_fill(_STACK_ORDER), FEATURES_WITH_FINANCIALS)}
    FROM ({_LABELLED_PANEL}) JOIN watchlist USING (ticker)
"""

TRAINING_SET_BY_TIME = f"""
    SELECT ticker, week_end, {TIME_SPLIT_EXPR} AS split_name, target_next_week, {expand_template("$", FEATURES)}
    FROM (SELECT ticker, week_end, target_next_week, {expand_template(_forward_backward_fill(_WEEKLY_WINDOW), FEATURES)} FROM ({_LABELLED_PANEL}))
    WHERE {expand_template("$ IS NOT NULL", FEATURES, " AND ")}
"""
