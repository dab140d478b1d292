"""DuckDB SQL equivalents of the jobs in :mod:`weekahead.plans.samples`."""

from weekahead.plans.common_sql import (
    FINITE_FEATURE_ROWS,
    IMPUTED_SAMPLES,
    expand_template,
    with_ctes,
)
from weekahead.study import FEATURES, FEATURES_WITH_FINANCIALS

_FILL_TEMPLATE = "coalesce(last_value($ IGNORE NULLS) OVER earlier, last_value($ IGNORE NULLS) OVER later) AS $"

FILLED_FEATURE_ROWS = with_ctes(
    f"SELECT * FROM filled WHERE {expand_template('$ IS NOT NULL', FEATURES, ' AND ')}",
    filled=f"""
        SELECT ticker, week_end, {expand_template(_FILL_TEMPLATE, FEATURES)} FROM ({FINITE_FEATURE_ROWS})
        WINDOW earlier AS (PARTITION BY ticker ORDER BY week_end),
               later AS (PARTITION BY ticker ORDER BY week_end DESC)
    """,
)

_ALIGNED_COLUMNS = [
    f"coalesce({name}, 0) AS {name}" if name in FEATURES else f"0::DOUBLE AS {name}"
    for name in FEATURES_WITH_FINANCIALS
]

ALIGNED_FEATURE_ROWS = f"SELECT ticker, week_end, {', '.join(_ALIGNED_COLUMNS)} FROM ({FINITE_FEATURE_ROWS})"

TIME_SPLIT_SUMMARY = with_ctes(
    """
    SELECT split_name, count(ticker) AS row_count, count(DISTINCT ticker) AS ticker_count,
           count(DISTINCT week_end) AS week_count, min(week_end) AS first_week, max(week_end) AS last_week
    FROM (SELECT unnest(['train', 'validation', 'test', 'unlabelled']) AS split_name)
    LEFT JOIN named USING (split_name) GROUP BY split_name
    """,
    named=f"""
        SELECT ticker, week_end, coalesce(split_name, 'unlabelled') AS split_name
        FROM ({FINITE_FEATURE_ROWS}) LEFT JOIN ({IMPUTED_SAMPLES}) USING (ticker, week_end)
    """,
)

STANDARDIZED_SAMPLES = with_ctes(
    f"SELECT ticker, week_end, split_name, {expand_template('($ - mean_$) / unit_$ AS $', FEATURES)} FROM samples, scale",
    samples=IMPUTED_SAMPLES,
    scale=f"""
        SELECT {expand_template("coalesce(favg($), 0) AS mean_$, if(min($) < max($), stddev_pop($), 1) AS unit_$", FEATURES)}
        FROM samples WHERE split_name = 'train'
    """,
)
