"""DuckDB SQL equivalents of :mod:`weekahead.plans.audits`."""

from weekahead.plans.common_sql import (
    LATEST_BARS,
    VALID_BARS,
    expand_template,
    with_ctes,
)
from weekahead.study import FEATURES

DOWNLOAD_AUDIT = with_ctes(
    """
    SELECT kind, series_name, count(day) > 0 AS is_present, count(DISTINCT day) AS day_count,
           min(day) AS first_date, max(day) AS last_date, bool_and(count(day) > 0) OVER () AS all_present
    FROM days GROUP BY kind, series_name
    """,
    days="""
        SELECT 'price' AS kind, ticker AS series_name,
               if(isfinite(close_price) AND year(trade_date) BETWEEN 2010 AND 2024, trade_date, NULL) AS day
        FROM watchlist LEFT JOIN daily_bars USING (ticker)
        UNION ALL
        SELECT 'macro', indicator_name,
               if(isfinite(close_price) AND year(quote_date) BETWEEN 2010 AND 2024, quote_date, NULL)
        FROM macro_symbols LEFT JOIN macro_quotes USING (symbol)
    """,
)

COVERAGE = f"""
    SELECT if(grouping(ticker) = 1, 'all', 'ticker') AS kind, coalesce(ticker, '') AS ticker,
           count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
           min(trade_date) AS first_date, max(trade_date) AS last_date,
           (last_date - first_date) / 365.25::DOUBLE AS span_years,
           bar_count / nullif(ticker_count, 0) AS mean_bars, 3780 * ticker_count AS expected_bars
    FROM ({LATEST_BARS}) GROUP BY ROLLUP (ticker)
"""

EXACT_MONTHLY_COVERAGE = f"""
    SELECT date_trunc('month', trade_date)::DATE AS month_start, count(*) AS delivered_count,
           count(DISTINCT ticker) AS ticker_count, count(DISTINCT (ticker, trade_date)) AS bar_count
    FROM ({VALID_BARS}) GROUP BY month_start
"""

DELIVERY_QUALITY = with_ctes(
    f"""
    SELECT coalesce(ticker, '') AS ticker, count(*) AS delivered_count,
           {expand_template("count(*) FILTER (fate = '$') AS $_count", ["repeated", "no_key", "no_close", "replaced", "kept"])}
    FROM classified GROUP BY 1
    """,
    classified=f"""
        SELECT ticker,
               CASE WHEN row_number() OVER (PARTITION BY bar_id) > 1 THEN 'repeated'
                    WHEN ticker IS NULL OR trade_date IS NULL THEN 'no_key'
                    WHEN close_price IS NULL OR NOT isfinite(close_price) THEN 'no_close'
                    WHEN bar_id IN (SELECT bar_id FROM ({LATEST_BARS})) THEN 'kept'
                    ELSE 'replaced' END AS fate
        FROM daily_bars
    """,
)

FEATURE_NULL_PROFILE = with_ctes(
    "SELECT *, (sum(missing_count) OVER ())::BIGINT AS total_missing FROM counted",
    distinct_rows="SELECT DISTINCT * FROM feature_rows",
    counted=expand_template(
        """
        SELECT '$' AS feature_name, count(*) AS row_count, count(*) FILTER (isfinite($)) AS finite_count,
               count(*) FILTER ($ IS NULL OR isnan($)) AS missing_count,
               count(*) FILTER (isinf($)) AS infinite_count
        FROM distinct_rows
        """,
        FEATURES,
        "UNION ALL",
    ),
)
