"""Shared DuckDB SQL for the other ``_sql`` modules. Each input table is exposed as a view of the same name."""

from collections.abc import Iterable

from weekahead.study import FEATURES


def with_ctes(body: str, **ctes: str) -> str:
    """Build a query from ``body`` and the named CTEs. Each CTE may reference earlier ones."""
    cte_definitions = ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM ({body})"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


LATEST_BARS = """
    SELECT * FROM daily_bars
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
"""

VALID_BARS = """
    SELECT * FROM daily_bars WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price)
"""

LATEST_FILINGS = """
    SELECT ticker, fiscal_year,
           if(isfinite(eps), eps, NULL) AS eps,
           if(isfinite(net_income), net_income, NULL) AS net_income,
           if(isfinite(total_revenue), total_revenue, NULL) AS total_revenue
    FROM financials
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY filed_at DESC, filing_id DESC) = 1
"""

INDICATOR_LEVELS = with_ctes(
    """
    SELECT indicator_name, quote_date AS macro_date,
           if(indicator_name = 'us_cpi' AND base > 0, 100 * close_price / base, close_price) AS level
    FROM based
    """,
    quotes="""
        SELECT * FROM macro_quotes JOIN macro_symbols USING (symbol)
        WHERE year(quote_date) BETWEEN 2010 AND 2024 AND isfinite(close_price)
        QUALIFY row_number() OVER (
            PARTITION BY indicator_name, quote_date ORDER BY fetched_at DESC, quote_id DESC) = 1
    """,
    based="""
        SELECT *, avg(close_price) FILTER (year(quote_date) = 2010) OVER (PARTITION BY indicator_name) AS base
        FROM quotes
    """,
)

LABELS = "SELECT DISTINCT ticker, week_end, target_next_week FROM outcomes WHERE isfinite(target_next_week)"

FINITE_FEATURE_ROWS = f"""
    SELECT DISTINCT ticker, week_end, {expand_template("if(isfinite($), $, NULL) AS $", FEATURES)} FROM feature_rows
"""

LABELLED_ROWS = f"""
    SELECT ticker, week_end, target_next_week, {expand_template("$", FEATURES)}
    FROM ({FINITE_FEATURE_ROWS}) JOIN ({LABELS}) USING (ticker, week_end)
"""

TIME_SPLIT_EXPR = """
    CASE WHEN count(*) OVER (ORDER BY week_end) <= count(*) OVER () * 0.7::DOUBLE THEN 'train'
         WHEN count(*) OVER (ORDER BY week_end) <= count(*) OVER () * (0.7::DOUBLE + 0.2::DOUBLE)
             THEN 'validation'
         ELSE 'test' END
"""

IMPUTED_SAMPLES = with_ctes(
    f"""
    SELECT ticker, week_end, split_name, target_next_week,
           ({expand_template("($ IS NULL)::INT", FEATURES, " + ")})::INT AS imputed_count,
           {expand_template("coalesce($, favg($) FILTER (split_name = 'train') OVER (), 0) AS $", FEATURES)}
    FROM split
    """,
    split=f"SELECT *, {TIME_SPLIT_EXPR} AS split_name FROM ({LABELLED_ROWS})",
)

FORECAST_PAIRS = f"""
    SELECT model_name, ticker, week_end, target_next_week AS actual, prediction
    FROM forecasts JOIN ({LABELS}) USING (ticker, week_end)
    WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, ticker, week_end ORDER BY issued_at DESC, forecast_id DESC) = 1
"""
