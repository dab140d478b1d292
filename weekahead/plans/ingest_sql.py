"""DuckDB SQL equivalents of :mod:`weekahead.plans.ingest`."""

from weekahead.plans.common_sql import (
    LATEST_BARS,
    INDICATOR_LEVELS,
    VALID_BARS,
    expand_template,
    with_ctes,
)
from weekahead.study import MACRO_INDICATORS


def _field(header: str) -> str:
    return f"fields[list_position(headers, '{header}')]"


def _parse_number(header: str) -> str:
    cast_expr = f"try_cast({_field(header)} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({_field(header)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_decimal} AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_date(header: str) -> str:
    is_iso = f"regexp_full_match({_field(header)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({is_iso} AND {_field(header)} >= '0001', try_cast({_field(header)} AS DATE), NULL)"


_DATA_LINES = with_ctes(
    """
    SELECT file_name, line_number, line,
           [trim(name, ' ') FOR name IN string_split(header, ',')] AS headers,
           [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
    FROM numbered WHERE line_number > 1
    """,
    texts=r"SELECT file_name, regexp_split_to_array(file_text, '\r?\n') AS lines FROM raw_files",
    numbered="""
        SELECT file_name, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM texts
    """,
)

IS_PRICE_FILE = "ends_with(file_name, '_data.csv') AND file_name <> 'macro_data.csv'"

PRICE_LINES = f"""
    SELECT *, coalesce((ticker <> '' OR is_named_by_file) AND trade_date IS NOT NULL AND close_price IS NOT NULL, false)
        AS accepted
    FROM (SELECT file_name, line_number, line, NOT list_contains(headers, 'Ticker') AS is_named_by_file,
                 if(list_contains(headers, 'Ticker'), {_field("Ticker")}, file_name[:-10]) AS ticker,
                 {_parse_date("Date")} AS trade_date, {_parse_number("Close")} AS close_price, {_parse_number("Volume")} AS volume
          FROM ({_DATA_LINES}) WHERE {IS_PRICE_FILE})
"""

_FINANCIAL_LINES = f"""
    SELECT line_number, file_name[:-16] AS ticker, try_cast({_field("Year")} AS INT) AS fiscal_year,
           {_parse_number("EPS")} AS eps, {_parse_number("Net Income")} AS net_income,
           {_parse_number("Total Revenue")} AS total_revenue
    FROM ({_DATA_LINES})
    WHERE ends_with(file_name, '_financials.csv') AND regexp_full_match({_field("Year")}, '[0-9]{{4}}')
"""

FILE_BARS = f"""
    SELECT ticker, trade_date, close_price, volume FROM ({PRICE_LINES}) WHERE accepted AND ticker <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_name DESC, line_number DESC) = 1
"""

FILE_FILINGS = f"""
    SELECT * FROM ({_FINANCIAL_LINES})
    QUALIFY line_number = max(line_number) OVER (PARTITION BY ticker, fiscal_year)
"""

FILE_MACRO_ROWS = f"""
    SELECT {_parse_date("date")} AS macro_date, {", ".join(f"{_parse_number(name)} AS {name}" for name in MACRO_INDICATORS)}
    FROM (SELECT line_number, fields, [lower(name) FOR name IN headers] AS headers
          FROM ({_DATA_LINES}) WHERE file_name = 'macro_data.csv')
    WHERE macro_date IS NOT NULL
    QUALIFY line_number = max(line_number) OVER (PARTITION BY macro_date)
"""

PRICE_FILE_ROWS = f"""
    SELECT file_name, ticker, trade_date, close_price, volume FROM ({PRICE_LINES}) WHERE accepted AND ticker <> ''
"""

FINANCIAL_FILE_ROWS = f"SELECT * EXCLUDE (line_number) FROM ({_FINANCIAL_LINES})"

WATCHED_PRICES = f"""
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
    FROM ({LATEST_BARS})
    WHERE ticker IN (SELECT ticker FROM watchlist) AND year(trade_date) BETWEEN 2010 AND 2024
"""

MACRO_TABLE = with_ctes(
    f"""
    SELECT macro_date, {expand_template("any_value(level) FILTER (indicator_name = '$') AS $", MACRO_INDICATORS)}
    FROM in_force GROUP BY macro_date
    """,
    levels=INDICATOR_LEVELS,
    grid="""
        SELECT * FROM (SELECT DISTINCT macro_date FROM levels),
                      (SELECT indicator_name, arg_min(level, macro_date) AS first_level FROM levels GROUP BY ALL)
    """,
    in_force="""
        SELECT macro_date, indicator_name, coalesce(level, first_level) AS level
        FROM grid ASOF LEFT JOIN levels USING (indicator_name, macro_date)
    """,
)

COMBINED_PRICES = f"""
    SELECT 'feed' AS source, * EXCLUDE (bar_id, fetched_at) FROM ({LATEST_BARS})
    UNION ALL BY NAME
    SELECT 'files' AS source, * FROM ({FILE_BARS})
"""

MERGED_PRICES = f"""
    SELECT ticker, trade_date, bar_id, close_price, volume,
           min(batch) OVER (PARTITION BY ticker, trade_date) AS first_batch, batch AS last_batch
    FROM (SELECT *, year(make_timestamp(epoch_us(fetched_at)))::INT AS batch FROM ({VALID_BARS}))
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
"""

WATCHED_PRICE_HISTORY = f"""
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
    FROM ({LATEST_BARS}) SEMI JOIN watchlist USING (ticker)
"""
