"""Parse the provider's CSV files into typed rows, using each file's own header.

Spark's CSV reader applies one header to a whole scan, but these files differ in their columns and column
order. They are read as lines instead, from either :mod:`weekahead.sources.raw_files` layout, and split into fields
here. Fields are split on every comma and trimmed of surrounding spaces; quoting is not supported.
Dates are parsed as yyyy-MM-dd or any of the given ``date_formats``, such as ``yyyy-MM-dd HH:mm:ssXXX``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from weekahead.errors import MissingInputError
from weekahead.functions.text import parse_date, parse_number, parse_year, string
from weekahead.operators.frames import latest_per_key, repartition_by_key, with_columns
from weekahead.sources import raw_files
from weekahead.study import BAR_KEY, FINANCIAL_METRICS, MACRO_INDICATORS

# Rejection reason for an otherwise valid line whose file has no Ticker column and no ticker in its name.
UNNAMED_FILE = "unnamed file"

PRICE_SUFFIX = "_data.csv"
FINANCIAL_SUFFIX = "_financials.csv"
MACRO_FILE = "macro_data.csv"

# Output column names mapped to their source CSV headers.
PRICE_HEADERS = {
    "ticker": "Ticker",
    "trade_date": "Date",
    "close_price": "Close",
    "volume": "Volume",
}
FINANCIAL_HEADERS = {
    "fiscal_year": "Year",
    "eps": "EPS",
    "net_income": "Net Income",
    "total_revenue": "Total Revenue",
}

# For duplicate keys, keep the last line from the file whose name sorts last.
_LINE_ORDER_COLUMNS = ("file_name", "line_number")

_IS_FINANCIAL_FILE = f"endswith(file_name, '{FINANCIAL_SUFFIX}')"
_IS_MACRO_FILE = f"file_name = '{MACRO_FILE}'"


def filter_price_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(
        f"endswith(file_name, '{PRICE_SUFFIX}') AND NOT {_IS_MACRO_FILE}"
    )


def filter_financial_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(_IS_FINANCIAL_FILE)


def filter_financial_and_macro_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(f"{_IS_FINANCIAL_FILE} OR {_IS_MACRO_FILE}")


def require_price_file(files_df: DataFrame) -> None:
    if filter_price_files(files_df).isEmpty():
        raise MissingInputError(f"there is no price file (<ticker>{PRICE_SUFFIX})")


def bars(files_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return close prices and volumes, deduplicated by ticker and trade date."""
    valid_df = price_lines(files_df, date_formats).filter("problem IS NULL")
    return latest_per_key(valid_df, BAR_KEY, _LINE_ORDER_COLUMNS).selectExpr(
        *BAR_KEY, "close_price", "volume"
    )


def filings(files_df: DataFrame) -> DataFrame:
    """Return financial metrics, deduplicated by ticker and fiscal year."""
    key = ("ticker", "fiscal_year")
    return latest_per_key(
        parse_financial_lines(files_df), key, _LINE_ORDER_COLUMNS
    ).selectExpr(*key, *FINANCIAL_METRICS)


def get_macro_levels_by_date(
    files_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return macro indicator levels, deduplicated by date. Missing values stay null."""
    lines_df = parse_macro_lines(files_df, date_formats)
    return latest_per_key(lines_df, ["macro_date"], _LINE_ORDER_COLUMNS).selectExpr(
        "macro_date", *MACRO_INDICATORS
    )


def price_lines(files_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse every non-empty data line in the price files. ``problem`` is the rejection reason, or null if valid.

    If a file has no Ticker column, the ticker is derived from the file name.
    """
    lines_df = _get_lines_with_column_indexes(
        filter_price_files(files_df), PRICE_HEADERS
    )
    if raw_files.is_whole_file_scan(files_df):
        # Parsing costs far more than a shuffle, so repartition to avoid parsing a large file in a single task.
        lines_df = repartition_by_key(lines_df, _LINE_ORDER_COLUMNS)
    parsed_df = _parse_fields(
        lines_df,
        ticker=f"IF(ticker_place IS NULL, {_file_stem_expr(PRICE_SUFFIX)}, nullif(ticker, ''))",
        trade_date=parse_date("trade_date", date_formats),
        close_price=parse_number("close_price"),
        volume=parse_number("volume"),
    )
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN trade_date IS NULL THEN 'no date'
                 WHEN close_price IS NULL THEN 'no close'
                 WHEN ticker IS NULL THEN 'no ticker'
                 WHEN ticker = '' THEN '{UNNAMED_FILE}' END AS problem""",
    )


def parse_financial_lines(files_df: DataFrame) -> DataFrame:
    """Parse the financial files, dropping lines without a fiscal year. The ticker is derived from the file name."""
    parsed_df = _parse_fields(
        _get_lines_with_column_indexes(
            filter_financial_files(files_df), FINANCIAL_HEADERS
        ),
        fiscal_year=parse_year("fiscal_year"),
        **{metric: parse_number(metric) for metric in FINANCIAL_METRICS},
    )
    return with_columns(
        parsed_df.filter("fiscal_year IS NOT NULL"),
        ticker=_file_stem_expr(FINANCIAL_SUFFIX),
    )


def find_financial_files_without_year(files_df: DataFrame) -> DataFrame:
    """Return the names of financial files that have no Year column."""
    year_index_expr = _column_index_expr(FINANCIAL_HEADERS["fiscal_year"])
    return (
        raw_files.extract_headers(filter_financial_files(files_df))
        .filter(f"{year_index_expr} IS NULL")
        .select("file_name")
    )


def parse_macro_lines(
    files_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the macro file, dropping lines without a valid date. Headers are matched case-insensitively."""
    headers = {"macro_date": "date", **{name: name for name in MACRO_INDICATORS}}
    parsed_df = _parse_fields(
        _get_lines_with_column_indexes(
            files_df.filter(_IS_MACRO_FILE), headers, "lower(header)"
        ),
        macro_date=parse_date("macro_date", date_formats),
        **{name: parse_number(name) for name in MACRO_INDICATORS},
    )
    return parsed_df.filter("macro_date IS NOT NULL")


def _get_lines_with_column_indexes(
    files_df: DataFrame, headers: Mapping[str, str], header_expr: str = "header"
) -> DataFrame:
    """Return one row per non-empty data line, with each requested column's header index in ``<name>_place``."""
    index_exprs = {
        f"{name}_place": _column_index_expr(header, header_expr)
        for name, header in headers.items()
    }
    return raw_files.extract_data_lines(files_df, **index_exprs)


def _parse_fields(lines_df: DataFrame, **parse_exprs: str) -> DataFrame:
    """Parse each line into the named columns. Within ``parse_exprs``, a name refers to its field's trimmed text."""
    split_df = lines_df.selectExpr("*", "split(line, ',') AS fields")
    fields_df = split_df.selectExpr(
        "*", *(f"trim(get(fields, {name}_place)) AS {name}" for name in parse_exprs)
    )
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in parse_exprs.items())
    # Use a generator so the optimizer does not duplicate the parsing expressions in every downstream filter on them.
    return fields_df.selectExpr(
        *_LINE_ORDER_COLUMNS, "line", f"inline(array(struct({struct_fields})))"
    )


def _column_index_expr(column_name: str, header_expr: str = "header") -> str:
    column_names_expr = f"transform(split({header_expr}, ','), name -> trim(name))"
    return f"nullif(int(array_position({column_names_expr}, {string(column_name)})), 0) - 1"


def _file_stem_expr(suffix: str) -> str:
    return f"left(file_name, length(file_name) - {len(suffix)})"
