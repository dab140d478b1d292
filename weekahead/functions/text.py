"""Strict parsing of text fields. Spark's casts alone also accept text such as ``NaN``, ``1d`` or ``2020-1``."""

from collections.abc import Iterable, Sequence

from weekahead.functions.numeric import finite_or_default

NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
YEAR_PATTERN = r"\d{4}"


def string(value: str) -> str:
    """Build an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal of strings."""
    return f"array({', '.join(map(string, values))})"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, with optional sign and exponent, as a double. Return null for anything else."""
    return _cast_if_matches(
        text, NUMBER_PATTERN, finite_or_default(f"try_cast({text} AS DOUBLE)")
    )


def parse_date(text: str, formats: Sequence[str] = ()) -> str:
    """Parse a date as yyyy-MM-dd, falling back to each of ``formats`` in order. Return null if it is invalid.

    Formats are Spark datetime patterns. The date is taken as written: a trailing time or time zone does not shift it.
    """
    iso_date = _cast_if_matches(text, DATE_PATTERN, f"try_cast({text} AS DATE)")
    fallbacks = [
        f"IF(year(try_to_timestamp({text}, {pattern})) > 0, date(to_timestamp_ntz({text}, {pattern})), NULL)"
        for pattern in map(string, formats)
    ]
    return f"coalesce({', '.join([iso_date, *fallbacks])})"


def parse_year(text: str) -> str:
    """Parse a four-digit year as an integer. Return null for anything else."""
    return _cast_if_matches(text, YEAR_PATTERN, f"try_cast({text} AS INT)")


def _cast_if_matches(text: str, pattern: str, cast_expr: str) -> str:
    anchored_pattern = string(rf"\A{pattern}\z")
    return f"IF({text} RLIKE {anchored_pattern}, {cast_expr}, NULL)"
