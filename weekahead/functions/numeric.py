"""Arithmetic expressions that treat NaN, infinities and division by zero as missing values."""

from collections.abc import Iterable, Sequence

# Added to the denominator of price, volume and accounting ratios, so that a zero denominator still gives a value.
EPSILON = 1e-6


def double(value: float | None) -> str:
    """Build a SQL literal that Spark parses as exactly this double, never as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a SQL array literal of doubles."""
    return f"array({', '.join(map(double, values))})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, which keeps the expression shallow even with many terms."""
    middle = len(terms) // 2
    return (
        f"({total(terms[:middle])} + {total(terms[middle:])})" if middle else terms[0]
    )


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so a range check works and allows predicate pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Return the value, or ``default`` if it is null, NaN or infinite."""
    return f"IF(abs({value}) < double('inf'), {value}, {default})"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / (denominator + EPSILON)``, or null if the smoothed denominator is zero."""
    return f"try_divide({numerator}, {denominator} + {double(EPSILON)})"


def growth(value: str, base: str) -> str:
    """Compute the fractional change from ``base``, or null if ``base`` is null or zero."""
    return f"(try_divide({value}, {base}) - 1D)"


def sign(value: str) -> str:
    """Return the sign as an integer: -1, 0 or 1."""
    return f"int(signum({value}))"


def from_basis_points(value: str | float) -> str:
    """Convert basis points to a fraction."""
    return f"({value} / 10000D)"
