"""Aggregate expressions. All use a fixed-size buffer and support partial aggregation before the shuffle."""


def last_non_null(value: str, order_by: str) -> str:
    """Return the last non-null value in the group, ordered by ``order_by``."""
    return f"max_by({value}, {order_by}) FILTER (WHERE {value} IS NOT NULL)"


def first_non_null(value: str, order_by: str) -> str:
    """Return the first non-null value in the group, ordered by ``order_by``."""
    return f"min_by({value}, {order_by}) FILTER (WHERE {value} IS NOT NULL)"


def has_multiple_values(value: str) -> str:
    """Check whether the group has more than one distinct value. Unlike a variance check, this has no rounding error."""
    return f"(min({value}) < max({value}))"


def mean(value: str) -> str:
    """Compute the mean. A constant group returns its exact value, avoiding the rounding error of sum / count."""
    return f"IF({has_multiple_values(value)}, avg({value}), min({value}))"


def mean_squared_error(actual: str = "actual", prediction: str = "prediction") -> str:
    return f"avg(({actual} - {prediction}) * ({actual} - {prediction}))"


def r_squared(actual: str = "actual", prediction: str = "prediction") -> str:
    """Compute the coefficient of determination. Constant actuals give 1 for a perfect fit and 0 otherwise."""
    mse = mean_squared_error(actual, prediction)
    return f"IF({has_multiple_values(actual)}, 1D - try_divide({mse}, var_pop({actual})), double({mse} = 0D))"


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation, or null if either input is constant. Inputs must not contain nulls."""
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"


def sharpe_ratio(net_return: str, periods_per_year: int) -> str:
    """Compute the annualised Sharpe ratio using the sample stddev: null for fewer than two values, 0 if constant."""
    ratio = f"sqrt({periods_per_year}) * try_divide(avg({net_return}), stddev_samp({net_return}))"
    return f"CASE WHEN {has_multiple_values(net_return)} THEN {ratio} WHEN count({net_return}) > 1 THEN 0D END"
