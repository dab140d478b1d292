"""Window expressions for time series partitioned by key."""

from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql.functions import expr, product

from weekahead.functions.numeric import growth


@dataclass(frozen=True)
class TimeSeriesWindow:
    """A window partitioned by ``keys`` and ordered by the date column ``order``.

    Callers must first deduplicate to one row per key and date. Partition size is then bounded by the date range,
    however many input records a key had, and parallelism scales with the number of keys.
    """

    keys: tuple[str, ...]
    order: str

    def over(self, function: str, frame: str = "") -> str:
        partition = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"{function} OVER ({partition} ORDER BY {self.order} {frame})"

    def position(self) -> str:
        """Return the 1-based row number within the partition."""
        return self.over("row_number()")

    def lag(self, value: str, offset: int = 1, default: str = "NULL") -> str:
        return self.over(f"lag({value}, {offset}, {default})")

    def lead(self, value: str, offset: int = 1) -> str:
        return self.over(f"lead({value}, {offset})")

    def difference(self, value: str) -> str:
        """Compute the change from the previous row."""
        return f"({value} - {self.lag(value)})"

    def growth(self, value: str, periods: int = 1) -> str:
        """Compute the fractional change over ``periods`` rows, or null if the lagged value is null or zero."""
        return growth(value, self.lag(value, periods))

    def trailing(self, function: str, window_size: int) -> str:
        """Aggregate over the last ``window_size`` rows, including the current row."""
        return self.over(function, f"ROWS {window_size - 1} PRECEDING")

    def trailing_count(self, value: str, window_size: int) -> str:
        """Count non-null values in a rolling window. Subtracting two running counts avoids recounting each frame."""
        count_before_window = self.over(
            f"count({value})",
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {window_size} PRECEDING",
        )
        return f"({self.so_far(f'count({value})')} - {count_before_window})"

    def trailing_mean(self, value: str, window_size: int, min_periods: int = 1) -> str:
        """Compute the rolling mean of non-null values, or null if there are fewer than ``min_periods``."""
        # Null out counts below min_periods without evaluating the window twice.
        count_or_null = f"nullif(greatest({self.trailing_count(value, window_size)}, {min_periods - 1}), {min_periods - 1})"
        return (
            f"({self.trailing(f'sum(double({value}))', window_size)} / {count_or_null})"
        )

    def trailing_deviation(self, value: str, window_size: int, min_periods: int) -> str:
        """Compute the rolling sample standard deviation, or null with fewer than ``min_periods`` non-null values."""
        stddev = self.trailing(f"stddev_samp({value})", window_size)
        return f"IF({self.trailing_count(value, window_size)} >= {min_periods}, {stddev}, NULL)"

    def so_far(self, function: str) -> str:
        """Compute a cumulative aggregate up to and including the current row."""
        return self.over(function, "ROWS UNBOUNDED PRECEDING")

    def before(self, function: str) -> str:
        """Aggregate over all preceding rows, excluding the current row."""
        return self.over(function, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def whole(self, function: str) -> str:
        """Aggregate over the entire partition."""
        return self.over(
            function, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )

    def carry_forward(self, value: str) -> str:
        """Forward fill nulls with the last non-null value."""
        return self.so_far(f"last({value}, true)")

    def fill(self, value: str) -> str:
        """Forward fill, then backward fill.

        Only leading nulls remain after the forward fill, and they all take the partition's first non-null value. This
        avoids a frame from the current row to the end, which Spark evaluates in quadratic time.
        """
        return f"coalesce({self.carry_forward(value)}, {self.whole(f'first({value}, true)')})"

    def compound(self, rate: str) -> Column:
        """Compute the cumulative product of ``1 + rate``. Returns a Column because Spark SQL does not expose ``product``."""
        cumulative_window = (
            Window.partitionBy(*self.keys)
            .orderBy(self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return product(expr(f"1D + {rate}")).over(cumulative_window)


DAILY_WINDOW = TimeSeriesWindow(("ticker",), "trade_date")
WEEKLY_WINDOW = TimeSeriesWindow(("ticker",), "week_end")
