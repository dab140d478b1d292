"""Technical indicators over a ticker's bars, as recipes for :func:`weekahead.operators.frames.apply_recipes`.

All windows are trailing and count bars, not calendar days. ``(20, 5)`` means the last 20 bars,
of which at least 5 must be non-null.
"""

from weekahead.functions.moments import deviation_steps, shape_steps
from weekahead.functions.numeric import double, smoothed_ratio
from weekahead.functions.windows import DAILY_WINDOW, TimeSeriesWindow
from weekahead.operators.frames import Recipe, merge_recipes

# The longest lookback of any indicator: 50 returns need 50 earlier closes.
LOOKBACK_BARS = 50


def daily_return(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for ``daily_return``, the close-to-close return. It is null if the previous close is zero."""
    return [{"daily_return": window.growth("close_price")}]


def volatility(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for rolling sample standard deviations of daily returns (not annualised) and the 20/50 ratio."""
    stddev_steps = merge_recipes(
        deviation_steps(window, "daily_return", 30, 5, "volatility_30d"),
        deviation_steps(window, "daily_return", 20, 5, "vol_20"),
        deviation_steps(window, "daily_return", 50, 10, "vol_50"),
    )
    return [
        *daily_return(window),
        *stddev_steps,
        {"vol_ratio": smoothed_ratio("vol_20", "vol_50")},
    ]


def moving_averages(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for the 20- and 50-bar moving averages and the close's relative distance from each."""
    return [
        {
            "ma_20": window.trailing_mean("close_price", 20, 5),
            "ma_50": window.trailing_mean("close_price", 50, 10),
        },
        {
            "price_to_ma20": smoothed_ratio("close_price - ma_20", "ma_20"),
            "price_to_ma50": smoothed_ratio("close_price - ma_50", "ma_50"),
        },
    ]


def relative_strength(
    window: TimeSeriesWindow = DAILY_WINDOW, lookback: int = 14
) -> Recipe:
    """Return a recipe for ``rsi`` (0-100) using simple means of gains and losses. A first bar or flat price gives 0."""
    return [
        {"close_move": f"coalesce({window.difference('close_price')}, 0D)"},
        {
            "mean_rise": window.trailing_mean("greatest(close_move, 0D)", lookback),
            "mean_fall": window.trailing_mean("greatest(-close_move, 0D)", lookback),
        },
        {"rsi": f"100D - 100D / (1D + {smoothed_ratio('mean_rise', 'mean_fall')})"},
    ]


def bollinger_bands(
    window: TimeSeriesWindow = DAILY_WINDOW, num_stddevs: float = 2.0
) -> Recipe:
    """Return a recipe for the 20-bar Bollinger Bands and the close's position between them (%B, not clipped)."""
    # The mean of identical closes can be off by a rounding error, which the near-zero smoothed divisor would amplify.
    middle_band = "IF(close_deviation = 0D, close_price, ma_20)"
    half_width = f"{double(num_stddevs)} * close_deviation"
    return [
        {
            "ma_20": window.trailing_mean("close_price", 20, 5),
            "close_deviation": window.trailing_deviation("close_price", 20, 5),
        },
        {
            "bb_upper": f"{middle_band} + {half_width}",
            "bb_lower": f"{middle_band} - {half_width}",
        },
        {
            "bb_position": smoothed_ratio(
                "close_price - bb_lower", "bb_upper - bb_lower"
            )
        },
    ]


def return_shape(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for ``return_skew`` and ``return_kurt``: rolling skewness and excess kurtosis of daily returns."""
    return [
        *daily_return(window),
        *shape_steps(window, "daily_return", 20, 5, "return"),
    ]


def volume_activity(window: TimeSeriesWindow = DAILY_WINDOW) -> Recipe:
    """Return a recipe for the 20-bar average volume and the ratio of the day's volume to it."""
    return [
        {"volume_ma": window.trailing_mean("volume", 20, 5)},
        {"volume_ratio": smoothed_ratio("volume", "volume_ma")},
    ]
