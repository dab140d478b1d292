"""Study configuration: date range, column definitions and trading assumptions."""

import hashlib
import json
from dataclasses import asdict, dataclass
from datetime import date

from weekahead.errors import JobError
from weekahead.functions.dates import Period

STUDY_PERIOD = Period(date(2010, 1, 1), date(2024, 12, 31))
BASE_YEAR = 2010
TRADING_DAYS_PER_YEAR = 252
SEED = 42

# Transaction cost per unit traded, in basis points: the default and the levels for sensitivity analysis.
COST_BPS = 10
COST_LEVELS_BPS = (0, 10, 50)

BAR_KEY = ("ticker", "trade_date")
WEEK_KEY = ("ticker", "week_end")
SERIES_KEY = ("model_name", "ticker")
PAIR_KEY = ("model_name", "ticker", "week_end")

LABEL_COLUMN = "target_next_week"
SPLITS = ("train", "validation", "test")

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MACRO_INDICATORS = (
    "us_3m_tbill",
    "us_10y_yield",
    "us_5y_yield",
    "usd_index",
    "crude_oil",
    "gold",
    "us_cpi",
)
FINANCIAL_METRICS = ("eps", "net_income", "total_revenue")
FINANCIAL_RATIOS = (
    "pe_ratio",
    "revenue_growth_yoy",
    "revenue_momentum",
    "eps_growth",
    "profit_margin",
)
RATE_FEATURES = (
    "yield_10y_change",
    "yield_10y_ma",
    "yield_5y_change",
    "yield_5y_ma",
    "tbill_3m_change",
    "tbill_3m_ma",
    "yield_curve_10y_3m",
    "yield_curve_10y_5y",
)
INFLATION_FEATURES = ("inflation_rate", "inflation_rate_qoq")
MARKET_FEATURES = tuple(
    f"{factor}_{measure}"
    for factor in ("usd", "oil", "gold")
    for measure in ("change", "ma", "volatility")
)

# Non-key columns of the weekly panel, in schema order.
PANEL_COLUMNS = (
    *("close_price", "volume", "mean_return", "weekly_return", "volatility_30d"),
    *MACRO_INDICATORS,
    *FINANCIAL_METRICS,
    *FINANCIAL_RATIOS,
    *("ma_20", "ma_50", "price_to_ma20", "price_to_ma50", "rsi", "bb_position"),
    *("vol_20", "vol_50", "vol_ratio", "return_skew", "return_kurt"),
    *RATE_FEATURES,
    *INFLATION_FEATURES,
    *MARKET_FEATURES,
    *("volume_ma", "volume_ratio"),
)

# Panel columns excluded from the model features because they encode the current week's price move.
NON_FEATURE_COLUMNS = (
    "close_price",
    "mean_return",
    "weekly_return",
    "price_to_ma20",
    "price_to_ma50",
    "bb_position",
)

FEATURES_WITH_FINANCIALS = tuple(
    name for name in PANEL_COLUMNS if name not in NON_FEATURE_COLUMNS
)
FEATURES = tuple(
    name
    for name in FEATURES_WITH_FINANCIALS
    if name not in FINANCIAL_METRICS + FINANCIAL_RATIOS
)
FEATURE_SETS = {"market": FEATURES, "all": FEATURES_WITH_FINANCIALS}

SPLIT_MODES = ("time", "position")
MODEL_NAMES = ("linear", "forest", "boosted", "neural")


@dataclass(frozen=True)
class Trading:
    """Trading and risk simulation settings.

    ``cost`` is the transaction cost per unit traded, and the long/cash strategy goes long on predictions above
    ``threshold``; both are fractions. Risk is estimated from ``resamples`` simulated paths starting with ``capital``.
    """

    cost: float = COST_BPS / 10_000
    threshold: float = 0.0
    resamples: int = 2000
    capital: float = 10_000.0

    def __post_init__(self):
        if self.cost < 0 or self.resamples < 1 or self.capital <= 0:
            raise JobError(
                "the cost must not be negative, and resamples and capital must be positive"
            )

    @property
    def cost_bps(self) -> float:
        return _to_basis_points(self.cost)

    @property
    def threshold_bps(self) -> float:
        return _to_basis_points(self.threshold)


@dataclass(frozen=True)
class Study:
    """Settings for one run: date range of bars and macro quotes, feature set, split mode, models and trading."""

    period: Period = STUDY_PERIOD
    feature_set: str = "market"
    split: str = "time"
    models: tuple[str, ...] = MODEL_NAMES
    trading: Trading = Trading()

    def __post_init__(self):
        if self.period.days < 1:
            raise JobError("the period ends before it starts")
        if self.feature_set not in FEATURE_SETS or self.split not in SPLIT_MODES:
            raise JobError(
                f"the feature set is {' or '.join(FEATURE_SETS)}, and the split {' or '.join(SPLIT_MODES)}"
            )
        if not self.models or not set(self.models) <= set(MODEL_NAMES):
            raise JobError(f"choose models among {', '.join(MODEL_NAMES)}")

    @property
    def features(self) -> tuple[str, ...]:
        return FEATURE_SETS[self.feature_set]

    def as_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    def fingerprint(self, model_settings: object = None) -> str:
        """Return a short hash of this configuration and the model settings."""
        return hashlib.sha256(
            f"{self.as_json()} {model_settings or None!r}".encode()
        ).hexdigest()[:16]


def _to_basis_points(fraction: float) -> float:
    bps = round(fraction * 10_000.0, 9)
    return int(bps) if bps.is_integer() else bps
