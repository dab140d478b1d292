"""Incrementally refresh the stored weekly panel without a full rebuild."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period, date_literal, timestamp_literal
from weekahead.functions.numeric import smoothed_ratio
from weekahead.functions.windows import TimeSeriesWindow
from weekahead.operators.bars import select_universe, filter_valid_bars
from weekahead.operators.frames import aggregate, apply_recipes, with_columns
from weekahead.operators.gaps import fill_gaps
from weekahead.operators.market import MarketData
from weekahead.operators.panel import weekly_panel, weekly_panel_since
from weekahead.operators.technical import LOOKBACK_BARS
from weekahead.sources.keyed import KeyedTable
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import materialize
from weekahead.study import FINANCIAL_METRICS, PANEL_COLUMNS, WEEK_KEY
from weekahead.updates.prices import PriceTable

_SCHEMA = "ticker string, week_end date, added_since timestamp, " + ", ".join(
    f"{name} double" for name in PANEL_COLUMNS
)
_PANEL_VALUES_EXPR = f"array({', '.join(PANEL_COLUMNS)})"

_YEAR_KEY = ["ticker", "fiscal_year"]
_YEAR_SCHEMA = "ticker string, fiscal_year int, bar_count bigint, figures array<double>"
_FINANCIAL_METRICS_EXPR = f"array({', '.join(FINANCIAL_METRICS)})"
_YEARS = TimeSeriesWindow(("ticker",), "fiscal_year")
_YEARS_BACKWARD = TimeSeriesWindow(("ticker",), "fiscal_year DESC")
# Undefined ratios are forward-filled from earlier years, so the read range cannot start in a year that has one.
_HAS_VALID_RATIO_DIVISORS = " AND ".join(
    f"({divisor} IS NULL OR {smoothed_ratio('1D', divisor)} IS NOT NULL)"
    for divisor in ("eps", "total_revenue")
)


class StoredPanel:
    """Maintains the weekly panel table.

    ``added_since`` is the ``since`` timestamp of the refresh that inserted a week, or null for the initial load.

    Two state tables support refreshes. One holds the current bars, so that only new feed rows need to be read. The
    other holds the bar count and the financial metrics used by the panel for each ticker and year.
    """

    def __init__(self, out: Outputs):
        self.table = KeyedTable(out, "refreshed_panel", _SCHEMA, WEEK_KEY, "week_end")
        self.prices = PriceTable(out, "refreshed_bars")
        self.years = KeyedTable(out, "refreshed_years", _YEAR_SCHEMA, _YEAR_KEY)

    def load(self, data: MarketData, before: datetime) -> None:
        """Run the initial load from rows received prior to ``before``. Do nothing if the panel is already loaded."""
        if self.table.batches:
            return
        data = data.received_before(before)
        self._merge_prices(data, before)
        bars_df = select_universe(self.prices.table.read(), data.watchlist)
        years_df = _add_financial_metrics(
            _aggregate_by_ticker_year(bars_df, bar_count="count(*)"), data
        )
        self.years.upsert(
            with_columns(years_df, figures=_FINANCIAL_METRICS_EXPR),
            _get_next_batch_name(self.years),
        )
        panel_df = weekly_panel(bars_df, data.filings(), data.macro())
        self.table.upsert(with_columns(panel_df, added_since="timestamp(NULL)"), "load")

    def refresh(self, data: MarketData, since: datetime) -> None:
        """Apply rows received at or after ``since``. The stored panel must already reflect all earlier rows.

        Only affected weeks are recomputed, reading just the years of bars needed for their lookback windows.
        Only changed weeks are upserted, so repeating a refresh writes no panel rows.
        """
        self._merge_prices(data.received_since(since), since)
        macro_df = materialize(data.macro())
        years_df = materialize(self._years_to_read(data, macro_df, since))
        first_year = years_df.selectExpr("min(fiscal_year)").first()[0]
        if first_year is None:
            return
        bounds_df = aggregate(
            years_df,
            ["ticker"],
            changed_from="min(changed_from)",
            first_year="min(fiscal_year)",
        )
        recent_bars_df = self.prices.table.read(
            [Period(date(first_year, 1, 1), date.max)], bounds_df.select("ticker")
        )
        bars_df = materialize(
            recent_bars_df.join(bounds_df, "ticker").filter(
                "year(trade_date) >= first_year"
            )
        )

        recomputed_df = materialize(
            weekly_panel_since(bars_df, years_df, macro_df, bounds_df)
        )
        existing_df = self.table.lookup(recomputed_df).selectExpr(
            *WEEK_KEY, "added_since", f"{_PANEL_VALUES_EXPR} AS stored_values"
        )
        changed_df = recomputed_df.join(existing_df, list(WEEK_KEY), "left").filter(
            f"NOT stored_values <=> {_PANEL_VALUES_EXPR}"
        )
        added_since_expr = (
            f"IF(stored_values IS NULL, {timestamp_literal(since)}, added_since)"
        )
        self.table.upsert(
            with_columns(changed_df, added_since=added_since_expr),
            _get_next_batch_name(self.table),
        )
        # Write the yearly state last so that retrying an interrupted refresh detects the same changes.
        year_stats_df = _aggregate_by_ticker_year(bars_df, bar_count="count(*)").join(
            years_df.drop("bar_count"), _YEAR_KEY
        )
        self.years.upsert(
            with_columns(year_stats_df, figures=_FINANCIAL_METRICS_EXPR),
            _get_next_batch_name(self.years),
        )

    def _merge_prices(self, data: MarketData, cutoff: datetime) -> None:
        self.prices.merge(
            data.deliveries, cutoff.year, _get_next_batch_name(self.prices.table)
        )

    def _years_to_read(
        self, data: MarketData, macro_df: DataFrame, since: datetime
    ) -> DataFrame:
        """Return the ticker-years the refresh must read, with financial metrics and each ticker's ``changed_from``.

        Features are backward-looking, so a new bar or macro value affects the panel from its own date onward. A filing
        affects it from the first year whose gap-filled financial metrics it changes.
        """
        new_bars_df = select_universe(
            filter_valid_bars(data.received_since(since).deliveries), data.watchlist
        )
        years_df = self.years.read().join(
            _aggregate_by_ticker_year(new_bars_df, first_arrival="min(trade_date)"),
            _YEAR_KEY,
            "full",
        )
        macro_change_date = (
            macro_df.subtract(data.received_before(since).macro())
            .selectExpr("min(macro_date)")
            .first()[0]
        )
        change_date_exprs = (
            "first_arrival",
            f"IF(figures != {_FINANCIAL_METRICS_EXPR}, make_date(fiscal_year, 1, 1), NULL)",
            f"IF(fiscal_year >= year({date_literal(macro_change_date)}), {date_literal(macro_change_date)}, NULL)",
        )
        steps = [
            {
                "changed_from": _YEARS.whole(
                    f"min(least({', '.join(change_date_exprs)}))"
                )
            },
            {
                "lead_in": _YEARS_BACKWARD.so_far(
                    "sum(IF(fiscal_year < year(changed_from - 6), bar_count, 0))"
                )
            },
            {
                "read_from": _YEARS.whole(
                    f"max(IF(lead_in > {LOOKBACK_BARS} AND {_HAS_VALID_RATIO_DIVISORS}, fiscal_year, 0))"
                )
            },
        ]
        return apply_recipes(_add_financial_metrics(years_df, data), steps).filter(
            "changed_from IS NOT NULL AND fiscal_year >= read_from"
        )


def _aggregate_by_ticker_year(bars_df: DataFrame, **agg_exprs: str) -> DataFrame:
    return aggregate(
        with_columns(bars_df, fiscal_year="year(trade_date)"), _YEAR_KEY, **agg_exprs
    )


def _add_financial_metrics(years_df: DataFrame, data: MarketData) -> DataFrame:
    """Join financial metrics to each ticker-year, filling gaps from the ticker's other years that have bars."""
    return fill_gaps(
        years_df.join(
            data.filings().select(*_YEAR_KEY, *FINANCIAL_METRICS), _YEAR_KEY, "left"
        ),
        FINANCIAL_METRICS,
        _YEARS,
    )


def _get_next_batch_name(table: KeyedTable) -> str:
    return f"update-{len(table.batches)}"
