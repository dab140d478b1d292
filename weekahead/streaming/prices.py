"""Streaming jobs that process the price feed and incoming price files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period, week_end
from weekahead.functions.numeric import total
from weekahead.operators import technical
from weekahead.operators.bars import BAR_VERSION, get_latest_bars, filter_valid_bars
from weekahead.operators.frames import (
    aggregate,
    apply_recipes,
    join_summary,
    add_row_number,
    union_all,
    with_columns,
)
from weekahead.operators.macro import attach_macro
from weekahead.sources.csv_files import UNNAMED_FILE, filter_price_files, price_lines
from weekahead.sources.keyed import AppendTable, KeyedTable
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import cached, materialize
from weekahead.sources.tables import SCHEMAS
from weekahead.streaming.runner import StreamJob
from weekahead.study import (
    BAR_KEY,
    MACRO_INDICATORS,
    PRICE_COLUMNS,
    STUDY_PERIOD,
    WEEK_KEY,
)

# bar_id identifies a bar version (rows sharing it are duplicates). Including BAR_KEY lets lookups prune by date.
_BAR_VERSION_KEY = (*BAR_KEY, "bar_id")


class PriceFileIngestionJob(StreamJob):
    """Appends the valid lines of each new price file and logs its accepted and rejected counts and date range."""

    name = "price_file_log"

    def __init__(self, out: Outputs, date_formats: Sequence[str] = ()):
        super().__init__(out)
        self.date_formats = date_formats
        self.lines = AppendTable(
            out,
            "price_file_lines",
            "file_name string, line_number bigint, ticker string, trade_date date, close_price double, volume double",
            ["file_name", "line_number"],
        )
        self.table = AppendTable(
            out,
            self.name,
            "file_name string, accepted_count bigint, rejected_count bigint, first_date date, last_date date",
            ["file_name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_price_files(stream_df)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        # The log is written last, so any file it lists has been fully ingested.
        new_files_df = materialize(
            batch_df.select("file_name")
            .distinct()
            .join(self.table.read(), "file_name", "left_anti")
        )
        parsed_df = join_summary(
            price_lines(batch_df, self.date_formats).drop("line"),
            new_files_df,
            ["file_name"],
        )
        validated_df = with_columns(
            parsed_df, problem=f"nullif(problem, '{UNNAMED_FILE}')"
        )
        with cached(validated_df) as lines_df:
            self.lines.upsert(lines_df.filter("problem IS NULL"), batch_name)
            line_status_df = lines_df.selectExpr(
                "file_name",
                "problem",
                "IF(problem IS NULL, trade_date, NULL) AS accepted",
            )
            log_df = aggregate(
                union_all([line_status_df, new_files_df]),
                ["file_name"],
                accepted_count="count(accepted)",
                rejected_count="count(problem)",
                first_date="min(accepted)",
                last_date="max(accepted)",
            )
            self.table.upsert(log_df, batch_name)


class PriceFeedJob(StreamJob):
    """Base class for price feed jobs. Drops rows that lack a ticker, a date or a finite close price."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_bars(stream_df)


class CurrentPricesJob(PriceFeedJob):
    """Maintains the latest version of each bar and a count of its distinct versions."""

    name = "current_prices"

    def __init__(self, out: Outputs):
        super().__init__(out)
        bars_schema = SCHEMAS["daily_bars"]
        self.versions = AppendTable(
            out, "bar_versions", bars_schema, _BAR_VERSION_KEY, "trade_date"
        )
        self.table = KeyedTable(
            out,
            self.name,
            f"{bars_schema}, version_count bigint",
            BAR_KEY,
            "trade_date",
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        new_versions_df = self.versions.insert_new(
            batch_df.dropDuplicates(list(_BAR_VERSION_KEY)), batch_name
        )
        updates_df = self._combine(with_columns(new_versions_df, version_count="1L"))
        if self.table.batches:
            updates_df = self._combine(
                updates_df.unionByName(self.table.lookup(updates_df))
            )
        self.table.upsert(updates_df, batch_name)

    @staticmethod
    def _combine(versions_df: DataFrame) -> DataFrame:
        latest_expr = (
            f"max(struct({', '.join((*BAR_VERSION, *PRICE_COLUMNS))}, volume))"
        )
        bars_df = aggregate(
            versions_df, BAR_KEY, latest=latest_expr, version_count="sum(version_count)"
        )
        return bars_df.selectExpr(*BAR_KEY, "latest.*", "version_count")


class WeeklyBarsJob(PriceFeedJob):
    """Maintains each ticker's weekly close and volume.

    The streaming aggregation has one column per day of the week, holding that day's latest bar version. This keeps
    the state per week at a fixed size, lets a correction replace its day's volume, and pre-aggregates frequently
    polled bars before the shuffle.
    """

    name = "live_weekly_bars"
    output_mode = "update"

    def __init__(self, out: Outputs):
        super().__init__(out)
        schema = "ticker string, week_end date, bar_count bigint, last_date date, close_price double, volume bigint"
        self.table = KeyedTable(out, self.name, schema, WEEK_KEY, "week_end")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bar_expr = f"struct({', '.join(BAR_VERSION)}, trade_date, close_price, volume)"
        daily_aggs_desc = {
            f"day_{days_back}": f"max({bar_expr}) FILTER (WHERE datediff(week_end, trade_date) = {days_back})"
            for days_back in range(7)
        }
        bars_df = with_columns(
            super().prepare(stream_df), week_end=week_end("trade_date")
        )
        last_bar_expr = f"coalesce({', '.join(daily_aggs_desc)})"
        return aggregate(bars_df, WEEK_KEY, **daily_aggs_desc).selectExpr(
            *WEEK_KEY,
            f"{total([f'bigint({day} IS NOT NULL)' for day in daily_aggs_desc])} AS bar_count",
            f"{last_bar_expr}.trade_date AS last_date",
            f"{last_bar_expr}.close_price AS close_price",
            f"{total([f'coalesce({day}.volume, 0)' for day in daily_aggs_desc])} AS volume",
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in self.table.batches:
            # Force evaluation on replay: Spark only commits aggregation state if the micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_df, batch_name)


class RollingIndicatorsJob(PriceFeedJob):
    """Maintains each ticker's technical indicators as of its latest bar.

    Bars can be corrected but are never deleted, so a bar that leaves the lookback window cannot re-enter it.
    Each stored row therefore retains only the bars within the window.
    """

    name = "live_indicators"
    _MEASURES = ("close_price", "ma_20", "ma_50", "vol_20", "rsi")
    _BAR = ("trade_date", "close_price", *BAR_VERSION)

    def __init__(self, out: Outputs):
        super().__init__(out)
        measures_schema = ", ".join(f"{name} double" for name in self._MEASURES)
        bars_type = "array<struct<trade_date date, close_price double, fetched_at timestamp, bar_id bigint>>"
        self.table = KeyedTable(
            out,
            self.name,
            f"ticker string, last_date date, {measures_schema}, bars {bars_type}",
            ["ticker"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df).selectExpr("ticker", *self._BAR)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        stored_bars_df = self.table.lookup(
            batch_df.select("ticker").distinct()
        ).selectExpr("ticker", "inline(bars)")
        ranked_df = add_row_number(
            get_latest_bars(batch_df.unionByName(stored_bars_df)),
            "age",
            ["trade_date DESC"],
            ["ticker"],
        )
        indicators_df = apply_recipes(
            ranked_df.filter(f"age <= {technical.LOOKBACK_BARS + 1}"),
            technical.moving_averages(),
            technical.volatility(),
            technical.relative_strength(),
        )
        latest_df = aggregate(
            indicators_df,
            ["ticker"],
            last_date="max(trade_date)",
            bars=f"collect_list(struct({', '.join(self._BAR)}))",
            **{name: f"max_by({name}, trade_date)" for name in self._MEASURES},
        )
        self.table.upsert(latest_df, batch_name)


class MacroEnrichmentJob(PriceFeedJob):
    """Appends each distinct bar version, enriched with the macro indicator values as of its trade date."""

    name = "enriched_prices"

    def __init__(
        self, out: Outputs, macro_df: DataFrame, period: Period = STUDY_PERIOD
    ):
        super().__init__(out)
        self.macro = materialize(macro_df)
        self.period = period
        macro_schema = ", ".join(f"{name} double" for name in MACRO_INDICATORS)
        schema = f"bar_id bigint, ticker string, trade_date date, close_price double, {macro_schema}"
        self.table = AppendTable(out, self.name, schema, _BAR_VERSION_KEY, "trade_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df).selectExpr(*_BAR_VERSION_KEY, "close_price")

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        enriched_df = attach_macro(
            batch_df.dropDuplicates(list(_BAR_VERSION_KEY)), self.macro, self.period
        )
        self.table.insert_new(enriched_df, batch_name)
