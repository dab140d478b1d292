"""Ingestion of raw prices, quotes and files into typed, persisted tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekahead.errors import MissingInputError
from weekahead.functions.dates import Period
from weekahead.operators.bars import get_latest_bars, select_universe
from weekahead.operators.frames import (
    get_shuffle_partitions,
    repartition_by_key,
    union_all,
)
from weekahead.operators.macro import compute_indicator_levels, build_daily_macro
from weekahead.sources import csv_files
from weekahead.sources.outputs import BucketSpec, Outputs
from weekahead.sources.shared import materialize
from weekahead.sources.tables import InputReader
from weekahead.study import (
    BAR_KEY,
    FINANCIAL_METRICS,
    MACRO_INDICATORS,
    PRICE_COLUMNS,
    STUDY_PERIOD,
)
from weekahead.updates.prices import PriceTable

log = logging.getLogger(__name__)

PRICES_OUTPUT = "prices"
BUCKETED_PRICES_OUTPUT = "bucketed_prices"
MACRO_OUTPUT = "macro"

# Hash tickers that are not safe partition directory names on all file systems, including case-insensitive ones.
_TICKER_FOLDER = (
    r"IF(ticker RLIKE r'\A[A-Z0-9.-]{0,62}[A-Z0-9]\z', ticker, sha2(ticker, 256))"
)


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write the period's deduplicated bars for watchlist tickers as CSV, partitioned by ticker.

    Watchlist tickers with no valid bars are reported. If all are missing, the job fails and leaves the
    previous price output in place. The feed is scanned once.
    """
    inputs = InputReader(spark, data_dir)
    store = Outputs(spark, out_dir)
    watchlist = inputs.read("watchlist")
    latest_bars = select_universe(
        get_latest_bars(inputs.read("daily_bars")), watchlist, period
    )
    bars = materialize(
        repartition_by_key(
            latest_bars.selectExpr(*BAR_KEY, *PRICE_COLUMNS, "volume"), ["ticker"]
        )
    )

    missing_tickers = watchlist.join(
        bars.select("ticker").distinct(), "ticker", "left_anti"
    )
    missing_count = store.report("silent_tickers", missing_tickers).count()
    if missing_count == watchlist.count():
        raise MissingInputError(
            "no watched ticker has a usable bar in the study period"
        )
    log.info("%d watched tickers delivered nothing", missing_count)

    sorted_bars = bars.selectExpr(
        "*", f"{_TICKER_FOLDER} AS series"
    ).sortWithinPartitions("series", "trade_date")
    return store.write(PRICES_OUTPUT, sorted_bars, "csv", ["series"]).drop("series")


def bucket_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write all deduplicated bars for watchlist tickers, bucketed by ticker and sorted by ticker and date.

    This runs the two shuffles that every job on the feed starts with once, at write time. Downstream per-ticker
    computations on the stored table need no shuffle, and each ticker's history is read from a single file.
    """
    inputs = InputReader(spark, data_dir)
    bucket_spec = BucketSpec(
        buckets or get_shuffle_partitions(spark), ["ticker"], ["trade_date"]
    )
    latest_bars = select_universe(
        get_latest_bars(inputs.read("daily_bars")), inputs.read("watchlist")
    )
    bars = latest_bars.selectExpr(*BAR_KEY, *PRICE_COLUMNS, "volume")
    return Outputs(spark, out_dir).write_bucketed(
        BUCKETED_PRICES_OUTPUT, bars, bucket_spec
    )


def build_macro_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write the gap-filled daily table of the seven macro indicators for the period as CSV."""
    inputs = InputReader(spark, data_dir)
    daily_macro = build_daily_macro(
        inputs.read_optional("macro_quotes"),
        inputs.read_optional("macro_symbols"),
        period,
    )
    stored_macro = Outputs(spark, out_dir).write(MACRO_OUTPUT, daily_macro, "csv")
    non_null_counts = stored_macro.selectExpr(
        *(f"count({name}) AS {name}" for name in MACRO_INDICATORS)
    ).first()
    log.info("days with a value, by indicator: %s", non_null_counts.asDict())
    return stored_macro


def macro_indicator_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's quoted levels before date alignment and gap filling."""
    inputs = InputReader(spark, data_dir)
    return compute_indicator_levels(
        inputs.read("macro_quotes"), inputs.read("macro_symbols")
    )


def load_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the price files into one typed table, quarantining malformed lines with their file name and error reason.

    Valid and malformed lines are written in one pass to the ``is_usable=true`` and ``is_usable=false`` partitions.
    Duplicates are retained. ``date_formats`` are Spark datetime patterns to accept in addition to yyyy-MM-dd.
    """
    files = InputReader(spark, data_dir).files()
    csv_files.require_price_file(files)
    parsed_lines = csv_files.price_lines(files, date_formats).selectExpr(
        "* EXCEPT (line)",
        "IF(problem IS NULL, NULL, line) AS line",
        "problem IS NULL AS is_usable",
    )
    stored_lines = Outputs(spark, out_dir).write(
        "price_lines", parsed_lines, partition_by=["is_usable"]
    )
    return stored_lines.filter("is_usable").selectExpr(
        "file_name", *BAR_KEY, "close_price", "volume"
    )


def load_financial_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the financials files into one typed table, and report the files that have no Year column."""
    files = materialize(
        csv_files.filter_financial_files(InputReader(spark, data_dir).files())
    )
    files_without_year = Outputs(spark, out_dir).report(
        "files_without_year", csv_files.find_financial_files_without_year(files)
    )
    log.info("%d company files have no Year column", files_without_year.count())
    return csv_files.parse_financial_lines(files).selectExpr(
        "ticker", "fiscal_year", *FINANCIAL_METRICS
    )


def load_macro_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the optional macro file into a typed table, deduplicating by date and keeping the last line."""
    return csv_files.get_macro_levels_by_date(InputReader(spark, data_dir).files())


def combine_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the deduplicated bars from the feed and the price files; columns missing from the files are null."""
    inputs = InputReader(spark, data_dir)
    feed_bars = get_latest_bars(inputs.read("daily_bars")).selectExpr(
        "'feed' AS source", *BAR_KEY, *PRICE_COLUMNS, "volume"
    )
    return union_all(
        [feed_bars, csv_files.bars(inputs.files()).selectExpr("'files' AS source", "*")]
    )


def merge_price_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored price table in yearly batches. Reruns skip completed batches."""
    prices = PriceTable(Outputs(spark, out_dir))
    prices.merge_by_year(InputReader(spark, data_dir).read("daily_bars"))
    return prices.table.read().drop("fetched_at")
