"""Streaming jobs. Each processes all available input and returns its output table.

A job restarted with the same output directory resumes from its checkpoint. With an ``interval`` such as
``"1 minute"``, it keeps running and polls its input at that interval instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekahead.functions.dates import Period
from weekahead.operators.frames import union_all
from weekahead.operators.macro import build_daily_macro
from weekahead.sources.outputs import Outputs
from weekahead.sources.tables import InputReader
from weekahead.streaming.forecasts import (
    ForecastAccuracyJob,
    ModelScoringJob,
    StrategyEquityJob,
)
from weekahead.streaming.prices import (
    CurrentPricesJob,
    MacroEnrichmentJob,
    PriceFileIngestionJob,
    RollingIndicatorsJob,
    WeeklyBarsJob,
)
from weekahead.study import BAR_KEY, PRICE_COLUMNS, STUDY_PERIOD


def stream_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest each incoming price file into a table exactly once, and return the per-file ingestion log."""
    return PriceFileIngestionJob(Outputs(spark, out_dir), date_formats).run(
        InputReader(spark, data_dir).stream_files(), interval
    )


def stream_price_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of provisional, corrected and duplicate bars into a table of current daily prices."""
    prices_df = CurrentPricesJob(Outputs(spark, out_dir)).run(
        InputReader(spark, data_dir).stream("daily_bars"), interval
    )
    return prices_df.selectExpr(
        *BAR_KEY, "bar_id", *PRICE_COLUMNS, "volume", "version_count"
    )


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each ticker's weekly close and volume as bars and corrections arrive."""
    return WeeklyBarsJob(Outputs(spark, out_dir)).run(
        InputReader(spark, data_dir).stream("daily_bars"), interval
    )


def stream_rolling_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest moving averages, volatility and RSI for each ticker."""
    job = RollingIndicatorsJob(Outputs(spark, out_dir))
    return job.run(InputReader(spark, data_dir).stream("daily_bars"), interval).drop(
        "bars"
    )


def stream_macro_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Enrich each incoming price with the macro levels as of its trade date, and append it to a table.

    Only quotes within ``period`` are used, so its last levels are carried forward to later prices.
    """
    reader = InputReader(spark, data_dir)
    macro_df = build_daily_macro(
        reader.read_optional("macro_quotes"),
        reader.read_optional("macro_symbols"),
        period,
    )
    return MacroEnrichmentJob(Outputs(spark, out_dir), macro_df, period).run(
        reader.stream("daily_bars"), interval
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming feature rows with the stored linear models, and publish a position for each prediction."""
    reader = InputReader(spark, data_dir)
    job = ModelScoringJob(Outputs(spark, out_dir), reader.read("model_terms"))
    return job.run(reader.stream("feature_rows"), interval)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match forecasts with outcomes regardless of arrival order, and update each model's weekly error metrics."""
    reader = InputReader(spark, data_dir)
    events_df = union_all([reader.stream("forecasts"), reader.stream("outcomes")])
    return ForecastAccuracyJob(Outputs(spark, out_dir)).run(events_df, interval)


def stream_strategy_equity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the position, equity and maximum drawdown of each long/short series as outcomes arrive."""
    reader = InputReader(spark, data_dir)
    job = StrategyEquityJob(Outputs(spark, out_dir), reader.read("forecasts"))
    return job.run(reader.stream("outcomes"), interval).drop("peak")
