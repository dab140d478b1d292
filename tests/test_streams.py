"""Streaming job output is independent of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.support import backdate_file, column, append_input_file
from weekahead.plans import streams
from weekahead.sources.outputs import Outputs
from weekahead.streaming import forecasts, prices

# Job -> (output table, streaming input tables, static input tables).
JOBS = {
    streams.stream_price_files: (prices.PriceFileIngestionJob.name, ["raw_files"], []),
    streams.stream_price_upserts: (prices.CurrentPricesJob.name, ["daily_bars"], []),
    streams.stream_weekly_bars: (prices.WeeklyBarsJob.name, ["daily_bars"], []),
    streams.stream_rolling_indicators: (
        prices.RollingIndicatorsJob.name,
        ["daily_bars"],
        [],
    ),
    streams.stream_macro_enrichment: (
        prices.MacroEnrichmentJob.name,
        ["daily_bars"],
        ["macro_quotes", "macro_symbols"],
    ),
    streams.stream_model_scoring: (
        forecasts.ModelScoringJob.name,
        ["feature_rows"],
        ["model_terms"],
    ),
    streams.stream_forecast_accuracy: (
        forecasts.ForecastAccuracyJob.name,
        ["forecasts", "outcomes"],
        [],
    ),
    streams.stream_strategy_equity: (
        forecasts.StrategyEquityJob.name,
        ["outcomes"],
        ["forecasts"],
    ),
}


def test_redelivered_file_is_not_loaded_twice(spark, tmp_path):
    data_dir = tmp_path / "in"
    store = Outputs(spark, tmp_path / "out")
    for _ in range(2):
        awkward.write_tables(data_dir, "raw_files")
        log_df = streams.stream_price_files(spark, data_dir, store.path)
    assert log_df.count() == log_df.select("file_name").distinct().count()
    assert (
        prices.PriceFileIngestionJob(store).lines.read().count()
        == log_df.selectExpr("sum(accepted_count)").first()[0]
    )


def test_loads_old_csv_file_and_file_without_ticker_prefix(spark, tmp_path):
    data_dir = tmp_path / "in"
    data_dir.mkdir()
    for name, age_days in [("A_data.csv", 0), ("B_data.csv", 365)]:
        (data_dir / name).write_text("Date,Close\n2020-01-02,1\n")
        backdate_file(data_dir / name, age_days)
        log_df = streams.stream_price_files(spark, data_dir, tmp_path / "out")
    assert column(log_df, "accepted_count", "file_name") == [1, 1]

    append_input_file(
        tmp_path,
        "raw_files",
        [{"file_name": "_data.csv", "file_text": "Date,Close\n2020-01-02,1\n"}],
    )
    assert streams.stream_price_files(spark, tmp_path).select(
        "accepted_count", "rejected_count"
    ).collect() == [(1, 0)]


def test_job_with_trigger_interval_ingests_new_csv_files_until_stopped(spark, tmp_path):
    data_dir = tmp_path / "in"
    store = Outputs(spark, tmp_path / "out")
    data_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_price_files, spark, data_dir, store.path, interval="1 second"
        )
        try:
            for expected_batches, name in enumerate(["A_data.csv", "B_data.csv"], 1):
                (data_dir / f"{name}.tmp").write_text(
                    "Date,Close\n2020-01-02,1\nnever,2\n"
                )
                (data_dir / f"{name}.tmp").rename(data_dir / name)
                deadline = time.monotonic() + 120
                while (
                    len(store.folder(prices.PriceFileIngestionJob.name).done)
                    < expected_batches
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    log_df = future.result().select("file_name", "accepted_count", "rejected_count")
    assert sorted(log_df.collect()) == [("A_data.csv", 1, 1), ("B_data.csv", 1, 1)]


def test_stateful_stream_writes_one_file_per_small_year_partition(
    spark, tmp_path, awkward_dir
):
    streams.stream_weekly_bars(spark, awkward_dir, tmp_path)
    year_dirs = list(
        (tmp_path / prices.WeeklyBarsJob.name).glob("version=*/stored_year=*")
    )
    assert year_dirs and [
        len(list(year_dir.glob("*.parquet"))) for year_dir in year_dirs
    ] == [1] * len(year_dirs)
