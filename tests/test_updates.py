"""Batch updates are resumable and idempotent, and write only changed data."""

from datetime import date
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    append_input_file,
    parse_utc_timestamp,
    run_sql,
    stop_at_commit,
)
from weekahead.plans import ingest, ingest_sql


def versions(out_dir: Path, table_name: str) -> list[Path]:
    committed_dirs = (
        marker.parent for marker in out_dir.glob(f"{table_name}/*/_DONE-*")
    )
    return sorted(committed_dirs, key=lambda path: int(path.name.split("=")[1]))


def test_merge_resumes_after_interruption_and_detects_rows_appended_to_a_batch(
    spark, tmp_path
):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    append_input_file(
        data_dir,
        "daily_bars",
        [row for row in awkward.daily_bars() if row["fetched_at"].year >= 2023],
    )
    with stop_at_commit("merged_prices", after=1), pytest.raises(InterruptedError):
        ingest.merge_price_updates(spark, data_dir, out_dir)
    assert len(versions(out_dir, "merged_prices")) == 1

    assert_same_rows(
        ingest.merge_price_updates(spark, data_dir, out_dir),
        run_sql(ingest_sql.MERGED_PRICES, data_dir),
    )
    assert len(versions(out_dir, "merged_prices")) == 3

    correction = {"ticker": "LONG", "trade_date": date(2024, 5, 1), "close_price": 1.0}
    append_input_file(
        data_dir,
        "daily_bars",
        [{**correction, "bar_id": -1, "fetched_at": parse_utc_timestamp("2025-06-01")}],
    )
    assert_same_rows(
        ingest.merge_price_updates(spark, data_dir, out_dir),
        run_sql(ingest_sql.MERGED_PRICES, data_dir),
    )
    assert len(versions(out_dir, "merged_prices")) == 4
    assert spark.read.parquet(str(versions(out_dir, "merged_prices")[-1])).count() == 1
