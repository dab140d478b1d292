"""Alternative date formats in raw files are accepted only when explicitly configured."""

from datetime import date

import pytest

from tests.support import column
from weekahead import cli
from weekahead.plans.ingest import load_price_files
from weekahead.plans.streams import stream_price_files
from weekahead.sources import csv_files
from weekahead.sources.outputs import Outputs
from weekahead.sources.tables import InputReader

FORMATS = ["yyyy-MM-dd HH:mm:ssXXX", "M/d/yyyy", "d/M/yyyy"]
VALID_DATES = {
    "2020-01-02": date(2020, 1, 2),
    "2020-01-03 23:30:00-05:00": date(2020, 1, 3),
    "2020-01-06 00:00:00+14:00": date(2020, 1, 6),
    "1/7/2020": date(2020, 1, 7),
    "13/1/2020": date(2020, 1, 13),
}
# Synthetic dates that are invalid in all of the formats above.
INVALID_DATES = ["2/30/2020", "6/6/0000", "2020-01-08 25:00:00Z", "1/9/2020 noon", ""]


@pytest.fixture
def folder(tmp_path):
    lines = "".join(
        f"{date_str},{i}\n"
        for i, date_str in enumerate([*VALID_DATES, *INVALID_DATES], 1)
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "A_data.csv").write_text(f"Date,Close\n{lines}")
    (tmp_path / "in" / "macro_data.csv").write_text(f"Date,Gold\n{lines}")
    return str(tmp_path / "in")


def test_only_iso_dates_are_accepted_by_default(spark, folder):
    assert column(load_price_files(spark, folder), "trade_date") == [date(2020, 1, 2)]


def test_first_matching_format_is_used_without_timezone_conversion(spark, folder):
    files_df = InputReader(spark, folder).files()
    expected_dates = list(VALID_DATES.values())
    assert (
        column(csv_files.bars(files_df, FORMATS), "trade_date", "close_price")
        == expected_dates
    )
    assert (
        column(
            csv_files.get_macro_levels_by_date(files_df, FORMATS), "macro_date", "gold"
        )
        == expected_dates
    )


def test_file_stream_accepts_date_formats(spark, folder):
    (log_row,) = stream_price_files(spark, folder, date_formats=FORMATS).collect()
    assert (log_row.accepted_count, log_row.rejected_count) == (
        len(VALID_DATES),
        len(INVALID_DATES),
    )


def test_cli_accepts_date_formats(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    out_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "load_price_files",
                "--input",
                folder,
                "--output",
                out_dir,
                "--date-formats",
                *FORMATS,
            ]
        )
        == 0
    )
    stored_df = spark.read.parquet(Outputs(spark, out_dir).folder("price_lines").path)
    assert column(stored_df.filter("problem IS NULL"), "trade_date") == list(
        VALID_DATES.values()
    )
