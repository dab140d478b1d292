"""Synthetic samples whose label is a known function of two features plus noise, with settings for fast fitting."""

from pathlib import Path

import numpy as np
import pandas as pd

from tests.support import append_input_file, nth_friday, parse_utc_timestamp
from weekahead.study import FEATURES, LABEL_COLUMN

TICKERS, WEEKS = 30, 100
FIRST_VALIDATION_WEEK = nth_friday(70)
FIRST_TEST_WEEK = nth_friday(89)


def rows() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        rng.normal(size=(TICKERS * WEEKS, len(FEATURES))), columns=FEATURES
    )
    pdf["ticker"] = [f"T{i}" for i in range(TICKERS) for _ in range(WEEKS)]
    pdf["week_end"] = [
        nth_friday(week) for _ in range(TICKERS) for week in range(WEEKS)
    ]
    pdf[LABEL_COLUMN] = (
        0.03 * pdf.rsi - 0.02 * (pdf.vol_ratio > 0) + rng.normal(0, 0.02, len(pdf))
    )
    pdf["volume"] *= 1e9
    pdf["gold"] = 1500.1
    pdf.loc[::17, ["gold", "ma_20"]] = np.nan
    return pdf


def write_tables(data_dir: Path, pdf: pd.DataFrame) -> Path:
    records = pdf.assign(reported_at=parse_utc_timestamp("2020-01-01")).to_dict(
        "records"
    )
    append_input_file(data_dir, "feature_rows", records + records[:50])
    append_input_file(data_dir, "outcomes", records + records[-50:])
    return data_dir
