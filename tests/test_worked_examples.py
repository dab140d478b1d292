"""Check jobs against results computed by hand or with pandas, independently of the reference SQL."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import planted
from tests.support import INF, NAN, append_input_file, nth_friday, parse_utc_timestamp
from weekahead.plans import audits, correlations, features, forecasts

EARLY = parse_utc_timestamp("2020-01-01")
LATE = parse_utc_timestamp("2020-02-01")


def nth_day(offset: int) -> date:
    """Return the date ``offset`` days after 2010-12-30, so 0 and 1 are the last two days of 2010."""
    return date(2010, 12, 30) + timedelta(offset)


def append_input_rows(
    data_dir, table_name: str, columns: str, rows: list[tuple]
) -> None:
    append_input_file(
        data_dir, table_name, [dict(zip(columns.split(), row)) for row in rows]
    )


def append_close_prices(data_dir, closes: dict[str, list[float]]) -> None:
    bars = [
        (ticker, nth_day(offset), close)
        for ticker, series in closes.items()
        for offset, close in enumerate(series)
    ]
    rows = [(bar_id, EARLY, *bar) for bar_id, bar in enumerate(bars)]
    append_input_rows(
        data_dir, "daily_bars", "bar_id fetched_at ticker trade_date close_price", rows
    )


def assert_rows(df, expected: list[tuple]) -> None:
    assert [tuple(row) for row in df.sort(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_audit_reports(spark, tmp_path):
    bars = [(1, EARLY, "A", nth_day(0), 1.0)] * 2 + [
        (2, LATE, "A", nth_day(0), 2.0),
        (3, EARLY, "A", nth_day(1461), 3.0),
    ]
    bars += [
        (4, LATE, "A", nth_day(1461), NAN),
        (5, EARLY, "A", None, 1.0),
        (6, EARLY, None, nth_day(0), 1.0),
    ]
    bars += [(7, EARLY, "B", nth_day(-1461), 1.0)]
    append_input_rows(
        tmp_path, "daily_bars", "bar_id fetched_at ticker trade_date close_price", bars
    )
    append_input_rows(tmp_path, "watchlist", "ticker list_order", [("A", 1), ("B", 2)])
    append_input_rows(
        tmp_path, "macro_symbols", "indicator_name symbol", [("gold", "G")]
    )
    quotes = [
        (1, EARLY, "G", nth_day(3), 5.0),
        (2, LATE, "G", nth_day(3), 6.0),
        (3, EARLY, "g", nth_day(4), 5.0),
    ]
    append_input_rows(
        tmp_path,
        "macro_quotes",
        "quote_id fetched_at symbol quote_date close_price",
        quotes,
    )

    assert_rows(
        audits.audit_downloads(spark, tmp_path),
        [
            ("macro", "gold", True, 1, nth_day(3), nth_day(3), False),
            ("price", "A", True, 2, nth_day(0), nth_day(1461), False),
            ("price", "B", False, 0, None, None, False),
        ],
    )
    assert_rows(
        audits.coverage_profile(spark, tmp_path),
        [
            ("all", "", 3, 2, nth_day(-1461), nth_day(1461), 8.0, 1.5, 7560),
            ("ticker", "A", 2, 1, nth_day(0), nth_day(1461), 4.0, 2.0, 3780),
            ("ticker", "B", 1, 1, nth_day(-1461), nth_day(-1461), 0.0, 1.0, 3780),
        ],
    )
    assert_rows(
        audits.bar_quality_report(spark, tmp_path),
        [("", 1, 0, 1, 0, 0, 0), ("A", 6, 1, 1, 1, 1, 2), ("B", 1, 0, 0, 0, 0, 1)],
    )


def test_feature_null_profile(spark, tmp_path):
    rows = [
        ("A", nth_friday(week), rsi) for week, rsi in enumerate([1.0, NAN, None, -INF])
    ]
    append_input_rows(tmp_path, "feature_rows", "ticker week_end rsi", rows + rows[:1])
    profile_df = audits.feature_null_profile(spark, tmp_path).where(
        "feature_name IN ('gold', 'rsi')"
    )
    assert_rows(
        profile_df, [("gold", 4, 0, 4, 0, 37 * 4 + 2), ("rsi", 4, 1, 2, 1, 37 * 4 + 2)]
    )


def test_rebased_prices(spark, tmp_path):
    append_close_prices(tmp_path, {"A": [10, 30, 50], "B": [-4, 2]})
    rebased = [
        ("A", nth_day(offset), 20, True, price_index)
        for offset, price_index in enumerate([50, 150, 250])
    ]
    unchanged = [("B", nth_day(0), -1, False, -4), ("B", nth_day(1), -1, False, 2)]
    assert_rows(features.rebased_prices(spark, tmp_path), rebased + unchanged)


def test_fundamental_ratios_and_point_in_time_financials(spark, tmp_path):
    append_close_prices(tmp_path, {"A": [12.0] * 15})
    filings = [
        (1, "A", 2010, 2.0, 10.0, 100.0, parse_utc_timestamp("2010-12-31T23:00")),
        (2, "A", 2011, 9.0, INF, 9.0, parse_utc_timestamp("2011-01-02")),
        (3, "A", 2011, -1e-6, 30.0, 150.0, parse_utc_timestamp("2011-01-03")),
    ]
    append_input_rows(
        tmp_path,
        "financials",
        "filing_id ticker fiscal_year eps net_income total_revenue filed_at",
        filings,
    )

    ratios = (
        features.fundamental_ratios(spark, tmp_path)
        .toPandas()
        .sort_values("trade_date")
    )
    expected = {
        "pe_ratio": [6] * 15,
        "profit_margin": [0.1] * 2 + [0.2] * 13,
        "revenue_growth_yoy": [NAN] * 4 + [0.5] * 2 + [0] * 9,
        "revenue_momentum": [NAN] * 12 + [0.5] * 2 + [0],
        "eps_growth": [NAN] * 4 + [-1] * 2 + [0] * 9,
    }
    np.testing.assert_allclose(
        ratios[list(expected)], pd.DataFrame(expected), rtol=1e-6
    )

    expected_financials = (
        [(None,) * 6] * 2
        + [(1, 2010, 2, 10, 100, 6)] * 2
        + [(2, 2011, 9, None, 9, 12 / 9)]
    )
    expected_financials += [(3, 2011, -1e-6, 30, 150, None)] * 10
    financials_df = features.point_in_time_financials(spark, tmp_path)
    assert_rows(
        financials_df,
        [
            ("A", nth_day(offset), *values)
            for offset, values in enumerate(expected_financials)
        ],
    )


def test_macro_features_align_to_ticker_trading_days(spark, tmp_path):
    rates = {
        "yield_10y": "us_10y_yield",
        "yield_5y": "us_5y_yield",
        "tbill_3m": "us_3m_tbill",
    }
    factors = {"usd": "usd_index", "oil": "crude_oil", "gold": "gold"}
    indicators = [*rates.values(), *factors.values(), "us_cpi"]
    rng = np.random.default_rng(5)
    quotes_pdf = pd.DataFrame(
        rng.uniform(1, 9, (50, 7)),
        [nth_day(offset) for offset in range(-10, 40)],
        indicators,
    )
    quotes_pdf = quotes_pdf.mask(rng.random(quotes_pdf.shape) < 0.3)
    quotes = [
        (quote_id, EARLY, *key, close)
        for quote_id, (key, close) in enumerate(quotes_pdf.stack().items())
    ]
    append_input_rows(
        tmp_path,
        "macro_quotes",
        "quote_id fetched_at quote_date symbol close_price",
        quotes,
    )
    append_input_rows(
        tmp_path,
        "macro_symbols",
        "indicator_name symbol",
        list(zip(indicators, indicators)),
    )
    trading_days = [nth_day(offset) for offset in range(-14, 50, 3)]
    append_input_rows(
        tmp_path,
        "daily_bars",
        "trade_date ticker close_price",
        [(day, "A", 1.0) for day in trading_days],
    )

    levels = quotes_pdf.ffill().bfill().reindex(trading_days, method="ffill")
    expected = {"us_cpi": 100 * levels.us_cpi / quotes_pdf.us_cpi[: nth_day(1)].mean()}
    for prefix, name in (rates | factors).items():
        change = (
            levels[name].diff()
            if prefix in rates
            else levels[name] / levels[name].shift() - 1
        )
        expected[f"{prefix}_change"] = change
        expected[f"{prefix}_ma"] = levels[name].rolling(12, 3).mean()
        expected[f"{prefix}_volatility"] = change.rolling(12, 3).std()
    expected["yield_curve_10y_3m"] = levels.us_10y_yield - levels.us_3m_tbill
    expected["yield_curve_10y_5y"] = levels.us_10y_yield - levels.us_5y_yield
    expected["inflation_rate"] = levels.us_cpi / levels.us_cpi.shift(12) - 1
    expected["inflation_rate_qoq"] = levels.us_cpi / levels.us_cpi.shift(3) - 1

    for job in (
        features.rate_features,
        features.inflation_features,
        features.market_factor_features,
    ):
        result = (
            job(spark, tmp_path)
            .drop("ticker")
            .toPandas()
            .set_index("trade_date")
            .sort_index()
        )
        np.testing.assert_allclose(
            result, pd.DataFrame(expected)[result.columns], atol=1e-9
        )


def test_strongest_correlations_match_pandas(spark, planted_dir):
    pdf = planted.rows().drop(columns="gold")
    numeric_pdf = pdf.drop(columns=["ticker", "week_end"])

    ranking = (
        numeric_pdf[pdf.ticker == "T3"]
        .corr()
        .target_next_week.drop("target_next_week")
        .sort_values()
    )
    extremes_df = correlations.extreme_correlations(spark, planted_dir).where(
        "ticker = 'T3'"
    )
    assert_rows(
        extremes_df.drop("ticker"),
        [
            (side, rank, name, numeric_pdf[name][pdf.ticker == "T3"].count(), value)
            for side, ordered in (("bottom", ranking), ("top", ranking[::-1]))
            for rank, (name, value) in enumerate(ordered.head(10).items(), 1)
        ],
    )

    train = numeric_pdf[pdf.week_end < planted.FIRST_VALIDATION_WEEK]
    matrix = train.fillna(train.mean()).corr()
    top_columns = sorted(matrix.target_next_week.abs().nlargest(21).index)
    expected = [
        (col_a, col_b, matrix[col_a][col_b])
        for col_a, col_b in product(top_columns, top_columns)
    ]
    assert_rows(correlations.correlation_matrix(spark, planted_dir), expected)


@pytest.fixture
def traded_dir(tmp_path):
    """Write inputs for the last week of 2014 and the first of 2015: A is long then short, B is flat then long."""
    pairs = [
        ("A", -1, 0.02, 0.1),
        ("A", 0, -0.003, 0.2),
        ("B", -1, 0.0, 0.5),
        ("B", 0, 0.003, 0.003),
    ]
    forecast_rows = [
        (i, "m", ticker, nth_friday(week), prediction, EARLY)
        for i, (ticker, week, prediction, _) in enumerate(pairs)
    ]
    append_input_rows(
        tmp_path,
        "forecasts",
        "forecast_id model_name ticker week_end prediction issued_at",
        forecast_rows,
    )
    outcomes = [(ticker, nth_friday(week), actual) for ticker, week, _, actual in pairs]
    append_input_rows(
        tmp_path, "outcomes", "ticker week_end target_next_week", outcomes * 2
    )
    return tmp_path


def test_residual_histogram(spark, traded_dir):
    bin_counts = {0: 1, 8: 1, 20: 1, 49: 1}
    expected = [
        ("m", i, i / 100, (i + 1) / 100, bin_counts.get(i, 0)) for i in range(50)
    ]
    assert_rows(forecasts.residual_histogram(spark, traded_dir), expected)
