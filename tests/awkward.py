"""Small input tables covering edge cases. All names, values and malformed lines are synthetic."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import numpy as np

from tests.support import INF, NAN, append_input_file, nth_friday, parse_utc_timestamp
from weekahead.study import FEATURES, MACRO_INDICATORS

EDGE_CASE_TICKERS = (
    "",
    " ",
    "007",
    "long",
    "LONG ",
    'A/B=1,"x"\n%',
    "ÄÖ.X",
    "_SUCCESS",
    "NULL",
    "O'K\\",
)
EDGE_CASE_MODEL_NAME = "net/essai n°7, 'wide'"


def write_tables(folder: Path, *table_names: str) -> None:
    for name in table_names or TABLE_GENERATORS:
        append_input_file(folder, name, TABLE_GENERATORS[name]())


def daily_bars() -> list[dict]:
    rng = np.random.default_rng(1)
    ids = count(1)
    rows = []

    def add_bar(
        ticker: str | None, day: date | None, close: float | None, **overrides
    ) -> dict:
        fetched_at = datetime.combine(day or date(2020, 1, 1), time(23, 30), UTC)
        volume = (
            int(rng.integers(0, 3) * rng.integers(1, 10**10))
            if rng.random() > 0.1
            else None
        )
        row = {
            "bar_id": next(ids),
            "ticker": ticker,
            "trade_date": day,
            "close_price": close,
            "volume": volume,
        }
        rows.append(
            {
                **row,
                "open_price": close,
                "high_price": 1e-7,
                "fetched_at": fetched_at,
                **overrides,
            }
        )
        return rows[-1]

    def add_history(
        ticker: str, start: date, closes: list[float], step_days: int = 1, **overrides
    ) -> None:
        for i, close in enumerate(closes):
            add_bar(ticker, start + timedelta(i * step_days), float(close), **overrides)

    def random_walk(length: int) -> list[float]:
        return (50 * np.cumprod(1 + rng.normal(0, 0.02, length))).round(2).tolist()

    add_history("LONG", date(2009, 12, 20), random_walk(150))
    add_history("LONG", date(2024, 3, 1), random_walk(320))
    add_history("THIN", date(2010, 6, 1), random_walk(140), step_days=38)
    add_history("FLAT", date(2010, 12, 1), [123.1] * 70, volume=None)
    add_history(
        "ZERO",
        date(2010, 1, 4),
        [*random_walk(25), 0, -3, 0, 0, 4, *[0] * 25, *random_walk(12), *[-900] * 3],
    )
    add_history("SPIKE", date(2024, 4, 1), [*random_walk(10), 1e6, *random_walk(110)])
    add_history("STEADY", date(2024, 5, 1), [100 * 1.01**day for day in range(40)])
    add_history("DOUBLING", date(2024, 5, 1), [2**day for day in range(24)])
    add_history("NEWYEAR", date(2023, 11, 1), random_walk(60))
    add_history("NEWYEAR", date(2024, 9, 1), random_walk(5))
    add_history("UNWATCHED", date(2012, 1, 1), random_walk(30))
    add_history("ONEDAY", date(2024, 12, 31), [5])
    add_history("NOCLOSE", date(2012, 1, 1), [NAN, INF, -INF])
    for ticker in EDGE_CASE_TICKERS:
        add_history(ticker, date(2024, 6, 10), random_walk(16), step_days=2)

    day = date(2024, 3, 20)
    add_bar("LONG", day, NAN, fetched_at=parse_utc_timestamp("2024-09-01"))
    add_bar(
        "LONG",
        day + timedelta(1),
        61.0,
        volume=None,
        open_price=NAN,
        high_price=INF,
        low_price=-INF,
    )
    add_bar(
        "LONG",
        day + timedelta(2),
        10.0,
        fetched_at=parse_utc_timestamp("2023-12-31T23:59:59.999999"),
    )
    add_bar(
        "SPIKE", date(2024, 6, 12), 47.0, fetched_at=parse_utc_timestamp("2024-07-01")
    )
    add_bar(
        "ZERO", date(2010, 1, 6), 49.0, fetched_at=parse_utc_timestamp("2025-01-01")
    )
    add_bar(
        "THIN", date(2011, 1, 1), 40.0, fetched_at=parse_utc_timestamp("2019-05-05")
    )
    add_bar(None, day, 1.0)
    add_bar("LONG", None, 1.0)
    add_bar("LONG", day, None)
    for poll in range(60):
        add_bar(
            "LONG",
            date(2024, 8, 1),
            30.0 + poll,
            fetched_at=parse_utc_timestamp("2024-08-02") + timedelta(minutes=poll // 2),
        )
    return _shuffle_with_duplicates(rows, rng)


def watchlist() -> list[dict]:
    tickers = [
        "ZERO",
        "LONG",
        "THIN",
        "FLAT",
        "SPIKE",
        "STEADY",
        "DOUBLING",
        "NEWYEAR",
        "ONEDAY",
        "NOCLOSE",
    ]
    all_tickers = [*tickers, "ABSENT", *EDGE_CASE_TICKERS]
    return [
        {"ticker": ticker, "company": "Ünï, Inc.", "list_order": i // 2}
        for i, ticker in enumerate(all_tickers)
    ]


def financials() -> list[dict]:
    filings = [
        ("LONG", 2010, 2.0, 1e6, 0.0, "2011-03-01"),
        ("LONG", 2015, 9.0, 9e6, 9e7, "2016-03-01"),
        ("LONG", 2023, 2.5, 2e6, 3e7, "2024-03-10T23:59:59"),
        ("LONG", 2022, 7.0, 7e6, 7e7, "2024-04-01"),
        ("LONG", 2023, NAN, 3e6, INF, "2024-05-01"),
        ("LONG", None, 5.0, 5e6, 5e7, "2024-06-01"),
        ("THIN", 2012, 1.0, -5e5, 1e7, "2013-02-01"),
        ("THIN", 2012, None, 6e5, 2e7, "2013-02-01"),
        ("THIN", 2014, 0.0, None, 0.0, "2015-02-01"),
        ("THIN", 2016, -1e-6, 1e5, -1e-6, "2017-02-01"),
        ("THIN", 2019, 3.0, 1e5, 4e7, "2024-10-01"),
        ("FLAT", 2010, -1e-6, None, None, "2011-01-01"),
        ("NEWYEAR", 2024, 4.0, 1e6, 1e7, "2024-01-15"),
        ("ABSENT", 2_000_000_000, 1.0, 1.0, 1.0, "2012-01-01"),
    ]
    columns = ("ticker", "fiscal_year", "eps", "net_income", "total_revenue")
    rows = [
        {
            "filing_id": filing_id,
            **dict(zip(columns, filing)),
            "filed_at": parse_utc_timestamp(filing[-1]),
        }
        for filing_id, filing in enumerate(filings)
    ]
    return rows + rows[:3]


def macro_symbols() -> list[dict]:
    return [
        {"indicator_name": name, "symbol": f"^{name.upper()}"}
        for name in MACRO_INDICATORS
    ]


def macro_quotes() -> list[dict]:
    rng = np.random.default_rng(2)
    ids = count(1)
    rows = []
    days = [
        date(2009, 12, 28) + timedelta(offset)
        for offset in (*range(4), *range(9, 120), *range(5150, 5500, 2))
    ]
    for i, symbol in enumerate([*(row["symbol"] for row in macro_symbols()), "^gold"]):
        for day in [*days[3 * i :], None]:
            valid_price = round(rng.normal(20, 1), 2)
            close = rng.choice(
                [valid_price, NAN, None, 0.0, -4.0], p=[0.88, 0.03, 0.03, 0.03, 0.03]
            )
            fetched_at = datetime.combine(day or days[0], time(22), UTC)
            row = {
                "quote_id": next(ids),
                "symbol": symbol,
                "quote_date": day,
                "fetched_at": fetched_at,
            }
            rows.append({**row, "close_price": close})
            if rng.random() < 0.05:
                rows.append({**row, "quote_id": next(ids), "close_price": 21.5})
    return _shuffle_with_duplicates(rows, rng)


def raw_files() -> list[dict]:
    rng = np.random.default_rng(3)
    days = [date(2019, 11, 1) + timedelta(offset) for offset in range(130)]
    prices_csv = "".join(
        f"{day},{rng.normal(30, 1):.2f},{rng.integers(1000)},AAA\r\n" for day in days
    )
    macro_csv = "".join(
        ",".join(
            [
                str(day),
                *(
                    f"{rng.normal(9, 1):.3f}" if rng.random() > 0.2 else ""
                    for _ in range(6)
                ),
            ]
        )
        + "\n"
        for day in days[10:110:2]
    )
    edge_case_lines = [
        ",BBB,BBB",
        "Date,Close,Volume",
        "",
        "   ",
        " 2020-01-02 , +1.5e1 , 7 ,extra",
        "2020-01-03,.5,n/a",
        "2020-01-06,5.,inf",
        "2020-01-06,6",
        "2020-02-30,1,1",
        "2020-1-7,1,1",
        "2020-01-07T00:00,1,1",
        "0000-01-01,1,1",
        "2020-01-08,1e999,1",
        "2020-01-09,1d,1",
        "2020-01-10,NaN,1",
        "2020-01-13,\t1,1",
        "2020-01-14,١٢,1",
        "2020-01-15,1.2.3,1",
        '2020-01-16,"1",1',
        "2020-01-1",
    ]
    file_contents = {
        "AAA_data.csv": "Date,Close,Volume,Ticker\r\n"
        + prices_csv
        + "2020-01-02,99,1,\r\n2020-01-03,98,1\r\n",
        "b.B x_data.csv": "\n".join([" Date , Close,Volume", *edge_case_lines]),
        "ZZZ_data.csv": "Ticker,Close,Date\nAAA,77,2019-12-06\naaa,1,2019-12-06\n",
        "LOWER_data.csv": "date,close\n2020-01-02,1\n",
        "HEADER_data.csv": "Date,Close",
        "EMPTY_data.csv": "",
        "NULL_data.csv": None,
        "AAA_data.csv.tmp": "Date,Close\n2020-01-02,1\n",
        "AAA_financials.csv": "Total Revenue,Year,EPS\n5e6,2019,1\n6e6,2020,n/a\n7e6,2020,2\n1,20,1\n1,2021.0,1\n,2022",
        "b.B x_financials.csv": "EPS,Net Income\n1,2\n",
        "NULL_financials.csv": None,
        "macro_data.csv": "Date,US_3M_TBill,US_10Y_Yield,USD_Index,Crude_Oil,Gold,US_CPI\n"
        + macro_csv
        + "never,1,1,1,1,1,1\n2019-11-13,2,2,0,2\n",
    }
    modified_at = parse_utc_timestamp("2021-01-01")
    return [
        {"file_name": name, "modified_at": modified_at, "file_text": text}
        for name, text in file_contents.items()
    ]


def feature_rows() -> list[dict]:
    rng, rows = np.random.default_rng(4), []
    for ticker, weeks in {
        "AAA": range(230),
        "aaa": range(20, 110),
        "B.X": range(150, 230, 3),
        "ONE": [5],
    }.items():
        for week in weeks:
            row = dict(zip(FEATURES, rng.normal(1, 1, len(FEATURES)).tolist()))
            row.update(volume=row["volume"] * 1e9, gold=1500 + row["gold"], us_cpi=0.1)
            row["yield_curve_10y_3m"] = row["us_10y_yield"] - row["us_3m_tbill"]
            for name in ("volume", "us_cpi", "rsi", "ma_20"):
                if rng.random() < 0.1:
                    row[name] = rng.choice([None, NAN, INF, -INF])
            row.update(
                {"aaa": {"vol_20": None}, "B.X": {"vol_50": 0.3}}.get(ticker, {})
            )
            if week < 200:
                row["oil_ma"] = None
            rows.append({"ticker": ticker, "week_end": nth_friday(week), **row})
    return _shuffle_with_duplicates(rows, rng)


def outcomes() -> list[dict]:
    rng = np.random.default_rng(5)
    labels = {
        ticker: rng.normal(0, 0.03, 235).tolist() for ticker in ("AAA", "aaa", "B.X")
    }
    labels["AAA"][3:7] = [None, NAN, INF, 0.0]
    labels |= {
        "ONE": [None] * 5 + [0.02],
        "SAME": [0.01] * 9,
        "RUIN": [0.1, -1.0, 0.2, 0.1],
        "BUST": [-1.0, -2.5, 0.5],
    }
    rows = [
        {
            "ticker": ticker,
            "week_end": nth_friday(week),
            "target_next_week": label,
            "reported_at": parse_utc_timestamp("2020-01-01"),
        }
        for ticker, series in labels.items()
        for week, label in enumerate(series)
    ]
    return _shuffle_with_duplicates(rows, rng)


def forecasts() -> list[dict]:
    rng = np.random.default_rng(6)
    ids = count(1)
    rows = []

    def add_row(
        model: str,
        ticker: str,
        week: int,
        prediction: float | None,
        issued_at: str = "2019-01-01",
    ) -> None:
        key = {
            "forecast_id": next(ids),
            "model_name": model,
            "ticker": ticker,
            "week_end": nth_friday(week),
        }
        rows.append(
            {
                **key,
                "prediction": prediction,
                "issued_at": parse_utc_timestamp(issued_at),
            }
        )

    weeks_by_ticker = {
        "AAA": 90,
        "aaa": 41,
        "B.X": 41,
        "ONE": 8,
        "SAME": 9,
        "RUIN": 4,
        "BUST": 3,
        "NONE": 2,
    }
    for ticker, n_weeks in weeks_by_ticker.items():
        for week in range(n_weeks):
            add_row("linear", ticker, week, rng.normal(0, 0.01))
            add_row("idle", ticker, week, 0.0)
            add_row("constant", ticker, week, 0.01)
            if week % 3:
                add_row(
                    EDGE_CASE_MODEL_NAME,
                    ticker,
                    week,
                    rng.choice([-0.02, 0.0, 0.001, 0.005, NAN, None]),
                )
    add_row("Linear", "SAME", 0, 0.03)
    add_row("Linear", "SAME", 4, 0.03)
    add_row("linear", "AAA", 10, 0.5)
    add_row("linear", "AAA", 11, 0.5, issued_at="2018-01-01")
    add_row("linear", "AAA", 12, INF, issued_at="2020-01-01")
    return _shuffle_with_duplicates(rows, rng)


def model_terms() -> list[dict]:
    weights_by_model = {
        "full": {
            "intercept": 0.001,
            **{name: 1e-3 / (i + 1) for i, name in enumerate(FEATURES[1:])},
        },
        "Full": {
            "RSI": 1.0,
            "rsi": -0.5,
            "pe_ratio": 2.0,
            "volume": NAN,
            "Intercept": 1.0,
        },
        "level": {"intercept": 1e-14},
        EDGE_CASE_MODEL_NAME: {"unknown": 1.0},
    }
    return [
        {"model_name": model, "feature_name": name, "weight": weight}
        for model, weights in weights_by_model.items()
        for name, weight in weights.items()
    ]


def _shuffle_with_duplicates(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    """Duplicate every seventh row and return all rows in random order."""
    with_duplicates = rows + rows[::7]
    return [with_duplicates[i] for i in rng.permutation(len(with_duplicates))]


TABLE_GENERATORS = {
    generator.__name__: generator
    for generator in (
        daily_bars,
        watchlist,
        financials,
        macro_symbols,
        macro_quotes,
        raw_files,
        feature_rows,
        outcomes,
        forecasts,
        model_terms,
    )
}
