"""Trailing window counts are computed without rescanning the window frame for every row."""

from tests.support import column
from weekahead.functions.windows import TimeSeriesWindow

SERIES = TimeSeriesWindow(("series",), "id")


def test_trailing_mean_and_stddev_avoid_sliding_window_count(spark, capsys):
    df = spark.range(120).selectExpr(
        "id", "id % 2 AS series", "IF(id % 7 < 3 OR id div 30 = 1, NULL, id) AS value"
    )
    optimized_exprs = {
        "avg": SERIES.trailing_mean("value", 6, 3),
        "stddev_samp": SERIES.trailing_deviation("value", 6, 3),
    }
    for function, optimized_expr in optimized_exprs.items():
        naive_expr = f"IF({SERIES.trailing('count(value)', 6)} >= 3, {SERIES.trailing(f'{function}(value)', 6)}, NULL)"
        actual_df, expected_df = (
            df.selectExpr("id", f"{expr} AS result")
            for expr in (optimized_expr, naive_expr)
        )
        actual_df.explain()
        assert capsys.readouterr().out.count("RowFrame, -5, currentrow") == 1
        assert column(actual_df, "result", "id") == column(expected_df, "result", "id")
