"""Selection by iterative range narrowing returns the same order statistics as a full sort."""

import re
import sys

import numpy as np
import pytest

from tests.support import INF, NAN
from weekahead.errors import JobError
from weekahead.operators.selection import exact_quantiles, order_statistics
from weekahead.sources.tables import create_small_dataframe

QUANTILES = {"least": 0, "low": 0.05, "middle": 0.5, "high": 0.999, "greatest": 1}


def make_returns_df(spark, groups: dict):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_small_dataframe(spark, rows, "model_name string, net_return double")


def test_quantiles_match_numpy_over_multiple_iterations(spark):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tails": rng.standard_cauchy(3000),
        "mostly ties": np.append(np.zeros(2000), rng.normal(size=300).round(1)),
        "last digits": 1 + np.arange(40) * 2.0**-52,
        None: [3.0, 1.0],
        "alone": [7.0],
    }
    df = make_returns_df(spark, groups).union(
        make_returns_df(spark, {"alone": [NAN, INF], "unusable": [-INF]})
    )
    actual = {
        row.model_name: row
        for row in exact_quantiles(
            df, ["model_name"], "net_return", QUANTILES, 256
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].value_count == len(values)
        for column, probability in QUANTILES.items():
            assert actual[name][f"{column}_floor"] == np.quantile(
                values, probability, method="lower"
            )
            assert actual[name][column] == pytest.approx(
                np.quantile(values, probability), rel=1e-10
            )


def test_quantiles_accept_high_precision_probabilities(spark):
    probabilities = {"third": 1 / 3, "tail": 1 - 0.95, "tiny": 1e-300}
    (actual,) = exact_quantiles(spark.range(4000), [], "id", probabilities).collect()
    assert [actual[name] for name in probabilities] == pytest.approx(
        np.quantile(np.arange(4000), list(probabilities.values()))
    )


@pytest.mark.parametrize("share", [-0.1, 95, NAN])
def test_quantiles_reject_probabilities_outside_0_to_1(spark, share):
    with pytest.raises(JobError, match="from 0 to 1"):
        exact_quantiles(spark.range(3), [], "id", {"wrong": share})


def test_order_statistics_distinguish_extreme_doubles(spark):
    values = [-sys.float_info.max, -5e-324, 0.0, 0.0, 5e-324, sys.float_info.max]
    (actual,) = order_statistics(
        make_returns_df(spark, {"a": values[::-1]}), [], "net_return", "sequence(-1, 9)"
    ).collect()
    assert actual.ordered == dict(enumerate(values))
