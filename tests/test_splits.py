"""Tests for train/validation/test splits and leakage-free imputation."""

import numpy as np
import pandas as pd
import pytest

from tests.support import nth_friday
from weekahead.operators.samples import FeatureScale, Samples
from weekahead.operators.splits import split_by_position, split_by_time, stack_tickers
from weekahead.sources.tables import create_small_dataframe


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that even a few tickers span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positional_split_boundaries_use_double_arithmetic(spark):
    stacked_df = spark.range(1, 3911).selectExpr(
        "id AS stack_position", "3910 AS stack_size"
    )
    counts = dict(split_by_position(stacked_df).groupBy("split_name").count().collect())
    assert counts == {"train": 2737, "validation": 781, "test": 392}


@pytest.mark.usefixtures("uncoalesced")
def test_stack_tickers_matches_global_sort_and_fill(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        [
            (f"T{i}", i % 7, nth_friday(week))
            for i in range(40)
            for week in range(1 + i % 5)
        ],
        columns=["ticker", "list_order", "week_end"],
    )
    feature_densities = {"dense": 0.8, "sparse": 0.03, "absent": 0.0}
    for name, density in feature_densities.items():
        pdf[name] = np.where(
            rng.random(len(pdf)) < density, rng.random(len(pdf)), np.nan
        )

    actual = stack_tickers(
        spark.createDataFrame(pdf), ["list_order"], list(feature_densities)
    ).toPandas()

    expected = (
        pdf.sort_values(["list_order", "ticker", "week_end"], ignore_index=True)
        .ffill()
        .bfill()
    )
    expected = expected.assign(
        stack_size=len(pdf), stack_position=np.arange(1, len(pdf) + 1)
    )
    pd.testing.assert_frame_equal(
        actual.sort_values("stack_position", ignore_index=True), expected
    )


def test_time_split_keeps_weeks_intact_even_if_a_split_is_empty(spark):
    df = create_small_dataframe(
        spark, [(nth_friday(0),)] * 8 + [(nth_friday(1),)] * 2, "week_end date"
    )
    assert sorted(split_by_time(df).distinct().collect()) == [
        (nth_friday(0), "validation"),
        (nth_friday(1), "test"),
    ]


def test_missing_values_are_imputed_with_train_mean(spark):
    rows = [("train", 1.0, None), ("train", 3.0, None), ("train", None, None)]
    rows += [("test", 50.0, 7.0), ("test", None, None)]
    samples = Samples.from_split(
        create_small_dataframe(spark, rows, "split_name string, a double, b double"),
        ["a", "b"],
    )
    assert sorted(
        samples.subset("test").select("a", "b", "imputed_count").collect()
    ) == [(2, 0, 2), (50, 7, 0)]
    assert samples.scale.deviations == pytest.approx([np.std([1, 3, 2]), 0])


def test_constant_feature_stays_constant_after_imputation(spark):
    scale = FeatureScale.of(
        create_small_dataframe(spark, [(0.1,)] * 30 + [(None,)], "a double"), ["a"]
    )
    assert (scale.means, scale.deviations) == ((0.1,), (0.0,))
