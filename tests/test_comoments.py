"""Tests that pairwise correlations match pandas and avoid catastrophic cancellation in sums of squares."""

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import INF, NAN, get_test_data_dir
from weekahead.operators.comoments import CoMoments
from weekahead.plans.correlations import pairwise_correlations
from weekahead.study import FEATURES, LABEL_COLUMN, WEEK_KEY

CELL_VALUES = st.sampled_from(
    [NAN, NAN, INF, 0.1, 0.1, 0.3, -2.5, 1e-9, 1e6, 1e6 + 0.5, -7e14]
)


def exact_correlation(pairs: np.ndarray) -> float | None:
    x, y = ([Fraction(value) for value in values] for values in pairs.T)
    xx, xy, yy = (
        len(x) * sum(map(Fraction.__mul__, a, b)) - sum(a) * sum(b)
        for a, b in ((x, x), (x, y), (y, y))
    )
    return float(xy) / float(xx * yy) ** 0.5 if xx and yy else None


def test_correlation_matrix_with_missing_values_matches_pandas(spark):
    data_dir = get_test_data_dir("sf0.01")
    columns = [*FEATURES, LABEL_COLUMN]
    raw_tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("feature_rows", "outcomes")
    )
    features, labels = (table.drop_duplicates(WEEK_KEY) for table in raw_tables)
    joined_pdf = features.merge(labels, "left", WEEK_KEY)[columns].replace(
        [INF, -INF], NAN
    )
    actual = (
        pairwise_correlations(spark, data_dir)
        .toPandas()
        .pivot(index="feature_a", columns="feature_b")
    )
    non_null_mask = joined_pdf.notna().astype(int)
    np.testing.assert_array_equal(
        actual.pair_count.loc[columns, columns], non_null_mask.T @ non_null_mask
    )
    np.testing.assert_allclose(
        actual.correlation.loc[columns, columns], joined_pdf.corr(), atol=1e-10
    )
    assert (
        actual.correlation.equals(actual.correlation.T)
        and actual.pair_count.stack().nunique() > 10
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(CELL_VALUES, CELL_VALUES, CELL_VALUES), min_size=1, max_size=6
        ),
        min_size=1,
        max_size=4,
    )
)
def test_merged_comoments_match_exact_correlation(blocks):
    merged = reduce(
        CoMoments.merge, (CoMoments.of(np.array(block)) for block in blocks)
    )
    rows = np.vstack(blocks)
    for a, b in np.ndindex(3, 3):
        pairs = rows[:, [a, b]][np.isfinite(rows[:, [a, b]]).all(axis=1)]
        assert merged.counts[a, b] == len(pairs)
        assert merged.correlation(a, b) == pytest.approx(
            exact_correlation(pairs), abs=1e-8
        )
