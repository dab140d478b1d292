"""Compare the least-squares jobs with NumPy results on the collected rows."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql, get_test_data_dir
from weekahead.operators.matrices import MERGE_FAN_IN, triangular_factor
from weekahead.plans.common_sql import IMPUTED_SAMPLES, LABELLED_ROWS
from weekahead.study import FEATURES, LABEL_COLUMN

COLUMNS = list(FEATURES)
KEY = ["ticker", "week_end"]


@pytest.fixture(params=["awkward", "shared"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_test_data_dir("sf0.01")


@pytest.fixture
def samples(data_dir) -> pd.DataFrame:
    return (
        run_sql(IMPUTED_SAMPLES, data_dir)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def predict(train: pd.DataFrame, rows: pd.DataFrame) -> pd.Series:
    nonconstant = train[[name for name in COLUMNS if np.ptp(train[name]) > 1e-12]]
    scaled = (rows[nonconstant.columns] - nonconstant.mean()) / nonconstant.std()
    label_mean = train[LABEL_COLUMN].mean()
    weights = np.linalg.pinv(
        (nonconstant - nonconstant.mean()) / nonconstant.std(), 1e-9
    ) @ (train[LABEL_COLUMN] - label_mean)
    return label_mean + scaled @ weights


def rmse(errors: pd.Series) -> float:
    return (errors**2).mean() ** 0.5


def test_triangular_factor_tree_reduces_across_many_partitions(spark):
    df = (
        spark.range(0, 100, 1, MERGE_FAN_IN + 6)
        .where("id % 10 > 2")
        .selectExpr("double(id) AS x")
    )
    factor = triangular_factor(df, ["1D", "x"])
    matrix = np.array([(1, x) for x in range(100) if x % 10 > 2])
    np.testing.assert_allclose(factor.T @ factor, matrix.T @ matrix)
