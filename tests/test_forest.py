"""Each tree has its own deterministic sample, and out-of-bag metrics match scoring each tree individually."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from tests.support import spark_jobs
from weekahead.models.trees import TreeGrower, assemble_features, build_ensemble
from weekahead.study import FEATURES, LABEL_COLUMN, WEEK_KEY


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index(list(WEEK_KEY)).sort_index()


def test_tree_grower_matches_mllib_and_runs_one_job_per_level(spark, planted_samples):
    df = assemble_features(planted_samples.laid_out, FEATURES).selectExpr(
        "features", f"{LABEL_COLUMN} AS label"
    )
    regressor = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=3, seed=5)
    grower = TreeGrower(df, regressor)
    with spark_jobs(spark) as jobs:
        (tree,) = build_ensemble([grower.grow(df, 5)], 1).trees
    assert (
        len(jobs) == 4
        and tree.toDebugString.splitlines()[1:]
        == regressor.fit(df).toDebugString.splitlines()[1:]
    )
