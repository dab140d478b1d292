"""Zero-filled samples are passed to models using generated code small enough for the JVM to JIT-compile."""

import re

import numpy as np
import pytest
from weekahead.operators.gaps import zero_fill
from weekahead.operators.matrices import as_matrix, vector_expr
from weekahead.operators.samples import FeatureScale


def test_zero_fill_replaces_only_missing_and_invalid_values(spark):
    valid = ["-0.0", "5e-324", "0.1", "-1.7976931348623157e+308"]
    invalid = ["NaN", "inf", "-inf", "text"]
    df = spark.sql(
        f"SELECT explode(array({', '.join(map(repr, valid + invalid))}, NULL)) AS value"
    )
    assert [repr(row.value) for row in zero_fill(df, ["value"]).collect()] == valid + [
        "0.0"
    ] * 5


def test_numpy_standardizer_matches_spark_sql_exactly(spark):
    scale = FeatureScale(("a", "b"), (0.1, -7.3), (0.3, 0.0), 50)
    df = spark.range(50).selectExpr("sin(id) AS a", "exp(id) AS b", "cos(id) AS label")
    vectors_df = df.selectExpr(
        vector_expr(df.columns),
        vector_expr([*scale.standard_scores().values(), "label"]),
    )
    unscaled, expected = (
        as_matrix(column.combine_chunks()) for column in vectors_df.toArrow().columns
    )
    np.testing.assert_array_equal(scale.standardizer(kept=1)(unscaled), expected)
