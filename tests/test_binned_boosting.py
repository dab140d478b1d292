"""Tests for boosting on pre-binned rows, which should match the model that MLlib trains tree by tree."""

import numpy as np
import pytest
from weekahead.functions.text import string
from weekahead.models import histograms
from weekahead.models.fitting import (
    ROW_SEED_EXPR,
    uniform_hash_expr,
    uniform_hash_values,
)


def test_uniform_hash_values_match_spark_expression(spark):
    salts = ["1:2", "42:0", "42:999", "12345:678", f"{-(2**63)}:1000000000"]
    df = spark.range(500).selectExpr("xxhash64(id) AS row_hash")
    seeds, *expected = (
        df.selectExpr(
            ROW_SEED_EXPR, *(uniform_hash_expr(string(salt)) for salt in salts)
        )
        .toArrow()
        .columns
    )
    np.testing.assert_array_equal(
        [uniform_hash_values(seeds.to_numpy(), salt) for salt in salts], expected
    )
