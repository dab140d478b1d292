"""Tests that prices keep their bucketing when read back, so per-ticker operations avoid a shuffle."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import stop_at_commit
from weekahead.operators import technical
from weekahead.operators.frames import apply_recipes
from weekahead.plans import ingest
from weekahead.plans.ingest import BUCKETED_PRICES_OUTPUT
from weekahead.sources.outputs import BucketSpec, Outputs


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("buckets") / "with space"
    ingest.bucket_prices(spark, awkward_dir, path, buckets=3)
    return path


def get_plan_steps_above(df, leaf_text: str) -> list[str]:
    """Return the physical plan nodes from the one containing ``leaf_text`` up to the root."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    nodes = [(re.match(r"\W*", line).end(), line) for line in lines]
    (leaf_index,) = [i for i, line in enumerate(lines) if leaf_text in line]
    path = [nodes[leaf_index]]
    for node in reversed(nodes[:leaf_index]):
        if node[0] < path[-1][0]:
            path.append(node)
    return [line[depth:] for depth, line in path]


def test_ticker_filter_prunes_buckets_in_new_session(spark, folder):
    bars_df = Outputs(spark.newSession(), folder).read(BUCKETED_PRICES_OUTPUT)
    rsi_df = apply_recipes(
        bars_df.where("ticker = 'ONEDAY'"), technical.relative_strength()
    )
    assert (
        "1 out of 3" in get_plan_steps_above(rsi_df, "Bucketed: true")[0]
        and rsi_df.count() == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_each_bucket_is_one_sorted_file(folder):
    bucket_pdfs = [
        pq.read_table(path).to_pandas()
        for path in Path(folder, BUCKETED_PRICES_OUTPUT).glob("*/*.parquet")
    ]
    assert [
        pdf.set_index(["ticker", "trade_date"]).index.is_monotonic_increasing
        for pdf in bucket_pdfs
    ] == [True] * 3


def test_interrupted_write_preserves_previous_buckets(spark, tmp_path):
    store = Outputs(spark, tmp_path)
    store.write_bucketed("table", spark.range(5), BucketSpec(2, ["id"]))
    with stop_at_commit("table"), pytest.raises(InterruptedError):
        store.write_bucketed("table", spark.range(9), BucketSpec(4, ["id"]))
    assert (store.read("table").count(), store.buckets("table").count) == (5, 2)
    assert (
        store.write_bucketed("table", spark.range(3), BucketSpec(4, ["id"])).count()
        == 3
    )
