"""Test helpers for building small input datasets and comparing results."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from weekahead.sources.filesystem import FileSystem
from weekahead.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_test_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def nth_friday(week: int) -> date:
    """Return the date ``week`` weeks after the first Friday of 2015."""
    return date(2015, 1, 2) + timedelta(weeks=week)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_input_file(
    data_dir: Path, name: str, rows: list[dict] | pa.Table, age_days: int = 0
) -> None:
    """Append a Parquet file to an input table and backdate its mtime by ``age_days``. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (column_name, _ARROW_TYPES[dtype])
            for column_name, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    path = data_dir / f"{name}.parquet" / f"{uuid4().hex}.parquet"
    pq.write_table(table, path)
    backdate_file(path, age_days)


def backdate_file(path: Path, days: int) -> None:
    mtime = path.stat().st_mtime - timedelta(days).total_seconds()
    os.utime(path, (mtime, mtime))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def stop_at_commit(name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the named output, then raise ``InterruptedError`` before writing the next commit marker."""
    original_create = FileSystem.create
    commit_counter = count()

    def create_or_interrupt(fs: FileSystem, path: str, text: str = "") -> None:
        if f"/{name}/" in path and "/_DONE" in path and next(commit_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_create(fs, path, text)

    with patch.object(FileSystem, "create", create_or_interrupt):
        yield


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted by a test")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns or, by default, by the column itself."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in order_by or [name]])[name]
        .to_pylist()
    )


def r_squared(actual: np.ndarray, prediction: np.ndarray) -> float:
    return 1 - np.mean((actual - prediction) ** 2) / np.var(actual)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
