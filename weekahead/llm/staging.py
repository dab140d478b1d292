"""Stage intermediate results as Parquet tables on the cluster's shared storage, so they survive executor loss."""

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from weekahead.sources.shared import generate_work_path, scratch_folder

# Parquet options for multi-megabyte rows. Row groups are kept small because a reader decodes a whole one at once.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASKS_PER_SHORTLIST = 1024
_GROUPS_PER_TASK = 16

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_writers_lock = Lock()
_writers = Counter()
_setting_before = {}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Set a temporary staging directory. Tables backing operator results created in this block are deleted on exit."""
    with scratch_folder(spark) as staging_dir:
        token = _workspace.set(staging_dir)
        try:
            yield
        finally:
            _workspace.reset(token)


def stage(
    df: DataFrame, staging_dir: str | None = None, **options: object
) -> DataFrame:
    """Materialise the DataFrame as a new Parquet table and read it back.

    The table is written under ``staging_dir``, falling back to the current :func:`workspace`, then a new work directory.
    """
    spark = df.sparkSession
    path = f"{staging_dir or _workspace.get() or generate_work_path(spark)}/{uuid.uuid4().hex}"
    with _enable_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key that restores the order in which Spark wrote the rows, since reads do not preserve it.

    If the DataFrame is not read directly from Parquet files, the key follows the current row order.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        df.select(file_metadata["row_index"])
    except AnalysisException:
        return monotonically_increasing_id()
    partition = regexp_extract(file_metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return shiftleft(zeroifnull(partition), 33) + file_metadata["row_index"]


def with_group_aggregates(
    df: DataFrame, keys: list[str], staging_dir: str, *aggregates: Column
) -> DataFrame:
    """Join each row to its group's aggregates without requiring a whole group to fit in one task.

    Spark splits a skewed join only if both sides are shuffled specifically for that join. Reusing the aggregation's
    shuffle would prevent this, so the aggregates are staged first.
    """
    return df.join(stage(df.groupBy(*keys).agg(*aggregates), staging_dir), keys)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Merge small per-task candidate sets into the global top ``k`` rows per key, adding a ``rank`` column.

    A partial top-k is computed per 1,024 tasks first, so no single task receives rows from all the others.
    """
    df = df.withColumn("shortlist", floor(spark_partition_id() / _TASKS_PER_SHORTLIST))
    for partition_cols in ([*keys, "shortlist"], keys):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("rank", rank).filter(col("rank") <= k)
    return df.drop("shortlist")


def compute_num_groups(spark: SparkSession, num_items: int, group_size: int) -> int:
    """Return a group count that limits groups to roughly ``group_size`` items and uses every shuffle partition."""
    return max(
        -(-num_items // group_size), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id, assigning groups to tasks round-robin. Hash partitioning would spread them unevenly."""
    return df.repartitionById(
        compute_num_groups(df.sparkSession, num_groups, _GROUPS_PER_TASK), group_col
    ).groupBy(group_col)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of shuffle files, which are unneeded after a write, limiting a job's disk use to its largest step.

    The setting is session-wide, so the session's last thread to finish restores the previous value.
    """
    with _writers_lock:
        if not _writers[spark]:
            _setting_before[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                del _writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _setting_before.pop(spark))
