"""Working data in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from weekahead.errors import JobError
from weekahead.sources.filesystem import FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured unless Spark is running locally."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise JobError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _get_local_folder()


def generate_work_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/weekahead-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch folder path and delete the folder on exit."""
    scratch_dir = generate_work_path(spark)
    try:
        yield scratch_dir
    finally:
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder to truncate its lineage and survive executor loss."""
    spark = frame.sparkSession
    shared_dir = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not f"{checkpoint_dir}/".startswith(
        f"{FileSystem(spark, shared_dir).qualified(shared_dir)}/"
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return frame.checkpoint()


@contextmanager
def loop_state(
    spark: SparkSession, key: str, store_every: int = 10
) -> Iterator[Callable[..., tuple[DataFrame, Row]]]:
    """Yield an ``update_state(df, *agg_exprs)`` function that manages the state of an iterative computation.

    Each call caches the DataFrame, evaluates the aggregates, unpersists the previous state, and returns the DataFrame
    and the aggregate row. Every ``store_every`` calls, the state is checkpointed to Parquet, replacing the previous
    checkpoint, to limit recomputation after executor loss. The reloaded data is repartitioned and sorted by ``key``
    so that row order does not depend on the file layout.
    """
    step_counter = count(1)
    cached_dfs = []
    checkpoint_paths = []

    def update_state(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Row]:
        if (step := next(step_counter)) % store_every == 0:
            checkpoint_paths.append(f"{scratch_dir}/step-{step}")
            df.write.parquet(checkpoint_paths[-1])
            reloaded_df = spark.read.schema(df.schema).parquet(checkpoint_paths[-1])
            df = reloaded_df.repartition(
                max(df.rdd.getNumPartitions(), 1), key
            ).sortWithinPartitions(key)
        cached_dfs.append(df.persist())
        (summary,) = df.selectExpr(*agg_exprs).collect()
        if len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        if len(checkpoint_paths) > 1:
            FileSystem(spark, scratch_dir).remove(checkpoint_paths.pop(0))
        return df, summary

    with scratch_folder(spark) as scratch_dir:
        try:
            yield update_state
        finally:
            for df in cached_dfs:
                df.unpersist()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_blocks(blocks: RDD) -> Iterator[RDD]:
    """Like :func:`cached`, for an RDD of Python objects. Partitions that do not fit in memory spill to disk."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


@cache
def _get_local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="weekahead-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
