"""Distributed linear algebra: each task reduces its partition with NumPy, and Spark merges the results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

Summary = TypeVar("Summary")

# Maximum number of partial summaries merged at one node of the reduction tree.
MERGE_FAN_IN = 64


def vector_expr(columns: Iterable[str]) -> str:
    """Return a SQL expression that assembles doubles into a row vector. The values must not be null."""
    return f"array({', '.join(columns)})"


def summarize(
    df: DataFrame,
    row_vector: str,
    partition_fn: Callable[[Iterator[np.ndarray]], Iterator[Summary]],
    merge_fn: Callable[[Summary, Summary], Summary],
    num_partitions: int | None = None,
    collect_limit: int = MERGE_FAN_IN,
) -> Summary | None:
    """Tree-reduce ``df`` to one summary whose size is independent of the row count. Return None for empty input.

    ``partition_fn`` maps a partition, given as matrices of ``row_vector`` values, to summaries. These are merged within
    each task, then in a tree on the executors, and the last ``collect_limit`` or fewer on the driver, always in
    partition order. Unless ``df`` is materialized, pass an approximate ``num_partitions``: counting the partitions
    would run any upstream shuffle a second time.
    """

    def merge_and_serialize(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            payload = cloudpickle.dumps(reduce(merge_fn, summaries, first))
            yield pa.record_batch(
                {"place": [TaskContext.get().partitionId()], "summary": [payload]}
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            partition_fn(
                as_matrix(batch.column(0)) for batch in batches if batch.num_rows
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            cloudpickle.loads(payload)
            for batch in batches
            for payload in batch["summary"].to_pylist()
        )

    vectors_df = df.selectExpr(f"{row_vector} AS row_vector")
    summaries_df = vectors_df.mapInArrow(
        summarize_partition, "place long, summary binary"
    )
    remaining_partitions = num_partitions or vectors_df.rdd.getNumPartitions()
    while remaining_partitions > collect_limit:
        fan_in = min(ceil(remaining_partitions / collect_limit), MERGE_FAN_IN)
        remaining_partitions = ceil(remaining_partitions / fan_in)
        repartitioned_df = summaries_df.repartitionById(
            remaining_partitions, expr(f"int(place div {fan_in})")
        )
        summaries_df = repartitioned_df.sortWithinPartitions("place").mapInArrow(
            merge_partition, summaries_df.schema
        )
    partial_summaries = [
        cloudpickle.loads(row.summary) for row in sorted(summaries_df.collect())
    ]
    return reduce(merge_fn, partial_summaries) if partial_summaries else None


def map_rows(batch_fn: Callable[[np.ndarray], np.ndarray], row_vector: str) -> Column:
    """Apply ``batch_fn`` to matrices of ``row_vector`` values in an Arrow UDF, returning one double per row."""

    @arrow_udf("double")
    def apply_to_block(vectors: pa.Array) -> pa.Array:
        return pa.array(batch_fn(as_matrix(vectors)), pa.float64())

    return apply_to_block(expr(row_vector))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def triangular_factor(df: DataFrame, columns: Sequence[str]) -> np.ndarray | None:
    """Compute the R factor of the QR decomposition of ``columns`` (tall-skinny QR; Demmel et al., 2012).

    R has the same Gram matrix as the input, so it can replace the input in least squares and correlations.
    Unlike the normal equations, it does not square the condition number, which matters for collinear columns.
    """
    return summarize(
        df, vector_expr(columns), lambda blocks: map(compress, blocks), compress
    )


def compress(*blocks: np.ndarray) -> np.ndarray:
    """Return the R factor of the stacked blocks, which has the same Gram matrix and no more rows than columns."""
    return np.linalg.qr(np.vstack(blocks), mode="r")
