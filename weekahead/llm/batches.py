"""Helpers for applying vectorised Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekahead.llm.arrays import lengths_to_offsets, run_offsets, run_start_mask

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Intermediate arrays use tens of bytes per byte of text, so a slice of this size needs under 200 MB.
SLICE_BYTES = 2 * 2**20


def iter_slices(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices in order, each with about ``size`` bytes of the string or list column ``by``. Rows are never split."""
    for batch in batches:
        column = batch[by]
        if pa.types.is_nested(column.type):
            row_bytes = (
                pc.list_value_length(column).fill_null(0).to_numpy()
                * column.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
        slice_offsets = run_offsets(
            run_start_mask(lengths_to_offsets(row_bytes)[:-1] // size)
        )
        for start, end in zip(slice_offsets, slice_offsets[1:]):
            yield batch.slice(start, end - start)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for tables where each row holds an entire index block."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice and return the output columns declared in ``schema``.

    If ``func`` returns one row per input row, ``keep`` can list input columns to prepend to the output.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, by, size):
            result = (
                pa.record_batch(dict(func(batch)))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )
            yield pa.record_batch(
                [*batch.select(keep).columns, *result.columns],
                [*keep, *arrow_schema.names],
            )

    return df.mapInArrow(
        process_partition,
        StructType([*(df.schema[name] for name in keep), *result_schema]),
    )


def cache_per_worker[Data, Tool](
    spark: SparkSession, data: Data, factory: Callable[[Data], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls ``factory(data)`` once per Python worker and caches the result.

    ``data`` is broadcast, so it must be a plain value of fixed size, such as a vocabulary file.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["data"])
        return cache["tool"]

    return get_or_create
