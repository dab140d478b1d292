"""Shared training utilities: the model interface, training row selection and concurrent fitting."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol, Self, TypeVar, runtime_checkable

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weekahead.errors import MissingInputError
from weekahead.functions.numeric import double
from weekahead.operators.samples import Samples

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_FITS = 8

# Per-row seed that lets a task reproduce the row's random draws with :func:`uniform_hash_values`.
ROW_SEED_EXPR = "xxhash64(row_hash)"

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@runtime_checkable
class Model(Protocol):
    """A fitted model."""

    @property
    def features(self) -> Sequence[str]:
        """The input feature columns, which must have no missing values."""

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted return to each row."""

    def save(self, path: str) -> dict:
        """Return the model's JSON-serializable parameters, writing any other artifacts under ``path``."""

    @classmethod
    def load(cls, path: str, parameters: dict) -> Self:
        """Load a model saved by :meth:`save`."""


def training_rows(samples: Samples, splits: Sequence[str] = ("train",)) -> DataFrame:
    """Return the rows of :attr:`Samples.laid_out` in the given splits: train, or train and validation."""
    require_train_samples(samples)
    return samples.laid_out.filter(f"split_name IN ({', '.join(map(repr, splits))})")


def uniform_hash_expr(salt_expr: str) -> str:
    """Return SQL for a uniform value in [0, 1), deterministic per training row and string value of ``salt_expr``."""
    # Unlike numeric literals, strings are not inlined by codegen, so all salts share the same generated code.
    return (
        f"(shiftrightunsigned(xxhash64(row_hash, {salt_expr}), 11) * {double(2**-53)})"
    )


def uniform_hash_values(seeds: np.ndarray, salt: str) -> np.ndarray:
    """Compute :func:`uniform_hash_expr` in NumPy: the XXH64 of a salt (at most 31 bytes) with ``ROW_SEED_EXPR`` seeds."""
    (p1, p2, p3, p4, p5), remaining = _XXH64_PRIMES, salt.encode()
    # Operate in place on these two arrays, since allocating a new one costs more than the arithmetic.
    state = seeds.view(np.uint64) + (p5 + len(remaining))
    buffer = np.empty(len(seeds), np.uint64)
    while remaining:
        size = next(size for size in (8, 4, 1) if size <= len(remaining))
        lane, remaining = (
            np.array([int.from_bytes(remaining[:size], "little")], np.uint64),
            remaining[size:],
        )
        if size == 8:
            lane = (lane * p2 << 31 | lane * p2 >> 33) * p1
            bits = 27
            factor = p1
            addend = p4
        elif size == 4:
            lane, bits, factor, addend = lane * p1, 23, p2, p3
        else:
            lane, bits, factor, addend = lane * p5, 11, p1, 0
        state ^= lane
        np.right_shift(state, 64 - bits, out=buffer)
        state <<= bits
        state |= buffer
        state *= factor
        state += addend
    for bits, factor in ((33, p2), (29, p3)):
        state ^= np.right_shift(state, bits, out=buffer)
        state *= factor
    state ^= np.right_shift(state, 32, out=buffer)
    state >>= 11
    return np.multiply(state.view(np.int64), 2.0**-53, out=buffer.view(float))


def require_train_samples(samples: Samples) -> None:
    if not samples.train_count:
        raise MissingInputError("there are no train samples to fit a model on")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool, so one fit can use the cores another leaves idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
