"""NumPy helpers for ragged arrays, stored as flat values and offsets as in Arrow."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


class Ragged:
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert a numeric list array, or the bytes of a string or binary array. Nulls become empty lists."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if pa.types.is_nested(array.type):
            lengths = array.value_lengths().fill_null(0).to_numpy()
            return cls(array.flatten().to_numpy(), lengths_to_offsets(lengths))
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values where ``mask`` is true."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def merge(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the lists from ``bounds[i]`` up to ``bounds[i + 1]`` into one list, for each ``i``."""
        return Ragged(self.values, self.offsets[bounds])

    def extend(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        """Sum each list of integers. Sums of hashes wrap around on overflow."""
        return np.diff(np.insert(np.cumsum(self.values), 0, 0)[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` integers starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def longest_common_extension(
    symbols: np.ndarray,
    starts: np.ndarray,
    gaps: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching symbols from ``starts`` and ``starts + gaps``, moving by ``step``, up to ``max_lengths``.

    All pairs are compared together in blocks that double in size, so the work is proportional to the match lengths.
    """
    match_lengths = np.zeros_like(starts)
    active = np.arange(len(starts))
    block_size = 1
    while len(active := active[match_lengths[active] < max_lengths[active]]):
        counts = np.minimum(block_size, (max_lengths - match_lengths)[active])
        pair_ids = active[parent_indices(counts)]
        steps = concat_ranges(match_lengths[active], counts)
        positions = starts[pair_ids] + step * steps
        mismatches = np.flatnonzero(
            symbols[positions] != symbols[positions + gaps[pair_ids]]
        )
        first_mismatches = mismatches[run_start_mask(pair_ids[mismatches])]
        match_lengths[active] += counts
        match_lengths[pair_ids[first_mismatches]] = steps[first_mismatches]
        active = np.setdiff1d(active, pair_ids[first_mismatches], assume_unique=True)
        block_size = 2 * block_size
    return match_lengths


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which every input bit affects all output bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def group_values_by_key(
    keys: Mapping[str, np.ndarray], values: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Collect values into lists, one row per distinct key, to reduce the number of rows shuffled."""
    order = np.lexsort(list(keys.values()))
    offsets = run_offsets(
        np.logical_or.reduce([run_start_mask(key[order]) for key in keys.values()])
    )
    return {
        **{name: pa.array(key[order[offsets[:-1]]]) for name, key in keys.items()},
        **{
            name: Ragged(column[order], offsets).to_lists()
            for name, column in values.items()
        },
    }
