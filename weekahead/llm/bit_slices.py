"""A bit-sliced index of per-document Bloom filter signatures (Faloutsos, 1985; Goodwin et al., 2017).

A slice is a bitmap of the documents whose signature has a given bit set. The candidate documents for a key are the
AND of the slices it hashes to, with no false negatives and a false positive rate of about 1%. Signature widths are
powers of two sized to the number of keys, and signatures of the same width form a shard that shares its slices.
"""

import numpy as np

from weekahead.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_PROBES = 4
_MIN_BITS_PER_KEY = 8


class BitSlices:
    """Bit-sliced signatures. ``widths`` holds log2 of each document's signature width, ``bits`` the concatenated slices."""

    def __init__(self, widths: np.ndarray, bits: np.ndarray | None = None):
        self.widths = widths
        shard_widths, self._shelf, doc_counts = np.unique(
            widths.astype(np.int64), return_inverse=True, return_counts=True
        )
        self._slice_counts = 1 << shard_widths
        self._slice_bytes = -(-doc_counts // 8)
        self._shelf_offsets = lengths_to_offsets(self._slice_counts * self._slice_bytes)
        self._place = np.empty(len(widths), np.int64)
        self._place[np.argsort(self._shelf, kind="stable")] = concat_ranges(
            0, doc_counts
        )
        self._column = (
            8 * lengths_to_offsets(self._slice_bytes)[self._shelf] + self._place
        )

        self.bits = (
            np.zeros(self._shelf_offsets[-1], np.uint8) if bits is None else bits
        )
        shards = np.split(self.bits, self._shelf_offsets[1:-1])
        self._shelves = [
            shard.reshape(num_slices, -1)
            for shard, num_slices in zip(shards, self._slice_counts)
        ]

    @classmethod
    def of(
        cls, keys: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> "BitSlices":
        """Build signatures for ``num_docs`` documents from 64-bit hash keys and the document index of each key."""
        slices = cls(
            np.frexp(_MIN_BITS_PER_KEY * np.bincount(doc_indices, minlength=num_docs))[
                1
            ].astype(np.int8)
        )
        shard_ids = slices._shelf[doc_indices]
        slice_mask = slices._slice_counts[shard_ids] - 1
        stride = 8 * slices._slice_bytes[shard_ids]
        first_bit = 8 * slices._shelf_offsets[shard_ids] + slices._place[doc_indices]
        is_set = np.zeros(8 * len(slices.bits), bool)
        for probe in _compute_probes(keys):
            is_set[first_bit + (probe & slice_mask) * stride] = True
        slices.bits[:] = np.packbits(is_set)
        return slices

    def weighted_sums(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each row of keys and each document, sum the weights of the keys that the document may contain.

        Each key implies the key in the previous row of the same column, so it only counts if that key also matches.
        """
        probes = _compute_probes(keys)
        bitmaps = [
            np.bitwise_and.reduce(shard.take(probes & len(shard) - 1, axis=0))
            for shard in self._shelves
        ]
        candidates = np.concatenate(bitmaps, axis=-1)
        for row in range(1, len(candidates)):
            candidates[row] &= candidates[row - 1]
        # float64 represents these sums exactly, and its matrix multiplication is much faster than for integers.
        sums = weights.astype(np.float64) @ np.unpackbits(candidates, axis=-1).astype(
            np.float64
        )
        return sums.take(self._column, axis=1).astype(np.int64)


def _compute_probes(keys: np.ndarray) -> np.ndarray:
    """Compute several slice indices per key by double hashing. Their low bits work for any signature width."""
    base_hash = (keys >> 32).view(np.int64)
    step = (keys & 0xFFFFFFFF | 1).view(np.int64)
    return np.stack([base_hash + probe * step for probe in range(_NUM_PROBES)])
