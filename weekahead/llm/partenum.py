"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Similar sets have similar sizes, so sets are compared within size bands, where a Jaccard threshold bounds the
Hamming distance between two sets. The element domain is partitioned into parts, and each part into three cells.
A signature is the hash of a set's elements in one two-cell subset of a part. One differing element changes two
of a part's three signatures, and a second is needed to change the third.

There are more parts than the allowed differences can affect, so prefix filtering applies. Under any fixed signature
order, the first signature shared by two similar sets is in the *prefix* of both: the shortest leading sequence of
signatures that cannot all be changed within the allowed Hamming distance.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from weekahead.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

_CELLS_PER_PART = 3
_SUBSETS = np.array(list(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1)))
# With fewer parts, a tiny set could fall into a single cell and have to emit an empty signature, which all sets share.
_MIN_PARTS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, size, max_overlap):
        """Return the largest set size that can match a set of ``size``, given at most ``max_overlap`` shared elements."""
        return max_overlap * (100 + self.percent) / self.percent - size

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class Signatures:
    """Signatures for a batch of sorted sets: ``values`` holds the hashes and ``of_set`` their set indices.

    Band ``b`` contains sizes with a bit length of ``b``. A pair is compared in the band of its larger set, so each set
    gets signatures for its own band and every higher band that could contain a match. Empty sets have no signatures.
    """

    def __init__(self, sets: Ragged, config: SimilarityConfig):
        sizes = sets.lengths
        max_match_size = sizes * 100 // config.percent
        own_band = np.frexp(sizes)[1]
        band_counts = np.where(sizes > 0, np.frexp(max_match_size)[1] - own_band + 1, 0)
        set_idx = parent_indices(band_counts)
        band = concat_ranges(own_band, band_counts)
        band_max = (1 << band) - 1
        part_counts = np.maximum(
            config.most_differences(band_max, band_max) + 1, _MIN_PARTS
        )

        cells = _partition_by_hash_range(
            sets.take(set_idx), _CELLS_PER_PART * part_counts
        )
        cell_hashes = cells.sums().reshape(-1, _CELLS_PER_PART)
        part_ids = np.repeat(band << 48, part_counts) + len(_SUBSETS) * concat_ranges(
            0, part_counts
        )
        salts = mix64(part_ids[:, None] + np.arange(len(_SUBSETS))).view(np.int64)
        self.values = (
            salts + sum(cell_hashes[:, cell_idx] for cell_idx in _SUBSETS.T)
        ).ravel()
        self.of_set = np.repeat(set_idx, len(_SUBSETS) * part_counts)

        self._elements = sum(
            cells.lengths.reshape(-1, _CELLS_PER_PART)[:, cell_idx]
            for cell_idx in _SUBSETS.T
        ).ravel()
        self._per_signing = len(_SUBSETS) * part_counts
        self._differences = config.most_differences(
            sizes[set_idx], np.minimum(max_match_size[set_idx], band_max)
        )

    def prefix(self, frequencies: np.ndarray | int = 1) -> np.ndarray:
        """Return the indices of the prefix signatures, preferring low frequency, then high element count."""
        set_band_idx = parent_indices(self._per_signing)
        priority = np.minimum(frequencies, 2**31 - 1) << 4 | 15 - np.minimum(
            self._elements, 15
        )
        order = np.argsort(set_band_idx << 35 | priority, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        ranks_by_subset = list(ranks.reshape(-1, len(_SUBSETS)).T)
        # A part's first and last signatures in this order each take one more differing element to change.
        cost = np.zeros(len(order), np.int8)
        cost[np.minimum.reduce(ranks_by_subset)] = cost[
            np.maximum.reduce(ranks_by_subset)
        ] = 1
        cumulative_cost = lengths_to_offsets(cost)
        cost_limit = (
            cumulative_cost[lengths_to_offsets(self._per_signing)[:-1]]
            + self._differences
        )
        return order[cumulative_cost[:-1] <= cost_limit[set_band_idx]]


def _partition_by_hash_range(sets: Ragged, cell_counts: np.ndarray) -> Ragged:
    """Partition each sorted set of hashes into ``cell_counts`` equal-width ranges of the 64-bit domain."""
    high_bits = (sets.values >> 32) + 2**31
    cell_idx = high_bits * np.repeat(cell_counts, sets.lengths) >> 32
    cell_idx += np.repeat(lengths_to_offsets(cell_counts)[:-1], sets.lengths)
    return Ragged(
        sets.values,
        lengths_to_offsets(np.bincount(cell_idx, minlength=cell_counts.sum())),
    )
