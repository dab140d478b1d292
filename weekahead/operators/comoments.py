"""Single-pass correlations for all column pairs, using pairwise-complete observations.

Each pair uses different rows, so it has its own count, means and variances. Matrix products with the validity mask
compute these for all pairs in a block at once. Blocks are merged with the update formulas of Chan, Golub and LeVeque
(1979), which never subtract large sums and so stay stable when values differ by any order of magnitude or vary only
in their last digits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from weekahead.functions.numeric import double
from weekahead.operators.frames import get_shuffle_partitions
from weekahead.operators.matrices import summarize, vector_expr
from weekahead.sources.tables import create_small_dataframe

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class CoMoments:
    """Pairwise statistics. Entry ``[a, b]`` holds the row count and mean of ``a`` where both columns are present.

    ``squares`` is the sum of squared deviations of ``a`` from that mean, and ``products`` is the sum of cross products
    of the deviations of ``a`` and ``b``. If ``a`` is constant, its mean is exact and its sum of squares is exactly 0.
    """

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Self:
        """Compute the co-moments of a matrix, treating non-finite values as missing."""
        is_valid = np.isfinite(block)
        mask = is_valid.astype(float)
        # Shift each column by one of its own values so that a constant column becomes all zeros.
        offsets = np.nan_to_num(
            block[is_valid.argmax(axis=0), np.arange(block.shape[1])],
            posinf=0,
            neginf=0,
        )
        shifted = np.where(is_valid, block - offsets, 0)
        counts = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        shifted_means = sums / np.maximum(counts, 1)
        products = shifted.T @ shifted - shifted_means * sums.T
        stats = cls(
            counts,
            offsets[:, None] + shifted_means,
            raw_squares - shifted_means * sums,
            products,
        )

        has_cancellation = stats.squares < _CANCELLATION_THRESHOLD * raw_squares
        for a, b in np.argwhere(np.triu(has_cancellation | has_cancellation.T)):
            pairs = block[:, [a, b]][is_valid[:, a] & is_valid[:, b]]
            means = pairs[0] + (pairs - pairs[0]).mean(axis=0)
            moments = (pairs - means).T @ (pairs - means)
            pair_indices = ([a, b], [b, a])
            stats.means[pair_indices], stats.squares[pair_indices] = (
                means,
                moments.diagonal(),
            )
            stats.products[pair_indices] = moments[0, 1]
        return stats

    def merge(self, other: Self) -> Self:
        counts = self.counts + other.counts
        weight = other.counts / np.maximum(counts, 1)
        delta = other.means - self.means
        return CoMoments(
            counts,
            np.where(self.counts > 0, self.means + weight * delta, other.means),
            self.squares + other.squares + self.counts * weight * delta * delta,
            self.products + other.products + self.counts * weight * delta * delta.T,
        )

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation, or None if the pair has under two rows or either column is constant on them."""
        if not (
            denominator := np.sqrt(self.squares[a, b]) * np.sqrt(self.squares[b, a])
        ):
            return None
        return (
            1.0
            if a == b
            else float(
                np.clip(self.products[min(a, b), max(a, b)] / denominator, -1, 1)
            )
        )


def correlate_pairwise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for every ``feature_a`` and ``feature_b``, including self-pairs.

    Nulls, NaN and infinities count as missing. Nothing is imputed, and missing values in other columns never affect a pair.
    """
    row_vector = vector_expr(
        f"coalesce(double({name}), {double(np.nan)})" for name in columns
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    stats = summarize(
        df,
        row_vector,
        lambda blocks: map(CoMoments.of, blocks),
        CoMoments.merge,
        num_partitions,
    )
    stats = stats or CoMoments(*np.zeros((4, len(columns), len(columns))))
    entries = [
        (columns[a], columns[b], int(stats.counts[a, b]), stats.correlation(a, b))
        for a, b in product(range(len(columns)), repeat=2)
    ]
    schema = "feature_a string, feature_b string, pair_count bigint, correlation double"
    return create_small_dataframe(df.sparkSession, entries, schema)
