"""Compare sets that share a signature, one tile (pair of bounded blocks) at a time, without a row per candidate pair.

Each row of ``blocks`` describes one set: its ``node``, ``shingles``, ``signatures``, known connected ``component``
and ``block``. ``sole_component`` is null unless every set in the block belongs to that component. ``size`` is the
set's shingle count, and ``reach`` is the maximum size of a set it can match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, ceil, count, explode, lit, pmod

from weekahead.llm.arrays import Ragged
from weekahead.llm.partenum import SimilarityConfig
from weekahead.llm.staging import stage

_BLOCKS_PER_SALT = 16


def link_components(
    blocks: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return enough edges between components to connect all those that contain similar sets."""

    def merge_components(tile: pa.Table) -> pa.Table:
        component = tile["component"].to_numpy()
        merged = component.copy()
        for row, neighbors, _ in _iter_matches(
            tile, similarity, lambda row, others: merged[others] != merged[row]
        ):
            merged[np.isin(merged, merged[neighbors])] = merged[row]
        edges = np.unique(np.stack([component, merged])[:, component != merged], axis=1)
        return pa.table({"node": edges[0], "other": edges[1]})

    return _build_tiles(blocks, folder).applyInArrow(
        merge_components, "node long, other long"
    )


def list_links(
    blocks: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return one row per pair of similar sets: ``node``, ``other`` and their ``jaccard`` similarity."""

    def find_edges(tile: pa.Table) -> pa.Table:
        node = tile["node"].to_numpy()
        matches = _iter_all_matches(tile, similarity)
        edges = [
            (np.full(len(neighbors), node[row]), node[neighbors], jaccard)
            for row, neighbors, jaccard in matches
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*edges)],
            ["node", "other", "jaccard"],
        )

    return _build_all_tiles(blocks, folder).applyInArrow(
        find_edges, "node long, other long, jaccard double"
    )


def count_links(
    blocks: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return each matched ``node`` with ``n_links``, the sum of ``copies`` over its similar sets.

    ``blocks`` must have an additional ``copies`` column.
    """

    def count_edges(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        degrees = np.zeros_like(copies)
        for row, neighbors, _ in _iter_all_matches(tile, similarity):
            degrees[row] += copies[neighbors].sum()
            degrees[neighbors] += copies[row]
        return pa.table({"node": tile["node"], "n_links": degrees}).filter(degrees > 0)

    tile_counts = _build_all_tiles(blocks, folder).applyInArrow(
        count_edges, "node long, n_links long"
    )
    return tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def block_pairs(blocks: DataFrame, folder: str) -> DataFrame:
    """Return each candidate block pair as a ``tile``.

    The blocks must share a signature, pass each other's size filter (``size <= reach``) and not lie entirely in the
    same component. Two blocks that each fail their own size filter cannot both pass the other's, so those pairs are
    never generated. Signatures shared by many blocks are salted to spread the skewed join across tasks.
    """
    grouped = blocks.withColumn("signature", explode("signatures")).groupBy(
        "signature", "block", "sole_component"
    )
    bounds = stage(
        grouped.agg(F.min("size").alias("size"), F.max("reach").alias("reach")), folder
    )
    probes = bounds.filter("size <= reach")
    salts = stage(
        probes.groupBy("signature").agg(
            ceil(count("*") / _BLOCKS_PER_SALT).alias("salts")
        ),
        folder,
    )
    left = (
        probes.join(salts, "signature")
        .withColumn("salt", pmod("block", "salts"))
        .alias("one")
    )
    right = (
        bounds.join(salts, "signature")
        .selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
        .alias("other")
    )
    return (
        left.join(right.hint("merge"), ["signature", "salt"])
        .filter("one.size <= other.reach AND other.size <= one.reach")
        .filter("coalesce(one.sole_component != other.sole_component, true)")
        .selectExpr("sort_array(array(one.block, other.block)) AS tile")
        .distinct()
    )


def _build_all_tiles(blocks: DataFrame, folder: str) -> GroupedData:
    return _build_tiles(
        blocks.withColumn("sole_component", lit(None).cast("long")), folder
    )


def _iter_all_matches(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like :func:`_iter_matches`, but yield every similar pair exactly once."""
    block = tile["block"].to_numpy()
    return _iter_matches(
        tile,
        similarity,
        lambda row, others: (block[others] != block[row]) | (others > row),
    )


def _build_tiles(blocks: DataFrame, folder: str) -> GroupedData:
    tiles = block_pairs(blocks, folder).withColumn(
        "block", explode(array_distinct("tile"))
    )
    return tiles.join(blocks, "block").groupBy("tile")


def _iter_matches(
    tile: pa.Table,
    similarity: SimilarityConfig,
    is_candidate: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each left-block row, its similar right-block rows that pass ``is_candidate``, and their Jaccard scores."""
    block = tile["block"].to_numpy()
    signatures = _OverlapCounter(tile["signatures"])
    shingles = _OverlapCounter(tile["shingles"])
    right_rows = np.flatnonzero(block == block.max())
    for row in np.flatnonzero(block == block.min()):
        candidates = right_rows[is_candidate(row, right_rows)]
        candidates = candidates[signatures.shared(row, candidates) > 0]
        overlap = shingles.shared(row, candidates)
        size = shingles.sizes[row]
        other_sizes = shingles.sizes[candidates]
        is_similar = similarity.holds(overlap, size, other_sizes)
        yield row, candidates[is_similar], (overlap / (size + other_sizes - overlap))[
            is_similar
        ]


class _OverlapCounter:
    """Computes intersection sizes between one set and other sets in the same tile."""

    def __init__(self, column: pa.ChunkedArray):
        sets = Ragged.from_arrow(column)
        distinct, codes = np.unique(sets.values, return_inverse=True)
        self.sizes = sets.lengths
        self._sets = Ragged(codes, sets.offsets)
        self._holder = np.full(len(distinct), -1)

    def shared(self, row: int, others: np.ndarray) -> np.ndarray:
        self._holder[self._sets[row]] = row
        other_sets = self._sets.take(others)
        return Ragged(self._holder[other_sets.values] == row, other_sets.offsets).sums()
