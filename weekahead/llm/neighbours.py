"""Maximum inner product search by collision counting (query-aware LSH; Huang et al., 2015).

The index stores one sorted array per random projection. A query defines a window around its own projection in each
array; vectors that fall into enough windows become candidates and are scored exactly. The windows then widen
(virtual rehashing) until the search radius covers the distance to the query's k-th neighbour.

An extra coordinate gives all vectors in a shard the same norm, which reduces maximum inner product search to nearest
neighbour search. Shards hold vectors of similar norm and are searched without a shuffle, in waves of increasing size
and in descending norm order. Queries are broadcast in rounds of bounded size, each with its current k-th best score.
This lower bound (``floor``) sets the query's window width and prunes shards whose maximum norm is too small to reach it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, spark_partition_id, xxhash64

from weekahead.llm.arrays import Ragged, run_offsets, run_start_mask
from weekahead.llm.batches import iter_single_rows, iter_slices
from weekahead.llm.staging import LARGE_ROW_WRITE_OPTIONS, top_k_per_key, stage
from weekahead.sources.shared import scratch_folder

# Windows cover whole pages of a sorted array, so a vector's position in the array fits in one byte.
_NUM_PAGES = 255
_QUERY_BATCH_SIZE = 32
_FIRST_RADIUS, _WARM_START = 0.25, 0.9
_MAX_DISTANCE = 2.0
# Floating-point error can push an inner product above the product of the norms, but by far less than this factor.
_ROUNDING_MARGIN = 1 + 1e-9
_SHARD_SCHEMA = "dimension int, part int, longest double, ids array<long>, values array<double>, fences array<double>, pages binary"


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for building and searching the LSH index.

    A window extends ``half_width`` times the radius to each side, and the radius grows by at most a factor of
    ``growth`` per step. The collision threshold is chosen so that a vector exactly at the radius is found with
    probability ``success``; closer vectors are more likely to be found. A shard holds up to ``shard_values`` values and
    a query round about ``round_values``. Each wave multiplies the cumulative shard depth by ``wave_growth``.
    """

    projections: int = 128
    half_width: float = 1.2
    growth: float = 2.0
    success: float = 0.97
    shard_values: int = 2**19
    round_values: int = 2**21
    wave_growth: int = 4
    seed: int = 42

    @property
    def threshold(self) -> int:
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.half_width) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            self.projections * collision_prob - normal.inv_cdf(self.success) * stddev
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Generate Gaussian projection directions, orthogonalized in blocks to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        size = dimension + 1
        blocks = [
            rng.normal(size=(size, min(size, self.projections)))
            for _ in range(0, self.projections, size)
        ]
        return np.hstack(
            [np.linalg.qr(block).Q * np.linalg.norm(block, axis=0) for block in blocks]
        ).T[: self.projections]


@dataclass(frozen=True)
class CollisionIndex:
    """Sharded LSH index. ``shards`` has one row per shard and can be saved as a regular table."""

    shards: DataFrame
    hashing: LSHConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: LSHConfig = LSHConfig()
    ) -> "CollisionIndex":
        """Index all valid (``vec_id``, ``embedding``) rows. No training step is needed.

        A row is invalid if its id is null, or its vector is null, empty, zero or contains a null or non-finite value.
        Rows are deduplicated, and empty input gives an empty index.
        """

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_slices(batches, "embedding", 8 * config.shard_values):
                for start, end in pairwise(
                    run_offsets(run_start_mask(batch["dimension"].to_numpy()))
                ):
                    yield _build_sorted_shard(batch.slice(start, end - start), config)

        with scratch_folder(vectors.sparkSession) as scratch_dir:
            valid_vectors = stage(_filter_valid_vectors(vectors), scratch_dir)
            num_partitions = _compute_num_partitions(valid_vectors, config.shard_values)
            sort_cols = ["dimension", desc("length"), "vec_id"]
            partitioned = valid_vectors.repartitionByRange(
                num_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            shards = partitioned.withColumn("part", spark_partition_id()).mapInArrow(
                build_shards, _SHARD_SCHEMA
            )
            return cls(stage(shards, **LARGE_ROW_WRITE_OPTIONS), config)

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return each valid query's top ``count``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Candidates are indexed vectors with the query's dimension and a different id; if there are too few, all are
        returned. Ties go to the smaller id. An id with several vectors is scored by its highest inner product.
        """
        with scratch_folder(queries.sparkSession) as scratch_dir:
            valid_queries = stage(
                _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
                scratch_dir,
            )
            waves = self._waves()
            num_rounds = _compute_num_partitions(
                valid_queries, self.hashing.round_values
            )
            rankings = []
            for round_idx in range(num_rounds):
                round_queries = valid_queries.filter(
                    pmod(xxhash64("query_id"), num_rounds) == round_idx
                )
                top_k = round_queries.selectExpr(
                    "query_id", "0L AS vec_id", "0D AS score", "0 AS rank"
                ).limit(0)
                for wave in waves:
                    top_k = self._improve(
                        top_k, round_queries, wave, count, scratch_dir
                    )
                rankings.append(top_k)
            return stage(
                reduce(DataFrame.union, rankings).select(
                    "query_id", "rank", "vec_id", "score"
                )
            )

    def _waves(self) -> list[DataFrame]:
        """Group the shards into waves, starting from the largest norms within each dimension."""
        partition_ranges = (
            self.shards.groupBy("dimension").agg(F.min("part"), F.max("part")).collect()
        )
        first_partitions = ", ".join(
            f"{dimension}, {first}" for dimension, first, _ in partition_ranges
        )
        bounds = [0]
        while any(first + bounds[-1] <= last for _, first, last in partition_ranges):
            bounds.append(max(self.hashing.wave_growth * bounds[-1], bounds[-1] + 1))
        depth = f"part - map({first_partitions})[dimension]"
        return [
            self.shards.filter(f"{depth} BETWEEN {start} AND {end - 1}")
            for start, end in pairwise(bounds)
        ]

    def _improve(
        self,
        top_k: DataFrame,
        queries: DataFrame,
        wave: DataFrame,
        count: int,
        scratch_dir: str,
    ) -> DataFrame:
        """Search one wave of shards and merge the matches into the top-k results for one round of queries."""
        min_scores = top_k.filter(col("rank") == count).select(
            "query_id", col("score").alias("floor")
        )
        config = self.hashing
        query_table = (
            queries.join(min_scores, "query_id", "left")
            .fillna(-math.inf, "floor")
            .toArrow()
        )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            query_table.sort_by("query_id")
        )

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_rows(batches):
                can_reach_min = pc.field("length") * (
                    row["longest"][0].as_py() * _ROUNDING_MARGIN
                ) >= pc.field("floor")
                eligible_queries = broadcast_queries.value.filter(
                    (pc.field("dimension") == row["dimension"][0]) & can_reach_min
                )
                shard = len(eligible_queries) and _Shard(row, config)
                for offset in range(0, len(eligible_queries), _QUERY_BATCH_SIZE):
                    yield shard.search(
                        eligible_queries.slice(offset, _QUERY_BATCH_SIZE), count
                    )

        min_required_norm = np.min(
            query_table["floor"].to_numpy() / query_table["length"].to_numpy(),
            initial=math.inf,
        )
        eligible_shards = wave.filter(
            col("longest") >= float(min_required_norm) / _ROUNDING_MARGIN
        )
        matches = eligible_shards.mapInArrow(
            search_shards, "query_id long, vec_id long, score double"
        ).union(top_k.drop("rank"))
        pairs = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        updated_top_k = stage(
            top_k_per_key(pairs, ["query_id"], [desc("score"), "vec_id"], count),
            scratch_dir,
        )
        broadcast_queries.destroy()
        return updated_top_k


class _Shard:
    """In-memory representation of one index shard within a task."""

    def __init__(self, row: pa.RecordBatch, config: LSHConfig):
        columns = row.select(["ids", "values", "fences", "pages"]).columns
        ids, values, page_bounds, pages = (
            Ragged.from_arrow(column).values for column in columns
        )
        self._hashing = config
        self._ids = ids
        self._values = values.reshape(len(ids), -1)
        self._fences = page_bounds.reshape(config.projections, -1)
        # For each projection and page, build a bitset of the vectors on earlier pages.
        page_numbers = np.arange(_NUM_PAGES + 1, dtype=np.uint8)[:, None]
        self._before = [
            np.packbits(vector_pages < page_numbers, axis=1)
            for vector_pages in pages.reshape(config.projections, -1)
        ]
        self._directions = config.directions(self._values.shape[1])[:, :-1]
        self._scale = row["longest"][0].as_py()
        self._repeated_ids = len(ids) - len(np.unique(ids))
        self._first_radius = _FIRST_RADIUS

    def search(self, query_table: pa.Table, count: int) -> pa.RecordBatch:
        """Return each query's top matches in this shard, excluding those that score below its ``floor``."""
        queries = _stack_embeddings(query_table)
        query_ids, norms, min_scores = (
            query_table[name].to_numpy() for name in ("query_id", "length", "floor")
        )
        centres = self._directions @ (queries / norms[:, None]).T
        unverified = self._ids != query_ids[:, None]
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        required_radii = self._distance(min_scores, norms)
        radii = np.minimum(self._first_radius, required_radii)
        active = np.arange(len(queries))
        while len(active):
            candidate_mask = self._frequent(centres[:, active], radii[active])
            candidate_mask[radii[active] > _MAX_DISTANCE] = True
            candidate_mask &= unverified[active]
            unverified[active] &= ~candidate_mask
            for query_idx, candidates in zip(active, candidate_mask):
                top_k[query_idx] = self._verify(
                    top_k[query_idx],
                    np.flatnonzero(candidates),
                    queries[query_idx],
                    count,
                )
                if len(scores := top_k[query_idx][1]) == count:
                    required_radii[query_idx] = min(
                        required_radii[query_idx],
                        self._distance(scores[-1], norms[query_idx]),
                    )
            active = np.flatnonzero((required_radii > radii) & (radii <= _MAX_DISTANCE))
            radii[active] = np.minimum(
                self._hashing.growth * radii[active], required_radii[active]
            )
        # Warm-start the next batch past radii that were too small for most queries. A wider start cannot hurt recall.
        self._first_radius = np.clip(
            _WARM_START * np.median(required_radii), _FIRST_RADIUS, _MAX_DISTANCE
        )
        query_idx = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in top_k])
        ids, scores = map(np.concatenate, zip(*top_k))
        matches = pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
        )
        return matches.filter(scores >= min_scores[query_idx])

    def _distance(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Convert inner product scores to Euclidean distances between the unit-norm query and augmented vector."""
        return np.sqrt(
            np.maximum(2 * _ROUNDING_MARGIN - 2 * scores / query_norms / self._scale, 0)
        )

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a query-by-vector mask of the pairs that meet the collision threshold."""
        half_widths = self._hashing.half_width * radii
        edges = np.stack([centres - half_widths, centres + half_widths], axis=1)
        pages = (
            page_bounds.searchsorted(edge)
            for page_bounds, edge in zip(self._fences, edges)
        )
        windows = (
            bits.take(last + 1, 0) ^ bits.take(first, 0)
            for bits, (first, last) in zip(self._before, pages)
        )
        return np.unpackbits(
            _bits_meeting_threshold(windows, self._hashing.threshold),
            axis=1,
            count=len(self._ids),
        ).view(bool)

    def _verify(
        self,
        top_k: tuple[np.ndarray, np.ndarray],
        candidates: np.ndarray,
        query: np.ndarray,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidate rows exactly, merge them with ``top_k`` and return the updated ids and scores."""
        if not len(candidates):
            return top_k
        scores = np.einsum("ij,j->i", self._values.take(candidates, axis=0), query)
        if len(candidates) > (limit := count + self._repeated_ids):
            meets_cutoff = scores >= np.partition(scores, -limit)[-limit]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        ids = np.append(top_k[0], self._ids[candidates])
        scores = np.append(top_k[1], scores)
        order = np.lexsort([ids, -scores])
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
        return ids[order], scores[order]


def _bits_meeting_threshold(
    bitsets: Iterable[np.ndarray], threshold: int
) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitsets. Counts are bit-sliced and summed with full adders."""
    planes, count_bits = iter(bitsets), []
    while (sum_bit := next(planes, None)) is not None:
        carries = []
        for second in planes:
            third = next(planes, 0)
            half_sum = sum_bit ^ second
            carries.append(sum_bit & second | half_sum & third)
            sum_bit = half_sum ^ third
        count_bits.append(sum_bit)
        planes = iter(carries)
    mask = np.full_like(count_bits[0], 0xFF)
    for bit_idx, sum_bit in enumerate(count_bits):
        mask = mask & sum_bit if max(threshold, 0) >> bit_idx & 1 else mask | sum_bit
    return mask


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct valid rows as ``vec_id``, ``embedding``, ``dimension`` and ``length`` (the L2 norm)."""
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    stats = {
        "dimension": F.size("embedding"),
        "length": expr("aggregate(embedding, 0D, (a, b) -> hypot(a, b))"),
    }
    return (
        rows.dropna()
        .distinct()
        .withColumns(stats)
        .filter((col("length") > 0) & (col("length") < math.inf))
    )


def _compute_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    """Compute the partition count, treating each vector as at least 64 values to cover its fixed overhead."""
    return (
        vectors.selectExpr("zeroifnull(sum(greatest(dimension, 64)))").first()[0]
        // values_per_partition
        + 1
    )


def _build_sorted_shard(batch: pa.RecordBatch, config: LSHConfig) -> pa.RecordBatch:
    embeddings = _stack_embeddings(batch)
    max_norm = pc.max(batch["length"]).as_py()
    augmented = np.column_stack(
        [
            embeddings / max_norm,
            np.sqrt(1 - (batch["length"].to_numpy() / max_norm) ** 2),
        ]
    )
    projected = config.directions(embeddings.shape[1]) @ augmented.T
    page_bounds = np.sort(projected, axis=1)[
        :, np.arange(1, _NUM_PAGES) * len(batch) // _NUM_PAGES
    ]
    pages = np.array(
        [np.searchsorted(*pair) for pair in zip(page_bounds, projected)], np.uint8
    )
    metadata = {
        "dimension": batch["dimension"][:1],
        "part": batch["part"][:1],
        "longest": [max_norm],
    }
    arrays = {
        "ids": [batch["vec_id"].to_numpy()],
        "values": [embeddings.ravel()],
        "fences": [page_bounds.ravel()],
    }
    return pa.record_batch({**metadata, **arrays, "pages": [pages.tobytes()]})


def _stack_embeddings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return Ragged.from_arrow(rows["embedding"]).values.reshape(len(rows), -1)
