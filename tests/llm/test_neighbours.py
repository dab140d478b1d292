"""Test that collision-counting LSH achieves high recall against brute force and returns exact scores."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN
from weekahead.llm import neighbours, queries
from weekahead.llm.neighbours import CollisionIndex, LSHConfig
from weekahead.sources.tables import create_small_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors: np.ndarray):
    return create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)


@pytest.mark.parametrize(
    ("spread", "hashing"),
    [(0, LSHConfig()), (0.5, LSHConfig(shard_values=2**16, round_values=2**13))],
    ids=["equal lengths in one shard", "unequal lengths in several shards and rounds"],
)
def test_recall_against_brute_force(spark, spread, hashing):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    vectors *= rng.lognormal(0, spread, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32).astype(float)
    df = table(spark, vectors)
    result = (
        CollisionIndex.build(df, hashing)
        .search(df.where("vec_id % 20 = 0"), 20)
        .toPandas()
    )

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -INF)
    np.testing.assert_allclose(
        result.score, dot_products[result.query_id, result.vec_id], rtol=1e-12
    )
    assert len(result) == 150 * 20
    assert (
        result.sort_values("rank")
        .groupby("query_id")
        .score.is_monotonic_decreasing.all()
    )
    assert (
        np.mean(result.score >= np.sort(dot_products)[result.query_id, -20] - 1e-12)
        > 0.95
    )


def test_score_lower_bound_prunes_low_norm_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = (
        (rng.normal(size=(8000, 64)) * rng.lognormal(0, 0.5, (8000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    n_verified = spark.sparkContext.accumulator(0)
    n_shard_queries = spark.sparkContext.accumulator(0)

    class InstrumentedShard(neighbours._Shard):
        def search(self, query_batch, top_k):
            n_shard_queries.add(len(query_batch))
            return super().search(query_batch, top_k)

        def _verify(self, top_matches, candidates, query, top_k):
            n_verified.add(len(candidates))
            return super()._verify(top_matches, candidates, query, top_k)

    monkeypatch.setattr(neighbours, "_Shard", InstrumentedShard)
    df = table(spark, vectors)
    index = CollisionIndex.build(df, LSHConfig(shard_values=2**15))
    result = index.search(df.where("vec_id % 20 = 0"), 20).toPandas()
    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(400), np.arange(0, 8000, 20)] = -INF
    assert (
        len(result) == 400 * 20
        and np.mean(
            result.score >= np.sort(dot_products)[result.query_id // 20, -20] - 1e-9
        )
        > 0.95
    )
    assert (
        0 < n_verified.value < 400 * 8000 / 6
        and n_shard_queries.value < 400 * index.shards.count() * 0.9
    )


def test_few_vectors_pass_the_collision_threshold(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 64))
    config = LSHConfig()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    (shard_batch,) = (
        CollisionIndex.build(table(spark, vectors))
        .shards.toArrow()
        .combine_chunks()
        .to_batches()
    )
    query_projections = config.directions(64)[:, :-1] @ vectors[:10].T
    candidate_mask = neighbours._Shard(shard_batch, config)._frequent(
        query_projections, np.ones(10)
    )
    assert (
        candidate_mask[:, np.argsort(shard_batch["ids"].flatten())].diagonal().all()
        and candidate_mask.mean() < 0.1
    )


@pytest.mark.parametrize("count", [1, 2, 7, 128])
def test_bit_plane_threshold_matches_direct_count(count):
    bits = np.random.default_rng(count).random((count, 4000)) < np.linspace(0, 1, 4000)
    for threshold in range(count + 1):
        packed_mask = neighbours._bits_meeting_threshold(
            np.packbits(bits, axis=1), threshold
        )
        np.testing.assert_array_equal(
            np.unpackbits(packed_mask), bits.sum(axis=0) >= threshold
        )


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark, data_dir):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [2, 1]),
        (3, [2, 1]),
        (5, [-1, 0]),
        (5, [-3, 0]),
        (-20, [1, 1, 1]),
    ]
    invalid_rows = [
        (20, None),
        (40, []),
        (60, [0, 0]),
        (80, [NAN, 1]),
        (1, [INF, 1]),
        (2, [None, 1]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, valid_rows + invalid_rows, SCHEMA)
    )
    result = queries.nearest_neighbours(spark, data_dir(embeddings=df))
    assert sorted(result.collect()) == [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 5, -1.0)]


def test_duplicate_vectors_rank_by_smallest_id(spark):
    df = table(spark, np.ones((600, 4)))
    result = CollisionIndex.build(df, LSHConfig(shard_values=2**13)).search(
        df.where("vec_id = 2"), 4
    )
    assert [row.vec_id for row in result.sort("rank").collect()] == [0, 1, 3, 4]


def test_empty_input_returns_no_neighbours(spark):
    df = create_small_dataframe(spark, [], SCHEMA)
    assert CollisionIndex.build(df).search(df, 5).collect() == []
