"""Test that the signature-based Jaccard join produces the same clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, spark_settings
from weekahead.llm import jaccard_join, queries, queries_sql, tiles
from weekahead.llm.arrays import Ragged
from weekahead.llm.components import connected_components
from weekahead.llm.jaccard_join import (
    cluster_with_link_counts,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_documents,
)
from weekahead.llm.partenum import Signatures, SimilarityConfig
from weekahead.sources.tables import create_small_dataframe


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Apply successive random edits to base texts so that many pairs fall near the similarity threshold."""
    texts = []
    for length in (6, 13, 30, 62, 70, 130, 260):
        variants = [generate_words(rng, length)]
        for _ in range(25):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 40)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(max_examples=400, deadline=None)
@given(
    n_shared=st.integers(1, 600),
    percent=st.integers(30, 100),
    seed=st.integers(0, 2**32),
    narrow_range=st.booleans(),
)
def test_sets_at_threshold_share_prefix_signature_for_any_ordering(
    n_shared, percent, seed, narrow_range
):
    rng = np.random.default_rng(seed)
    n_differing = n_shared * 100 // percent - n_shared
    elements = rng.integers(-(2**63), 2**63, n_shared + n_differing) >> (
        4 if narrow_range else 0
    )
    split = rng.integers(n_differing + 1)
    sets = Ragged.from_lists(
        [np.sort(elements[: n_shared + split]), np.sort(elements[split:])], np.int64
    )
    signatures = Signatures(sets, SimilarityConfig(percent))
    for frequencies in (1, signatures.values % 5):
        prefix = signatures.prefix(frequencies)
        assert len(
            np.intersect1d(
                *(
                    signatures.values[prefix][signatures.of_set[prefix] == side]
                    for side in (0, 1)
                )
            )
        )


def test_clusters_match_reference_sql(spark, data_dir):
    exactly_80_percent = [
        " ".join("abcdefgh"),
        " ".join("ABCDEFGHi"),
        " ".join("jklmnop"),
        " ".join("jklmnopq"),
    ]
    long_text = " ".join(generate_words(random.Random(5), 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        *exactly_80_percent,
        *generate_near_duplicates(random.Random(3)),
        long_text,
        long_text + " more",
    ]
    docs = documents(spark, texts + ["the same text again and again"] * 100)
    clusters = queries.near_duplicate_classes(
        spark, data_dir(documents=with_conflicting_columns(docs))
    )
    assert_same_rows(
        clusters, run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, documents=docs)
    )


def test_finds_all_links_with_small_tiles_and_custom_threshold(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_SHINGLES_PER_BLOCK", 4 * jaccard_join._SHINGLES_PER_TEXT
    )
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopq", rng.randint(5, 9))) for _ in range(120)
    ]
    sets, expected, links = (
        [set(words_of(text)) for text in texts],
        list(range(len(texts))),
        [],
    )
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(sets[left] & sets[right]) >= 60 * len(sets[left] | sets[right]):
            links.append(
                (
                    left,
                    right,
                    len(sets[left] & sets[right]) / len(sets[left] | sets[right]),
                )
            )
            labels_to_merge = (expected[left], expected[right])
            expected = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in expected
            ]
    assert 20 < len(set(expected)) < 100

    docs = documents(spark, texts + texts[:3])
    config = SimilarityConfig(percent=60, shingle_words=1)
    clusters = cluster_documents(docs, config)
    assert [
        row.component_id for row in clusters.sort("doc_id").collect()
    ] == expected + expected[:3]
    assert sorted(find_similar_pairs(docs, config).collect()) == links

    all_sets = sets + sets[:3]
    counts = [
        sum(100 * len(words & other) >= 60 * len(words | other) for other in all_sets)
        - 1
        for words in all_sets
    ]
    result = cluster_with_link_counts(
        documents(spark, [*texts, *texts[:3], None, None]), config
    )
    result = result.toArrow().sort_by("doc_id").to_pydict()
    assert result["n_links"] == [*counts, 0, 0]
    assert result["component_id"] == [*expected, *expected[:3], 123, 124]
    assert result["original_id"] == [*range(120), 0, 1, 2, 123, 123]


def brute_force_clusters(texts: list[str]) -> list[int]:
    sets = [
        set(zip(*(words[start:] for start in range(5))))
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(labels, 2):
        n_shared = len(sets[left] & sets[right])
        if labels[left] != labels[right] and 100 * n_shared >= 80 * (
            len(sets[left]) + len(sets[right]) - n_shared
        ):
            labels_to_merge = (labels[left], labels[right])
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return labels


def make_templated_pages(unique_counts: list[int]) -> list[str]:
    template = " ".join(generate_words(random.Random(6), 160))
    return [
        template + "".join(f" {page}-{word}" for word in range(count))
        for page, count in enumerate(unique_counts)
    ]


def test_templated_page_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_SHINGLES_PER_BLOCK", 6 * jaccard_join._SHINGLES_PER_TEXT
    )
    monkeypatch.setattr(tiles, "_BLOCKS_PER_SALT", 2)
    rng = random.Random(7)
    texts = make_templated_pages([rng.randint(12, 60) for _ in range(250)])
    texts += [
        text + " and a little more" for text in texts[:30]
    ] + generate_near_duplicates(rng)
    expected = brute_force_clusters(texts)
    clusters = cluster_documents(documents(spark, texts))
    assert [row.component_id for row in clusters.sort("doc_id").collect()] == expected
    assert 100 < len(set(expected[:250])) < 200


def test_templated_pages_below_threshold_generate_few_tiles(spark, monkeypatch):
    original_block_pairs = tiles.block_pairs
    recorded_counts = []

    def spy_block_pairs(blocks, folder):
        pairs = original_block_pairs(blocks, folder)
        recorded_counts.extend(
            [blocks.select("block").distinct().count(), pairs.count()]
        )
        return pairs

    monkeypatch.setattr(tiles, "block_pairs", spy_block_pairs)
    unique_counts = [15 + page % 50 for page in range(4000)]
    clusters = cluster_documents(documents(spark, make_templated_pages(unique_counts)))
    # Two pages are linked if they have at most 39 non-template words combined.
    assert clusters.select("component_id").distinct().count() == 1 + sum(
        count > 39 - 15 for count in unique_counts
    )
    n_blocks, n_pairs = recorded_counts
    assert n_blocks > 15 and n_pairs < n_blocks


def test_skewed_pivot_join_is_balanced_across_partitions(spark, tmp_path):
    shingles = spark.range(30_000).selectExpr("id AS node", "array(id) AS shingles")
    pairs = shingles.selectExpr("node", "IF(node % 10 = 0, node + 1, 0) AS pivot")
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = jaccard_join._join_pair_shingles(pairs, shingles, str(tmp_path))
        matched = joined.filter("shingles[0] = node AND other[0] = pivot").selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row["count"] for row in matched.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 8


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (9, "A  b"),
        (None, "a b"),
        (4, "other"),
        (None, "unnamed"),
        (5, None),
        (6, " "),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduped = drop_near_duplicates(docs)
    assert sorted(
        map(tuple, deduped.select("doc_id", "text").collect()), key=str
    ) == sorted([rows[0], *rows[4:]], key=str)
    assert_columns_preserved(deduped, docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_long_chain_forms_one_connected_component(spark, tmp_path):
    nodes = random.Random(0).sample(range(1, 60), 59)
    edges = create_small_dataframe(
        spark, [*zip(nodes, nodes[1:]), (70, 80), (80, 70), (90, 90)], "a long, b long"
    )
    components = connected_components(edges, str(tmp_path)).collect()
    assert sorted(components) == [*((node, 1) for node in range(2, 60)), (80, 70)]
