"""Test that signature filtering prunes most documents without losing any result of exhaustive BM25 scoring."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weekahead.llm import lexical_search, queries, queries_sql
from weekahead.llm.arrays import mix64
from weekahead.llm.bit_slices import BitSlices
from weekahead.llm.lexical_search import BM25Config, SignatureIndex
from weekahead.sources.tables import create_small_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], top_k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    corpus = [
        (doc_id, tf, tf.total())
        for doc_id, text in docs
        if (tf := Counter(extract_terms(text)))
    ]
    doc_freqs = Counter(term for _, tf, _ in corpus for term in tf)
    total_terms = sum(doc_len for *_, doc_len in corpus)
    idf = {
        term: math.floor(1000 * math.log((2 * len(corpus) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    rows = []
    for item_id, text in items:
        query_terms, scores = extract_terms(text), []
        for doc_id, tf, doc_len in corpus:
            norm = k1 * (100 - b + b * doc_len * len(corpus) // total_terms)
            matched_terms = [term for term in query_terms if term in tf]
            term_scores = (
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + norm))
                for term in matched_terms
            )
            scores.append((-sum(term_scores), doc_id))
        top_matches = [pair for pair in sorted(scores)[:top_k] if pair[0]]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_matches, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    prose = [generate_prose(rng, rng.randint(1, 40)) for _ in range(400)]
    return [
        *prose,
        *[prose[7]] * 30,
        generate_prose(rng, 3000),
        "ba " * 70_000,
        "a_b snake-case É,é",
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def items(texts):
    excerpts = [text[20:200] for text in texts[:25]]
    return list(
        enumerate(
            [
                *excerpts,
                texts[430],
                "ba ba BA",
                "unheard of",
                "É b",
                "one",
                *EDGE_CASE_TEXTS,
            ]
        )
    )


def test_rankings_match_brute_force(spark, data_dir, texts, items):
    tables = {
        "documents": documents(spark, texts),
        "benchmark": create_small_dataframe(spark, items, ITEMS_SCHEMA),
    }
    result = queries.benchmark_search(
        spark,
        data_dir(**{name: with_conflicting_columns(df) for name, df in tables.items()}),
    )
    assert sorted(result.collect()) == brute_force_bm25(list(enumerate(texts)), items)
    assert_same_rows(result, run_sql(queries_sql.BEST_MATCHES, **tables))


def test_rankings_match_with_small_blocks_multiple_rounds_and_incremental_index(
    spark, texts, items
):
    docs = documents(spark, texts)
    old_blocks, new_blocks = (
        SignatureIndex.build(docs.filter(predicate), 2**13).blocks
        for predicate in ("doc_id < 200", "doc_id >= 200")
    )
    result = SignatureIndex(old_blocks.union(new_blocks)).search(
        create_small_dataframe(spark, items, ITEMS_SCHEMA), 3, BM25Config(12, 100), 700
    )
    assert old_blocks.count() > 20 and sorted(result.collect()) == brute_force_bm25(
        list(enumerate(texts)), items, 3, 12, 100
    )


def test_score_upper_bounds_hold_and_prune_most_documents(texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    index_batch = pa.record_batch(lexical_search._build_index_block(batch))
    n_docs = index_batch["n_documents"][0].as_py()
    block = lexical_search._IndexBlock(
        index_batch, BM25Config(), n_docs, index_batch["n_terms"][0].as_py()
    )
    rescored_counts = []
    for text in texts[10:40]:
        terms = pa.array(sorted(set(extract_terms(text[:150])))).cast(pa.string())
        keys = lexical_search._signature_keys(terms)
        codes = block.codes_of(terms)
        weights = np.arange(len(terms)) + 1
        assert (
            block.upper_bounds(keys, weights)
            >= block.scores(np.arange(n_docs), codes, weights)
        ).all()
        with patch.object(block, "scores", wraps=block.scores) as scores_spy:
            block.improve(lexical_search._TopK(10), keys, codes, weights)
        rescored_counts.append(
            sum(len(call.args[0]) for call in scores_spy.call_args_list)
        )
    assert np.mean(rescored_counts) < 0.1 * n_docs


def test_bit_slices_have_no_false_negatives_and_few_false_positives_at_any_width():
    sizes = np.array([1, 3, 40, 41, 500, 2000, 30, 3, 1, 700])
    keys = mix64(np.arange(sizes.sum()) + 1)
    doc_indices = np.repeat(np.arange(10), sizes)
    original = BitSlices.of(keys, doc_indices, 10)
    slices = BitSlices(original.widths, original.bits)
    for doc_index, size in enumerate(sizes):
        assert (
            slices.weighted_sums(keys[None, doc_indices == doc_index], np.ones(size))[
                0, doc_index
            ]
            == size
        )
    assert (
        slices.weighted_sums(mix64(-1 - np.arange(5000))[None], np.ones(5000)).mean()
        < 0.02 * 5000
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = [(1, "red fox"), (1, "red fox"), (2, "red hen"), (3, "owl")]
    items = [(5, "red"), (5, "owl"), (None, "fox")]
    ids, texts = zip(*docs, (None, "red owl"))
    result = SignatureIndex.build(documents(spark, texts, ids)).search(
        create_small_dataframe(spark, items * 2, ITEMS_SCHEMA), 10
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        brute_force_bm25(docs, items)
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), ([None, "..."], [(1, "a")]), (["a"], [])]
)
def test_returns_no_matches_without_documents_terms_or_queries(spark, texts, items):
    assert (
        SignatureIndex.build(documents(spark, texts))
        .search(create_small_dataframe(spark, items, ITEMS_SCHEMA), 10)
        .collect()
        == []
    )
