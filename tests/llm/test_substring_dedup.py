"""Tests that suffix-tree deduplication removes exactly the same words as a brute-force sliding-window scan."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from weekahead.llm import queries, queries_sql, suffix_trees
from weekahead.llm.substring_dedup import (
    GROUP_WORDS,
    maximal_repeats,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from weekahead.llm.suffix_trees import LEFT_DIVERSE, SuffixTree, shortest_prefixes
from weekahead.sources.tables import create_small_dataframe


def generate_overlapping_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts that interleave overlapping slices of a few shared passages with random words."""
    passages = [generate_words(rng, 70) for _ in range(4)] + [
        ["la"] * 70,
        ["tick", "tock"] * 35,
    ]

    def generate_segment() -> list[str]:
        start = rng.randrange(30)
        return rng.choice(passages)[
            start : start + rng.randint(15, 45)
        ] + generate_words(rng, rng.randint(0, 25))

    return [
        rng.choice([" ", "\n", " \t"]).join(generate_segment() + generate_segment())
        for _ in range(count)
    ]


def test_removed_spans_match_reference_sql(spark, data_dir):
    long_text = " ".join(generate_words(random.Random(2), 20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(random.Random(1), 60),
        long_text + " " + long_text[:5000],
        long_text[99:],
    ]
    docs = documents(spark, texts + [texts[20]] * 40)
    deduped_df = queries.repeated_passage_removal(
        spark, data_dir(documents=with_conflicting_columns(docs))
    )
    assert_same_rows(
        deduped_df, run_sql(queries_sql.REPEATED_PASSAGE_REMOVAL, documents=docs)
    )


@pytest.mark.parametrize("window", [1, 40])
def test_removes_duplicate_spans_with_custom_window_and_small_groups(spark, window):
    texts = generate_overlapping_texts(random.Random(window), 80)
    seen = set()
    rows = collect_by_doc_id(
        remove_duplicate_spans(
            documents(spark, texts), window, group_words=200 * window
        )
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        expected_removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                expected_removed.update(range(start, start + window))
            seen.add(ngram)
        assert [pos for span in rows[doc_id].removed for pos in range(*span)] == sorted(
            expected_removed
        )
        assert all(span.end not in expected_removed for span in rows[doc_id].removed)
        assert words_of(rows[doc_id].text) == [
            word for pos, word in enumerate(words) if pos not in expected_removed
        ]
    assert any(row.n_removed for row in rows.values())


def test_dedup_preserves_whitespace_and_columns_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\ny a  b c z\n"),
        (2, "q"),
        (3, "a b c"),
        (None, "a b c"),
        (4, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduped_df = deduplicate_substrings(docs, window=3)
    expected = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\ny z\n"),
        (2, "q"),
        (None, "a b c"),
        (4, None),
    ]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)
    assert_columns_preserved(deduped_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def brute_force_repeats(texts: list[str]) -> list[tuple]:
    padded_docs = [
        [(doc_id,), *words_of(text), (doc_id,)] for doc_id, text in enumerate(texts)
    ]
    occurrences_by_ngram = defaultdict(list)
    for doc_id, words in enumerate(padded_docs):
        for start, end in combinations(range(1, len(words)), 2):
            if end - start >= 20:
                occurrences_by_ngram[tuple(words[start:end])].append(
                    (doc_id, start - 1, words[start - 1], words[end])
                )
    return sorted(
        (*occurrences[0][:2], len(ngram), len(occurrences), doc_id, start)
        for ngram, occurrences in occurrences_by_ngram.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
        for doc_id, start, _, _ in occurrences
    )


@pytest.mark.parametrize(
    "group_words",
    [GROUP_WORDS, 4000],
    ids=["whole subtrees", "a passage split below its end"],
)
def test_finds_maximal_repeats_and_removes_later_occurrences(spark, group_words):
    rng = random.Random(4)
    boilerplate = " ".join(generate_words(rng, 25))
    texts = generate_overlapping_texts(rng, 25) + 2 * [
        " ".join([boilerplate, *generate_words(rng, 6)]) for _ in range(30)
    ]
    expected = brute_force_repeats(texts)
    docs = documents(spark, texts)
    with patch.object(
        suffix_trees, "shortest_prefixes", wraps=shortest_prefixes
    ) as prefixes_spy:
        assert (
            sorted(maximal_repeats(docs, group_words=group_words).collect()) == expected
        )
    assert (prefixes_spy.call_count > 1) == (group_words < GROUP_WORDS) and max(
        row[2] for row in expected
    ) > 40

    expected_removed = {
        (row[4], row[5] + offset)
        for row in expected
        if row[:2] != row[4:]
        for offset in range(row[2])
    }
    deduped_rows = remove_duplicate_spans(docs, group_words=group_words).collect()
    assert {
        (row.doc_id, pos)
        for row in deduped_rows
        for span in row.removed
        for pos in range(*span)
    } == expected_removed


def test_skewed_prefixes_are_extended_until_groups_fit_size_limit(spark, tmp_path):
    prefix_counts = {
        "of the ": 400,
        "of a ": 10,
        "it was a dark and stormy ": 300,
        "": 50,
    }
    texts = [
        f"{prefix}{i} end "
        for prefix, count in prefix_counts.items()
        for i in range(count)
    ]
    rows = [(text, text, text.count(" ")) for text in texts]
    leaves_df = create_small_dataframe(
        spark, rows, "digest string, text string, n_words int"
    )
    prefixes = shortest_prefixes(leaves_df, 100, str(tmp_path)).toPandas()
    assert prefixes.prefix_words.value_counts().to_dict() == {
        3: 400,
        2: 10,
        7: 300,
        1: 50,
    }
    assert prefixes.prefix.nunique() == 400 + 1 + 300 + 50


def test_suffix_tree_has_nodes_only_at_suffix_ends_and_branch_points():
    texts = ["a b ", "a b c d ", "a b c e ", "a bb c ", "z "]
    suffixes = {
        "text": texts,
        "copies": [1, 2, 1, 1, 1],
        "first": [7, 5, 3, 1, 9],
        "before": [4, 8, 8, 8, 8],
    }
    tree = SuffixTree(pa.table(suffixes))
    nodes = list(
        zip(
            tree.depth,
            tree.places,
            tree.first,
            tree.before,
            (tree.depth[node] for node in tree.parent),
        )
    )
    assert nodes[0] == (2, 4, 2, LEFT_DIVERSE, 1) and nodes[tree.root + 1 :] == [
        (3, 3, 2, 8, 2),
        (1, 5, 3, LEFT_DIVERSE, 0),
    ]
