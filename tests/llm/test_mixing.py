"""Test that source mixing meets each source's target, interleaves sources evenly and is deterministic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from weekahead.llm import mixing, queries
from weekahead.llm.mixing import (
    MixtureConfig,
    mix_documents,
    build_mixture_schedule,
    compute_mixture_shares,
)


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source in weights
                if weights[source] * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def brute_force_schedule(doc_passes: list, block_words: int) -> list[tuple]:
    """Return ``(slot, doc_id, pass_number)`` for each word in the mixture.

    ``doc_passes`` has one row per document and pass, with the document's size and its random ``draw``.
    """
    sizes, streams = Counter(), {}
    for row in doc_passes:
        sizes[row.source] += row.size * (row.pass_number == 0)
    for source in sorted(sizes):
        source_rows = [row for row in doc_passes if row.source == source]
        n_buckets = math.ceil(math.sqrt(len(source_rows) / 3))
        source_rows.sort(
            key=lambda row: (row.pass_number, row.draw % n_buckets, row.draw)
        )
        words = [
            (row.doc_id, row.pass_number)
            for row in source_rows
            for _ in range(row.size)
        ]
        streams[source] = words[
            : math.floor(compute_expected_targets(sizes)[source] + 0.5)
        ]
    block_sources = [
        source
        for source, words in streams.items()
        for _ in range(0, len(words), block_words)
    ]
    n_bits = (len(block_sources) - 1).bit_length()
    schedule = []
    for slot in range(2**n_bits):
        if (block_index := int(f"{slot:0{n_bits}b}"[::-1], 2)) < len(block_sources):
            schedule += [
                (slot, *word)
                for word in streams[block_sources[block_index]][:block_words]
            ]
            del streams[block_sources[block_index]][:block_words]
    return schedule


def test_slots_shares_and_order_match_brute_force_schedule(spark, monkeypatch):
    rng = random.Random(3)
    config = MixtureConfig(block_words=16)
    sizes = [rng.randint(1, 60) for _ in range(120)]
    sources = ["a"] * 80 + ["b"] * 36 + ["c"] * 4
    docs = documents(spark, ["w " * size for size in sizes], sources=sources)
    doc_passes = docs.selectExpr(
        "*", "n_chars div 2 AS size", "explode(sequence(0, 2)) AS pass_number"
    )
    with_draws = doc_passes.selectExpr(
        "*", f"xxhash64(xxhash64({config.seed}, doc_id, text), pass_number) AS draw"
    )
    schedule = brute_force_schedule(with_draws.collect(), config.block_words)
    sampled_words = Counter(doc_id for _, doc_id, _ in schedule)
    first_slots = {doc_id: slot for slot, doc_id, _ in reversed(schedule)}
    expected = [
        (sampled_words[doc_id], first_slots.get(doc_id)) for doc_id in range(120)
    ]
    assert (
        compute_mixture_shares(docs, config)
        .sort("doc_id")
        .select("taken", "first_slot")
        .collect()
        == expected
    )

    words_per_pass = Counter(word[1:] for word in schedule)
    mixed = mix_documents(docs, config, "position").collect()
    assert [row.doc_id for row in mixed] == [
        doc for (doc, _), n_words in words_per_pass.items() if 2 * n_words >= sizes[doc]
    ]
    assert [row.position for row in mixed] == sorted({row.position for row in mixed})

    # With a constant in place of the van der Corput sequence, every slot is assigned to the first source.
    monkeypatch.setattr(mixing, "_van_der_corput", lambda index, n_bits: lit(0))
    assert (
        compute_mixture_shares(docs, config)
        .where("doc_id >= 80 AND taken > 0")
        .isEmpty()
    )


def test_each_source_meets_target_regardless_of_partitioning(spark, data_dir):
    rng = random.Random(1)
    doc_counts = {
        "web": 300,
        "Zine": 2,
        "": 9,
        "ﬁ": 60,
        "😀": 40,
        None: 25,
        "books": 14,
    }
    sources = ["wordless"] * 3 + [
        name for name, count in doc_counts.items() for _ in range(count)
    ]
    texts = [*EDGE_CASE_TEXTS, "w " * 20_000]
    texts += ["w " * rng.randint(1, 200) for _ in sources[len(texts) :]]
    docs = with_conflicting_columns(documents(spark, texts, sources=sources))
    shares = queries.source_mixture(spark, data_dir(documents=docs))

    sizes, sampled_words = Counter(), Counter()
    for source, text in zip(sources, texts):
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes)
    rows = shares.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        source = sources[row.doc_id]
        assert row[1:4] == (
            len(words_of(texts[row.doc_id])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.size * (row.target // max(row.source_size, 1))
            <= row.taken
            <= 3 * row.size
        )
        sampled_words[source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert_same_rows(compute_mixture_shares(docs.repartition(5)), shares)


def test_schedule_interleaves_equal_sized_blocks_in_proportion_to_weights(spark):
    rng = random.Random(2)
    weights = {"a": 5, "b": 2, None: 1}
    sources = [*weights, "unwanted"] * 100
    docs = documents(
        spark, ["w " * rng.randint(20, 80) for _ in sources], sources=sources
    )
    segments = (
        build_mixture_schedule(docs, MixtureConfig(weights, block_words=16))
        .fillna("none")
        .toPandas()
    )
    segments = segments.sort_values(["slot", "slot_offset"])

    assert (segments.groupby("slot").n_words.cumsum() - segments.n_words).equals(
        segments.slot_offset
    )
    assert (
        segments.groupby(["doc_id", "pass_number"]).n_words.cumsum() - segments.n_words
    ).equals(segments.first_word)
    slots = segments.groupby(["slot", "source"], as_index=False).n_words.sum()
    assert (
        slots.slot.is_unique
        and (slots.n_words != 16).sum() <= 3
        and set(slots.source) == {"a", "b", "none"}
    )
    for source, weight in weights.items():
        assert (
            np.abs(np.cumsum((slots.source == (source or "none")) - weight / 8)).max()
            < 5
        )
    first_pass, second_pass = (
        segments.query(f"source == 'a' and pass_number == {n}").doc_id.unique().tolist()
        for n in (0, 1)
    )
    assert (
        sorted(first_pass) == sorted(second_pass)
        and sorted(first_pass) != first_pass != second_pass
    )


def test_upsamples_whole_documents_and_preserves_columns_with_duplicate_and_null_ids(
    spark,
):
    docs = documents(
        spark,
        ["a b", "a b", "c d", "e " * 94, None],
        [1, 1, None, 2, 3],
        ["few", "few", "few", "z", "z"],
    )
    mixed = mix_documents(with_conflicting_columns(docs))
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 6, None: 3, 2: 1}
    assert_columns_preserved(mixed, with_conflicting_columns(docs))


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_samples_no_words(spark, texts):
    shares = compute_mixture_shares(documents(spark, texts)).collect()
    assert [row[1:] for row in shares] == [(0, 0, 0.0, 0, None)] * len(texts)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
