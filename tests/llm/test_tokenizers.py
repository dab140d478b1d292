"""Tests that encoding, token counts and token files match the reference tokenizer libraries."""

import hashlib
import random
import zlib
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from weekahead.llm import bpe, chunks, last_tokens, queries, token_counts, token_files
from weekahead.llm.arrays import Ragged

FRAGMENTS = [
    *" \n\t 　\x1c\x85'rel.!1é日😀",
    "'re",
    "'ll",
    "'s",
    "the",
    "aaaa",
    "\r\n",
    "<|endoftext|>",
    "<|",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(random.Random(1), 30),
    generate_prose(random.Random(2), 6000),
]


@pytest.fixture(scope="module")
def codec(ranks_path):
    return bpe.BytePairCodec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def counter(tokenizer_path):
    return token_counts.PrefixCounter(chunks.read_byte_level_tokenizer(tokenizer_path))


@settings(max_examples=300, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, tiktoken_ids, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_lists().to_pylist() == [tiktoken_ids(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("fewest_together", [1, 4, 1000])
@settings(max_examples=300, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_prefix_counts_match_encoding_each_prefix(
    counter, library_ids, fewest_together, texts
):
    expected = [
        [len(library_ids(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    with patch.object(last_tokens, "_FEWEST_TOGETHER", fewest_together), patch.object(
        chunks, "_MEMO_BYTES", 0
    ):
        assert counter.tables(pa.array(texts)).to_lists().to_pylist() == expected
    assert counter.tables(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize("fewest_together", [1, 12, 1000])
def test_prefix_counts_for_long_and_periodic_pieces(
    counter, library_ids, monkeypatch, fewest_together
):
    monkeypatch.setattr(last_tokens, "_FEWEST_TOGETHER", fewest_together)
    rng = random.Random(fewest_together)
    alphabets = [
        "a",
        "ab",
        "=",
        "=-*",
        " ",
        " \n",
        "01",
        "etaoinsr",
        "日本é的",
        ["inter", "national", "iz", "ation"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 200)))
        for alphabet in alphabets * 3
    ]
    expected = [
        [len(library_ids(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter.tables(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize("merges", [["ab c", "a b"], ["a b", "b c", "ab c", "a bc"]])
def test_rejects_invalid_bpe_merges(merges):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    with pytest.raises(ValueError, match="new token of earlier ones"):
        last_tokens.MergeOrder(vocabulary, [merge.split() for merge in merges])


@pytest.mark.parametrize("segment_bytes", [1, 3, 50])
def test_segmented_merging_matches_tiktoken(
    codec, tiktoken_ids, monkeypatch, segment_bytes
):
    monkeypatch.setattr(bpe, "_SEGMENT_BYTES", segment_bytes)
    rng = random.Random(segment_bytes)
    alphabets = [
        "a",
        "ab",
        "=",
        "=-*",
        " \n",
        "日本é",
        ["inter", "national", "iz", "ation"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 150)))
        for alphabet in alphabets * 2
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == [
        tiktoken_ids(text) for text in texts
    ]


def test_chunk_cache_eviction_does_not_change_results(codec, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 0)
    for text in ("first words", "other first words"):
        assert codec.encode(pa.array([text]))[0].tolist() == tiktoken_ids(text)


@pytest.mark.parametrize("token_id", [-1, 50256])
def test_decode_rejects_unknown_token_id(codec, token_id):
    with pytest.raises(ValueError, match="vocabulary lacks"):
        codec.decode(Ragged.from_lists([[token_id]], np.int32))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        chunks.read_byte_level_tokenizer(
            queries.resolve_vocabulary_path("word_bpe_49k.json")
        )


def test_encode_and_decode_preserve_all_rows_without_shuffle(spark, ranks_path):
    doc_ids = [None, None, *[7] * (len(TEXTS) - 2)]
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, TEXTS, doc_ids)), ranks_path
        ),
        ranks_path,
    )
    assert sorted(bytes(row.decoded) for row in decoded_df.collect()) == sorted(
        (text or "").encode() for text in TEXTS
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_round_trip_digests_match_reference(spark, data_dir, tiktoken_ids):
    rows = collect_by_doc_id(
        queries.bpe_round_trip(spark, data_dir(documents=documents(spark, TEXTS)))
    )
    for doc_id, text in enumerate(TEXTS):
        token_ids = tiktoken_ids(text)
        digests = [
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, token_ids)), text or "")
        ]
        assert rows[doc_id] == (doc_id, len(token_ids), *digests)


def test_document_token_counts_match_reference(spark, data_dir, library_ids):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    rows = collect_by_doc_id(
        queries.document_token_counts(spark, data_dir(documents=docs))
    )
    for doc_id, text in enumerate(TEXTS):
        n_tokens = len(library_ids(text))
        assert rows[doc_id][1:4] == (
            len((text or "").encode()),
            n_tokens,
            n_tokens > 1024,
        )


def test_truncation_keeps_longest_prefix_within_token_limit(
    spark, tokenizer_path, library_ids
):
    texts = [
        None,
        "short",
        "internationalization, naïvely 😀 explained",
        "It's unbelievable",
    ]
    prefix_counts_df = token_counts.with_prefix_counts(
        documents(spark, texts, [None, 1, 1, 1]), tokenizer_path
    )
    rows = prefix_counts_df.select(
        "text", token_counts.truncated_text(3), token_counts.token_count(lit(9))
    ).collect()
    assert len(rows) == len(texts)
    for text, truncated, n_tokens in rows:
        assert truncated == max(
            text[:end]
            for end in range(len(text) + 1)
            if len(library_ids(text[:end])) <= 3
        )
        assert n_tokens == len(library_ids(text[:9]))


def test_token_files_store_all_tokens_in_doc_id_order(spark, data_dir, library_ids):
    doc_ids = [5 * i - 20 for i in range(len(TEXTS))]
    docs = with_conflicting_columns(documents(spark, TEXTS, doc_ids))
    rows = collect_by_doc_id(
        queries.token_file_round_trip(spark, data_dir(documents=docs))
    )
    offset = 0
    for doc_id, text in zip(doc_ids, TEXTS):
        tokens = np.array([*library_ids(text), 0], "<u4")
        assert rows[doc_id] == (doc_id, offset, len(tokens), zlib.crc32(tokens))
        offset += len(tokens)


def test_sequence_reads_from_multiple_files_are_zero_copy(
    spark, tmp_path, tokenizer_path, library_ids
):
    texts = ["!!! no id", "twice", "twice", "word " * 500_000, "last"]
    layout = token_files.TokenFileLayout(
        sequence_length=256, end_id=50256, tokens_per_file=1000
    )
    docs = documents(spark, texts, [None, 1, 1, 2, 3])
    manifest = (
        token_files.write_token_files(docs, tokenizer_path, str(tmp_path), layout)
        .sort("first_token")
        .collect()
    )
    assert len(manifest) == 2 and manifest[1].first_sequence == manifest[0].n_sequences

    allocated_before = pa.total_allocated_bytes()
    files = [
        token_files.TokenFile(str(tmp_path / entry.file_name)) for entry in manifest
    ]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(array) for sequence in sequences for array in sequence} == {256}
    unmasked_ids = pa.concat_arrays(
        [token_ids.filter(mask) for token_ids, mask in sequences]
    ).to_pylist()
    assert unmasked_ids == [
        token for text in texts for token in (*library_ids(text), 50256)
    ]

    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "tokens-00000-0000-lost.arrows").write_bytes(b"cut off")
    assert token_files.read_documents(spark, str(tmp_path)).count() == len(texts)


def test_token_files_respect_order_by_column(spark, tmp_path, tokenizer_path):
    docs = documents(spark, ["a", "bb", "a  ", "cccc"], [9, 2, 9, 5])
    token_files.write_token_files(
        docs, tokenizer_path, str(tmp_path), order_by="n_chars"
    )
    stored_df = token_files.read_documents(spark, str(tmp_path)).sort("start")
    assert [row.doc_id for row in stored_df.collect()] == [9, 2, 9, 5]


def test_empty_input_returns_no_rows(spark, data_dir):
    input_dir = data_dir(documents=documents(spark, []))
    for query in (
        queries.bpe_round_trip,
        queries.document_token_counts,
        queries.token_file_round_trip,
    ):
        assert query(spark, input_dir).collect() == []
