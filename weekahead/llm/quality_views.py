"""Two disjoint feature views of a document: text content and page metadata.

Features are quantised to bytes, so sums over any number of documents are exact integers and model fitting does not
depend on row order. The last feature of each view is a constant bias term.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekahead.llm.arrays import Ragged, parent_indices, run_start_mask, mix64
from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.words import TokenizedBatch, extend_hash

# Character classes for the bigram features. Any other byte is classed as a symbol.
_CHAR_CLASSES = (
    bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b" \t\n\v\f\r",
    b".",
    b",;:'\"()-",
    b"!?",
)
_KNOWN_BYTE_CLASSES = {
    byte: class_id for class_id, members in enumerate(_CHAR_CLASSES) for byte in members
}
_BYTE_TO_CLASS = np.array(
    [_KNOWN_BYTE_CLASSES.get(byte, len(_CHAR_CLASSES)) for byte in range(256)], np.uint8
)
_WORD_BUCKETS = 128
_REPEAT_LENGTHS = 4
# Optional metadata columns and the number of hash buckets per feature. Lengths are binned by half powers of two.
_PAGE_COLUMNS = ("source", "lang", "n_chars", "url")
_PAGE_FEATURE_BUCKETS = {
    "source": 64,
    "lang": 8,
    "floor(2 * log2(greatest(try_cast(n_chars AS BIGINT), 1)))": 64,
    "lower(try_parse_url(url, 'HOST'))": 64,
    "regexp_count(try_parse_url(url, 'FILE'), '[/?&]')": 8,
}

VIEW_DIMENSIONS = {
    "content": 64 + _WORD_BUCKETS + _REPEAT_LENGTHS + 1,
    "page": sum(_PAGE_FEATURE_BUCKETS.values()) + 1,
}


def describe(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_words`` and the feature views ``content`` (text only) and ``page`` (metadata only).

    Page features come from ``source``, ``lang``, the reported ``n_chars``, and the host and depth of ``url``. Null is
    hashed like any other value, and missing columns are treated as null.
    """

    def extract_views(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"])
        page_buckets = Ragged.from_arrow(batch["facts"]).values.reshape(len(batch), -1)
        page_features = [
            np.eye(num_buckets)[bucket]
            for bucket, num_buckets in zip(
                page_buckets.T, _PAGE_FEATURE_BUCKETS.values()
            )
        ]
        return {
            "has_words": words.counts > 0,
            "content": _pack_features(_extract_content_features(words)),
            "page": _pack_features(page_features),
        }

    metadata_exprs = [
        f"string({name if name in docs.columns else 'NULL'}) AS {name}"
        for name in _PAGE_COLUMNS
    ]
    buckets_sql = ", ".join(
        f"pmod(xxhash64({expr}), {num_buckets})"
        for expr, num_buckets in _PAGE_FEATURE_BUCKETS.items()
    )
    hashed_df = docs.selectExpr("doc_id", "text", *metadata_exprs).selectExpr(
        "doc_id", "text", f"array({buckets_sql}) AS facts"
    )
    return map_slices(
        hashed_df,
        extract_views,
        "has_words boolean, content binary, page binary",
        keep=["doc_id"],
    )


def to_feature_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Decode one view of the :func:`describe` output into a feature matrix."""
    return (
        Ragged.from_arrow(rows[view])
        .values.reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _pack_features(feature_blocks: list[np.ndarray]) -> pa.BinaryArray:
    features = np.rint(
        255 * np.column_stack([*feature_blocks, np.ones(len(feature_blocks[0]))])
    ).astype(np.uint8)
    return Ragged(
        features.ravel(), features.shape[1] * np.arange(len(features) + 1)
    ).to_binary()


def _extract_content_features(words: TokenizedBatch) -> list[np.ndarray]:
    """Compute frequency features for character-class bigrams and hashed words, and duplicate word 1- to 4-gram ratios."""
    char_classes = _BYTE_TO_CLASS.take(words.texts.values)
    prev_classes = np.roll(char_classes, 1)
    prev_classes[words.texts.offsets[:-1][words.texts.lengths > 0]] = _BYTE_TO_CLASS[
        ord(" ")
    ]
    hashes = words.hashes()
    row_idx = parent_indices(words.counts)
    features = [
        _sqrt_frequencies(
            Ragged(8 * prev_classes + char_classes, words.texts.offsets), 64
        ),
        _sqrt_frequencies(
            Ragged((hashes % _WORD_BUCKETS).astype(np.uint8), words.offsets),
            _WORD_BUCKETS,
        ),
    ]
    ngram_hashes = np.zeros_like(hashes)
    words_left = words.offsets[row_idx + 1] - np.arange(len(row_idx))
    for length in range(1, _REPEAT_LENGTHS + 1):
        ngram_hashes = extend_hash(ngram_hashes, np.roll(hashes, 1 - length))
        sorted_keys = np.sort(
            (row_idx << 40 | (mix64(ngram_hashes) >> 24).view(np.int64))[
                words_left >= length
            ]
        )
        duplicate_counts = np.bincount(
            sorted_keys[~run_start_mask(sorted_keys)] >> 40, minlength=len(words.counts)
        )
        features.append(duplicate_counts / np.maximum(words.counts, 1))
    return features


def _sqrt_frequencies(symbols: Ragged, alphabet_size: int) -> np.ndarray:
    counts = np.array(
        [
            np.bincount(symbols[row_idx], minlength=alphabet_size)
            for row_idx in range(len(symbols))
        ]
    )
    return np.sqrt(counts / np.maximum(symbols.lengths, 1)[:, None])
