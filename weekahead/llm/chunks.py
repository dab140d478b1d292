"""Shared utilities for byte-level tokenizers: the pre-tokenization pattern and a cache of results per distinct word.

No pattern match spans a transition from non-whitespace to whitespace. Text can therefore be split at these
boundaries into chunks, usually a space and a word, that tokenize independently and repeat throughout a corpus.
"""

import json
from collections.abc import Callable
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa

from weekahead.llm.arrays import Ragged
from weekahead.llm.words import WORD_BYTE_MASK

# Pre-tokenization pattern that splits text into pieces. BPE merges never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_WHITESPACE_CODE_POINT = 0x3000
_IS_WHITESPACE_END_BYTE = np.isin(
    range(256),
    [
        chr(code).encode()[-1]
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ],
)
_MEMO_BYTES = 128 * 2**20
_ENTRY_BYTES = 150


def split_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into chunks. Return all chunks in order and each text's offsets into them."""
    encoded = Ragged.from_arrow(texts)
    is_boundary = _find_safe_boundaries(encoded.values)
    is_boundary[encoded.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(encoded.values, boundaries).to_binary().view(
        pa.string()
    ), np.searchsorted(boundaries, encoded.offsets)


def join_chunks(chunks: list[str], max_chunks_per_text: int = 256) -> list[str]:
    """Concatenate chunks into fewer, longer texts that produce the same token sequence."""
    encoded = Ragged.from_arrow(pa.array(chunks, pa.large_string()))
    is_text_boundary = ~_find_safe_boundaries(encoded.values)[encoded.offsets]
    is_text_boundary[::max_chunks_per_text] = True
    return (
        encoded.merge(np.flatnonzero(is_text_boundary))
        .to_binary()
        .view(pa.string())
        .to_pylist()
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including both ends, marking where whitespace follows non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~(
        WORD_BYTE_MASK.take(data[1:]) | _IS_WHITESPACE_END_BYTE.take(data[:-1])
    )
    return is_boundary


class ChunkCache:
    """Memoizes ``compute`` per chunk and concatenates the results for each text in order.

    Results are cached across calls. The entire cache is cleared when it exceeds a fixed memory limit.
    """

    def __init__(self, compute: Callable[[list[str]], Ragged]):
        self._compute = compute
        self._forget()

    def __call__(self, texts: pa.Array) -> Ragged:
        if (
            _ENTRY_BYTES * len(self._slots) + 2 * self._results.values.nbytes
            > _MEMO_BYTES
        ):
            self._forget()
        chunks, text_offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, unique_chunks, repeat(-1)),
            np.int64,
            len(unique_chunks),
        )
        if cache_misses := unique_chunks[slots < 0].tolist():
            next_slot = len(self._results)
            self._results = self._results.extend(self._compute(cache_misses))
            self._slots.update(zip(cache_misses, count(next_slot)))
            slots[slots < 0] = np.arange(next_slot, len(self._results))
        return (
            self._results.take(slots)
            .take(encoded.indices.to_numpy())
            .merge(text_offsets)
        )

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._results = Ragged.from_lists([], np.int32)


def read_byte_level_tokenizer(path: str) -> str:
    """Return the JSON text of a ``tokenizers`` file, after validating that it tokenizes chunks independently."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_by_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    crosses_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config.get("added_tokens", ())
    )
    if not splits_by_pattern or alters_text or crosses_chunks:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json
