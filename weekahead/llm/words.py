"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from weekahead.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Equivalent word definitions, as Spark regular expressions and as a byte lookup table.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedBatch:
    """Tokenized texts with batch-wide word indices: text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets into ``texts.values``, the concatenated UTF-8 texts.
    """

    def __init__(
        self,
        texts: pa.Array,
        ascii_lower: bool = False,
        word_bytes: np.ndarray = WORD_BYTE_MASK,
    ):
        self.texts = Ragged.from_arrow(texts)
        if ascii_lower:
            self.texts = Ragged(
                np.frombuffer(self.texts.values.tobytes().lower(), np.uint8),
                self.texts.offsets,
            )
        self._in_word = word_bytes.take(self.texts.values)
        continues_word = np.zeros(len(self._in_word) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.texts.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the indices of the words covered by any ``[start, end)`` span."""
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self) + 1) for bounds in (starts, ends)
        )
        return np.flatnonzero(np.cumsum(start_counts - end_counts))

    def without(self, word_indices: np.ndarray) -> pa.StringArray:
        """Return the texts with the given words and their trailing whitespace removed."""
        text_ends = self.texts.offsets[
            np.searchsorted(self.offsets, word_indices, side="right")
        ]
        ends = np.minimum(
            np.append(self.starts, len(self.texts.values))[word_indices + 1], text_ends
        )
        keep_mask = np.ones(len(self.texts.values), bool)
        keep_mask[
            concat_ranges(self.starts[word_indices], ends - self.starts[word_indices])
        ] = False
        return self.texts.filter(keep_mask).to_binary().view(pa.string())

    def spelled(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Concatenate ``counts`` words from each start index, with a single space after every word."""
        word_indices = concat_ranges(start_indices, counts)
        sizes = self.ends[word_indices] - self.starts[word_indices] + 1
        padded_words = Ragged(
            self.texts.values.take(
                concat_ranges(self.starts[word_indices], sizes), mode="clip"
            ),
            lengths_to_offsets(sizes),
        )
        padded_words.values[padded_words.offsets[1:] - 1] = ord(" ")
        return (
            padded_words.merge(lengths_to_offsets(counts)).to_binary().view(pa.string())
        )

    def coded(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        strings = Ragged(
            self.texts.values[self._in_word],
            lengths_to_offsets(self.ends - self.starts),
        ).to_binary()
        encoded = strings.view(pa.string()).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, stable across batches. Words are read in 8-byte lanes."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        lane_counts = (lengths + 7) // 8
        word_indices = parent_indices(lane_counts)
        lane_offsets = 8 * concat_ranges(0, lane_counts)
        padded = np.append(self.texts.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        remaining_bytes = lengths[word_indices] - lane_offsets
        lanes = uint64_view[starts[word_indices] + lane_offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return Ragged(
            mix64(extend_hash(mix64(lanes), remaining_bytes.view(np.uint64))),
            lengths_to_offsets(lane_counts),
        ).sums()


def extend_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash with the hash of its next item."""
    return prefix_hashes * np.uint64(_HASH_BASE) + item_hashes


def window_hashes(
    hashes: np.ndarray, start_indices: np.ndarray, width: int
) -> np.ndarray:
    """Return a rolling hash of ``width`` words from each start index. Prefix sums make the cost independent of width."""
    powers, inverses = (
        np.full(len(hashes), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return mix64(
        (prefix_sums[start_indices + width] - prefix_sums[start_indices])
        * inverses[start_indices]
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``width`` produces one shingle of all its words, and a text without words produces none.
    """
    words = TokenizedBatch(texts, ascii_lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    start_indices = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingles = hashes[start_indices]
    for offset in range(1, width):
        shingles = extend_hash(
            shingles,
            hashes[start_indices + offset] * (start_indices + offset < text_ends),
        )
    sets = Ragged(mix64(shingles).view(np.int64), lengths_to_offsets(counts))
    for index in range(len(sets)):
        sets[index].sort()
    return sets.filter(run_start_mask(sets.values) | run_start_mask(text_ends))
