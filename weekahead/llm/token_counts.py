"""Compute the exact token count of every prefix of a text, so length queries need no re-encoding.

Truncating a text changes how its last word is tokenized, so the counts cannot be derived from a single encoding.
Within a piece (pre-token) they come from the dynamic programme in :mod:`weekahead.llm.last_tokens`. They are stored as
per-character deltas, so the results for pieces and chunks can simply be concatenated.
"""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    left,
    lit,
    make_valid_utf8,
    reverse,
    size,
    transform,
    when,
)

from weekahead.llm.arrays import Ragged, lengths_to_offsets
from weekahead.llm.batches import Columns, map_slices, cache_per_worker
from weekahead.llm.chunks import SPLIT_PATTERN, ChunkCache, read_byte_level_tokenizer
from weekahead.llm.last_tokens import MergeOrder

_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Computes prefix token counts, given the JSON contents of a byte-level ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merges = MergeOrder(config["model"]["vocab"], merges)
        self._splitter = regex.compile(SPLIT_PATTERN)
        specials = [token["content"] for token in config.get("added_tokens", ())]
        self._special = (
            regex.compile(r"(\L<names>)", names=specials)
            if specials
            else regex.compile(r"(*FAIL)")
        )
        self._steps = ChunkCache(self._chunk_steps)

    def tables(self, texts: pa.Array) -> Ragged:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        deltas = self._steps(texts)
        counts = np.cumsum(
            np.insert(deltas.values, deltas.offsets[:-1], 0), dtype=np.int32
        )
        offsets = deltas.offsets + np.arange(len(deltas) + 1)
        return Ragged(
            counts - np.repeat(counts[offsets[:-1]], np.diff(offsets)), offsets
        )

    def _chunk_steps(self, chunks: list[str]) -> Ragged:
        """Return each chunk's deltas. A special token counts as plain text until complete, then as one token."""
        texts, partial_specials = [], []
        for chunk in chunks:
            *segments, tail = self._special.split(chunk)
            for plain, special in zip(segments[::2], segments[1::2]):
                texts.append(plain + special[:-1])
                partial_specials.append((len(texts), len(special) - 1))
            texts.append(tail)
        deltas = self._plain_steps(texts)
        next_indices, lengths = np.array(partial_specials, np.int64).reshape(-1, 2).T
        ends = _character_offsets(texts)[next_indices]
        totals = lengths_to_offsets(deltas)
        return Ragged(
            np.insert(deltas, ends, 1 + totals[ends - lengths] - totals[ends]),
            _character_offsets(chunks),
        )

    def _plain_steps(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated deltas of texts that contain no special tokens.

        Two kinds of prefix are pre-tokenized differently from the full text: trailing whitespace merges with the
        preceding whitespace, and an incomplete contraction such as 'r splits into two pieces.
        """
        pieces = [
            piece for text in texts for piece in (*self._splitter.findall(text), "")
        ]
        deltas = self._piece_steps(pieces)
        whitespace_runs = {
            index: previous + piece[0]
            for index, (previous, piece) in enumerate(pairwise(pieces), 1)
            if piece
            and previous.isspace()
            and self._splitter.match(previous + piece[0]).end() > len(previous)
        }
        merged = self._piece_steps(list(whitespace_runs.values()))
        _patch_deltas(
            deltas.values,
            deltas.offsets[list(whitespace_runs)],
            merged.values[merged.offsets[1:] - 1],
        )
        contractions = [
            index for index, piece in enumerate(pieces) if piece in _LONG_CONTRACTIONS
        ]
        _patch_deltas(deltas.values, deltas.offsets[contractions] + 1, 1)
        return deltas.values

    def _piece_steps(self, pieces: list[str]) -> Ragged:
        encoded = Ragged.from_arrow(pa.array(pieces, pa.large_string()))
        is_char_end = np.roll(encoded.values >> 6 != 0b10, -1)
        counts = Ragged(self._merges.prefix_counts(encoded), encoded.offsets).filter(
            is_char_end
        )
        previous_counts = np.insert(counts.values, 0, 0)
        previous_counts[counts.offsets] = 0
        return Ragged(counts.values - previous_counts[:-1], counts.offsets)


def _character_offsets(texts: list[str]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))


def _patch_deltas(
    deltas: np.ndarray, indices: np.ndarray, new_values: np.ndarray | int
) -> None:
    """Overwrite the deltas at ``indices`` in place, adjusting each next delta so later counts are unchanged."""
    deltas[indices + 1] += deltas[indices] - new_values
    deltas[indices] = new_values


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_counts``, whose item ``i`` counts the first ``i`` characters' tokens.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token's string in a text counts
    as one token. Every row is returned, including those with null or duplicate ids. A null or empty text gives ``[0]``,
    and empty input gives no rows. Very long texts are not truncated, and their counts take four bytes per character.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, read_byte_level_tokenizer(tokenizer_path), PrefixCounter
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {"prefix_counts": get_counter().tables(batch["text"]).to_lists()}

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    return map_slices(
        texts, count_batch, "prefix_counts array<int>", keep=["doc_id", "text"]
    )


def token_count(n_chars: Column | None = None) -> Column:
    """Look up the token count of the full text, or of its first ``n_chars`` characters, in ``prefix_counts``."""
    last = size("prefix_counts") - 1
    return get(
        "prefix_counts", last if n_chars is None else least(n_chars.cast("int"), last)
    ).cast("long")


def max_prefix_length(max_tokens: int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens, using ``prefix_counts``.

    A longer prefix can have fewer tokens than a shorter one, so the search runs from the end.
    """
    from_end = array_position(
        reverse(transform("prefix_counts", lambda count: count <= max_tokens)), True
    )
    return size("prefix_counts") - when(token_count() <= max_tokens, 1).otherwise(
        from_end
    )


def truncated_text(max_tokens: int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``max_tokens`` tokens, using ``prefix_counts``."""
    return left("text", max_prefix_length(max_tokens).cast("int"))
