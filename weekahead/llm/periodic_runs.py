"""Detect and collapse consecutively repeated word sequences, as found in spam and degenerate model output.

A run is a maximal span in which words ``period`` positions apart are identical, where ``period`` is the smallest such
distance. :mod:`weekahead.llm.lyndon` finds runs of any period, including nested and overlapping ones.

Every bigram in a run recurs throughout it, so a bigram that is too rare in its text cannot be part of a run. Texts are
split at those bigrams before their suffixes are grouped. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weekahead.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.lyndon import find_runs
from weekahead.llm.rows import unpack_rows, pack_row_without_text
from weekahead.llm.words import TokenizedBatch, extend_hash

_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, text string"
_COUNTERS_PER_PAIR = 4


@dataclass(frozen=True)
class PeriodicityConfig:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run has at least two repeats")


def detect_runs(
    docs: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and collapsed ``text`` for each row, regardless of id.

    ``runs`` lists ``start`` (a 0-based word index), ``length`` and ``period``, sorted by start and then period. A word
    and its trailing whitespace are dropped if the word falls within any run, after that run's first period.

    Text that is null or has no words has no runs and is unchanged. Duplicate rows are preserved, and empty input gives
    empty output. Each text is processed in full by a single task, using a few hundred bytes of memory per word.
    """
    return map_slices(
        docs.select("doc_id", "text"),
        lambda batch: _detect_batch_runs(batch, config),
        _RESULT_SCHEMA,
        ["doc_id"],
    )


def collapse_runs(
    docs: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Replace ``text`` with the collapsed text from :func:`detect_runs`, keeping all rows and columns."""
    rows = docs.select(pack_row_without_text(), "text")
    return unpack_rows(
        map_slices(
            rows,
            lambda batch: _detect_batch_runs(batch, config),
            _RESULT_SCHEMA,
            ["row"],
        )
    )


def _detect_batch_runs(batch: pa.RecordBatch, config: PeriodicityConfig) -> Columns:
    words = TokenizedBatch(batch["text"])
    token_ids = words.coded()[0].astype(np.int64)
    span_starts, span_lengths = _find_candidate_spans(
        token_ids, parent_indices(words.counts), config
    )
    bounds = lengths_to_offsets(span_lengths)
    word_idx = concat_ranges(span_starts, span_lengths)
    start, length, period = find_runs(
        np.insert(token_ids[word_idx], bounds, ~np.arange(len(bounds))),
        config.min_repeats,
    )
    start, length, period = (
        values[length >= config.min_words] for values in (start, length, period)
    )
    start = np.insert(word_idx, bounds, -1)[start]

    dropped = words.covered(start + period, start + length)
    run_offsets = np.searchsorted(start, words.offsets)
    relative_start = start - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    return {
        "n_words": words.counts,
        "n_dropped": np.diff(np.searchsorted(dropped, words.offsets)),
        "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        "text": pc.if_else(batch["text"].is_null(), None, words.without(dropped)),
    }


def _find_candidate_spans(
    token_ids: np.ndarray, row_idx: np.ndarray, config: PeriodicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each span that is long enough for a run and contains no rare bigram.

    Bigrams are counted by hash bucket. Collisions can only overestimate their frequency.
    """
    bigram_hashes = extend_hash(
        mix64(row_idx[:-1] << 32 | token_ids[:-1]), token_ids[1:].view(np.uint64)
    )
    buckets = (
        mix64(bigram_hashes) % np.uint64(_COUNTERS_PER_PAIR * len(bigram_hashes) + 1)
    ).view(np.int64)
    is_frequent = (np.bincount(buckets)[buckets] >= config.min_repeats - 1) & (
        row_idx[:-1] == row_idx[1:]
    )
    first, last = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = last - first + 1
    return first[lengths >= config.min_words], lengths[lengths >= config.min_words]
