"""Exact substring deduplication with suffix trees: find a corpus's maximal repeats and remove duplicate passages.

Two filters restrict the trees to suffixes that can start a maximal repeat. The first keeps passages whose windows are
all candidate duplicates. The second drops windows that are always preceded by the same word, since a repeat starting
there can be extended to the left. Repeats, their lengths and their first occurrences are then read from the trees' deep
internal nodes (see :mod:`weekahead.llm.suffix_trees`). No word is removed based on a hash match alone.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from weekahead.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    run_start_mask,
)
from weekahead.llm.batches import SLICE_BYTES, Columns, map_slices, iter_single_rows
from weekahead.llm.fingerprints import find_candidate_windows
from weekahead.llm.rows import unpack_rows, pack_row_without_text
from weekahead.llm.staging import LARGE_ROW_WRITE_OPTIONS, stage
from weekahead.llm.suffix_trees import (
    POSITION_TYPE,
    LEFT_DIVERSE,
    find_deep_nodes,
    preceding_word_agg,
)
from weekahead.llm.words import TokenizedBatch, window_hashes
from weekahead.sources.shared import scratch_folder

WINDOW_WORDS = 20
GROUP_WORDS = 2**20

_DOCUMENT_KEY = ["doc_id", "version"]
# Materialising a block's suffixes can multiply its size by up to the window length.
_BLOCK_BYTES = SLICE_BYTES // 4


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the original text. This removes all but the first
    occurrence of all :func:`maximal_repeats`. Subtrees totalling ``group_words`` words are held in memory together.

    Each input row yields ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal spans, as word offsets from
    ``start`` to ``end``, exclusive) and ``text``, with its whitespace preserved. Null text stays null. Rows with a null
    id are unchanged and never count as earlier occurrences. Rows with the same id and text count as one document and
    get the same result; different texts sharing an id are ordered by hash. Empty input returns no rows, and the cost
    of a very long text is linear in its length.
    """
    return _find_and_remove_spans(
        docs.select("doc_id", "text"), window, group_words, ["doc_id"]
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Apply :func:`remove_duplicate_spans` to ``text``, keeping all columns and dropping rows that lose every word."""
    deduplicated_df = _find_and_remove_spans(
        docs.select("doc_id", "text", pack_row_without_text()),
        window,
        group_words,
        ["row"],
    )
    return unpack_rows(deduplicated_df.filter("n_removed = 0 OR n_removed < n_words"))


def maximal_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return every occurrence of every maximal repeat of at least ``window`` words.

    A repeat is maximal if no word extends all its occurrences. It is identified by ``first_doc_id``, ``first_start``
    and ``length``, and has ``n_places`` occurrences, one per row, located by ``doc_id`` and ``start``. Documents are
    treated as in :func:`remove_duplicate_spans`. A large near-duplicate cluster or long periodic text has quadratically
    many occurrences, so listing them has quadratic cost; removing them does not.
    """
    with scratch_folder(docs.sparkSession) as staging_dir:
        repeats_df = _repeats(
            _with_text_version(docs.select("doc_id", "text")),
            window,
            group_words,
            True,
            staging_dir,
        )
        first_position_exprs = [
            "first.doc_id AS first_doc_id",
            "first.start AS first_start",
        ]
        return stage(
            repeats_df.selectExpr(
                *first_position_exprs,
                "length",
                "n_places",
                "place.doc_id",
                "place.start",
            )
        )


def _with_text_version(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"doc_id": col("doc_id").cast("long"), "version": xxhash64("text")}
    )


def _find_and_remove_spans(
    docs: DataFrame, window: int, group_words: int, passthrough_cols: list[str]
) -> DataFrame:
    versioned_df = _with_text_version(docs)
    with scratch_folder(docs.sparkSession) as staging_dir:
        duplicates_df = (
            _repeats(versioned_df, window, group_words, False, staging_dir)
            .filter("place != first")
            .select("place.*", "length")
        )
        spans = stage(
            duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
                collect_list(struct("start", "length")).alias("spans")
            )
        )
    schema = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"
    return map_slices(
        versioned_df.join(spans, _DOCUMENT_KEY, "left"),
        _remove_spans,
        schema,
        passthrough_cols,
    )


def _repeats(
    docs: DataFrame, window: int, group_words: int, all_repeats: bool, staging_dir: str
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = _find_candidate_passages(
        docs.select(*_DOCUMENT_KEY, "text").filter("doc_id IS NOT NULL"),
        window,
        staging_dir,
    )
    return find_deep_nodes(
        _extract_suffixes(blocks, window, all_repeats, staging_dir),
        window,
        group_words,
        all_repeats,
        staging_dir,
    )


def _find_candidate_passages(
    docs: DataFrame, window: int, staging_dir: str
) -> DataFrame:
    """Merge consecutive candidate windows into passages, returning one row per ``block`` of ``texts`` and ``places``.

    Passages are sorted by minimum fingerprint to co-locate overlapping passages in the same block.
    """

    def merge_windows(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"])
        starts = Ragged.from_arrow(batch["starts"])
        row_idx = parent_indices(starts.lengths)
        # Different texts sharing an id also receive each other's windows, which only adds extra candidates.
        window_keys = np.unique(
            (row_idx << 32 | starts.values)[
                starts.values + window <= words.counts[row_idx]
            ]
        )
        run_bounds = run_offsets(
            run_start_mask(window_keys - np.arange(len(window_keys)))
        )
        row_idx, start = np.divmod(window_keys[run_bounds[:-1]], 2**32)
        passages = words.spelled(
            words.offsets[row_idx] + start, np.diff(run_bounds) + window - 1
        )
        position_fields = [
            *(batch[name].take(row_idx) for name in _DOCUMENT_KEY),
            start,
        ]
        return {
            "least": np.minimum.reduceat(
                _Windows(passages, window).fingerprints, run_bounds[:-1]
            ),
            "place": pa.StructArray.from_arrays(
                position_fields, [*_DOCUMENT_KEY, "start"]
            ),
            "text": passages,
        }

    def pack_block(batch: pa.RecordBatch) -> Columns:
        return {
            f"{name}s": pa.ListArray.from_arrays([0, len(batch)], batch[name])
            for name in ("text", "place")
        }

    candidates_df = docs.join(
        stage(find_candidate_windows(docs, window), staging_dir), "doc_id"
    )
    passages = map_slices(
        candidates_df, merge_windows, f"least long, place {POSITION_TYPE}, text string"
    ).distinct()
    sorted_df = (
        stage(passages, staging_dir)
        .repartitionByRange("least", "place")
        .sortWithinPartitions("least")
    )
    blocks = map_slices(
        sorted_df,
        pack_block,
        f"texts array<string>, places array<{POSITION_TYPE}>",
        size=_BLOCK_BYTES,
    )
    return stage(
        blocks.withColumn("block", monotonically_increasing_id()),
        staging_dir,
        **LARGE_ROW_WRITE_OPTIONS,
    )


def _extract_suffixes(
    blocks: DataFrame, window: int, full_suffixes: bool, staging_dir: str
) -> DataFrame:
    """Extract passage suffixes whose first window is left-diverse (follows different words), deduplicated per block.

    Unless ``full_suffixes`` is set, each is truncated after the first window of the next such suffix. A repeat that
    continues further is found in that suffix's subtree, so each word is materialised at most about ``window`` times.
    """

    def emit_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(batches):
            windows = _Windows(row["texts"].flatten(), window)
            fingerprints, group_ids = np.unique(
                windows.fingerprints, return_inverse=True
            )
            block_ids = np.repeat(row["block"].to_numpy(), len(fingerprints))
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "fingerprint": fingerprints,
                    "before": _common_preceding_word(windows.before, group_ids),
                }
            )

    def emit_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(batches):
            windows = _Windows(row["texts"].flatten(), window)
            is_suffix_start = np.isin(windows.fingerprints, row["openings"].flatten())
            words = windows.words
            passage_idx = windows.passage[is_suffix_start]
            first_word = windows.first_word[is_suffix_start]
            end = words.offsets[passage_idx + 1]
            if not full_suffixes:
                end[:-1] = np.minimum(end[:-1], first_word[1:] + window)
            data, spans = words.texts.values.tobytes(), zip(
                words.starts[first_word].tolist(), words.ends[end - 1].tolist()
            )
            texts = pa.array(
                [data[start : stop + 1] for start, stop in spans], pa.large_binary()
            ).dictionary_encode()

            suffix_ids, (*doc_key, start) = (
                texts.indices.to_numpy(),
                row["places"].flatten().take(passage_idx).flatten(),
            )
            start = start.to_numpy() + first_word - words.offsets[passage_idx]
            positions = pa.StructArray.from_arrays(
                [*doc_key, start], [*_DOCUMENT_KEY, "start"]
            ).take(np.argsort(suffix_ids))
            yield pa.record_batch(
                {
                    "text": texts.dictionary.cast(pa.binary()).view(pa.string()),
                    "places": pa.ListArray.from_arrays(
                        lengths_to_offsets(np.bincount(suffix_ids)).astype(np.int32),
                        positions,
                    ),
                    "before": _common_preceding_word(
                        windows.before[is_suffix_start], suffix_ids
                    ),
                }
            )

    fingerprints_df = stage(
        blocks.drop("places").mapInArrow(
            emit_fingerprints, "block long, fingerprint long, before long"
        ),
        staging_dir,
    )
    left_diverse_df = stage(
        fingerprints_df.groupBy("fingerprint")
        .agg(preceding_word_agg())
        .filter(col("before") == LEFT_DIVERSE),
        staging_dir,
    )
    suffix_starts_df = (
        fingerprints_df.join(left_diverse_df, "fingerprint")
        .groupBy("block")
        .agg(collect_list("fingerprint").alias("openings"))
    )
    blocks_with_starts = blocks.join(
        stage(suffix_starts_df, staging_dir, **LARGE_ROW_WRITE_OPTIONS), "block"
    )
    return blocks_with_starts.mapInArrow(
        emit_suffixes, f"text string, places array<{POSITION_TYPE}>, before long"
    )


class _Windows:
    """Sliding windows over passages, each with its ``passage``, ``first_word``, fingerprint and preceding word hash."""

    def __init__(self, passages: pa.StringArray, window: int):
        self.words = TokenizedBatch(passages)
        hashes, (self.passage, self.first_word) = (
            self.words.hashes(),
            self.words.windows(window),
        )
        self.fingerprints = window_hashes(hashes, self.first_word, window).view(
            np.int64
        )
        self.before = np.where(
            run_start_mask(self.passage),
            LEFT_DIVERSE,
            hashes.view(np.int64)[self.first_word - 1],
        )


def _common_preceding_word(
    preceding_words: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the preceding word shared by all members of each group, or ``LEFT_DIVERSE`` if they differ."""
    common_words = np.empty(group_ids.max() + 1, np.int64)
    common_words[group_ids] = preceding_words
    common_words[group_ids[common_words[group_ids] != preceding_words]] = LEFT_DIVERSE
    return common_words


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"])
    spans = batch["spans"]
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    removed = words.covered(starts, starts + lengths)
    row_idx = parent_indices(words.counts)[removed]
    is_span_start = run_start_mask(removed - np.arange(len(removed))) | run_start_mask(
        row_idx
    )
    bounds = [
        bound - words.offsets[row_idx[is_span_start]]
        for bound in (removed[is_span_start], removed[np.roll(is_span_start, -1)] + 1)
    ]
    span_offsets = np.searchsorted(
        row_idx[is_span_start], np.arange(len(batch) + 1)
    ).astype(np.int32)
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(row_idx, minlength=len(batch)),
        "removed": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        ),
        "text": pc.if_else(batch["text"].is_null(), None, words.without(removed)),
    }
