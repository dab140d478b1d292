"""Fingerprint prefilter for duplicate word windows. It rules out most windows but never confirms a duplicate.

Four bytes of each window's fingerprint select its shuffle group, and the other four are compared within that group. A
window with no collision is unique. Fingerprints are deduplicated within each slice of texts first, so even a passage
that makes up a third of the corpus is sent to its groups only once per slice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from weekahead.llm.arrays import Ragged, group_values_by_key, run_start_mask, mix64
from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.staging import group_round_robin, compute_num_groups
from weekahead.llm.words import TokenizedBatch, window_hashes

# About a million windows per group, with a few hundred accidental 32-bit collisions.
_TEXT_BYTES_PER_GROUP = 6 * 2**20
_POSITIONS_SCHEMA = "doc_id array<long>, start array<int>"


def find_candidate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the ``starts`` of potentially duplicated windows for each ``doc_id`` that has any."""
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_groups = compute_num_groups(
        texts.sparkSession, total_bytes, _TEXT_BYTES_PER_GROUP
    )

    def assign_groups(hashes: np.ndarray) -> np.ndarray:
        # Use the smallest dtype, since NumPy sorts narrow integers in linear time.
        return (hashes % np.uint64(num_groups)).astype(np.min_scalar_type(num_groups))

    def emit_fingerprints(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"])
        rows, offsets = words.windows(window_size)
        fingerprints = window_hashes(words.hashes(), offsets, window_size)
        distinct, duplicates = _find_distinct_and_duplicates(fingerprints)
        emitted = np.append(distinct, duplicates)
        ids = batch["doc_id"].to_numpy()
        # Windows that collided within the slice need no further comparison, so partition them by document.
        groups = np.append(
            assign_groups(fingerprints[distinct] >> 32),
            assign_groups(mix64(ids))[rows[duplicates]],
        )
        positions = {
            "doc_id": ids[rows[emitted]],
            "start": (offsets - words.offsets[rows]).astype(np.int32)[emitted],
        }
        keys = {"group": groups, "has_met": np.arange(len(emitted)) >= len(distinct)}
        return group_values_by_key(
            keys, {"marks": fingerprints.astype(np.int32)[emitted], **positions}
        )

    def find_collisions(blocks: pa.Table) -> pa.Table:
        fingerprints, ids, starts = (
            Ragged.from_arrow(blocks[name]) for name in ("marks", "doc_id", "start")
        )
        collided = np.repeat(blocks["has_met"].to_numpy(), fingerprints.lengths)
        unchecked = np.flatnonzero(~collided)
        collided[
            unchecked[_find_distinct_and_duplicates(fingerprints.values[unchecked])[1]]
        ] = True
        buckets = assign_groups(mix64(ids.values[collided])).astype(np.int32)
        return pa.table(
            group_values_by_key(
                {"bucket": buckets},
                {"doc_id": ids.values[collided], "start": starts.values[collided]},
            )
        )

    def collect_starts(blocks: pa.Table) -> pa.Table:
        ids, starts = (
            Ragged.from_arrow(blocks[name]).values for name in ("doc_id", "start")
        )
        return pa.table(group_values_by_key({"doc_id": ids}, {"starts": starts}))

    # Sort so that a retried task produces the same slices.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    blocks = map_slices(
        sorted_texts,
        emit_fingerprints,
        f"group int, has_met boolean, marks array<int>, {_POSITIONS_SCHEMA}",
    )
    candidates = group_round_robin(blocks, "group", num_groups).applyInArrow(
        find_collisions, f"bucket int, {_POSITIONS_SCHEMA}"
    )
    return group_round_robin(candidates, "bucket", num_groups).applyInArrow(
        collect_starts, "doc_id long, starts array<int>"
    )


def _find_distinct_and_duplicates(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct fingerprint and the indices of all duplicated fingerprints, both sorted."""
    order = np.argsort(fingerprints)
    is_run_start = run_start_mask(fingerprints[order])
    is_first, is_duplicate = np.empty((2, len(order)), bool)
    is_first[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return np.flatnonzero(is_first), np.flatnonzero(is_duplicate)
