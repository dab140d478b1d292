"""Byte-level BPE encoding and decoding by a file of merge ranks, with the ids that tiktoken gives.

Pieces of similar length form the rows of a padded matrix. In each step every row merges its leftmost pair of
lowest rank at once, and rows with nothing left to merge leave the matrix. No rows are shuffled.
"""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from weekahead.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, mix64
from weekahead.llm.batches import Columns, map_slices, cache_per_worker
from weekahead.llm.chunks import SPLIT_PATTERN, ChunkCache

# The rank of a pair that does not merge, which also pads the matrices.
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
# A step takes time with the width of its matrix, so a longer piece passes through one in segments.
_SEGMENT_BYTES = 2048


class MergeTable:
    """An open-addressing hash table from two adjacent tokens to the token, and so the rank, that they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._mask = (4 << len(pairs).bit_length()) - 1
        self._keys = np.full(self._mask + 1, _EMPTY_SLOT)
        self._merged = np.full(self._mask + 1, _NO_MERGE, np.int32)
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._merged[slots[placed]] = merged[placed]
            keys = keys[~placed]
            merged = merged[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            found = self._keys[slots[probing]]
            probing = probing[(found != keys[probing]) & (found != _EMPTY_SLOT)]
            slots[probing] = (slots[probing] + 1) & self._mask
        return self._merged[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys).view(np.int64) & self._mask


class BytePairCodec:
    """Encodes and decodes batches. Each line of ``rank_file`` holds a token in base64 and its rank."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(self._ranks)
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )
        self._splitter = regex.compile(SPLIT_PATTERN)
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> Ragged:
        return self._memo(texts)

    def decode(self, ids: Ragged) -> pa.BinaryArray:
        unknown = (ids.values < 0) | (ids.values >= len(self._tokens))
        tokens = self._tokens.take(pa.array(ids.values, mask=unknown))
        if tokens.null_count:
            raise ValueError("cannot decode an id that the vocabulary lacks")
        return Ragged.from_arrow(tokens).merge(ids.offsets).to_binary()

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        split = [self._splitter.findall(chunk) for chunk in chunks]
        pieces = [piece.encode() for chunk in split for piece in chunk]
        return self._encode_pieces(pieces).merge(
            lengths_to_offsets(np.array([len(chunk) for chunk in split]))
        )

    def _encode_pieces(self, pieces: list[bytes]) -> Ragged:
        spelled = Ragged.from_arrow(pa.array(pieces, pa.large_binary()))
        starts = spelled.offsets[:-1]
        lengths = spelled.lengths
        # Each piece writes its ids over the places of its bytes. One that is itself a token is not merged.
        ids = np.full(len(spelled.values), _NO_MERGE, np.int32)
        ids[starts] = [self._ranks.get(piece, _NO_MERGE) for piece in pieces]
        buckets = np.where(ids[starts] == _NO_MERGE, np.ceil(2 * np.log2(lengths)), 0)
        for row in np.flatnonzero((buckets > 0) & (lengths > _SEGMENT_BYTES)):
            merged = self._merge_in_segments(spelled[row])
            ids[starts[row] : starts[row] + len(merged)], buckets[row] = merged, 0
        for bucket in np.unique(buckets[buckets > 0]):
            rows = np.flatnonzero(buckets == bucket)
            places = concat_ranges(starts[rows], lengths[rows])
            filled = np.arange(lengths[rows].max() + 1) < lengths[rows, None]
            matrix = np.full(filled.shape, _NO_MERGE, np.int32)
            matrix[filled] = self._byte_ids[spelled.values[places]]
            ids[places] = self._merge_rows(matrix)[filled]
        return Ragged(ids, spelled.offsets).filter(ids != _NO_MERGE)

    def _merge_in_segments(self, piece: np.ndarray) -> list[int]:
        """Merge each segment together with the last few tokens before it.

        Tokens are the encoding of their bytes exactly if each adjacent two are. So once the first reopened token comes
        out as it was, all before it stand; until then, more are reopened.
        """
        ids, done, reopened = [], 0, 2
        while done < len(piece):
            kept = max(len(ids) - reopened, 0)
            start = done - sum(len(self._tokens[token].as_py()) for token in ids[kept:])
            (merged,) = self._merge_rows(
                np.append(
                    self._byte_ids[piece[start : done + _SEGMENT_BYTES]], _NO_MERGE
                )[None]
            )
            if kept and merged[0] != ids[kept]:
                reopened *= 2
            else:
                ids[kept:], done, reopened = (
                    merged[merged != _NO_MERGE].tolist(),
                    done + _SEGMENT_BYTES,
                    2,
                )
        return ids

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge each row as far as it goes. The last column is padding, so no pair reaches past either end."""
        merged = np.full_like(tokens, _NO_MERGE)
        origins = np.arange(len(tokens))
        ranks = self._pairs.lookup(tokens, np.roll(tokens, -1, axis=1))
        while len(origins):
            rows = np.arange(len(origins))
            at = ranks.argmin(axis=1)
            best = ranks[rows, at]
            if (done := best == _NO_MERGE).any():
                merged[origins[done], : tokens.shape[1]] = tokens[done]
                origins = origins[~done]
                tokens = tokens[~done]
                ranks = ranks[~done]
                continue
            tokens[rows, at] = best
            stays = np.ones(tokens.shape, bool)
            stays[rows, at + 1] = False
            tokens = tokens[stays].reshape(len(rows), -1)
            ranks = ranks[stays].reshape(len(rows), -1)
            rows = rows[:, None]
            beside = at[:, None] + [-1, 0]
            ranks[rows, beside] = self._pairs.lookup(
                tokens[rows, beside], tokens[rows, beside + 1]
            )
        return merged


def encode(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns to ``keep`` and the ``ids`` of the whole text, for every row, also those with a null or repeated id.

    A null or empty text has no ids, and an empty table no rows. There are no special tokens: their strings are ordinary
    text. Time and memory grow in proportion to a text's length, however long it is.
    """
    codec = cache_per_worker(
        docs.sparkSession, Path(ranks_path).read_bytes(), BytePairCodec
    )

    def to_ids(batch: pa.RecordBatch) -> Columns:
        return {"ids": codec().encode(batch["text"]).to_lists()}

    texts = docs.select(*keep, make_valid_utf8("text").alias("text"))
    return map_slices(texts, to_ids, "ids array<int>", keep)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the bytes, ``decoded``, of each row's ``ids``. Null is no ids, and an unknown id is an error.

    The result is binary because a cut-out run of ids may end within a character.
    """
    codec = cache_per_worker(
        encoded.sparkSession, Path(ranks_path).read_bytes(), BytePairCodec
    )

    def to_bytes(batch: pa.RecordBatch) -> Columns:
        return {"decoded": codec().decode(Ragged.from_arrow(batch["ids"]))}

    return map_slices(
        encoded.select("doc_id", "ids"),
        to_bytes,
        "decoded binary",
        keep=["doc_id"],
        by="ids",
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """:func:`encode` and then :func:`decode` in one visit to Python: ``doc_id``, ``ids`` and ``decoded``."""
    codec = cache_per_worker(
        docs.sparkSession, Path(ranks_path).read_bytes(), BytePairCodec
    )

    def there_and_back(batch: pa.RecordBatch) -> Columns:
        ids = codec().encode(batch["text"])
        return {"ids": ids.to_lists(), "decoded": codec().decode(ids)}

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_slices(
        texts, there_and_back, "ids array<int>, decoded binary", keep=["doc_id"]
    )
