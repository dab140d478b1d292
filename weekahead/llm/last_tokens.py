"""Count the BPE tokens in every prefix of a piece by tracking each prefix's last token.

A prefix encodes as a shorter prefix plus one token (van Antwerpen and Neubeck, 2024). That token starts as the last
byte and extends leftward through merges. Until then, the preceding bytes merge exactly as they would on their own, so
its merge candidates are known: the right *edge* of the shorter prefix's last token, meaning that token, its right
child, and so on. It merges with the first candidate whose merge rank is lower than that of the merge consuming it.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from weekahead.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
# Below this many pieces, vectorized operations are slower than processing each piece individually.
_FEWEST_TOGETHER = 256
_PAIR_CACHE_SIZE = 2**18


class MergeOrder:
    """A byte-level vocabulary whose merges each make a new token of earlier ones, as training leaves them."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._nothing = max(vocabulary.values()) + 1
        self._never = len(merges)
        # A vocabulary may omit bytes that never occur in valid UTF-8.
        self._byte_ids = np.array(
            [vocabulary.get(byte, self._nothing) for byte in _BYTE_TO_UNICODE]
        )
        self._widths = [
            int(token != self._nothing) for token in range(self._nothing + 1)
        ]
        # Each edge token is paired with the rank of the merge that consumes it.
        self._edges = [[(token, self._never)] for token in range(self._nothing + 1)]
        self._ranks = {}
        self._made = []
        known_tokens = set(_BYTE_TO_UNICODE)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token of earlier ones"
                )
            known_tokens.add(left + right)
            merged_id = vocabulary[left + right]
            self._ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self._made.append(merged_id)
            self._widths[merged_id] = len(left + right)
            self._edges[merged_id] += [
                (vocabulary[right], rank),
                *self._edges[vocabulary[right]][1:],
            ]

        self._grown = lru_cache(_PAIR_CACHE_SIZE)(self._grow_one)
        self._rank_index = pd.Index(list(self._ranks), np.int64)
        self._made_array, self._width_array = np.array(
            [*self._made, self._nothing]
        ), np.array(self._widths)
        self._edge_sizes = np.array([len(edge) for edge in self._edges])
        self._edge_starts = lengths_to_offsets(self._edge_sizes)
        self._edge_tokens, self._edge_ends = np.array(
            [entry for edge in self._edges for entry in edge]
        ).T.copy()

    def prefix_counts(self, pieces: Ragged) -> np.ndarray:
        """Return the token count of the prefix ending at each byte of each piece, vectorized across pieces."""
        # Insert a sentinel before each piece for its empty prefix, plus one after the last piece.
        last_tokens = np.insert(
            self._byte_ids[pieces.values], pieces.offsets, self._nothing
        )
        sentinels = pieces.offsets + np.arange(len(pieces) + 1)
        counts = np.zeros(len(last_tokens), np.int32)
        positions = sentinels[:-1] + 1
        while (
            len(positions := positions[last_tokens[positions] != self._nothing])
            >= _FEWEST_TOGETHER
        ):
            tokens = last_tokens[positions]
            prev_ends = positions - self._width_array[tokens]
            last_tokens[positions], counts[positions] = (
                self._grow_all(last_tokens[prev_ends], tokens),
                counts[prev_ends] + 1,
            )
            positions += last_tokens[positions] == tokens
        for pos, piece in zip(positions, np.searchsorted(sentinels, positions)):
            span = slice(sentinels[piece - 1], sentinels[piece])
            counts[span] = self._finish(
                last_tokens[span].tolist(), counts[span].tolist(), pos - span.start
            )
        return np.delete(counts, sentinels)

    def _finish(
        self, last_tokens: list[int], counts: list[int], first: int
    ) -> list[int]:
        """Compute the remaining counts for one piece, given those for prefixes shorter than ``first`` bytes."""
        for pos in range(first, len(last_tokens)):
            token = last_tokens[pos]
            while (
                merged := self._grown(
                    last_tokens[prev_end := pos - self._widths[token]], token
                )
            ) != token:
                token = merged
            last_tokens[pos], counts[pos] = token, counts[prev_end] + 1
        return counts

    def _grow_one(self, left_token: int, token: int) -> int:
        """Merge ``token`` once with the edge of ``left_token``, or return it unchanged if no merge applies."""
        for edge_token, consumed_rank in reversed(self._edges[left_token]):
            if (
                rank := self._ranks.get(edge_token << 32 | token, self._never)
            ) < consumed_rank:
                return self._made[rank]
        return token

    def _grow_all(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Vectorized version of :meth:`_grow_one`."""
        sizes = self._edge_sizes[left_tokens]
        edge_indices = concat_ranges(self._edge_starts[left_tokens], sizes)
        ranks = self._rank_index.get_indexer(
            self._edge_tokens[edge_indices] << 32 | np.repeat(tokens, sizes)
        )
        valid_ranks = np.where(
            (ranks >= 0) & (ranks < self._edge_ends[edge_indices]), ranks, self._never
        )
        min_ranks = np.minimum.reduceat(valid_ranks, lengths_to_offsets(sizes)[:-1])
        return np.where(min_ranks < self._never, self._made_array[min_ranks], tokens)
