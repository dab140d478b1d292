"""Find all runs (maximal repetitions) in a sequence using Lyndon arrays.

A Lyndon word is smaller than all its other rotations, so exactly one rotation of a run's period is a Lyndon word: its
*root*. Under the order in which the symbol ending the run is smaller than expected, each root is the longest Lyndon
word at its position (Bannai et al., 2017). The Lyndon arrays for an order and its reverse thus give every run's period.
"""

from itertools import groupby

import numpy as np

from weekahead.llm.arrays import longest_common_extension


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position, using phase one of Baier's suffix sort (2016).

    Suffixes are first grouped by their leading symbol, their initial *context*. Groups are stored in sorted order in
    ``suffixes``, identified by their first slot, and processed in descending order. By then a group's context is final,
    and is appended to the context ending just before each member. Extended suffixes move to new groups directly above
    their old ones; those extended by more copies rank higher. Suffixes are never compared directly.
    """
    order = np.argsort(symbols, kind="stable")
    group_starts = np.searchsorted(symbols[order], symbols)
    suffixes = order.tolist()
    slot_of = np.argsort(order).tolist()
    group_of = group_starts.tolist()
    group_size = np.bincount(group_starts, minlength=len(symbols)).tolist()
    lengths = [1] * len(symbols)
    previous = list(range(-1, len(symbols)))

    def extend_and_regroup(extended: list[int], added_length: int) -> None:
        for suffix in extended:
            lengths[suffix] += added_length
            group, slot = group_of[suffix], slot_of[suffix]
            group_size[group] -= 1
            last_slot = group + group_size[group]
            displaced = suffixes[last_slot]
            suffixes[slot], slot_of[displaced] = displaced, slot
            suffixes[last_slot], slot_of[suffix] = suffix, last_slot
        for suffix in extended:
            group_of[suffix] += group_size[group_of[suffix]]
        for suffix in extended:
            group_size[group_of[suffix]] += 1

    while suffixes:
        highest_group = group_of[suffixes[-1]]
        members = sorted(suffixes[highest_group:])
        copy_counts = {}
        del suffixes[highest_group:]
        context_length = lengths[members[0]]
        for member in members:
            predecessor = previous[member + context_length] = previous[member]
            copy_counts[predecessor] = copy_counts.get(predecessor, 0) + 1
        copy_counts.pop(-1, None)
        for count, extended in groupby(
            sorted(copy_counts, key=copy_counts.get, reverse=True), copy_counts.get
        ):
            extend_and_regroup(list(extended), count * context_length)
    return np.array(lengths, np.int64)


def find_runs(
    symbols: np.ndarray, min_repeats: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and smallest period of runs of at least ``min_repeats`` periods, by start then period.

    Negative symbols act as sequence separators. They must be distinct, and the input must begin and end with one.
    """
    reversed_order = np.where(symbols < 0, symbols, symbols.max() - symbols)
    runs = [
        _extend_roots(symbols, lyndon_lengths(ranks), min_repeats)
        for ranks in (symbols, reversed_order)
    ]
    # Deduplicate, since a run that reaches the end of its sequence is found under both orders.
    start, period, length = np.unique(np.hstack(runs), axis=1)
    return start, length, period


def _extend_roots(
    symbols: np.ndarray, lengths: np.ndarray, min_repeats: int
) -> np.ndarray:
    """Extend the Lyndon words given by ``lengths`` into runs, returning stacked rows of start, period and length."""
    root = np.flatnonzero(symbols >= 0)
    # Regardless of its alignment, a run of n repeats contains at least n - 1 complete roots.
    for repeat in range(1, min_repeats - 1):
        root = root[lengths[root + repeat * lengths[root]] == lengths[root]]
        root = root[symbols[root + repeat * lengths[root]] >= 0]
    period = lengths[root]
    left_lce = longest_common_extension(
        symbols, root - 1, period, np.minimum(period, root), -1
    )
    root, period, left_lce = (
        values[left_lce < period] for values in (root, period, left_lce)
    )
    length = (
        left_lce
        + period
        + longest_common_extension(
            symbols, root, period, len(symbols) - root - period, 1
        )
    )
    return np.stack([root - left_lce, period, length])[
        :, length >= min_repeats * period
    ]
