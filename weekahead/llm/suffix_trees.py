"""A compacted suffix tree over words, built as independent subtrees (Mansour et al., 2011).

Suffixes are partitioned by the shortest prefix whose subtree fits in memory: usually one word, and longer for skewed
prefixes. Each group builds its subtrees from the actual words rather than hashes. An internal node is a sequence that
occurs multiple times with different continuations; if its preceding words also differ, it is a maximal repeat.

Identical suffixes are counted before the shuffle and inserted once. If a partitioning prefix is long enough that nodes
above it are also needed, its suffixes are truncated at the split and used to build the top of the tree the same way.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    expr,
    pmod,
    sha2,
    size,
    unhex,
    when,
    zeroifnull,
)

from weekahead.llm.arrays import longest_common_extension
from weekahead.llm.staging import group_round_robin, compute_num_groups, stage
from weekahead.llm.words import TokenizedBatch

POSITION_TYPE = "struct<doc_id: long, version: long, start: long>"
# Sentinel for the preceding word when it differs between occurrences or one occurrence has none.
LEFT_DIVERSE = 0

_PREFIXES_PER_GROUP = 8
_MIN_SKEW_THRESHOLD_WORDS = 2**11
_INITIAL_PREFIX_WORDS = 4


class SuffixTree:
    """A suffix tree built from distinct suffixes sorted by ``text``, with ``copies``, ``first`` and ``before`` columns.

    Node ``i`` is the end of suffix ``i``; the remaining nodes are branch points. Each node has a ``depth`` in words, a
    ``parent``, an occurrence count (``places``), its earliest suffix (``first``) and its preceding word (``before``).
    """

    def __init__(self, suffixes: pa.Table):
        words = TokenizedBatch(suffixes["text"])
        self.root = len(suffixes)
        max_lcp = np.minimum(words.counts[:-1], words.counts[1:])
        lcp_array = longest_common_extension(
            words.coded()[0], words.offsets[:-2], words.counts[:-1], max_lcp, 1
        ).tolist()
        self._rank = np.argsort(
            np.lexsort(suffixes.select(["first"]).flatten().columns[::-1])
        ).tolist()
        self.depth, self.parent, self.first = (
            words.counts.tolist(),
            [self.root] * self.root,
            list(range(self.root)),
        )
        self.places = suffixes["copies"].to_pylist()
        self.before = suffixes["before"].to_pylist()

        stack = [self._branch(0, 0), 0]
        for next_suffix, lcp in enumerate([*lcp_array, 0], 1):
            while self.depth[stack[-1]] > lcp:
                child = stack.pop()
                if self.depth[stack[-1]] < lcp:
                    stack.append(self._branch(lcp, child))
                self._attach(child, stack[-1])
            stack.append(next_suffix)

    def maximal_repeats(self, suffix: int, min_depth: int) -> list[int]:
        """Return all nodes on the suffix's path that are maximal repeats."""
        return [
            node
            for node in self._repeats_above(suffix, min_depth)
            if self.before[node] == LEFT_DIVERSE
        ]

    def longest_repeats(self, suffix: int, min_depth: int) -> Iterator[int]:
        """Yield the deepest node with an earlier occurrence, both for the suffix's first occurrence and for the rest."""
        for node in self._repeats_above(suffix, min_depth):
            if self.first[node] != suffix:
                yield node
                return
            if node == suffix:
                yield node

    def _repeats_above(self, node: int, min_depth: int) -> Iterator[int]:
        while self.depth[node] >= min_depth:
            if self.places[node] > 1:
                yield node
            node = self.parent[node]

    def _branch(self, depth: int, child: int) -> int:
        """Create an internal node initialised from ``child``, which will be its first child."""
        self.depth.append(depth)
        self.parent.append(self.root)
        self.places.append(0)
        self.first.append(self.first[child])
        self.before.append(self.before[child])
        return len(self.depth) - 1

    def _attach(self, child: int, node: int) -> None:
        self.parent[child] = node
        self.places[node] += self.places[child]
        self.first[node] = min(
            self.first[node], self.first[child], key=self._rank.__getitem__
        )
        if self.before[node] != self.before[child]:
            self.before[node] = LEFT_DIVERSE


def find_deep_nodes(
    suffixes: DataFrame,
    min_depth: int,
    group_words: int,
    all_repeats: bool,
    folder: str,
) -> DataFrame:
    """Return internal nodes at least ``min_depth`` words deep: ``length``, ``n_places``, ``first`` and each ``place``.

    Each row of ``suffixes`` has a ``text`` with a space after every word, its start positions (``places``) and their
    preceding word (``before``). With ``all_repeats``, each position is listed under all maximal repeats starting there.
    Otherwise it is only guaranteed to be listed under the longest sequence that also starts earlier.
    """

    def find_group_repeats(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("text")
        tree = SuffixTree(leaves)
        find_nodes = tree.maximal_repeats if all_repeats else tree.longest_repeats
        # Skip nodes above a suffix's partitioning prefix, since they also have subtrees in other groups.
        leaf_min_depths = np.maximum(
            leaves["prefix_words"].to_numpy(), min_depth
        ).tolist()
        repeats = [
            (leaf, tree.first[node], tree.depth[node], tree.places[node])
            for leaf, leaf_min_depth in enumerate(leaf_min_depths)
            for node in find_nodes(leaf, leaf_min_depth)
        ]
        leaf, first_leaf, length, num_occurrences = (
            np.array(repeats, np.int64).reshape(-1, 4).T
        )
        key_columns = {
            "digest": leaves["digest"].take(leaf),
            "first": leaves["first"].take(first_leaf),
        }
        return pa.table({**key_columns, "length": length, "n_places": num_occurrences})

    result_dfs = []
    while True:
        suffixes = stage(
            suffixes.withColumn("digest", unhex(sha2("text", 256))), folder
        )
        leaves = stage(_deduplicate_suffixes(suffixes), folder)
        total_words = leaves.agg(zeroifnull(F.sum("n_words"))).first()[0]
        num_groups = compute_num_groups(suffixes.sparkSession, total_words, group_words)
        # When there are more groups than memory requires, also cap each prefix at the average group size.
        most_words = min(
            group_words // _PREFIXES_PER_GROUP,
            max(total_words // num_groups, _MIN_SKEW_THRESHOLD_WORDS),
        )
        prefixes = shortest_prefixes(leaves, most_words, folder)
        assigned_df = leaves.join(prefixes, "digest").withColumn(
            "group", pmod("prefix", num_groups).cast("int")
        )
        schema = f"digest binary, first {POSITION_TYPE}, length long, n_places long"
        nodes = stage(
            group_round_robin(assigned_df, "group", num_groups).applyInArrow(
                find_group_repeats, schema
            ),
            folder,
        )
        occurrences_df = suffixes.select("digest", "places").join(nodes, "digest")
        result_dfs.append(
            occurrences_df.select(
                "length", "n_places", "first", explode("places").alias("place")
            )
        )

        if (
            deep_prefixes := prefixes.filter(col("prefix_words") > min_depth)
        ).isEmpty():
            return reduce(DataFrame.union, result_dfs)
        truncate_expr = (
            "substring_index(text, ' ', int(prefix_words) - 1) || ' ' AS text"
        )
        suffixes = suffixes.join(deep_prefixes, "digest").selectExpr(
            truncate_expr, "places", "before"
        )


def shortest_prefixes(leaves: DataFrame, most_words: int, folder: str) -> DataFrame:
    """Return the hash (``prefix``) and length (``prefix_words``) of the shortest non-skewed prefix for each ``digest``.

    A prefix is skewed if its texts, excluding the longest, total more than ``most_words`` words. The end of a text
    counts as an extra word. Lengths are searched in growing ranges, each only for texts whose prefix is still skewed.
    """
    resolved_dfs = []
    checked_length = 0
    max_length = _INITIAL_PREFIX_WORDS
    while True:
        lengths_expr = f"filter(sequence({checked_length + 1}, {max_length}), length -> length <= n_words)"
        hashes_expr = f"transform({lengths_expr}, length -> xxhash64(substring_index(text, ' ', length))) AS prefixes"
        candidates_df = leaves.selectExpr("digest", "n_words", hashes_expr)
        exploded_df = candidates_df.select(
            "digest", "n_words", explode("prefixes").alias("prefix")
        )
        loads_df = exploded_df.groupBy("prefix").agg(
            (F.sum("n_words") - F.max("n_words")).alias("load")
        )
        skew_counts_df = (
            exploded_df.join(
                stage(loads_df.filter(col("load") > most_words), folder), "prefix"
            )
            .groupBy("digest")
            .count()
        )
        counted_df = candidates_df.join(skew_counts_df, "digest", "left").fillna(
            0, "count"
        )
        prefix_expr = "coalesce(get(prefixes, int(count)), xxhash64(digest)) AS prefix"
        prefixes_df = stage(
            counted_df.selectExpr(
                "digest", f"{checked_length + 1} + count AS prefix_words", prefix_expr
            ),
            folder,
        )
        resolved_dfs.append(prefixes_df.filter(col("prefix_words") <= max_length))
        if (
            unresolved_df := prefixes_df.filter(col("prefix_words") > max_length)
        ).isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        leaves = stage(leaves.join(unresolved_df, "digest", "left_semi"), folder)
        checked_length = max_length
        max_length = 4 * max_length


def preceding_word_agg() -> Column:
    """Aggregate ``before`` to the value shared by all rows in a group, or ``LEFT_DIVERSE`` if they differ."""
    return (
        when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(LEFT_DIVERSE)
        .alias("before")
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    first_position = F.min(array_min("places")).alias("first")
    num_occurrences = F.sum(size("places")).alias("copies")
    deduplicated_df = suffixes.groupBy("digest", "text").agg(
        first_position, num_occurrences, preceding_word_agg()
    )
    return deduplicated_df.withColumn(
        "n_words", expr("octet_length(text) - octet_length(replace(text, ' '))")
    )
