"""Histogram-based regression trees for large datasets, with features binned only once.

MLlib unpacks and bins every row again for each tree. Here rows stay on the executors in blocks, using one byte per
feature. One Spark job grows any number of trees by one level: tasks sum labels by tree, node, feature and bin, and the
partial sums are grouped by tree to select splits. As in MLlib, each split maximizes the reduction in squared error.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql.functions import expr

from weekahead.functions.numeric import double
from weekahead.models.fitting import ROW_SEED_EXPR, training_rows
from weekahead.operators.matrices import MERGE_FAN_IN, as_matrix, vector_expr
from weekahead.operators.samples import Samples
from weekahead.study import LABEL_COLUMN

# Below this many training rows, job startup dominates the runtime, and MLlib grows the tree without Python workers.
MIN_ROWS = 50_000

# Histogram width. MLlib targets 32 bins, but splits a random sample of about 10,000 rows (+/- 100) at a fixed stride.
# It therefore often produces a 33rd bin and rarely a 34th; a 36th would be nine standard deviations away.
NUM_BINS = 35

_BLOCK_ROWS = 60_000
# Binned rows are cheap to scan, so a task needs many of them to amortize its startup cost.
_LEAST_TASK_ROWS = 75_000
_MOST_TASK_ROWS = 2_000_000
# Gains within this relative tolerance differ only by rounding error, and the first such split is chosen.
_TIE_TOLERANCE = 1e-11

# (is_train, bin indices with one row per feature, row seeds, labels)
Block = tuple[bool, np.ndarray, np.ndarray, np.ndarray]
# Maps a block's row seeds to the row indices sampled for a tree, which may repeat.
RowSampler = Callable[[np.ndarray], np.ndarray]


@dataclass
class TreeNodes:
    """A tree rooted at node 0. ``splits`` maps each internal node to its feature, threshold, gain and two children."""

    values: list[float] = field(default_factory=lambda: [0.0])
    counts: list[int] = field(default_factory=lambda: [0])
    splits: dict[int, tuple[int, float, float, int, int]] = field(default_factory=dict)

    def leaves(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf ID. Features must use the same units as the thresholds: bin indices or raw values."""
        node_dtype = np.min_scalar_type(len(self.values)).type
        subtree_leaves = {}
        for node, (feature, threshold, _, *children) in sorted(
            self.splits.items(), reverse=True
        ):
            left, right = (
                subtree_leaves.pop(child, node_dtype(child)) for child in children
            )
            # Branchless equivalent of np.where.
            subtree_leaves[node] = left ^ (
                (columns[feature] > threshold).view(np.uint8) * (left ^ right)
            )
        return (
            subtree_leaves[0]
            if subtree_leaves
            else np.zeros(len(columns[0]), node_dtype)
        )

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(self.values).take(self.leaves(columns))

    def split(self, node: int, best_split: tuple, may_split: bool) -> tuple[int, ...]:
        """Apply a leaf's split from :func:`find_best_splits` if allowed and its gain is positive. Return any children."""
        feature, threshold, gain, *child_stats = best_split
        if node == 0:
            row_count, label_sum = map(sum, zip(*child_stats))
            self.counts[0], self.values[0] = int(row_count), label_sum / max(
                row_count, 1
            )
        if not (may_split and gain > np.finfo(float).eps):
            return ()
        children = len(self.values), len(self.values) + 1
        self.splits[node] = (feature, threshold, gain, *children)
        self.counts += [int(row_count) for row_count, _ in child_stats]
        self.values += [label_sum / row_count for row_count, label_sum in child_stats]
        return children


def build_binned_blocks(
    samples: Samples,
    thresholds: Sequence[np.ndarray],
    splits: Sequence[str] = ("train",),
    baseline: float = 0.0,
) -> RDD[Block]:
    """Bin ``splits`` into blocks, subtracting ``baseline`` from labels. A value's bin counts the thresholds below it."""

    def serialize_block(
        block_id: int, is_train: bool, chunks: list[tuple]
    ) -> pa.RecordBatch:
        arrays = [
            [np.concatenate(column_chunks, axis=-1).tobytes()]
            for column_chunks in zip(*chunks)
        ]
        names = ["source", "number", "is_train", "bins", "seeds", "labels"]
        return pa.record_batch(
            [[TaskContext.get().partitionId()], [block_id], [is_train], *arrays],
            names=names,
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, block_ids = {}, (count(), count())
        for batch in filter(len, batches):
            columns = zip(thresholds, as_matrix(batch.column(0)).T)
            bins = np.array(
                [np.searchsorted(bin_edges, values) for bin_edges, values in columns],
                np.uint8,
            )
            train_flags, seeds, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
            )
            for is_train in np.unique(train_flags).tolist():
                mask = train_flags == is_train
                buffers.setdefault(is_train, []).append(
                    (bins[:, mask], seeds[mask], labels[mask])
                )
                if sum(len(chunk[-1]) for chunk in buffers[is_train]) >= _BLOCK_ROWS:
                    yield serialize_block(
                        next(block_ids[is_train]), is_train, buffers.pop(is_train)
                    )
        yield from (
            serialize_block(next(block_ids[is_train]), is_train, chunks)
            for is_train, chunks in buffers.items()
        )

    def deserialize_block(row: tuple) -> Block:
        *_, is_train, bins, seeds, labels = row
        columns = np.frombuffer(bins, np.uint8).reshape(len(thresholds), -1)
        return is_train, columns, np.frombuffer(seeds, np.int64), np.frombuffer(labels)

    df = training_rows(samples, splits)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = ceil(samples.train_count / num_cores / _MOST_TASK_ROWS)
    num_partitions = min(
        1 + ceil(samples.train_count / _LEAST_TASK_ROWS), tasks_per_core * num_cores
    )
    label_expr = f"{LABEL_COLUMN} - {double(baseline)}"
    inputs_df = df.selectExpr(
        vector_expr(samples.features), "split_name = 'train'", ROW_SEED_EXPR, label_expr
    )
    schema = "source long, number long, is_train boolean, bins binary, seeds binary, labels binary"
    blocks_df = inputs_df.toDF("inputs", "is_train", "seed", "label").mapInArrow(
        bin_partition, schema
    )
    # Every job waits for its slowest task, so distribute blocks round-robin, in a deterministic order.
    blocks_per_source = ceil(
        samples.train_count / df.rdd.getNumPartitions() / _BLOCK_ROWS
    )
    balanced_df = blocks_df.repartitionById(
        num_partitions,
        expr(f"int((source * {blocks_per_source} + number) % {num_partitions})"),
    )
    return balanced_df.sortWithinPartitions("source", "number", "is_train").rdd.map(
        deserialize_block
    )


def grow_trees(
    blocks: RDD[Block],
    row_samplers: Sequence[RowSampler],
    feature_subsets: Sequence[Iterator[list[int]]],
    max_depth: int,
    leaf_rows: int,
) -> list[TreeNodes]:
    """Grow one tree per row sampler on the training rows, in one job per level. Thresholds are bin indices.

    Each tree's iterator in ``feature_subsets`` yields the candidate split features for its successive nodes.
    """
    trees = [TreeNodes() for _ in row_samplers]
    active_nodes, parents = dict.fromkeys(range(len(trees)), [0]), {}
    for _ in range(max(max_depth, 1)):
        candidate_features = {
            tree_id: np.array([next(feature_subsets[tree_id]) for _ in nodes])
            for tree_id, nodes in active_nodes.items()
        }
        levels = {
            tree_id: _TreeLevel(
                trees[tree_id],
                row_samplers[tree_id],
                nodes,
                candidate_features[tree_id],
                parents.get(tree_id),
            )
            for tree_id, nodes in active_nodes.items()
        }
        partial_histograms = blocks.mapPartitionsWithIndex(
            partial(_accumulate_histograms, levels)
        )
        if len(levels) == 1 and blocks.getNumPartitions() <= MERGE_FAN_IN:
            level_splits = [
                _select_level_splits(
                    levels,
                    leaf_rows,
                    (
                        *levels,
                        [
                            task_result
                            for _, task_result in partial_histograms.collect()
                        ],
                    ),
                )
            ]
        else:
            by_tree = partial_histograms.groupByKey(
                min(len(levels), blocks.getNumPartitions())
            )
            level_splits = by_tree.map(
                partial(_select_level_splits, levels, leaf_rows)
            ).collect()

        active_nodes, parents = {}, {}
        for tree_id, best_splits, histograms in level_splits:
            children, parent_indices = levels[tree_id].extend(
                best_splits, may_split=max_depth > 0
            )
            if children:
                # LIFO, matching the order in which MLlib assigns feature subsets to nodes.
                active_nodes[tree_id] = children[::-1]
                if histograms is not None:
                    parents[tree_id] = (
                        candidate_features[tree_id][parent_indices[::-1]],
                        histograms[:, parent_indices[::-1]],
                    )
        if not active_nodes:
            break
    return trees


def find_best_splits(
    histograms: np.ndarray, candidate_features: Sequence[Sequence[int]], leaf_rows: int
) -> list[tuple]:
    """Return each node's best split: its feature, threshold and gain, and the row count and label sum of each child."""
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / (left[0] + right[0])) ** 2
        )
    gains[np.minimum(left[0], right[0]) < leaf_rows] = 0

    best_splits = []
    for node, node_gains in enumerate(gains):
        candidate_index, threshold = divmod(
            int(np.argmax(node_gains >= node_gains.max() * (1 - _TIE_TOLERANCE))),
            NUM_BINS,
        )
        child_stats = (
            side[:, node, candidate_index, threshold].tolist() for side in (left, right)
        )
        best_splits.append(
            (
                int(candidate_features[node][candidate_index]),
                threshold,
                float(node_gains[candidate_index, threshold]),
                *child_stats,
            )
        )
    return best_splits


class _TreeLevel:
    """The active ``nodes`` at one tree level, with siblings adjacent, and their candidate features (``offered``).

    Histograms hold row counts and label sums by node, candidate feature and bin. When siblings share their parent's
    features, only the smaller sibling is aggregated, and the other is derived by histogram subtraction from the parent.
    """

    def __init__(
        self,
        tree: TreeNodes,
        row_sampler: RowSampler,
        nodes: list[int],
        candidate_features: np.ndarray,
        parents: tuple | None,
    ):
        self.tree = tree
        self.draw = row_sampler
        self.nodes = nodes
        self.offered = candidate_features
        self.counted = np.arange(len(nodes))
        self.parents = None
        if parents and np.array_equal(parents[0].repeat(2, axis=0), candidate_features):
            self.counted = self.counted[::2] + np.take(tree.counts, nodes).reshape(
                -1, 2
            ).argmin(axis=1)
            self.parents = parents[1]

    def histograms(
        self, bins: np.ndarray, seeds: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute one block's histograms for the nodes that are aggregated directly."""
        node_to_slot = np.full(len(self.tree.values), -1)
        candidate_features = self.offered[self.counted]
        node_to_slot[np.take(self.nodes, self.counted)] = range(len(candidate_features))
        row_indices = self.draw(seeds)
        slots = node_to_slot.take(self.tree.leaves(bins).take(row_indices))
        if slots.min(initial=0) < 0:
            valid_indices = np.flatnonzero(slots >= 0)
            row_indices = row_indices.take(valid_indices)
            slots = slots.take(valid_indices)
        # Store the count in the real part and the label in the imaginary part, so one scatter-add updates both.
        weights = np.ones(len(row_indices), complex)
        slot_offsets = slots * NUM_BINS
        flat_indices = np.empty_like(slots)
        weights.imag = labels.take(row_indices)

        sums = np.zeros(
            (candidate_features.shape[1], len(candidate_features), NUM_BINS), complex
        )
        for feature_sums, features in zip(sums, candidate_features.T):
            if (features == features[0]).all():
                row_bins = bins[features[0]].take(row_indices)
            else:
                (features * bins.shape[1]).take(slots, out=flat_indices, mode="clip")
                row_bins = bins.take(
                    np.add(flat_indices, row_indices, out=flat_indices)
                )
            np.add.at(
                feature_sums.ravel(),
                np.add(slot_offsets, row_bins, out=flat_indices),
                weights,
            )
        return np.array([sums.real.swapaxes(0, 1), sums.imag.swapaxes(0, 1)])

    def completed(self, sums: np.ndarray) -> np.ndarray:
        """Return histograms for all active nodes, deriving any skipped siblings by subtraction."""
        if self.parents is None:
            return sums
        histograms = (self.parents - sums).repeat(2, axis=1)
        histograms[:, self.counted] = sums
        return np.where(histograms[0] > 0, histograms, 0)

    def extend(
        self, best_splits: list[tuple], may_split: bool
    ) -> tuple[list[int], list[int]]:
        """Apply the splits with positive gain. Return the new nodes and their parents' indices within this level."""
        children, parent_indices = [], []
        for index, (node, best_split) in enumerate(zip(self.nodes, best_splits)):
            if new_nodes := self.tree.split(node, best_split, may_split):
                children += new_nodes
                parent_indices.append(index)
        return children, parent_indices


def _accumulate_histograms(
    levels: dict[int, _TreeLevel], task: int, blocks: Iterable[Block]
) -> Iterator[tuple]:
    sums = {}
    for is_train, *arrays in blocks:
        for tree_id, level in levels.items() if is_train else ():
            sums[tree_id] = sums.get(tree_id, 0) + level.histograms(*arrays)
    return ((tree_id, (task, partial_sums)) for tree_id, partial_sums in sums.items())


def _select_level_splits(
    levels: dict[int, _TreeLevel], leaf_rows: int, group: tuple[int, Iterable[tuple]]
) -> tuple:
    """Merge task histograms and find each active node's best split. Also return the histograms if only one tree is active."""
    tree_id, task_results = group
    histograms = levels[tree_id].completed(
        sum(
            partial_sums
            for _, partial_sums in sorted(
                task_results, key=lambda task_result: task_result[0]
            )
        )
    )
    return (
        tree_id,
        find_best_splits(histograms, levels[tree_id].offered, leaf_rows),
        histograms if len(levels) == 1 else None,
    )
