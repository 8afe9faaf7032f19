"""Train random forests and gradient-boosted trees on binned rows without collecting the rows."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from stationml.models.draws import sample_feature_subsets, get_tree_queue_order
from stationml.models.histograms import (
    BYTES_PER_BIN,
    OpenNodes,
    Sample,
    find_best_splits,
    find_splits,
    merged_histograms,
    root_histograms,
    variance,
)
from stationml.models.routing import SplitConditions, Router, Routes
from stationml.models.settings import Boosted, Forest
from stationml.models.trees import LEAF, Tree
from stationml.runtime import freeze_worker_gc, release_rdd_checkpoint

# Chunks are already bytes, so there is no benefit in serialising them again.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
_TREES_PER_CHECKPOINT = 10
# Maximum bytes that a boosted tree may collect per pass for histogram subtraction.
_MAX_KEPT_BYTES = 1 << 26
# Later passes produce too many splits to cache for other forests.
_MAX_SHARED_PASSES = 8

# Takes a pass index and a function that runs it; returns its splits, possibly from another fit.
SharedPass = Callable[[int, Callable[[], dict]], dict]


class GrowingTree:
    """A tree under construction, stored with one array element per node."""

    def __init__(self, thresholds: Sequence[np.ndarray]) -> None:
        self._thresholds = thresholds
        self._last_bin = max(map(len, thresholds))
        self._nodes = self._leaves(0, np.zeros(1), np.full((1, 3), np.nan))

    def _leaves(self, first: int, depths: np.ndarray, stats: np.ndarray) -> np.ndarray:
        fields = [
            ("feature", "i1"),
            ("cut", np.min_scalar_type(self._last_bin)),
            ("left", "i4"),
        ]
        nodes = np.zeros(
            len(stats), [*fields, ("depth", "i1"), ("gain", "f8"), ("stats", "f8", 3)]
        )
        nodes["cut"], nodes["left"] = self._last_bin, first + np.arange(len(stats))
        nodes["depth"], nodes["stats"] = depths, stats
        return nodes

    def routes(self) -> Routes:
        """Return the depth and node arrays that tasks need to route rows through the tree."""
        arrays = (self._nodes[name].copy() for name in ("feature", "cut", "left"))
        return int(self._nodes["depth"].max()), *arrays

    def opened(self, nodes: np.ndarray, features: np.ndarray) -> OpenNodes:
        """Return the split search inputs for the given nodes and their candidate features."""
        return self.routes(), nodes, features, variance(self._nodes["stats"][nodes].T)

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the nodes that were split, and the smaller and larger child of each."""
        is_split = self._nodes["gain"][nodes] > 0
        counts = self._nodes["stats"][:, 0]
        left = self._nodes["left"][nodes[is_split]]
        left_is_larger = counts[left] > counts[left + 1]
        return is_split, left + left_is_larger, left + ~left_is_larger

    def means(self) -> np.ndarray:
        """Return the mean target of every node."""
        return self._nodes["stats"][:, 1] / np.maximum(self._nodes["stats"][:, 0], 1)

    def split(
        self, nodes: np.ndarray, splits: Sequence[np.ndarray], max_depth: int
    ) -> np.ndarray:
        """Apply the splits with positive gain and return the children that can be split further."""
        if nodes[0] == 0:
            self._nodes["stats"][0] = splits[-1][0]
        can_split = (splits[2] > 0) & (self._nodes["depth"][nodes] < max_depth)
        nodes, feature, cut, gain, left, right, _ = (
            arr[can_split] for arr in (nodes, *splits)
        )
        depths = self._nodes["depth"][nodes].repeat(2) + 1
        stats = np.hstack([left, right])
        children = self._leaves(len(self._nodes), depths, stats.reshape(-1, 3))
        updates = {
            "feature": feature,
            "cut": cut,
            "gain": gain,
            "left": children["left"][::2],
        }
        for name, values in updates.items():
            self._nodes[name][nodes] = values
        self._nodes = np.concatenate([self._nodes, children])
        is_impure = np.abs(variance(children["stats"].T)) >= np.finfo(float).eps
        return children["left"][is_impure & (depths < max_depth)]

    def tree(self) -> Tree:
        """Build the final tree, pruning splits whose two leaves have the same prediction."""
        nodes, means = self._nodes, self.means()
        left, is_split = nodes["left"], nodes["gain"] > 0
        for depth in reversed(range(nodes["depth"].max())):
            parents = np.flatnonzero(is_split & (nodes["depth"] == depth))
            left_ids = left[parents]
            right_ids = left[parents] + 1
            redundant = parents[
                ~is_split[left_ids]
                & ~is_split[right_ids]
                & (means[left_ids] == means[right_ids])
            ]
            is_split[redundant], means[redundant] = False, means[left[redundant]]
        bin_edges = np.array(
            [np.resize(edges, self._last_bin + 1) for edges in self._thresholds]
        )
        return Tree(
            feature=np.where(is_split, nodes["feature"], LEAF).astype(np.int32),
            threshold=bin_edges[nodes["feature"], nodes["cut"]],
            left_child=left,
            right_child=left + 1,
            prediction=means,
            gain=nodes["gain"],
            row_count=nodes["stats"][:, 0].astype(np.int64),
        ).in_level_order()


def _grow_trees(
    spark: SparkSession,
    chunks: RDD,
    sample: Callable[[tuple], Sample],
    thresholds: Sequence[np.ndarray],
    settings: Forest | Boosted,
    shared: SharedPass | None = None,
) -> list[GrowingTree]:
    """Grow a whole forest or one boosted tree, splitting as many nodes per pass as memory allows.

    A pass adds at most one level, so the first ``max_depth`` passes match those of any deeper fit.
    """
    num_trees, subset_size = 1, len(thresholds)
    if isinstance(settings, Forest):
        num_trees, subset_size = settings.num_trees, settings.features_per_split
    bin_counts = np.array([len(edges) + 1 for edges in thresholds])
    trees = [GrowingTree(thresholds) for _ in range(num_trees)]
    num_draws = 0
    pass_idx = 0
    num_shared_passes = min(settings.max_depth, _MAX_SHARED_PASSES) if shared else 0
    pending = np.array([(tree_id, 0) for tree_id in reversed(range(num_trees))])
    while len(pending):
        features = sample_feature_subsets(
            settings.seed, num_draws, len(pending), len(thresholds), subset_size
        )
        cumulative_bytes = bin_counts[features].sum(axis=1).cumsum() * BYTES_PER_BIN
        batch_size = max(
            int(cumulative_bytes.searchsorted(settings.max_memory_mb << 20, "right")), 1
        )
        num_draws += min(batch_size + 1, len(pending))
        (tree_ids, nodes), open_nodes = pending[:batch_size].T, {}
        for tree_id in get_tree_queue_order(spark, np.unique(tree_ids).tolist()):
            indices = np.flatnonzero(tree_ids == tree_id)
            open_nodes[tree_id] = trees[tree_id].opened(
                nodes[indices], features[indices]
            )
        run_pass = partial(find_splits, chunks, sample, open_nodes, bin_counts)
        splits = (
            shared(pass_idx, run_pass) if pass_idx < num_shared_passes else run_pass()
        )
        new_nodes, pass_idx = [], pass_idx + 1
        for tree_id, (_, parents, *_) in open_nodes.items():
            children = trees[tree_id].split(
                parents, splits[tree_id], settings.max_depth
            )
            new_nodes.append(
                np.column_stack([np.full(len(children), tree_id), children])
            )
        pending = np.concatenate(
            [np.concatenate(new_nodes)[::-1], pending[batch_size:]]
        )
    return trees


def _grow_with_histogram_subtraction(
    chunks: RDD,
    groups: Sequence[int],
    sample: Callable[[tuple], Sample],
    thresholds: Sequence[np.ndarray],
    max_depth: int,
    root_counts: np.ndarray | None,
) -> tuple[GrowingTree, np.ndarray]:
    """Grow a tree on all features, aggregating histograms only for each split's smaller child.

    The larger child's histogram is its parent's minus its sibling's. The root's row counts per bin
    are the same for every tree, so they are returned for reuse by the next one.
    """
    tree = GrowingTree(thresholds)
    bin_counts = np.array([len(edges) + 1 for edges in thresholds])

    def build_open_nodes(nodes: np.ndarray) -> OpenNodes:
        return tree.opened(nodes, np.tile(np.arange(len(thresholds)), (len(nodes), 1)))

    nodes, width = np.array([0]), int(bin_counts.max())
    if root_counts is None:
        stats = merged_histograms(
            chunks, groups, sample, build_open_nodes(nodes), width
        )
        root_counts = stats[0]
    else:
        stats = root_histograms(chunks, groups, sample, root_counts)
    while True:
        splits = find_best_splits(stats, *build_open_nodes(nodes)[2:], bin_counts)
        if not len(pending := tree.split(nodes, splits, max_depth)):
            return tree, root_counts
        is_split, smaller, larger = tree.children(nodes)
        smaller_stats = merged_histograms(
            chunks, groups, sample, build_open_nodes(smaller), width
        )
        larger_stats, nodes = stats[:, :, is_split] - smaller_stats, np.concatenate(
            [smaller, larger]
        )
        stats = np.concatenate(
            [smaller_stats, np.where(larger_stats[0] > 0, larger_stats, 0)], axis=2
        )
        nodes, stats = (
            nodes[np.isin(nodes, pending)],
            stats[:, :, np.isin(nodes, pending)],
        )


def grow_forest(
    spark: SparkSession,
    chunks: RDD,
    thresholds: Sequence[np.ndarray],
    settings: Forest,
    shared: SharedPass | None = None,
) -> tuple[Tree, ...]:
    """Train a random forest, fitting each tree on its own sample of the rows."""

    def get_sample(chunk: tuple) -> Sample:
        return chunk[1:]

    chunks.persist(_STORAGE)
    try:
        growing_trees = _grow_trees(
            spark, chunks, get_sample, thresholds, settings, shared
        )
        return tuple(growing_tree.tree() for growing_tree in growing_trees)
    finally:
        chunks.unpersist()


class BoostedRows:
    """Chunks with the ensemble's running predictions, cached until `close` is called."""

    def __init__(self, spark: SparkSession, chunks: RDD) -> None:
        self.spark = spark
        self.chunks = chunks.persist(_STORAGE)
        self._cached = [chunks]
        self._saved = []
        self._trees = 0

    def add(self, tree: GrowingTree, weight: float) -> None:
        """Add a tree's weighted predictions. The update is evaluated lazily in the next pass."""
        routes = tree.routes()
        deltas = tree.means() * weight

        def update_predictions(chunks: Iterator[tuple]) -> Iterator[tuple]:
            freeze_worker_gc()
            conditions = SplitConditions([routes])
            router = Router(routes, np.arange(len(deltas)), conditions)
            for partition_id, bins, labels, predictions in chunks:
                _, leaves = router.find(
                    bins, conditions.answers(bins), np.ones(len(labels), bool)
                )
                yield partition_id, bins, labels, predictions + deltas.take(leaves)

        self._release(keep=1)
        self.chunks, self._trees = (
            self.chunks.mapPartitions(update_predictions),
            self._trees + 1,
        )
        self._cached.append(self.chunks.persist(_STORAGE))
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            self.chunks.checkpoint()
            self._saved.append(self.chunks)

    def mean_squared_error(self) -> float:
        """Return the mean squared error of the current ensemble, or 0 if there are no rows."""
        sums = self.chunks.map(
            lambda x: np.array([((x[2] - x[3]) ** 2).sum(), len(x[2])])
        )
        sum_squared_errors, count = sums.fold(np.zeros(2), np.add)
        return sum_squared_errors / max(count, 1)

    def close(self) -> None:
        """Release all caches and checkpoints."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._saved) > keep:
            release_rdd_checkpoint(self.spark, self._saved.pop(0))


def uses_histogram_subtraction(
    groups: Sequence[int], thresholds: Sequence[np.ndarray], settings: Boosted
) -> bool:
    """Return whether boosting collects every group's histograms to use histogram subtraction.

    Subtraction halves the number of nodes that have to be aggregated.
    """
    num_groups = max(groups) + 1
    width = max(map(len, thresholds)) + 1
    num_bytes = (
        num_groups
        * len(thresholds)
        * width
        * BYTES_PER_BIN
        * 2 ** (settings.max_depth - 2)
    )
    return num_groups > 1 and num_bytes <= min(
        _MAX_KEPT_BYTES, settings.max_memory_mb << 20
    )


def boost(
    rows: BoostedRows,
    groups: Sequence[int],
    thresholds: Sequence[np.ndarray],
    settings: Boosted,
) -> Iterator[tuple[GrowingTree, float]]:
    """Yield each tree and its weight. The first fits the labels, the rest the pseudo-residuals."""

    def get_label_sample(chunk: tuple) -> Sample:
        return chunk[1], chunk[2], np.ones((1, len(chunk[2])), np.uint8)

    def get_residual_sample(chunk: tuple) -> Sample:
        return (
            chunk[1],
            2 * (chunk[2] - chunk[3]),
            np.ones((1, len(chunk[2])), np.uint8),
        )

    root_counts = None
    for i in range(settings.num_trees):
        sample, weight = (
            (get_residual_sample, settings.step_size) if i else (get_label_sample, 1.0)
        )
        if uses_histogram_subtraction(groups, thresholds, settings):
            tree, root_counts = _grow_with_histogram_subtraction(
                rows.chunks, groups, sample, thresholds, settings.max_depth, root_counts
            )
        else:
            (tree,) = _grow_trees(rows.spark, rows.chunks, sample, thresholds, settings)
        yield tree, float(weight)
        rows.add(tree, weight)
