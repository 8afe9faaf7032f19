"""Find the best splits for many tree nodes in a single pass over binned rows.

Each task aggregates the weight, sum and sum of squares per node, feature and bin. The partial
histograms are then grouped by node and merged in partition order, so results are deterministic.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark import RDD

from stationml.models.routing import SplitConditions, Router, Routes, take_rows
from stationml.runtime import freeze_worker_gc

# A tree's routes, plus the IDs, candidate features and variances of the nodes to split.
OpenNodes = tuple[Routes, np.ndarray, np.ndarray, np.ndarray]
# A chunk's training data: bins, targets, and the number of times each tree sampled each row.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]

BYTES_PER_BIN = 24
# Histograms up to this total size are merged on the driver to avoid a shuffle.
MAX_COLLECTED_BYTES = 1 << 24
_NODES_PER_MERGE = 128


def find_splits(
    chunks: RDD,
    sample: Callable[[tuple], Sample],
    trees: Mapping[int, OpenNodes],
    bin_counts: np.ndarray,
) -> dict[int, list[np.ndarray]]:
    """Return the `find_best_splits` result for the open nodes of each tree."""
    num_tasks = chunks.getNumPartitions()
    width = int(bin_counts.max())

    def aggregate_partition(
        task_id: int, task_chunks: Iterator[tuple]
    ) -> Iterator[tuple]:
        freeze_worker_gc()
        conditions = SplitConditions(routes for routes, *_ in trees.values())
        evaluated = _evaluate_split_conditions(task_chunks, sample, conditions)
        inputs = list(evaluated) if len(trees) > 1 else evaluated
        for tree, open_nodes in trees.items():
            counts, sums = _task_histograms(inputs, conditions, tree, open_nodes, width)
            for start in range(0, counts.shape[1], _NODES_PER_MERGE):
                batch = np.s_[:, start : start + _NODES_PER_MERGE]
                yield (tree, start, task_id), _stack_stats(counts[batch], sums[batch])

    def select_splits(sorted_partials: Iterable[tuple]) -> Iterator[tuple]:
        for (tree, start), group in groupby(sorted_partials, lambda kv: kv[0][:2]):
            features, variances = (
                arr[start : start + _NODES_PER_MERGE] for arr in trees[tree][2:]
            )
            merged = sum(stats for _, stats in group)
            yield (tree, start), find_best_splits(
                merged, features, variances, bin_counts
            )

    partials = chunks.mapPartitionsWithIndex(aggregate_partition)
    total_bins = sum(features.size for _, _, features, _ in trees.values()) * width
    if num_tasks == 1:
        splits = partials.mapPartitions(select_splits).collect()
    elif num_tasks * total_bins * BYTES_PER_BIN <= MAX_COLLECTED_BYTES:
        splits = select_splits(sorted(partials.collect()))
    else:
        shuffled = partials.repartitionAndSortWithinPartitions(
            num_tasks, lambda key: hash(key[:2])
        )
        splits = shuffled.mapPartitions(select_splits).collect()
    return {
        tree: [np.concatenate(arrays) for arrays in zip(*(best for _, best in group))]
        for tree, group in groupby(sorted(splits), lambda kv: kv[0][0])
    }


def merged_histograms(
    chunks: RDD,
    groups: Sequence[int],
    sample: Callable[[tuple], Sample],
    open_nodes: OpenNodes,
    width: int,
) -> np.ndarray:
    """Aggregate weight, sum and sum of squares by feature, node and bin for a few nodes of a tree.

    ``groups`` maps each partition to its group. Groups are aggregated separately and merged in
    order, so the result does not depend on how many groups a task processes.
    """

    def aggregate_groups(task_chunks: Iterator[tuple]) -> Iterator[np.ndarray]:
        freeze_worker_gc()
        conditions = SplitConditions([open_nodes[0]])
        for _, group in groupby(task_chunks, lambda chunk: groups[chunk[0]]):
            evaluated = _evaluate_split_conditions(group, sample, conditions)
            yield _stack_stats(
                *_task_histograms(evaluated, conditions, 0, open_nodes, width)
            )

    return sum(chunks.mapPartitions(aggregate_groups).collect())


def root_histograms(
    chunks: RDD,
    groups: Sequence[int],
    sample: Callable[[tuple], Sample],
    counts: np.ndarray,
) -> np.ndarray:
    """Compute `merged_histograms` for a root with every row at weight 1, reusing its ``counts``."""
    num_features, _, width = counts.shape

    def sum_partition(partition: Iterable[tuple]) -> np.ndarray:
        sums = np.zeros((num_features, width), complex)
        for bins, targets, _ in map(sample, partition):
            values = np.empty(len(targets), complex)
            values.real, values.imag = targets, targets * targets
            for feature_sums, feature_bins in zip(sums, bins):
                np.add.at(feature_sums, feature_bins.astype(np.intp), values)
        return sums

    def aggregate_groups(task_chunks: Iterator[tuple]) -> Iterator[np.ndarray]:
        freeze_worker_gc()
        for _, group in groupby(task_chunks, lambda chunk: groups[chunk[0]]):
            yield sum(
                sum_partition(part)
                for _, part in groupby(group, lambda chunk: chunk[0])
            )

    return _stack_stats(
        counts, sum(chunks.mapPartitions(aggregate_groups).collect())[:, None]
    )


def variance(stats: np.ndarray) -> np.ndarray:
    """Return the variance from a weight, sum and sum of squares, or 0 if the weight is 0."""
    count = np.maximum(stats[0], 1)
    total = stats[1]
    sum_squares = stats[2]
    return (sum_squares - total * total / count) / count


def _stack_stats(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.stack([counts, sums.real, sums.imag])


def _evaluate_split_conditions(
    chunks: Iterable[tuple],
    sample: Callable[[tuple], Sample],
    conditions: SplitConditions,
) -> Iterator[tuple]:
    """Yield each chunk's partition ID, sample and split condition results, shared by all trees."""
    for chunk in chunks:
        bins, targets, sample_counts = sample(chunk)
        yield chunk[0], bins, targets, sample_counts, conditions.answers(bins)


def _task_histograms(
    chunks: Iterable[tuple],
    conditions: SplitConditions,
    tree: int,
    open_nodes: OpenNodes,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate weights and sums by feature, node and bin.

    The sums are complex numbers, with the sum of squares stored in the imaginary part.
    """
    routes, nodes, features, _ = open_nodes
    router = Router(routes, nodes, conditions)
    columns = [
        col[:1] if (col == col[0]).all() else col for col in features.T.astype(np.intp)
    ]
    shape = len(columns), len(nodes) * width
    totals = np.zeros(shape, np.int64), np.zeros(shape, complex)
    for partition_idx, (_, partition) in enumerate(
        groupby(chunks, lambda chunk: chunk[0])
    ):
        counts = totals[0]
        sums = np.zeros(shape, complex) if partition_idx else totals[1]
        for _, bins, targets, sample_counts, condition_results in partition:
            rows, node_idx = router.find(
                bins, condition_results, sample_counts[tree] > 0
            )
            targets = take_rows(targets, rows)
            weights = take_rows(sample_counts[tree], rows).astype(np.int64)
            values = np.empty(len(rows), complex)
            np.multiply(weights, targets, out=values.real)
            np.multiply(values.real, targets, out=values.imag)
            for i, cells in enumerate(
                _iter_histogram_cells(bins, rows, node_idx, columns, width)
            ):
                np.add.at(counts[i], cells, weights)
                np.add.at(sums[i], cells, values)
        if partition_idx:
            np.add(totals[1], sums, out=totals[1])
    return tuple(total.reshape(len(columns), -1, width) for total in totals)


def _iter_histogram_cells(
    bins: np.ndarray,
    rows: np.ndarray,
    node_idx: np.ndarray,
    columns: list[np.ndarray],
    width: int,
) -> Iterator[np.ndarray]:
    """Yield every row's histogram cell index for each of its node's candidate features in turn.

    Each column holds one feature per node, or a single feature shared by all nodes. The yielded
    array is a reused buffer and is overwritten on every iteration.
    """
    flat_bins = bins.ravel()
    offsets = node_idx * width
    cells = np.empty(len(rows), np.intp)
    for column in columns:
        if len(column) == 1:
            row_bins = take_rows(bins[column[0]], rows)
        else:
            (column * bins.shape[1]).take(node_idx, out=cells, mode="wrap")
            cells += rows
            row_bins = flat_bins.take(cells, mode="wrap")
        cells[:] = row_bins
        cells += offsets
        yield cells


def find_best_splits(
    stats: np.ndarray,
    features: np.ndarray,
    variances: np.ndarray,
    bin_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each node's best feature, last left bin, gain, and left, right and parent statistics.

    Ties go to the first split. A root's variance is still NaN, so it is computed from its sums.
    """
    left = stats.cumsum(axis=3)
    nodes = np.arange(len(features))
    right = left[..., -1:] - left
    total = np.maximum(left[0, ..., -1:], 1)
    first_splittable = (bin_counts[features] > 1).argmax(axis=1)
    parent = left[:, first_splittable, nodes, 0] + right[:, first_splittable, nodes, 0]
    impurity = np.where(np.isnan(variances), variance(parent), variances)[:, None]
    gains = (
        impurity - left[0] / total * variance(left) - right[0] / total * variance(right)
    )
    gains[(left[0] == 0) | (right[0] == 0)] = -np.inf
    best = gains.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(axis=1)
    feature_idx, split_bin = np.divmod(best, stats.shape[3])
    child_stats = (side[:, feature_idx, nodes, split_bin].T for side in (left, right))
    return (
        features[nodes, feature_idx],
        split_bin,
        gains[feature_idx, nodes, split_bin],
        *child_stats,
        parent.T,
    )
