"""Fitted tree ensembles stored as flat arrays for vectorised scoring of Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np

LEAF = -1


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for in-range indices, twice as fast as regular indexing."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree as per-node arrays, root first. A row goes left if ``feature <= threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    prediction: np.ndarray
    gain: np.ndarray
    row_count: np.ndarray

    def __len__(self) -> int:
        return len(self.feature)

    def levels(self) -> list[np.ndarray]:
        """Return the nodes at each depth. Raise ValueError if the links do not form a tree."""
        levels, visited = [], np.zeros(len(self), bool)
        nodes = np.array([0])
        while len(nodes):
            if nodes.min() < 0 or nodes.max() >= len(self):
                raise ValueError("a tree links to a node that it does not have")
            if visited[nodes].any() or len(np.unique(nodes)) < len(nodes):
                raise ValueError("a tree links to the same node twice")
            visited[nodes] = True
            levels.append(nodes)
            split_nodes = nodes[self.feature[nodes] != LEAF]
            nodes = np.concatenate(
                [self.left_child[split_nodes], self.right_child[split_nodes]]
            )
        return levels

    @cached_property
    def walk(self) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """The tree depth and traversal tables: each slot's feature, threshold and successor.

        Node ``n`` uses slot ``2n`` for right and ``2n + 1`` for left. A leaf points to itself.
        """
        children = np.stack([self.right_child, self.left_child], axis=1)
        is_leaf = self.feature == LEAF
        successors = np.where(is_leaf[:, None], np.arange(len(self))[:, None], children)
        feature = np.maximum(self.feature, 0, dtype=np.intp).repeat(2)
        return (
            len(self.levels()) - 1,
            feature,
            self.threshold.repeat(2),
            2 * successors.ravel(),
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict from a (features, samples) matrix, advancing all samples one level at a time."""
        depth, feature, threshold, successor = self.walk
        num_samples = inputs.shape[1]
        flat_inputs = inputs.ravel()
        offset = feature * num_samples
        column = np.arange(num_samples)
        slot = np.zeros(num_samples, np.intp)
        for _ in range(depth):
            slot += _take_unchecked(
                flat_inputs, _take_unchecked(offset, slot) + column
            ) <= _take_unchecked(threshold, slot)
            slot = _take_unchecked(successor, slot)
        return _take_unchecked(self.prediction, slot >> 1)

    def in_level_order(self) -> "Tree":
        """Return an equivalent tree in level order, so every node comes after its parent."""
        order = np.concatenate(self.levels())
        new_index = np.full(len(self), LEAF, np.int32)
        new_index[order] = np.arange(len(order))
        is_split = self.feature[order] != LEAF
        return Tree(
            feature=np.where(is_split, self.feature[order], LEAF),
            threshold=np.where(is_split, self.threshold[order], 0),
            left_child=np.where(
                is_split, new_index.take(self.left_child[order], mode="clip"), LEAF
            ),
            right_child=np.where(
                is_split, new_index.take(self.right_child[order], mode="clip"), LEAF
            ),
            prediction=self.prediction[order],
            gain=np.where(is_split, self.gain[order], 0),
            row_count=self.row_count[order],
        )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble: a ``forest`` (mean of its trees) or a ``boosted`` model (weighted sum)."""

    family: str
    features: tuple[str, ...]
    params: dict[str, float]
    trees: tuple[Tree, ...]
    weights: tuple[float, ...]

    def terms(self) -> list[tuple[float, Tree]]:
        """Return the ``(weight, tree)`` pairs used for prediction, in training order."""
        if self.family == "forest":
            return [(1 / len(self.trees), tree) for tree in self.trees]
        return list(zip(self.weights, self.trees))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict from a matrix with one row per model feature."""
        return sum(weight * tree.predict(inputs) for weight, tree in self.terms())

    def predict_by_iteration(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boosted model's staged predictions: after one tree, after two, and so on."""
        return accumulate(
            weight * tree.predict(inputs) for weight, tree in self.terms()
        )

    def first(self, num_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``num_trees`` trees."""
        return replace(
            self, trees=self.trees[:num_trees], weights=self.weights[:num_trees]
        )
