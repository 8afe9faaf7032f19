"""Route binned rows to their current nodes in partially trained trees.

The top levels of all trees share a small set of split conditions of the form ``feature > bin``.
Each is evaluated once per chunk, using one bit per row, and rows are then routed with bitmasks.
"""

from collections.abc import Iterable

import numpy as np

# A tree's depth, plus each node's split feature, threshold bin (the last to go left) and left
# child. The right child is at the next index after the left child, and a leaf points to itself.
Routes = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# Number of levels routed with bitmasks. The mask count doubles per level, and a path of this length
# fits in one byte. Deeper levels use per-row node lookups.
_MASKED_LEVELS = 8


class SplitConditions:
    """The distinct split conditions in the top levels of a set of trees."""

    def __init__(self, trees: Iterable[Routes]) -> None:
        split_keys = [
            _asked(routes, nodes)
            for routes in trees
            for nodes in _top_level_nodes(routes)[:-1]
        ]
        self._asked = np.unique(np.concatenate(split_keys or [np.zeros(1, np.int64)]))
        features, thresholds = np.divmod(self._asked, 1 << 32)
        self._cuts = {
            feature: thresholds[features == feature, None]
            for feature in np.unique(features)
        }

    def numbers(self, routes: Routes, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's split condition in the output of `answers`."""
        return self._asked.searchsorted(_asked(routes, nodes))

    def answers(self, bins: np.ndarray) -> np.ndarray:
        """Evaluate each split condition into a packed bitmask of the rows that go right."""
        right_masks = (
            bins[feature] > thresholds.astype(bins.dtype)
            for feature, thresholds in self._cuts.items()
        )
        return np.concatenate([np.packbits(mask, axis=1) for mask in right_masks])


class Router:
    """Routes rows through one tree and maps those that reach a target leaf to its index."""

    def __init__(
        self, routes: Routes, leaves: np.ndarray, conditions: SplitConditions
    ) -> None:
        depth, feature, self._cut, left = routes
        self._feature = feature.astype(np.intp)
        self._left = left.astype(np.intp)
        *upper_levels, self._ends = _top_level_nodes(routes)
        self._levels = [conditions.numbers(routes, nodes) for nodes in upper_levels]
        self._steps = depth - len(upper_levels)
        self._places = np.full(len(left), -1)
        self._places[leaves] = np.arange(len(leaves))
        self._end_places = self._places[self._ends]
        # Rows at a leaf always go left, so they all end up on that leaf's first path.
        end_nodes, first_paths = np.unique(self._ends, return_index=True)
        self._unwanted = first_paths[
            (left[end_nodes] == end_nodes) & (self._places[end_nodes] < 0)
        ]

    def find(
        self, bins: np.ndarray, split_masks: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the rows selected by ``row_mask`` that reach a target leaf.

        Returns their row indices and, for each, the index of its leaf in ``leaves``.
        """
        paths, excluded = self._paths(split_masks, len(row_mask))
        row_indices = np.flatnonzero(row_mask & ~excluded)
        if not self._steps:
            return row_indices, self._end_places.take(
                take_rows(paths, row_indices), mode="wrap"
            )
        node = self._ends.take(take_rows(paths, row_indices), mode="wrap")
        flat_bins = bins.ravel()
        offsets = self._feature * len(row_mask)
        for _ in range(self._steps):
            row_bins = flat_bins.take(
                offsets.take(node, mode="wrap") + row_indices, mode="wrap"
            )
            goes_right = row_bins > self._cut.take(node, mode="wrap")
            node = self._left.take(node, mode="wrap")
            node += goes_right
        leaf_indices = self._places.take(node, mode="wrap")
        matches = np.flatnonzero(leaf_indices >= 0)
        return take_rows(row_indices, matches), take_rows(leaf_indices, matches)

    def _paths(
        self, split_masks: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bit-encoded top-level path and whether it ends in a non-target leaf."""
        masks = np.empty((len(self._ends), split_masks.shape[1]), np.uint8)
        masks[0], paths = 255, np.zeros(num_rows, np.uint8)
        for split_ids in self._levels:
            left = masks[: len(split_ids)]
            right = masks[len(split_ids) : 2 * len(split_ids)]
            split_masks.take(split_ids, axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right), count=num_rows
            ) * np.uint8(len(split_ids))
        excluded = np.bitwise_or.reduce(masks[self._unwanted])
        return paths, np.unpackbits(excluded, count=num_rows).view(bool)


def take_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for ascending indices, without a copy if all rows are selected."""
    return values if len(indices) == len(values) else values.take(indices, mode="wrap")


def _asked(routes: Routes, nodes: np.ndarray) -> np.ndarray:
    _, feature, threshold, _ = routes
    return (feature[nodes].astype(np.int64) << 32) + threshold[nodes]


def _top_level_nodes(routes: Routes) -> list[np.ndarray]:
    """Return the node reached by each path, per level. A path's lowest bit is its first branch."""
    depth, _, _, left = routes
    levels = [np.zeros(1, np.intp)]
    for _ in range(min(depth, _MASKED_LEVELS)):
        children = left[levels[-1]].astype(np.intp)
        levels.append(np.concatenate([children, children + (children != levels[-1])]))
    return levels
