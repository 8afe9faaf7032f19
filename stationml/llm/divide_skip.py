"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the sets in a single task."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from stationml.llm.arrays import sizes_to_offsets

_PROBE_COST = 0.0085  # The paper's coefficient for trading off binary searches and heap operations


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(elements) for elements in sets])
        _, elements = np.unique(np.concatenate(sets), return_inverse=True)
        # All posting lists share one sorted array: the ids in list e are offset by e * len(sets).
        self._lists = np.split(elements * len(sets), sizes_to_offsets(sizes)[1:-1])
        self._postings = np.sort(
            elements * len(sets) + np.repeat(np.arange(len(sets)), sizes)
        )
        self._holders = memoryview(self._postings % len(sets))

    def search(
        self,
        query_id: int,
        min_overlap: int,
        id_limit: int,
        predicate: Callable[[int], bool],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for sets sharing at least ``min_overlap`` elements with the query.

        Only ids below ``id_limit`` are considered. Candidates come from merging the short posting
        lists. Those that occur often enough, and satisfy ``predicate`` at that point, are looked
        up in the long lists by binary search.
        """
        list_keys = self._lists[query_id]
        starts, stops = self._postings.searchsorted([list_keys, list_keys + id_limit])
        lengths = stops - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_keys = np.sort(list_keys[longest_first[:n_long]])
        short_indices = longest_first[n_long:]
        cursors = zip(starts[short_indices].tolist(), stops[short_indices].tolist())
        for candidate, count in merge_skip(
            self._holders, cursors, min_overlap - n_long
        ):
            if predicate(candidate):
                probes = long_keys + candidate
                found = self._postings.take(
                    self._postings.searchsorted(probes), mode="clip"
                )
                count += int(np.count_nonzero(found == probes))
                if count >= min_overlap:
                    yield candidate, count


def merge_skip(
    values: Sequence[int], ranges: Iterator[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least ``min_count`` of the sorted, non-empty ranges.

    A min-heap holds the head of each range. If the smallest head occurs too rarely, no value below
    the ``min_count``-th smallest head can qualify, so the preceding ranges skip ahead to that head.
    """
    heap = [(values[start], start, stop) for start, stop in ranges]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, start, stop in popped:
            start = bisect_left(values, target, start, stop)
            if start < stop:
                heapq.heappush(heap, (values[start], start, stop))
