"""Apply a vocabulary's byte-pair merges to a batch of words, in rank order."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from stationml.llm.arrays import (
    sizes_to_offsets,
    run_starts,
    find_runs,
    positions_within_runs,
)

_NO_MERGE_RANK = np.iinfo(
    np.int32
).max  # sentinel rank for pairs that do not form a token
_PAIRS_PER_BATCH = 1 << 17


class MergeTable:
    """Lookup table of token pairs that concatenate to a token, whose id is the merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs.append((np.iinfo(np.int64).max, _NO_MERGE_RANK))
        self._pairs, self._ranks = map(np.array, zip(*pairs))
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair."""
        pair_keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE_RANK
        )


def replay_merges(
    words: Sequence[bytes], table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids for all words, and the start offset of each word."""
    return _MergeState(words, table).run()


class _MergeState:
    """A single linked list of tokens for all words, separated by sentinels that never merge.

    An inverted index maps each merge rank to the positions of its pairs. A merge is applied at all
    its positions at once, and only the adjacent pairs are reindexed. Entries invalidated by an
    earlier merge are dropped lazily, when their rank is popped from the heap.
    """

    def __init__(self, words: Sequence[bytes], table: MergeTable) -> None:
        self.table = table
        self.walls = sizes_to_offsets(
            np.array([len(word) + 1 for word in words], np.int64)
        )
        self.token = table.byte_tokens[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.token[self.walls] = _NO_MERGE_RANK
        positions = np.arange(len(self.token), dtype=np.int32)
        self.previous = positions - 1
        self.following = positions + 1
        self.pair_rank = np.full(len(self.token), _NO_MERGE_RANK, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for batch in np.array_split(
            positions[:-1], len(positions) // _PAIRS_PER_BATCH + 1
        ):
            self._file(batch, table.rank(self.token[batch], self.token[batch + 1]))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pair_rank[positions] == rank]
            if len(positions):
                self._merge(np.sort(positions), rank)
        is_token = self.token != _NO_MERGE_RANK
        return self.token[is_token], sizes_to_offsets(is_token)[self.walls]

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs that now start at ``positions`` by merge rank."""
        self.pair_rank[positions] = ranks
        order = np.flatnonzero(ranks != _NO_MERGE_RANK)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:stop])

    def _merge(self, candidates: np.ndarray, rank: int) -> None:
        positions = candidates
        overlaps = self.following[positions[:-1]] == positions[1:]
        if overlaps.any():  # in "aaaa", only the first and the third pair merge
            positions = positions[
                positions_within_runs(find_runs(sizes_to_offsets(~overlaps))[1]) % 2
                == 0
            ]
        removed_pos = self.following[positions]
        prev_pos = self.previous[positions]
        next_pos = self.following[removed_pos]
        left_ranks = self.table.rank(self.token[prev_pos], rank)
        right_ranks = self.table.rank(rank, self.token[next_pos])
        self_pair_rank = self.table.rank(rank, rank)

        # A new pair of lower rank takes priority and may invalidate this merge later in the word.
        if min(left_ranks.min(), right_ranks.min(), self_pair_rank) < rank:
            leftmost = run_starts(self.walls.searchsorted(candidates))
            if len(leftmost) < len(candidates):
                deferred = np.delete(candidates, leftmost)
                self._file(deferred, self.pair_rank[deferred])
                return self._merge(candidates[leftmost], rank)

        self.token[positions], self.token[removed_pos], self.pair_rank[removed_pos] = (
            rank,
            _NO_MERGE_RANK,
            _NO_MERGE_RANK,
        )
        self.following[positions], self.previous[next_pos] = next_pos, positions
        is_adjacent = next_pos[:-1] == positions[1:]
        right_ranks[:-1][is_adjacent] = self_pair_rank
        left_ranks[1:][is_adjacent] = _NO_MERGE_RANK
        self._file(
            np.concatenate([prev_pos, positions]),
            np.concatenate([left_ranks, right_ranks]),
        )
