"""Tokenise batches of texts into flat arrays of word positions and 64-bit hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationml.llm.arrays import sizes_to_offsets, splitmix64_mix, positions_within_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words in reading order. Text ``i`` holds words ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return np.repeat(self.offsets[:-1], counts) + positions_within_runs(counts)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def find_words(texts: Sequence[bytes]) -> Words:
    """Split UTF-8 texts into words. Word starts are byte offsets within their own text."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = 1 + sizes_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(offsets, relative_starts, lengths, hash_slices(data, starts, lengths))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte slices in 8-byte lanes. ``data`` must end with 8 bytes of padding."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lane_counts = (lengths + 7) // 8
    lane_offsets = 8 * positions_within_runs(lane_counts)
    bytes_left = np.repeat(lengths, lane_counts) - lane_offsets
    values = (
        uint64_view[np.repeat(starts, lane_counts) + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    lane_hashes = splitmix64_mix(
        splitmix64_mix(values)
        + bytes_left.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    )
    return np.add.reduceat(lane_hashes, sizes_to_offsets(lane_counts)[:-1])


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every ``width``-word n-gram, indexed by its first word."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= np.uint64(_HASH_MULTIPLIER)
        ngram_hashes += hashes[offset : offset + count]
    return splitmix64_mix(ngram_hashes)
