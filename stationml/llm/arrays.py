"""NumPy and Arrow helpers for vectorised text processing inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stationml.batches import Batches

# Intermediate arrays are about 20x the size of the input text, so slice batches to bound memory.
SLICE_BYTES = 1 << 20


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that exceed ``limit`` by less than their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([*run_starts(slice_ids).tolist(), len(sizes)])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes, without splitting any text."""
    for start, stop in iter_slice_bounds(byte_lengths(texts), slice_bytes):
        yield texts[start:stop]


def iter_batch_slices(batches: Batches, text_col: str) -> Batches:
    """Yield consecutive slices of whole rows, each with about `SLICE_BYTES` of text."""
    for batch in batches:
        for start, stop in iter_slice_bounds(
            byte_lengths(batch[text_col]), SLICE_BYTES
        ):
            yield batch[start:stop]


def make_sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that creates a transform once per task and applies it per text slice."""

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield from map(transform, iter_text_slices(texts, slice_bytes))

    return arrow_udf(transform_slices, return_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes. The input must not contain nulls."""
    return pc.binary_length(texts).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
