"""Prepare rows for tree training as chunked arrays, with each feature discretised into bins."""

import math
import threading
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationml.batches import Batches, to_matrix
from stationml.models.draws import bootstrap, sample_for_thresholds
from stationml.models.settings import Boosted, Forest
from stationml.schema import LABEL

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_ROWS = 16_000
_LEAST_SAMPLED_ROWS = 10_000
_PACK = "part int, chunk int, size int, content binary"
_PIECE = "part int, chunk int, kind string, content binary"


def pack_rows(rows: DataFrame) -> DataFrame:
    """Serialise each chunk to one row of compressed Arrow data, avoiding per-row read overhead."""
    chunk_size = CHUNK_ROWS

    def pack_partition(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for chunk_id, table in enumerate(_rechunk_batches(batches, chunk_size)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.combine_chunks())
            metadata = TaskContext.get().partitionId(), chunk_id, len(table)
            columns = [pa.array([value], pa.int32()) for value in metadata]
            columns.append(pa.array([sink.getvalue().to_pybytes()]))
            yield pa.record_batch(columns, ["part", "chunk", "size", "content"])

    return rows.mapInArrow(pack_partition, _PACK)


def unpack_rows(packs: DataFrame, schema: StructType) -> DataFrame:
    """Deserialise the output of `pack_rows`, preserving partitioning and row order."""

    def unpack_partition(batches: Batches) -> Batches:
        for *_, table in _deserialise_chunks(batches):
            yield from table.to_batches()

    return packs.mapInArrow(unpack_partition, schema)


def find_thresholds(
    packs: DataFrame, sizes: Sequence[int], settings: Forest | Boosted
) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature.

    Sampling depends only on a row's partition and position, so only row indices are sampled.
    """
    count = sum(sizes)
    max_size = max(sizes)
    chunk_size = CHUNK_ROWS
    features = settings.features
    fraction = min(max(settings.max_bins**2, _LEAST_SAMPLED_ROWS) / count, 1.0)
    indices_df = packs.sparkSession.range(0, len(sizes) * max_size, 1, len(sizes)).toDF(
        "place"
    )
    sampled_indices = np.sort(
        sample_for_thresholds(indices_df, fraction, settings.seed)
        .toArrow()["place"]
        .to_numpy()
    )

    def take_sampled_rows(batches: Batches) -> Batches:
        for part, chunk_id, table in _deserialise_chunks(batches):
            offset = part * max_size + chunk_id * chunk_size
            start, stop = sampled_indices.searchsorted([offset, offset + len(table)])
            values = to_matrix(
                table.take(sampled_indices[start:stop] - offset), features
            )
            yield pa.record_batch(list(values), list(features))

    sample = packs.mapInArrow(
        take_sampled_rows, ", ".join(f"{name} double" for name in features)
    ).toArrow()
    num_bins = min(settings.max_bins, count)
    return [
        _compute_bin_edges(values, fraction * count, num_bins)
        for values in _to_finite_matrix(sample, features)
    ]


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Compute bin edges, padding the sample with zeros to its expected size as MLlib does."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > np.finfo(float).eps * counts.sum() * 100:
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    target = expected_size / num_bins
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_size / num_bins
    return np.array(edges)


def build_binned_pieces(
    packs: DataFrame,
    partitions: int,
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
) -> RDD:
    """Build a pair RDD of each chunk's binned features and labels, reusable across fits."""
    bin_dtype = _bin_dtype(thresholds)

    def bin_partition(batches: Batches) -> Batches:
        for part, chunk_id, table in _deserialise_chunks(batches):
            labels, *columns = _to_finite_matrix(table, (LABEL, *features))
            bins = np.stack(list(map(np.searchsorted, thresholds, columns)))
            yield _build_piece_batch(part, chunk_id, "bins", bins.astype(bin_dtype))
            yield _build_piece_batch(part, chunk_id, "labels", labels)

    pieces = packs.mapInArrow(bin_partition, _PIECE).rdd
    return pieces.map(lambda piece: (piece[:3], piece[3])).partitionBy(
        partitions, _partition_id
    )


class SharedBootstrapSamples:
    """Cache of bootstrap samples shared by forests trained on different datasets.

    A partition's sample is determined by its id and the seed; a smaller partition uses a prefix.
    """

    def __init__(self) -> None:
        self._expected: list[tuple[int, int]] = []
        self._drawn: dict[tuple[int, int], tuple[int, int, RDD]] = {}
        self._drawing = threading.Lock()

    def expect(self, count: int, partitions: int) -> None:
        """Reserve sample capacity for ``count`` rows, assuming near-uniform hash partitioning."""
        mean = count / partitions
        self._expected.append((partitions, math.ceil(mean + 5 * math.sqrt(mean))))

    def pieces(
        self, spark: SparkSession, sizes: Sequence[int], settings: Forest
    ) -> RDD:
        """Return the bootstrap counts for each chunk, given the partition sizes."""
        key = (settings.seed, settings.num_trees)
        chunk_size = CHUNK_ROWS
        with self._drawing:
            partitions, max_rows, samples = self._drawn.get(key, (0, 0, None))
            if len(sizes) > partitions or max(sizes) > max_rows:
                partitions, max_rows = map(
                    max, zip((len(sizes), max(sizes)), *self._expected)
                )
                samples = _build_bootstrap_pieces(spark, partitions, max_rows, settings)
                self._drawn[key] = partitions, max_rows, samples

        def has_rows(piece: tuple) -> bool:
            part, chunk_id, _ = piece[0]
            return part < len(sizes) and chunk_id * chunk_size < sizes[part]

        return samples.filter(has_rows)


def _build_bootstrap_pieces(
    spark: SparkSession, partitions: int, rows: int, settings: Forest
) -> RDD:
    span_size = CHUNK_ROWS * settings.num_trees

    def pack_counts(part: int, index_batches: Iterator[np.ndarray]) -> Iterator[tuple]:
        for chunk_id, runs in groupby(
            _split_into_spans(index_batches, span_size), lambda run: run[0]
        ):
            counts = np.bincount(np.concatenate([indices for _, indices in runs]))
            yield (part, chunk_id, "draws"), counts.astype(np.uint8).tobytes()

    sampled_indices = bootstrap(
        spark, partitions, rows * settings.num_trees, settings.seed
    )
    return sampled_indices.mapPartitionsWithIndex(pack_counts).partitionBy(
        partitions, _partition_id
    )


def assemble_chunks(
    pieces: RDD,
    partitions: int,
    settings: Forest | Boosted,
    thresholds: Sequence[np.ndarray],
) -> RDD:
    """Reassemble pieces into chunks, restoring the original partitioning and row order.

    Each chunk is a tuple of the partition id, a bin matrix with one row per feature, the labels,
    and either each row's bootstrap count per tree (forests) or the running predictions (boosting).
    """
    bin_dtype = _bin_dtype(thresholds)
    num_trees = settings.num_trees
    is_forest = isinstance(settings, Forest)

    def assemble_partition(sorted_pieces: Iterator[tuple]) -> Iterator[tuple]:
        for (part, _), group in groupby(sorted_pieces, lambda piece: piece[0][:2]):
            contents = {key[2]: content for key, content in group}
            labels = np.frombuffer(contents["labels"])
            bins = np.frombuffer(contents["bins"], bin_dtype).reshape(-1, len(labels))
            if is_forest:
                size = len(labels) * num_trees
                counts = np.frombuffer(
                    contents.get("draws", b"").ljust(size, b"\0"), np.uint8, size
                )
                yield part, bins, labels, counts.reshape(-1, num_trees).T.copy()
            else:
                yield part, bins, labels, np.zeros(len(labels))

    return pieces.repartitionAndSortWithinPartitions(
        partitions, _partition_id
    ).mapPartitions(assemble_partition)


def assign_chunks_to_tasks(chunks: RDD, partition_to_task: Sequence[int]) -> RDD:
    """Return a new RDD with each partition's chunks assigned to the given task."""
    num_tasks = max(partition_to_task) + 1
    if num_tasks == len(partition_to_task):
        return chunks.mapPartitions(iter)
    keyed = chunks.mapPartitions(
        lambda partition: (((chunk[0], i), chunk) for i, chunk in enumerate(partition))
    )
    return keyed.repartitionAndSortWithinPartitions(
        num_tasks, lambda key: partition_to_task[key[0]]
    ).values()


def _partition_id(key: tuple) -> int:
    return key[0]


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _to_finite_matrix(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    matrix = to_matrix(table, names)
    for name, values in zip(names, matrix):
        if not np.isfinite(values).all():
            raise ValueError(f"{name} must not be null, NaN or infinite")
    return matrix


def _deserialise_chunks(batches: Batches) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield the partition id, chunk id and Arrow table of each packed chunk."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for part, chunk_id, content in zip(
            batch["part"], batch["chunk"], batch["content"]
        ):
            table = pa.ipc.open_stream(content.as_py(), options=options).read_all()
            yield part.as_py(), chunk_id.as_py(), table


def _build_piece_batch(
    part: int, chunk_id: int, kind: str, content: np.ndarray
) -> pa.RecordBatch:
    id_columns = (pa.array([value], pa.int32()) for value in (part, chunk_id))
    columns = [*id_columns, pa.array([kind]), pa.array([content.tobytes()])]
    return pa.record_batch(columns, ["part", "chunk", "kind", "content"])


def _rechunk_batches(batches: Batches, chunk_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_size`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        aligned_end = len(table) - len(table) % chunk_size
        yield from (
            table.slice(start, chunk_size)
            for start in range(0, aligned_end, chunk_size)
        )
        pending = (
            table.slice(aligned_end).to_batches() if aligned_end < len(table) else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


def _split_into_spans(
    index_batches: Iterator[np.ndarray], span_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split sorted indices at span boundaries, yielding each span id and the offsets within it."""
    for indices in index_batches:
        for span_id in range(indices[0] // span_size, indices[-1] // span_size + 1):
            start, stop = indices.searchsorted(
                [span_id * span_size, (span_id + 1) * span_size]
            )
            yield span_id, indices[start:stop] - span_id * span_size
