"""Grouped aggregation of `Moments`.

One pass over the data covers a full regularization grid, every fold, or every month of a backtest.
Tasks reduce each Arrow batch with one matrix product. This is several times faster than the
equivalent 91 ``covar_pop`` aggregates, and as numerically stable because values are centred first.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from stationml.batches import Batches, summarise_partitions, to_matrix
from stationml.models.moments import Moments
from stationml.schema import VARIABLES

# A task flushes its partial aggregates once it buffers this many groups (about 2 KB each).
MAX_OPEN_GROUPS = 20_000
# Maximum number of partial aggregates collected to the driver per group.
_FAN_IN = 32


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments of all rows in one pass."""
    return collect_partials(compute_partial_moments(df, []))[()]


def compute_moments_by_key(df: DataFrame, key_col: str) -> defaultdict[object, Moments]:
    """Compute moments grouped by a low-cardinality column in one pass."""
    totals = collect_partials(compute_partial_moments(df, [key_col]))
    return defaultdict(
        Moments.empty, {value: moments for (value,), moments in totals.items()}
    )


def compute_partial_moments(
    df: DataFrame, key_cols: Sequence[str], max_open_groups: int = MAX_OPEN_GROUPS
) -> DataFrame:
    """Run a map-side combine, returning the keys and serialized ``moments`` per group and task."""

    def combine(batches: Batches) -> Iterator[tuple[tuple, Moments]]:
        groups = defaultdict(Moments.empty)
        for batch in batches:
            values = to_matrix(batch, VARIABLES)
            for key, row_indices in _group_indices_by_key(batch, key_cols):
                groups[key] += Moments.of(values.take(row_indices, axis=1))
            if len(groups) >= max_open_groups:
                yield from groups.items()
                groups.clear()
        yield from groups.items()

    return summarise_partitions(
        df.select(*dict.fromkeys([*key_cols, *VARIABLES])),
        lambda batches: _serialize_moments(combine(batches)),
        StructType([df.schema[key_col] for key_col in key_cols]).add(
            "moments", "binary"
        ),
    )


def collect_partials(partials_df: DataFrame) -> defaultdict[tuple, Moments]:
    """Merge the output of `compute_partial_moments` in two stages and collect the totals.

    Intended for a small number of groups, such as folds or months.
    """
    # Salt by partition ID, since a retried task may produce slightly different float values.
    salt = spark_partition_id() % _FAN_IN
    merged_df = summarise_partitions(
        partials_df.repartition(*partials_df.columns[:-1], salt).sortWithinPartitions(
            *partials_df.columns
        ),
        lambda batches: _serialize_moments(merge_sorted_partials(batches)),
        partials_df.schema,
    )
    totals = defaultdict(Moments.empty)
    for *key, serialized in merged_df.collect():
        totals[tuple(key)] += Moments.from_bytes(serialized)
    return totals


def merge_sorted_partials(batches: Batches) -> Iterator[tuple[tuple, Moments]]:
    """Merge a stream of partial moments sorted by key, yielding each key's total."""
    partials = (
        (tuple(key), serialized)
        for batch in batches
        for *key, serialized in zip(*(column.to_pylist() for column in batch.columns))
    )
    for key, group in groupby(partials, itemgetter(0)):
        yield key, Moments.pooled(
            Moments.from_bytes(serialized) for _, serialized in group
        )


def _serialize_moments(groups: Iterator[tuple[tuple, Moments]]) -> Iterator[tuple]:
    return ((*key, moments.to_bytes()) for key, moments in groups)


def _group_indices_by_key(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in a batch with its row indices."""
    row_indices = np.arange(batch.num_rows)
    if not key_cols:
        yield (), row_indices
        return
    table = pa.table(batch.select(list(key_cols))).append_column(
        "position", [row_indices]
    )
    groups = table.group_by(list(key_cols), use_threads=False).aggregate(
        [("position", "list")]
    )
    for *key, group_indices in zip(
        *(groups[name].to_pylist() for name in key_cols), groups["position_list"]
    ):
        yield tuple(key), group_indices.values.to_numpy()
