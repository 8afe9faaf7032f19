"""Moving between Arrow batches, NumPy matrices and plain rows inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 1_000


def to_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """The named columns of an Arrow batch as doubles, one matrix row per column."""
    matrix = np.empty((len(names), batch.num_rows))
    for index, name in enumerate(names):
        matrix[index] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def summarise_partitions(
    table: DataFrame,
    summarise: Callable[[Batches], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that boils a task's batches down to a few tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for rows in batched(summarise(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return table.mapInArrow(run, struct)
