"""Helpers for the caller's Spark session: work folders, checkpointing, caching and concurrency."""

import gc
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationml.sources import storage

SEED = 42

# Maximum size in bytes of the broadcast side of a join.
MAX_BROADCAST_BYTES = 1 << 26

# The garbage collector can traverse this many objects in a few milliseconds.
_MAX_WALKED_OBJECTS = 10_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stationml-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_work_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> str:
    """Create a uniquely named, empty folder under ``inside`` (by default, the shared folder)."""
    folder = f"{inside or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    storage.make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a temporary work folder and delete it on exit."""
    folder = create_work_folder(spark, purpose, inside)
    try:
        yield folder
    finally:
        file_system, path = storage.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def release_checkpoint(table: DataFrame) -> None:
    """Delete the files written by `checkpoint`. The DataFrame cannot be read afterwards."""
    checkpoint_file = table._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if checkpoint_file.isDefined():
        file_system, path = storage.resolve_hadoop_path(
            table.sparkSession, checkpoint_file.get()
        )
        file_system.delete(path, True)


def release_rdd_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete an RDD's checkpoint files, if any have been written."""
    if checkpoint_file := rdd.getCheckpointFile():
        file_system, path = storage.resolve_hadoop_path(spark, checkpoint_file)
        file_system.delete(path, True)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block and unpersist it on exit, even on error."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def broadcast_if_small(side: DataFrame, size: int | None) -> DataFrame:
    """Hint a broadcast join, or a sort-merge join if ``size`` exceeds `MAX_BROADCAST_BYTES`.

    In the sort-merge join, adaptive query execution splits skewed partitions, but only if no
    aggregate feeds the join directly.
    """
    return side.hint("broadcast" if (size or 0) <= MAX_BROADCAST_BYTES else "merge")


def compute_task_count(spark: SparkSession, amount: int, least: int, most: int) -> int:
    """Return the number of tasks for ``amount`` rows or bytes.

    Targets one task per core, adjusted to keep the task size between ``least`` and ``most``.
    """
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(max(min(amount / least, cores), amount / most, 1))


def run_in_parallel[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Tree fitting is a long sequence of short stages. Running several fits concurrently keeps the
    executors busy while each fit waits for its next stage to be scheduled.
    """
    with ThreadPoolExecutor(at_once) as pool:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def freeze_worker_gc() -> None:
    """In a task, exempt what its Python worker has loaded so far from garbage collection.

    A worker collects after every task, and walking its modules can take longer than the task.
    """
    if len(gc.get_objects()) > _MAX_WALKED_OBJECTS:
        gc.collect()
        gc.freeze()


class SharedResultCache:
    """Thread-safe cache shared across jobs. The first caller computes a value while others wait."""

    def __init__(self) -> None:
        self._results: dict = {}
        self._computing: dict[Hashable, threading.Lock] = {}

    def get[Result](self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result for a key, computing it on a cache miss.

        Failures are not cached, so the next caller retries.
        """
        with self._computing.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
        return self._results[key]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per model or feature."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
