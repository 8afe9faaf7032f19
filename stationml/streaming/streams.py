"""Helpers for reading streaming sources and starting streaming queries."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationml.sources import storage
from stationml.sources.tables import VersionedTable

# Keep state that grows with the feed, such as previously seen IDs, on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Retain snapshots for this many batches so that in-flight reads of an old version can finish.
_RETAINED_SNAPSHOTS = 30


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a reader for its output. Exiting a ``with`` block stops the query."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its output. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()

    def await_input(self) -> None:
        """Block until the query has picked up input for a micro-batch or has terminated."""
        while self.query.isActive and not self.query.status["isDataAvailable"]:
            time.sleep(0.02)

    def __enter__(self) -> "LiveTable":
        return self

    def __exit__(self, *_: object) -> None:
        self.query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_source_options(files_per_batch))
        .parquet(path)
    )


def file_source_options(files_per_batch: int) -> dict[str, object]:
    """Return file source options. The default maxFileAge skips files a week older than the newest."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def append_to_table(
    stream_df: DataFrame, job_dir: str, name: str, trigger_interval: str | None
) -> LiveTable:
    """Append a stream to the Parquet table ``name`` in ``job_dir`` with exactly-once semantics."""
    table_path = f"{job_dir}/{name}"
    query = (
        _create_stream_writer(stream_df, job_dir, name, trigger_interval)
        .format("parquet")
        .start(table_path)
    )
    return LiveTable(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            table_path
        ),
    )


def get_snapshot_table(spark: SparkSession, job_dir: str, name: str) -> VersionedTable:
    """Return the table ``name`` in ``job_dir``, for a stream that writes a snapshot per batch."""
    return VersionedTable(spark, f"{job_dir}/{name}", keep_last=_RETAINED_SNAPSHOTS)


def for_each_batch(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    job_dir: str,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``on_batch`` with each micro-batch and its ID. A restart may replay a batch."""
    writer = _create_stream_writer(
        stream_df, job_dir, name, trigger_interval
    ).outputMode(output_mode)
    return writer.foreachBatch(on_batch).start()


def _create_stream_writer(
    stream_df: DataFrame, job_dir: str, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_dir = f"{job_dir}/checkpoints/{name}"
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_dir
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless configured otherwise."""
    missing_config = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)
