"""Parquet tables that stay consistent even if a job is interrupted mid-write."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stationml.runtime import create_small_dataframe
from stationml.sources import storage
from stationml.sources.outputs import partitioned_writer


@dataclass(frozen=True)
class BatchedTable:
    """A table that is written incrementally and partitioned by batch ID."""

    spark: SparkSession
    folder: str
    schema: str

    def put(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back. The write is idempotent, so retries add no duplicates."""
        batch_folder = f"{self.folder}/batch={batch_id}"
        rows.write.parquet(batch_folder, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(batch_folder)

    def read(self, last_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``last_batch``."""
        if not storage.exists(self.spark, self.folder):
            return create_small_dataframe(self.spark, [], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.folder
        )
        if last_batch is not None:
            rows = rows.filter(col("batch") <= last_batch)
        return rows.drop("batch")


class VersionedTable:
    """A table with atomic commits, so that a failed job leaves the previous version readable.

    Each write goes to a new subfolder and becomes visible only once a small, numbered manifest
    references it. This gives readers snapshot isolation and lets a job write to the table it is
    reading. Only one writer at a time is supported.

    Previous versions are retained by default. With ``keep_last``, a subfolder written by this
    instance is deleted once none of the last ``keep_last`` versions references it. Subfolders from
    previous runs are never deleted, but `unused_folders` lists those that are safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        keep_last: int | None = None,
    ) -> None:
        self.spark, self.folder = spark, folder
        self._partition_by = partition_by
        self._keep_last = keep_last
        self._last_use: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest version number, starting at 1, or 0 if nothing has been committed."""
        # Versions are contiguous, so an exponential search avoids listing the entire history.
        latest, step = 0, 1
        while step:
            if storage.exists(self.spark, self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes do not affect the result."""
        manifest = self._state(version)
        if not manifest:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["parts"]:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        paths = (f"{self.folder}/{path}" for path in manifest["parts"])
        return reader.parquet(*paths).select(*schema.names)

    def note(self, version: int | None = None) -> dict:
        """Return the metadata committed with the given version, by default the latest."""
        return self._state(version).get("note", {})

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.version():
            self._commit(
                1, StructType.fromDDL(schema) if isinstance(schema, str) else schema, []
            )

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition, such as ``year=2024/month=5/``, to its data folders."""
        folders = defaultdict(list)
        for part in self._state().get("parts", []):
            folders[_parse_partition(part)].append(f"{self.folder}/{part}")
        return dict(folders)

    def unused_folders(self, keep_last: int = 1) -> list[str]:
        """List the data subfolders that none of the last ``keep_last`` versions references.

        The result is only valid while no job is writing to the table.
        """
        latest = self.version()
        retained_versions = range(max(latest - keep_last, 0) + 1, latest + 1)
        referenced = {
            part.split("/")[0]
            for version in retained_versions
            for part in self._state(version)["parts"]
        }
        unreferenced = set(storage.list_names(self.spark, self.folder)) - referenced
        return sorted(
            f"{self.folder}/{name}"
            for name in unreferenced
            if name.startswith("write=")
        )

    def replace(self, rows: DataFrame, metadata: dict | None = None) -> None:
        """Overwrite the entire table with the given rows."""
        self._commit(self.version() + 1, rows.schema, self._write(rows), metadata)

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        version = self.version()
        parts = self._state(version).get("parts", []) + self._write(rows)
        self._commit(version + 1, rows.schema, parts)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        version = self.version()
        new_parts = self._write(rows)
        unchanged_parts = self._parts_outside(
            set(map(_parse_partition, new_parts)), version
        )
        self._commit(version + 1, rows.schema, unchanged_parts + new_parts)

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop the given partitions, identified by the keys that `partitions` returns."""
        version = self.version()
        schema = StructType.fromJson(self._state(version)["schema"])
        self._commit(version + 1, schema, self._parts_outside(partitions, version))

    def _parts_outside(self, partitions: Collection[str], version: int) -> list[str]:
        parts = self._state(version).get("parts", [])
        return [part for part in parts if _parse_partition(part) not in partitions]

    def _write(self, rows: DataFrame) -> list[str]:
        """Write to a new subfolder and return the relative path of each partition written."""
        subfolder = f"write={uuid.uuid4()}"
        partitioned_writer(rows, self._partition_by).parquet(
            f"{self.folder}/{subfolder}"
        )
        self._last_use[subfolder] = 0
        partitions = [""]
        for column in self._partition_by:
            partitions = [
                f"{parent}{child}/"
                for parent in partitions
                for child in storage.list_names(
                    self.spark, f"{self.folder}/{subfolder}/{parent}"
                )
                if child.startswith(f"{column}=")
            ]
        return [f"{subfolder}/{partition}" for partition in partitions]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"

    def _state(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        return (
            storage.read_json(self.spark, self._version_file(version))
            if version
            else {}
        )

    def _commit(
        self,
        version: int,
        schema: StructType,
        parts: list[str],
        metadata: dict | None = None,
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "note": metadata or {},
        }
        storage.create_json(self.spark, self._version_file(version), manifest)
        referenced = {part.split("/")[0] for part in parts}
        for subfolder, last_used_version in list(self._last_use.items()):
            if subfolder in referenced:
                self._last_use[subfolder] = version
            elif self._keep_last and last_used_version <= version - self._keep_last:
                file_system, path = storage.resolve_hadoop_path(
                    self.spark, f"{self.folder}/{subfolder}"
                )
                file_system.delete(path, True)
                del self._last_use[subfolder]


def _parse_partition(part: str) -> str:
    return part.partition("/")[2]
