"""Helpers for small control files, using the same Hadoop file systems and credentials as Spark."""

import json
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def all_entries_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether all direct children match a glob. True for an empty or missing folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return True
    _, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return len(file_system.globStatus(glob_path) or ()) == len(
        file_system.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file into a dict."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write chunks of bytes to a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Move a file using the file system's native rename, overwriting the target."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(source_path),
        file_system.makeQualified(target_path),
        options,
    )


def create_json(
    spark: SparkSession, path: str, content: dict, indent: int | None = 2
) -> None:
    """Atomically create a JSON file. Raise `FileExistsError` if it already exists."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, _write_temp_json(spark, path, content, indent)
    )
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def update_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create or overwrite a JSON file."""
    move_over(spark, _write_temp_json(spark, path, content, indent=2), path)


def _write_temp_json(
    spark: SparkSession, path: str, content: dict, indent: int | None
) -> str:
    temp_path = f"{resolve_hadoop_path(spark, path)[1].getParent().toString()}/.{uuid.uuid4().hex}.tmp"
    write_bytes(spark, temp_path, [json.dumps(content, indent=indent).encode()])
    return temp_path
