"""Read gzipped tar archives of station files by streaming them inside Spark tasks.

Gzip is not splittable, so each archive is decompressed once, by a single task, without being loaded
into memory. Its integrity can only be verified at the end of the stream. Output is therefore staged
first, as line blocks in a staging table or as temporary files, and is used only if the whole
archive is valid.
"""

import gzip
import hashlib
import math
import tarfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import PurePosixPath
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationml.batches import Batches, summarise_partitions
from stationml.runtime import (
    broadcast_if_small,
    checkpoint,
    create_small_dataframe,
    compute_task_count,
    create_work_folder,
)
from stationml.sources import storage
from stationml.sources.csv_text import (
    BLOCK_SCHEMA,
    CsvText,
    blocks_in_rows,
    parse_reports,
)
from stationml.sources.files import (
    BUFFER_BYTES,
    LISTING_SCHEMA,
    FileAccess,
    FileSet,
    contained_path,
)
from stationml.sources.text_blocks import CSV_SUFFIXES, GZIP_ERRORS, Block, cut_blocks

OK, DAMAGED = "ok", "damaged"
_ARCHIVE_ERRORS = (tarfile.TarError, *GZIP_ERRORS)

# The gzip trailer holds the CRC-32 and the length of the uncompressed data.
_GZIP_TRAILER_BYTES = 8

_LINEAGE_COLUMNS = ("archive_name", "member_path")
# A staged row is either a block of a member (null status) or an archive's status row.
_STAGED_SCHEMA = f"""
    archive_name string, member_path string, member int, {BLOCK_SCHEMA},
    status string, n_lines bigint, unreadable array<int>
"""
_STAGED_BATCH_BYTES = 1 << 22
_STAGED_GROUP_BYTES = 1 << 24
_TASKS_PER_STRIPE = 1_000


@dataclass(frozen=True)
class StagedArchives:
    """Archives decompressed into a staging table that can be parsed in parallel."""

    staged: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each archive's ``status`` (ok or damaged) and raw report count, ``n_lines``."""
        return self.staged.where("status IS NOT NULL").select(
            "archive_name", "status", "n_lines"
        )

    def reports(self) -> DataFrame:
        """Parse raw reports from CSV members, skipping damaged archives and corrupt gzip members.

        Rows have ``archive_name``, ``member_path`` and the columns of `parse_reports`.
        """
        is_damaged = col("status") == DAMAGED
        failures = self.staged.where(is_damaged | (F.size("unreadable") > 0)).select(
            col("archive_name").alias("faulty"), "status", "unreadable"
        )
        row_bytes = octet_length("faulty") + 4 * F.size("unreadable") + 80
        (estimated_bytes,) = failures.agg(F.sum(row_bytes)).first()
        is_corrupt = (col("archive_name") == col("faulty")) & (
            is_damaged | array_contains("unreadable", col("member"))
        )
        blocks = self.staged.where("status IS NULL").select(
            *_LINEAGE_COLUMNS, "member", *Block._fields
        )
        valid_blocks = blocks.join(
            broadcast_if_small(failures, estimated_bytes), is_corrupt, "left_anti"
        )
        return parse_reports(
            CsvText(
                _LINEAGE_COLUMNS,
                [(valid_blocks, partial(blocks_in_rows, _LINEAGE_COLUMNS))],
            )
        )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the archives at a path: all files, even empty ones, except marker and temp files."""
    files = FileSet.at(spark, path)
    contents = files.contents()
    hidden = create_small_dataframe(
        spark, replace(files, suffixes=[".tar.gz"]).hidden(), LISTING_SCHEMA
    )
    return checkpoint(
        contents.drop("content").union(files.empty(contents)).union(hidden)
    )


def read_archive_checksums(archives: DataFrame) -> DataFrame:
    """Return each listed archive's name, size and checksum, reading only its gzip trailer."""
    schema = "name string, size bigint, checksum binary"
    return summarise_partitions(
        archives, partial(_for_each_archive, _read_gzip_trailer), schema
    )


def stage_archives(archives: DataFrame, folder: str) -> StagedArchives:
    """Eagerly decompress the listed archives into a staging table in an empty folder."""
    schema = StructType.fromDDL(_STAGED_SCHEMA)
    staged_df = repartition_by_size(archives).mapInArrow(
        partial(_stage_batches, to_arrow_schema(schema)), schema
    )
    # Small row groups let Spark split even a single archive's file across many tasks.
    staged_df.write.option("parquet.block.size", _STAGED_GROUP_BYTES).parquet(
        f"{folder}/blocks"
    )
    return StagedArchives(
        archives.sparkSession.read.schema(schema).parquet(f"{folder}/blocks")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stage a path's archives in the shared work folder and return `StagedArchives.reports`."""
    return stage_archives(
        list_archives(spark, path), create_work_folder(spark, "archives")
    ).reports()


def extract_archives(spark: SparkSession, path: str, output_folder: str) -> DataFrame:
    """Eagerly extract each archive into a subfolder named after it and return a file manifest.

    Only regular files are written, and never outside that subfolder. For duplicate paths the last
    member is kept, and a file whose path conflicts with a folder is skipped. A damaged archive
    produces no files and one manifest row with an empty ``member_path``.
    """
    extract = partial(_extract_archive, storage.qualify_path(spark, output_folder))
    manifest = summarise_partitions(
        repartition_by_size(list_archives(spark, path)),
        partial(_for_each_archive, extract),
        "archive_name string, member_path string, status string, size_bytes bigint, sha256 string",
    )
    return checkpoint(manifest)


def repartition_by_size(archives: DataFrame) -> DataFrame:
    """Repartition a listing to balance bytes per task. A very large archive gets its own task."""
    total_bytes = archives.agg(F.sum("size")).first()[0] or 1
    n_tasks = compute_task_count(
        archives.sparkSession, total_bytes, least=1 << 17, most=1 << 24
    )
    # Compute running totals per hash bucket (stripe), so no task has to sort the whole listing.
    n_buckets = math.ceil(n_tasks / _TASKS_PER_STRIPE)
    bucket = pmod(xxhash64("name"), lit(n_buckets))
    running_bytes = F.sum("size").over(
        Window.partitionBy(bucket).orderBy(desc("size"), "name")
    )
    relative_offset = bucket / n_buckets + (running_bytes - col("size")) / total_bytes
    assigned_df = archives.withColumn(
        "task", (floor(relative_offset * n_tasks) % n_tasks).cast("int")
    )
    return assigned_df.repartitionById(n_tasks, "task").drop("task")


def _for_each_archive(
    work: Callable[[FileAccess, dict], Iterable], batches: Batches
) -> Iterator:
    access = FileAccess()
    for batch in batches:
        for archive in batch.to_pylist():
            yield from work(access, archive)


class _StrictHeader(tarfile.TarInfo):
    """A ``TarInfo`` that raises on a missing or corrupt header, which ``tarfile`` treats as EOF."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


def _members(
    access: FileAccess, archive: dict
) -> Iterator[tuple[int, tarfile.TarInfo, BinaryIO]]:
    """Yield each regular member's index, header and content. Raise if the archive is damaged."""
    options = {"tarinfo": _StrictHeader, "encoding": "utf-8", "errors": "replace"}
    with (
        access.open(archive["path"]) as compressed,
        gzip.open(compressed) as decompressed,
        tarfile.TarFile(fileobj=decompressed, **options) as tar,
    ):
        for index, member in enumerate(iter(tar.next, None)):
            if member.isreg():
                yield index, member, tar.extractfile(member)
            tar.members.clear()
        while decompressed.read(BUFFER_BYTES):
            pass


def _read_member_blocks(member: tarfile.TarInfo, content: BinaryIO) -> Iterable[Block]:
    if not member.name.endswith(CSV_SUFFIXES):
        return ()
    return cut_blocks(gzip.open(content) if member.name.endswith(".gz") else content)


def _read_gzip_trailer(access: FileAccess, archive: dict) -> Iterator[tuple]:
    with access.open(archive["path"]) as compressed:
        compressed.seek(max(archive["size"] - _GZIP_TRAILER_BYTES, 0))
        yield archive["name"], archive["size"], compressed.read(_GZIP_TRAILER_BYTES)


def _decompress_archive(access: FileAccess, archive: dict) -> Iterator[dict]:
    """Yield an archive's staging rows: one per block, followed by a status row."""
    archive_lineage = {"archive_name": archive["name"]}
    n_lines = 0
    unreadable = []
    try:
        for index, member, content in _members(access, archive):
            member_lineage, member_lines = (
                archive_lineage | {"member_path": member.name, "member": index},
                0,
            )
            try:
                for block in _read_member_blocks(member, content):
                    member_lines += block.count_lines()
                    yield member_lineage | block._asdict()
            except GZIP_ERRORS:
                # If the archive itself is corrupt, reading further raises the error again.
                unreadable.append(index)
            else:
                n_lines += member_lines
    except _ARCHIVE_ERRORS:
        yield archive_lineage | {"status": DAMAGED, "n_lines": 0, "unreadable": []}
    else:
        yield archive_lineage | {
            "status": OK,
            "n_lines": n_lines,
            "unreadable": unreadable,
        }


def _stage_batches(schema: pa.Schema, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for row in _for_each_archive(_decompress_archive, batches):
        rows.append(row)
        buffered_bytes += len(row.get("header", "")) + len(row.get("text", b""))
        if buffered_bytes >= _STAGED_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


class _HashingReader:
    """A stream wrapper that computes the SHA-256 of the bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        chunk = self._stream.read(size)
        self.digest.update(chunk)
        return chunk


def _extract_archive(
    output_folder: str, access: FileAccess, archive: dict
) -> Iterator[tuple]:
    with access.drafts(output_folder) as temp_folder:
        latest_by_path = {}
        try:
            for index, member, content in _members(access, archive):
                if path := contained_path(member.name):
                    reader = _HashingReader(content)
                    access.write(f"{temp_folder}/{index}", reader)
                    latest_by_path[path] = (
                        index,
                        member.name,
                        member.size,
                        reader.digest.hexdigest(),
                    )
        except _ARCHIVE_ERRORS:
            yield archive["name"], "", DAMAGED, None, None
            return
        subfolders = {
            str(parent)
            for path in latest_by_path
            for parent in PurePosixPath(path).parents
        }
        for path in latest_by_path.keys() - subfolders:
            index, member_name, size, digest = latest_by_path[path]
            access.move(
                f"{temp_folder}/{index}", f"{output_folder}/{archive['name']}/{path}"
            )
            yield archive["name"], member_name, OK, size, digest
