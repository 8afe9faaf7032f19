"""Write job output, safely overwriting the output of a previous run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stationml.sources import storage

# Entries that Spark and MLlib write: hidden files, part files, partition and pipeline folders.
_OUTPUT_ENTRIES = "{_*,.*.crc,.*.tmp,part-*,*=*,metadata,stages}"
_LEFTOVERS = (
    "{.*.tmp,.*.crc}"  # left by a write that is interrupted before creating its marker
)
_MARKER = "_KIND"

_WRITERS_PER_CORE = 3
# Never coalesce below this many tasks, since the cluster may still be scaling up at job start.
_UNMERGED_WRITERS = 10_000


def partitioned_writer(
    table: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that partitions the output by the given columns without a shuffle.

    Each task writes its own rows of every partition, so a skewed partition is not left to one task.
    Tasks beyond a few per core are coalesced, so large inputs do not create millions of tiny files.
    """
    if partition_by:
        n_cores = table.sparkSession.sparkContext.defaultParallelism
        table = table.coalesce(max(_WRITERS_PER_CORE * n_cores, _UNMERGED_WRITERS))
    return table.write.partitionBy(*partition_by)


def require_replaceable(spark: SparkSession, folder: str, kind: str) -> None:
    """Raise if the folder contains anything other than previous output of this kind.

    This prevents data loss from a mistyped output path.
    """
    if storage.all_entries_match(spark, folder, _LEFTOVERS):
        return
    existing_kind = output_kind(spark, folder)
    if existing_kind != kind or not storage.all_entries_match(
        spark, folder, _OUTPUT_ENTRIES
    ):
        contents = (
            f"a job's {existing_kind}"
            if existing_kind not in (None, kind)
            else "other data"
        )
        raise FileExistsError(
            f"will not replace {folder} with a job's {kind}: it holds {contents}"
        )


def output_kind(spark: SparkSession, folder: str) -> str | None:
    """Return the output kind recorded in the folder's marker file, or None if it has no marker."""
    marker_path = f"{folder}/{_MARKER}"
    return (
        storage.read_json(spark, marker_path)["kind"]
        if storage.exists(spark, marker_path)
        else None
    )


def mark_output(spark: SparkSession, folder: str, kind: str) -> None:
    """Record the output kind in a marker file, so that a later run can overwrite the folder."""
    if output_kind(spark, folder) != kind:
        storage.create_json(spark, f"{folder}/{_MARKER}", {"kind": kind})


def replace_output(
    table: DataFrame,
    folder: str,
    kind: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write a table, overwriting any previous output of the same kind. Write errors propagate."""
    spark = table.sparkSession
    require_replaceable(spark, folder, kind)
    # Mark a new folder first, so that a rerun can overwrite the partial output of a failed write.
    mode = "overwrite" if output_kind(spark, folder) else "append"
    mark_output(spark, folder, kind)
    writer = partitioned_writer(table, partition_by).format(file_format).mode(mode)
    writer.options(partitionOverwriteMode="static", **options).save(folder)
    mark_output(spark, folder, kind)


def write_table(table: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write a table as Parquet with `replace_output` and read it back."""
    replace_output(table, folder, kind)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
