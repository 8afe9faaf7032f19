"""Jobs that ingest raw reports into stored tables and keep those tables up to date."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stationml.operators.cleaning import clean, rejected
from stationml.operators.splitting import with_split
from stationml.runtime import run_in_parallel, scratch_folder
from stationml.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from stationml.sources.archives import DAMAGED, list_archives, stage_archives
from stationml.sources.outputs import replace_output, write_table
from stationml.sources.tables import BatchedTable, VersionedTable

_LEDGER_SCHEMA = (
    "archive_name string, run string, status string, n_lines bigint, n_clean bigint"
)


def get_monthly_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return a versioned table of clean rows, partitioned by year and month."""
    return VersionedTable(spark, folder, partition_by=("year", "month"))


def ingest_archives(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Write raw reports from valid archives to ``raw``, and list corrupt archives in ``damaged``.

    Returns the raw table as written.
    """
    with scratch_folder(spark, "archives") as staging_dir:
        staged = stage_archives(list_archives(spark, archive_folder), staging_dir)
        damaged_df = (
            staged.verdicts().filter(col("status") == DAMAGED).select("archive_name")
        )
        writers = (
            lambda: write_table(
                staged.reports(), f"{output_folder}/raw", "raw reports"
            ),
            lambda: replace_output(
                damaged_df, f"{output_folder}/damaged", "list of damaged archives"
            ),
        )
        return run_in_parallel(spark, operator.call, writers)[0]


def write_clean_and_quarantine(
    reports: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split raw reports into the ``clean`` and ``quarantine`` tables, and return both as written.

    Raises `RuntimeError` if the output row counts do not add up to the input row count.
    """
    tables = {"clean": clean(reports), "quarantine": rejected(reports)}
    clean_df, quarantined_df = run_in_parallel(
        reports.sparkSession,
        lambda name: write_table(
            tables[name], f"{output_folder}/{name}", f"{name} table"
        ),
        tables,
    )
    n_clean = clean_df.count()
    n_quarantined = quarantined_df.count()
    n_reports = reports.count()
    if n_clean + n_quarantined != n_reports:
        raise RuntimeError(
            f"{n_clean} clean and {n_quarantined} quarantined rows came from {n_reports} reports"
        )
    return clean_df, quarantined_df


def publish_clean_table(
    sources: Mapping[str, DataFrame], folder: str
) -> VersionedTable:
    """Overwrite a table with the clean rows from all sources, adding ``origin`` and ``split``."""
    source_dfs = (
        clean(raw_df).withColumn("origin", lit(origin))
        for origin, raw_df in sources.items()
    )
    split_df = with_split(reduce(DataFrame.unionByName, source_dfs))
    table = get_monthly_table(split_df.sparkSession, folder)
    table.replace(split_df.select("origin", *CLEAN_COLUMNS, "split"))
    return table


class ArchiveLoader:
    """Incrementally loads clean rows from new archives, tracking processed archives in a ledger.

    Each ledger version commits the batch with the same number. The batch is written first, so if
    the job is interrupted between the two writes, readers ignore the uncommitted batch and the
    next run overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._rows = BatchedTable(
            spark, f"{folder}/clean", f"archive_name string, {CLEAN_SCHEMA}"
        )
        self.ledger = VersionedTable(spark, f"{folder}/ledger")
        self.ledger.create(_LEDGER_SCHEMA)

    def clean_rows(self) -> DataFrame:
        """Return the clean rows, including ``archive_name``, from all archives in the ledger."""
        return self._rows.read(last_batch=self.ledger.version())

    def load_new(self, archive_folder: str, run_name: str) -> None:
        """Load the archives that are not in the ledger, and record them under ``run_name``."""
        version = self.ledger.version()
        ledger_df = self.ledger.read(version)
        archives_df = list_archives(self._spark, archive_folder)
        new_archives_df = archives_df.join(
            ledger_df, archives_df["name"] == ledger_df["archive_name"], "left_anti"
        )
        if new_archives_df.isEmpty():
            return
        with scratch_folder(self._spark, "archives") as staging_dir:
            staged = stage_archives(new_archives_df, staging_dir)
            batch_df = self._rows.put(
                clean(staged.reports(), keep=["archive_name"]), version + 1
            )
            counts_df = batch_df.groupBy("archive_name").agg(
                count("*").alias("n_clean")
            )
            entries_df = (
                staged.verdicts().join(counts_df, "archive_name", "left").fillna(0)
            )
            self.ledger.replace(
                ledger_df.unionByName(entries_df.withColumn("run", lit(run_name)))
            )
