"""A merge-on-read clean table whose update cost scales with the size of the corrections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from stationml.operators.cleaning import clean
from stationml.operators.corrections import (
    MESSAGE_ORDER,
    apply_revisions,
    with_default_revision_columns,
    get_active_reports,
    estimate_key_bytes,
    get_latest_by_key,
    get_latest_revisions,
)
from stationml.schema import REPORT_KEY
from stationml.sources import storage
from stationml.sources.tables import VersionedTable

_MONTH = ("year", "month")

# Compact a partition once its pending revisions exceed both this fraction of its base size and
# this many bytes.
COMPACT_SHARE = 0.1
COMPACT_BYTES = 1 << 22
# Consolidate a partition's pending revisions once they span more than this many folders.
MAX_PIECES = 32


class RevisableTable:
    """A table partitioned by month, with clean rows in ``base`` and revisions in ``pending``.

    Merges append revisions, which are applied on read. Applying a revision is idempotent, so a job
    can safely be interrupted between any two steps. Files of replaced partitions become eligible
    for cleanup by `VersionedTable` after ``keep_last`` versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_last: int | None = 10
    ) -> None:
        self._spark = spark
        self.base = VersionedTable(spark, f"{folder}/base", _MONTH, keep_last)
        self.pending = VersionedTable(spark, f"{folder}/pending", _MONTH, keep_last)

    def load(self, reports: DataFrame) -> None:
        """Clean raw reports and initialize the table with them."""
        rows = with_default_revision_columns(clean(reports))
        self.pending.create(rows.schema)
        self.base.replace(rows)

    def read(self) -> DataFrame:
        """Return the current version of each active report: clean columns and ``message_id``."""
        return get_active_reports(self._revised())

    def merge(self, messages: DataFrame) -> None:
        """Atomically upsert or delete reports based on the latest message for each report.

        Merging is idempotent and independent of message order.
        """
        self.pending.append(get_latest_revisions(messages).hint("rebalance", *_MONTH))
        base_partitions = self.base.partitions()
        pending_partitions = self.pending.partitions()
        pending_bytes = {
            month: self._bytes(folders) for month, folders in pending_partitions.items()
        }
        months_to_compact = [
            month
            for month, size in pending_bytes.items()
            if size > COMPACT_BYTES
            and size > COMPACT_SHARE * self._bytes(base_partitions.get(month, []))
        ]
        self.compact(months_to_compact)
        if fragmented_months := {
            month
            for month in pending_partitions
            if len(pending_partitions[month]) > MAX_PIECES
        } - set(months_to_compact):
            revisions_df = _filter_by_months(self.pending.read(), fragmented_months)
            self.pending.replace_partitions(
                get_latest_by_key(revisions_df, REPORT_KEY, MESSAGE_ORDER)
            )

    def compact(self, months: Collection[str] | None = None) -> None:
        """Merge pending revisions into the base table for the given partitions (default: all)."""
        months = list(self.pending.partitions()) if months is None else months
        if months:
            self.base.replace_partitions(self._revised(months))
            self.pending.drop_partitions(months)

    def _revised(self, months: Collection[str] | None = None) -> DataFrame:
        # Read pending before base: if a compaction runs in between, revisions are applied twice
        # rather than lost.
        revisions_df = _filter_by_months(self.pending.read(), months)
        base_df = _filter_by_months(self.base.read(), months)
        (key_bytes,) = revisions_df.agg(estimate_key_bytes()).first()
        return (
            apply_revisions(base_df, revisions_df, key_bytes) if key_bytes else base_df
        )

    def _bytes(self, folders: list[str]) -> int:
        return sum(storage.total_bytes(self._spark, folder) for folder in folders)


def _filter_by_months(rows: DataFrame, months: Collection[str] | None) -> DataFrame:
    partition_path = format_string("year=%d/month=%d/", *_MONTH)
    return rows if months is None else rows.filter(partition_path.isin(*months))
