"""Streaming ingestion of CSV files and the report feed into clean tables."""

from pyspark.sql import DataFrame, SparkSession

from stationml.operators.cleaning import clean, rejected
from stationml.operators.corrections import deduplicate_messages
from stationml.sources.csv_folder import text_of_arrivals
from stationml.sources.csv_text import parse_reports
from stationml.sources.files import BINARY_FILE_SCHEMA, FileSet
from stationml.sources.text_blocks import CSV_SUFFIXES
from stationml.streaming.streams import (
    LiveTable,
    append_to_table,
    file_source_options,
    state_on_disk,
)


def start_file_ingest(
    spark: SparkSession,
    input_folder: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = 100_000,
) -> LiveTable:
    """Watch a folder for station CSV files and append their cleaned rows to the ``clean`` table.

    As with any CSV folder, each file is parsed using its own header. Files must appear atomically:
    prefix their names with ``.`` or ``_`` until they are fully written.
    """
    files = FileSet.at(spark, input_folder, CSV_SUFFIXES)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**files.options, **file_source_options(files_per_batch))
        .load(files.glob)
    )
    clean_df = clean(
        parse_reports(text_of_arrivals(files.as_listing(file_stream))),
        keep=["file_name"],
    )
    return append_to_table(clean_df, folder, "clean", every)


def start_feed_cleaning(
    messages: DataFrame, folder: str, every: str | None = None
) -> tuple[LiveTable, LiveTable]:
    """Route deduplicated messages to ``clean`` or, with a rejection reason, to ``quarantine``.

    Each table has its own query, whose deduplication state holds only that table's message IDs.
    """
    passthrough_columns = ["message_id", "received_at"]
    valid_df, rejected_df = (
        deduplicate_messages(transform(messages, passthrough_columns))
        for transform in (clean, rejected)
    )
    with state_on_disk(messages.sparkSession):
        return (
            append_to_table(valid_df, folder, "clean", every),
            append_to_table(rejected_df, folder, "quarantine", every),
        )
