"""Streaming jobs that monitor feed data quality and model accuracy.

Both are running aggregates that grow with the time range covered rather than with message volume,
so each batch writes the full result in complete output mode.
"""

from pyspark.sql import DataFrame

from stationml.models.records import Model
from stationml.operators.cleaning import clean
from stationml.operators.corrections import deduplicate_messages
from stationml.operators.evaluation import accuracy_by_day
from stationml.operators.quality import faults_by_hour
from stationml.operators.scoring import with_prediction
from stationml.schema import LABEL
from stationml.streaming.streams import (
    LiveTable,
    for_each_batch,
    get_snapshot_table,
    state_on_disk,
)


def start_quality_monitor(
    messages: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain counts of invalid measurements per arrival hour in the ``faults`` table."""
    return _start_snapshot_sink(faults_by_hour(messages), folder, "faults", every)


def start_error_monitor(
    messages: DataFrame, model: Model | None, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the model's accuracy per observation day in the ``errors`` table.

    Redelivered messages are deduplicated, and late messages update the day they were observed.
    """
    scored_df = with_prediction(clean(messages, keep=["message_id"]), model)
    deduplicated_df = deduplicate_messages(
        scored_df.select("message_id", "observed_at", LABEL, "prediction")
    )
    with state_on_disk(messages.sparkSession):
        return _start_snapshot_sink(
            accuracy_by_day(deduplicated_df), folder, "errors", every
        )


def _start_snapshot_sink(
    aggregated_df: DataFrame, folder: str, table_name: str, every: str | None
) -> LiveTable:
    table = get_snapshot_table(aggregated_df.sparkSession, folder, table_name)
    table.create(aggregated_df.schema)

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)

    return LiveTable(
        for_each_batch(
            aggregated_df, write_snapshot, folder, table_name, every, "complete"
        ),
        table.read,
    )
