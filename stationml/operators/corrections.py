"""Deduplicate feed messages and upsert their revisions into the clean rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, struct

from stationml.batches import Batches
from stationml.operators.cleaning import (
    all_of,
    column_checks,
    with_calendar,
    with_readings,
)
from stationml.runtime import broadcast_if_small
from stationml.schema import (
    CLEAN_COLUMNS,
    COORDINATES,
    RAW_COLUMNS,
    REPORT_KEY,
    require_columns,
)

# Sort key that orders messages from oldest to latest.
MESSAGE_ORDER = ("received_at", "message_id")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` with no watermark. On a stream this keeps every id in state."""
    if messages.isStreaming:
        # Spark only deduplicates map-side for batch DataFrames. Without this step, every copy of a
        # heavily redelivered message would be shuffled to a single task.
        messages = messages.mapInArrow(_deduplicate_within_batches, messages.schema)
    return messages.dropDuplicates(["message_id"])


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns.

    Uses an aggregate instead of a window, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def with_default_revision_columns(df: DataFrame) -> DataFrame:
    """Convert clean rows to the `get_latest_revisions` schema, with null message metadata."""
    return df.select(
        *CLEAN_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("received_at"),
        lit(None).cast("bigint").alias("message_id"),
        lit(False).alias("retracted"),
    )


def get_latest_revisions(messages: DataFrame) -> DataFrame:
    """Return the latest decoded message per report key, skipping those with an invalid timestamp.

    A message that fails cleaning is marked ``retracted`` and soft-deletes its report. Retractions
    are kept as tombstones so that redelivering an older message cannot restore the report.
    """
    require_columns(messages, [*MESSAGE_ORDER, *RAW_COLUMNS])
    decoded_df = (
        with_readings(with_calendar(messages))
        .filter(isnotnull("observed_at"))
        .withColumn("retracted", ~all_of(column_checks().values()))
        .withColumns({name: col(name).cast("float") for name in COORDINATES})
        .select(*CLEAN_COLUMNS, *MESSAGE_ORDER, "retracted")
    )
    return get_latest_by_key(decoded_df, REPORT_KEY, MESSAGE_ORDER)


def estimate_key_bytes() -> Column:
    """Return an aggregate that estimates the size in bytes of a hash table of the report keys."""
    return F.sum(octet_length("station") + 80)


def apply_revisions(
    stored_df: DataFrame, revisions: DataFrame, revision_bytes: int
) -> DataFrame:
    """Upsert revisions, replacing all rows of each revised report with its latest message.

    Other rows are unchanged. The operation is idempotent and independent of revision order.

    ``revision_bytes`` is `estimate_key_bytes` over the revisions. A small key set is broadcast to
    avoid shuffling the stored rows. Otherwise both sides are shuffled, so pass materialised
    revisions.
    """
    is_from_message = isnotnull("message_id")
    latest_df = get_latest_by_key(
        stored_df.filter(is_from_message).unionByName(revisions),
        REPORT_KEY,
        MESSAGE_ORDER,
    )
    revised_keys_df = broadcast_if_small(revisions.select(*REPORT_KEY), revision_bytes)
    unchanged_df = stored_df.filter(~is_from_message).join(
        revised_keys_df, list(REPORT_KEY), "left_anti"
    )
    return unchanged_df.unionByName(latest_df)


def get_active_reports(stored_df: DataFrame) -> DataFrame:
    """Return the clean columns and ``message_id`` of the rows that are not retracted."""
    return stored_df.filter(~col("retracted")).select(*CLEAN_COLUMNS, "message_id")
