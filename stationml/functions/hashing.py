"""Deterministic hash bucketing by row key, reproducible on any engine or cluster."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring

from stationml.functions.times import format_iso_timestamp


def station_key() -> Column:
    """Return the key shared by a station's reports. A null station maps to an empty string."""
    return coalesce("station", lit(""))


def report_key() -> Column:
    """Return the ``station:time`` key shared by duplicates of a report."""
    return concat(station_key(), lit(":"), format_iso_timestamp(col("observed_at")))


def hash_bucket(key: Column, salt: str, n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``salt:key``, modulo ``n_buckets``."""
    digest = md5(concat(lit(f"{salt}:"), key))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )
