"""Unpivot rows from wide to long format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per mapping of names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
