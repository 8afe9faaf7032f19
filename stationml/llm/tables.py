"""Shared DataFrame helpers for text operators: keys, scratch tables and skew-safe aggregation."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stationml.runtime import scratch_folder

Store = Callable[[DataFrame], DataFrame]

ROW_KEY = "struct<late:boolean,id:bigint,content:bigint>"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key(id_col: str, text_col: str, nulls_last: bool = True) -> Column:
    """Build a document key that sorts by id. Only rows with the same id and text share a key."""
    doc_id = col(id_col).cast("bigint")
    return struct(
        (doc_id.isNull() if nulls_last else doc_id.isNotNull()).alias("late"),
        doc_id.alias("id"),
        xxhash64(text_or_empty(text_col)).alias("content"),
    )


def unused_column_name(table: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with the table's columns."""
    existing = {name.lower() for name in table.columns}
    candidates = (f"{prefix}_{i}" for i in itertools.count())
    return next(name for name in candidates if name not in existing)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a costly ``withColumn`` expression in a generator so filter pushdown cannot copy it."""
    return explode(array(expr))


def write_and_read(table: DataFrame, folder: str) -> DataFrame:
    """Write a table to a new folder as Parquet and read it back."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises tables in shared storage until the context exits."""
    with scratch_folder(spark, purpose) as folder:
        counter = itertools.count()
        yield lambda table: write_and_read(table, f"{folder}/{next(counter)}")


def worker_idle_timeout(
    spark: SparkSession, seconds: int
) -> AbstractContextManager[None]:
    """For the length of a block, end Python workers that stall, so that Spark retries their tasks.

    A session that has chosen a timeout of its own keeps it.
    """
    prefix = "spark.sql.execution.pyspark.udf"
    settings = {
        f"{prefix}.idleTimeoutSeconds": seconds,
        f"{prefix}.killOnIdleTimeout": True,
    }
    return _temporary_conf_defaults(spark, settings)


def bloom_filtered_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Use runtime Bloom filters within the context to drop unmatched join rows before the shuffle.

    Spark builds the filter from the other side, which must be a stored table with a predicate.
    The filter takes 8 MiB at any data size, with a false positive rate of 3% at 8 million keys and
    44% at 32 million. Sizes already set on the session take precedence.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    settings = {
        f"{prefix}.applicationSideScanSizeThreshold": 0,
        # A single task merges the filters of all splits, so skip the filter for larger tables.
        f"{prefix}.creationSideThreshold": "10g",
        f"{prefix}.numBits": 1 << 26,
        f"{prefix}.expectedNumItems": 1 << 24,
        f"{prefix}.maxNumItems": 1 << 24,
    }
    return _temporary_conf_defaults(spark, settings)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, int | str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt values, one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(spark: SparkSession, spread_by: Column | str) -> Column:
    """Return a deterministic salt that spreads a group's rows across the shuffle partitions."""
    return pmod(xxhash64(spread_by), lit(salt_count(spark)))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the named group aggregates to each row, keeping the groups that satisfy ``having``.

    Unlike a window function, this never collects a whole group in one task. Rows are partially
    aggregated before the shuffle, and each group's result is replicated to every salt its rows use.
    The input is scanned twice, so pass a materialised table. Keys must not be null.
    """
    salt_col = unused_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, salt(rows.sparkSession, spread_by))
    groups = salted.groupBy(*keys).agg(
        collect_set(salt_col).alias(salt_col),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn(salt_col, explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join a lookup table with one row per key, salted like `with_group_aggregates`."""
    salt_col = unused_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, salt(rows.sparkSession, spread_by))
    salted_lookup = salted.select(*keys, salt_col).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, salt_col]).drop(salt_col)


def join_dedup_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Join deduplication decisions to documents, matching ``key`` to the decisions' ``doc``.

    Decisions must have a ``kept`` column. Among rows that share a key, it stays true for only one.
    """
    names = [name for name in decisions.columns if name != "doc"]
    prefixes = ("doc", "verdict", "tie", "first")
    key_col, decision_col, tiebreak_col, is_first_col = (
        unused_column_name(docs, prefix) for prefix in prefixes
    )
    packed = decisions.select(
        col("doc").alias(key_col), struct(*names).alias(decision_col)
    )
    columns = {name: col(decision_col)[name] for name in names}
    columns["kept"] &= col(is_first_col)
    # The window and the join share a shuffle and a sort only if the key types match exactly.
    key = key.cast(decisions.schema["doc"].dataType)
    # Hash before the shuffle so that texts are not shuffled unless the caller uses them downstream.
    keyed = docs.withColumns({key_col: key, tiebreak_col: _row_hash(docs)})
    previous_hash = lag(tiebreak_col).over(
        Window.partitionBy(key_col).orderBy(tiebreak_col)
    )
    joined = keyed.withColumn(is_first_col, previous_hash.isNull()).join(
        packed, key_col
    )
    return joined.withColumns(columns).drop(
        key_col, decision_col, tiebreak_col, is_first_col
    )


def _row_hash(table: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for deterministic tie-breaking."""
    names = [
        name
        for name, dtype in table.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*("`" + name.replace("`", "``") + "`" for name in names))
