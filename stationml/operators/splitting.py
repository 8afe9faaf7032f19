"""Deterministic training, test and validation splits that are reproducible on any cluster.

Even with a seed, ``randomSplit`` depends on input partitioning. Assigning splits by key hash needs
no shuffle, is stable across task retries and as data is added, and prevents duplicate reports from
leaking across splits.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    lit,
    stddev_samp,
    when,
)

from stationml.functions.hashing import hash_bucket, report_key
from stationml.runtime import SEED, cached, create_small_dataframe
from stationml.schema import LABEL

TRAIN, TEST = "train", "test"
FIT, VALIDATION = "fit", "validation"

BUCKETS = 10_000
TRAIN_BUCKETS = 7_000
FIT_BUCKETS = 5_250
FOLDS = 2


def with_split(
    rows: DataFrame,
    key: Column | None = None,
    seed: int = SEED,
    train_buckets: int = TRAIN_BUCKETS,
) -> DataFrame:
    """Add ``bucket`` and ``split``: by default ``train`` for about 70% of keys, otherwise ``test``.

    The key defaults to station and time. Pass `station_key()` to hold out whole stations.
    """
    bucket = hash_bucket(report_key() if key is None else key, str(seed), BUCKETS)
    split = when(col("bucket") < train_buckets, TRAIN).otherwise(TEST)
    split_with_metadata = split.alias(
        "split", metadata={"train_share": train_buckets / BUCKETS}
    )
    return rows.withColumn("bucket", bucket).withColumn("split", split_with_metadata)


def get_target_train_fraction(rows: DataFrame) -> float | None:
    """Return the target training fraction recorded by `with_split`, or None if there is none."""
    return rows.schema["split"].metadata.get("train_share")


def get_training_set(rows: DataFrame) -> DataFrame:
    """Return the training rows of the default split."""
    return with_split(rows).filter(col("bucket") < TRAIN_BUCKETS)


def get_test_set(rows: DataFrame) -> DataFrame:
    """Return the test rows of the default split."""
    return with_split(rows).filter(col("bucket") >= TRAIN_BUCKETS)


def fold(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return each row's zero-based cross-validation fold index, independent of its split."""
    return hash_bucket(report_key(), f"fold:{seed}", num_folds)


def fold_names(num_folds: int = FOLDS) -> list[str]:
    """Return the fold names that `fold_assignment` assigns to training rows."""
    return [f"fold_{index}" for index in range(num_folds)]


def fold_assignment(num_folds: int = FOLDS) -> Column:
    """Assign rows to ``fold_0``, ``fold_1``, etc., or ``test``. Requires a ``split`` column."""
    fold_name = concat(lit("fold_"), fold(num_folds).cast("string"))
    return when(col("split") == TRAIN, fold_name).otherwise(TEST)


def holdout_assignment() -> Column:
    """Assign rows to ``fit`` or ``validation`` (3:1), or ``test``. Requires the default split."""
    return (
        when(col("split") == TEST, TEST)
        .when(col("bucket") < FIT_BUCKETS, FIT)
        .otherwise(VALIDATION)
    )


@contextmanager
def cached_splits(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the training and test sets from a shared cache, so cleaning runs only once.

    Within the context, `get_training_set` and `get_test_set` on the same rows also use the cache.
    """
    with cached(with_split(rows)) as split_df:
        yield split_df.filter(col("split") == TRAIN), split_df.filter(
            col("split") == TEST
        )


def describe_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Eagerly compute the row count, station count and temperature statistics of each split."""
    summary_df = (
        train_df.unionByName(test_df)
        .groupBy("split")
        .agg(count("*"), count_distinct("station"), avg(LABEL), stddev_samp(LABEL))
    )
    split_stats = {TRAIN: (0, 0, None, None), TEST: (0, 0, None, None)}
    split_stats.update((row[0], row[1:]) for row in summary_df.collect())
    total = sum(n for n, *_ in split_stats.values())
    return create_small_dataframe(
        train_df.sparkSession,
        (
            (name, n, n / total if total else None, *rest)
            for name, (n, *rest) in split_stats.items()
        ),
        "split string, n bigint, share double, n_stations bigint,"
        " mean_temperature double, stddev_temperature double",
    )
