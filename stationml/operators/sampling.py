"""Deterministic sampling based on row contents, independent of row order and partitioning."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from stationml.runtime import SEED


def with_random_draw(
    df: DataFrame, seed: int = SEED, run_length: int = 10_000
) -> DataFrame:
    """Add ``draw``, an independent, reproducible random 64-bit integer for every row.

    A row hash would give duplicates the same value, and ``rand`` depends on input partitioning
    and order. Instead, duplicates are counted, indexed and hashed with their index. To avoid skew,
    heavily duplicated rows are split into runs of ``run_length`` and repartitioned before indexing.
    """
    columns = df.columns
    copy_count = col("_copies")
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    unskewed_df = counts_df.filter(copy_count <= run_length).withColumn(
        "_first", lit(1).cast("bigint")
    )
    skewed_df = (
        counts_df.filter(copy_count > run_length)
        .withColumn("_first", explode(sequence(lit(1), copy_count, lit(run_length))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *columns
        )
    )
    copy_indices = sequence(
        "_first", least(col("_first") + (run_length - 1), copy_count)
    )
    indexed_df = unskewed_df.unionByName(skewed_df).withColumn(
        "_copy", explode(copy_indices)
    )
    return indexed_df.select(
        *columns, xxhash64(lit(seed), *columns, "_copy").alias("draw")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement.

    Duplicate rows are sampled independently.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    uniform = shiftrightunsigned("draw", 11) / 2**53
    return with_random_draw(df, seed).filter(uniform < fraction).drop("draw")


def generate_poisson_counts(seeds: np.ndarray, num_samples: int) -> np.ndarray:
    """Generate ``num_samples`` Poisson(1) counts per seed using the SplitMix64 generator."""
    steps = np.arange(1, math.ceil(num_samples / 4) + 1, dtype=np.uint64)
    bits = seeds.astype(np.uint64)[:, None] + steps * 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    uniform = (bits ^ (bits >> 31)).view(np.uint16)[:, :num_samples]
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)[
        uniform
    ]
