"""Random sampling for tree training. Matches MLlib, so a seed produces the same model in both."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession


def sample_for_thresholds(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a fraction of the rows for computing bin edges."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    state = _xorshift_step(_hash_seeds(np.array([seed], np.int64)))
    sample = df._jdf.javaRDD().sample(False, fraction, int(state.astype(np.int32)[0]))
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def bootstrap(spark: SparkSession, partitions: int, places: int, seed: int) -> RDD:
    """Sample with replacement from at least ``places`` indices per partition, as sorted arrays."""
    jsc = spark.sparkContext._jsc
    jvm = spark.sparkContext._jvm
    # Only the Java stratified sampling API can sample with replacement. Passing just the low byte
    # of each index is several times faster, and safe as no sample skips 255 consecutive indices.
    low_bytes = jsc.parallelize([0], 1).cartesian(
        jsc.sc().range(0, 256, 1, 1).toJavaRDD()
    )
    repetitions = (
        jsc.sc().range(0, partitions * -(-places // 256), 1, partitions).toJavaRDD()
    )
    stratum = repetitions.cartesian(jsc.parallelize(low_bytes.collect(), 1)).values()
    sample = (
        jvm.JavaPairRDD.fromJavaRDD(stratum)
        .sampleByKey(True, {0: 1.0}, seed + 1)
        .values()
    )

    def decode_indices(batches: Iterator[list[int]]) -> Iterator[np.ndarray]:
        last_index = 0
        for batch in batches:
            deltas = np.diff(
                np.frombuffer(bytes(batch), np.uint8),
                prepend=np.uint8(last_index % 256),
            )
            indices = last_index + deltas.cumsum(dtype=np.int64)
            last_index = int(indices[-1])
            yield indices

    batches = RDD(
        jvm.SerDeUtil.javaToPython(sample), spark.sparkContext, CPickleSerializer()
    )
    return batches.mapPartitions(decode_indices)


def sample_feature_subsets(
    seed: int, start: int, count: int, num_features: int, subset_size: int
) -> np.ndarray:
    """Sample ``count`` feature subsets, one per row, skipping the first ``start`` for this seed."""
    subsets = np.tile(np.arange(subset_size, dtype=np.int8), (count, 1))
    if subset_size == num_features:
        return subsets
    state = _hash_seeds(_java_random_longs(seed, start, count))
    for feature in range(subset_size, num_features):
        high_bits = _xorshift_step(state)
        state = _xorshift_step(high_bits)
        uniform = ((high_bits % 2**26 << 27) + state % 2**27) / 2**53
        slots = (uniform * (feature + 1)).astype(int)
        subsets[slots < subset_size, slots[slots < subset_size]] = feature
    return subsets


def get_tree_queue_order(spark: SparkSession, tree_ids: Sequence[int]) -> list[int]:
    """Return the order in which trees enqueue new nodes for feature sampling (Scala map order)."""
    if len(tree_ids) == 1:
        return list(tree_ids)
    scala_map = spark.sparkContext._jvm.scala.collection.mutable.HashMap()
    for tree_id in tree_ids:
        scala_map.update(tree_id, tree_id)
    return list(map(int, scala_map.toMap(None).keysIterator().mkString(" ").split()))


def _java_random_longs(seed: int, start: int, count: int) -> np.ndarray:
    """Return ``count`` values of ``java.util.Random.nextLong``, skipping the first ``start``."""
    multiplier = 0x5DEECE66D
    increment = 11
    modulus = 2**48
    skip_multiplier = pow(multiplier, 2 * start, modulus * (multiplier - 1))
    state = (
        skip_multiplier * (seed ^ multiplier)
        + (skip_multiplier - 1) // (multiplier - 1) * increment
    ) % modulus
    powers = np.full(2 * count, multiplier, np.uint64).cumprod()
    states = powers * state + (powers.cumsum() - powers + 1) * increment
    halves = (states >> 16).astype(np.int32).astype(np.int64)
    return (halves[::2] << 32) + halves[1::2]


def _hash_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive each seed's initial xorshift state from two MurmurHash3 digests of its bytes."""
    words = seeds.astype(">i8").view("<u4").reshape(-1, 2).T * np.uint32(0xCC9E2D51)

    def murmur3_hash(digest: np.ndarray) -> np.ndarray:
        for word in words:
            digest = digest ^ (word << 15 | word >> 17) * 0x1B873593
            digest = (digest << 13 | digest >> 19) * 5 + 0xE6546B64
        digest = digest ^ 8
        for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            digest = (digest ^ digest >> shift) * multiplier
        return digest

    low_bits = murmur3_hash(np.full(len(seeds), 0x3C074A61, np.uint32))
    return murmur3_hash(low_bits).astype(np.uint64) << 32 | low_bits


def _xorshift_step(state: np.ndarray) -> np.ndarray:
    state = state ^ state << 21
    state = state ^ state >> 35
    return state ^ state << 4
