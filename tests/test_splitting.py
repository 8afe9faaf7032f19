"""Tests for train/test splits, cross-validation folds and random sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from stationml.functions.hashing import station_key
from stationml.operators.cleaning import clean
from stationml.operators.sampling import (
    bernoulli_sample,
    generate_poisson_counts,
    with_random_draw,
)
from stationml.operators.splitting import cached_splits, fold, with_split
from tests import brute_force
from tests.building import (
    SimulatedCrash,
    make_edge_case_reports,
    make_raw_table,
    make_report,
    make_weather_reports,
)
from tests.comparing import assert_same_rows, get_physical_plan, to_records


def test_bucket_and_fold_are_hashes_of_station_and_time(spark):
    clean_df = clean(
        make_raw_table(
            spark,
            [
                *make_weather_reports(200),
                *make_edge_case_reports(),
                make_report(station=None),
            ],
        )
    )
    for row in to_records(with_split(clean_df).withColumn("fold", fold())):
        assert row["bucket"] == brute_force.hash_bucket(
            f"42:{brute_force.build_report_key(row)}"
        )
        assert row["fold"] == brute_force.hash_bucket(
            f"fold:42:{brute_force.build_report_key(row)}", 2
        )
        assert row["split"] == brute_force.split(row)


def test_split_ratio_and_seed_are_configurable(weather_rows):
    rows = to_records(with_split(weather_rows, seed=7, train_buckets=5_000))
    assert Counter(row["split"] for row in rows)["train"] == pytest.approx(450, abs=50)
    assert all(
        row["bucket"]
        == brute_force.hash_bucket(f"7:{brute_force.build_report_key(row)}")
        for row in rows
    )


def test_split_by_station_assigns_one_bucket_per_station(weather_rows):
    station_buckets_df = (
        with_split(weather_rows, station_key()).select("station", "bucket").distinct()
    )
    buckets = dict(station_buckets_df.collect())
    assert len(buckets) == station_buckets_df.count() == 8
    assert all(
        bucket == brute_force.hash_bucket(f"42:{station}")
        for station, bucket in buckets.items()
    )


def test_cached_splits_are_unpersisted_on_error(weather_rows):
    with pytest.raises(SimulatedCrash), cached_splits(weather_rows) as (
        train_df,
        test_df,
    ):
        assert train_df.count() + test_df.count() == 900
        assert "InMemoryRelation" in get_physical_plan(test_df.select("station"))
        raise SimulatedCrash
    assert "InMemoryRelation" not in get_physical_plan(test_df.select("hour"))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(greatest("id", lit(9_999)).alias("id"))
    sample_counts = Counter(row.id for row in bernoulli_sample(df, 0.1).collect())
    assert sample_counts.pop(9_999) == pytest.approx(1_000, abs=120)
    assert sample_counts.total() == len(sample_counts) == pytest.approx(2_000, abs=170)


def test_sample_depends_on_seed_but_not_partitioning(weather_rows):
    sample = to_records(bernoulli_sample(weather_rows, 0.1))
    assert_same_rows(bernoulli_sample(weather_rows.repartition(7, "hour"), 0.1), sample)
    reseeded_sample = to_records(bernoulli_sample(weather_rows, 0.1, seed=1))
    assert sum(row in sample for row in reseeded_sample) < len(sample) / 3


def test_random_draw_distributes_hot_key_across_partitions(spark):
    draws_df = with_random_draw(
        spark.range(8_000).select(lit("hot").alias("key")), run_length=100
    )
    rows = to_records(draws_df.withColumn("task", spark_partition_id()))
    assert len({row["draw"] for row in rows}) == 8_000
    avg_rows_per_task = 8_000 / spark.sparkContext.defaultParallelism
    assert max(Counter(row["task"] for row in rows).values()) <= max(
        3 * avg_rows_per_task, 800
    )


def test_sample_rejects_out_of_range_fraction(weather_rows):
    with pytest.raises(ValueError, match="fraction"):
        bernoulli_sample(weather_rows, 10)


def test_poisson_counts_match_expected_distribution():
    counts = generate_poisson_counts(
        np.random.default_rng(0).integers(-(2**63), 2**63, 2_000), 201
    )
    frequencies = np.bincount(counts.ravel()) / counts.size
    assert frequencies[:5] == pytest.approx(
        [1 / math.e / math.factorial(k) for k in range(5)], abs=3e-3
    )
    assert np.abs(np.corrcoef(counts.T) - np.eye(201)).max() < 0.12
