"""Tests for physical plan properties that determine query performance at scale."""

import re
from collections import Counter

import pytest

from stationml.queries import cleaning, features, scoring, training
from tests.comparing import get_physical_plan

ROW_LEVEL_TRANSFORMS = [
    cleaning.clean_observations,
    cleaning.decode_measurements,
    cleaning.packed_parts,
    features.assemble_features,
    features.assign_folds,
    features.scale_features,
    scoring.batch_score,
    scoring.estimate_missing_temperature,
    scoring.residuals,
    training.linear_regression,
]
AGGREGATE_TRANSFORMS = [
    cleaning.cleaning_funnel,
    cleaning.daily_station_coverage,
    cleaning.quality_code_counts,
    cleaning.station_yield,
    features.feature_quantiles,
    features.feature_stddev,
    scoring.error_by_segment,
    scoring.error_quantiles,
    scoring.model_leaderboard,
    scoring.residual_density,
    scoring.residual_profile,
    scoring.worst_stations,
]


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", ROW_LEVEL_TRANSFORMS)
def test_row_level_transforms_scan_and_score_once_without_shuffle(
    spark, sample_dir, query
):
    counts = Counter(get_plan_operators(query(spark, sample_dir)))
    assert (counts["Scan"], counts["Exchange"]) == (1, 0) and counts[
        "ArrowEvalPython"
    ] <= 1


@pytest.mark.parametrize("query", AGGREGATE_TRANSFORMS)
def test_only_partial_aggregates_are_shuffled(spark, sample_dir, query):
    operators = get_plan_operators(query(spark, sample_dir))
    counts = Counter(operators)
    assert (counts["Scan"], counts["Exchange"]) == (1, 1) and counts[
        "ArrowEvalPython"
    ] <= 1
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


def test_regex_is_evaluated_once_per_string_column(spark, sample_dir):
    assert (
        get_physical_plan(features.train_test_split(spark, sample_dir)).count("RLIKE(")
        == 7
    )
