"""Tests for source mixing: target sizes against a Python reference, and sampling properties."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from stationml.llm.mixing import mix_sources, explode_copies, build_cyclic_weights
from stationml.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, to_records
from tests.llm.texts import make_documents

SOURCE_COUNTS = {"Zulu": 3_000, "alpha": 300, "rare": 4, "é": 1, None: 500}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    rows = [
        (i, "w " * rng.choice((4, 9, 36, 64)), name) for i, name in enumerate(sources)
    ]
    rows += [
        (None, None, "blank"),
        (-1, "", "Zulu"),
        (-2, "w " * 3_000, "Zulu"),
        rows[0],
    ]
    rows_with_conflicts = [(*row, "x", 1) for row in rows]
    return make_documents(
        spark, rows_with_conflicts, ", source string, size string, plan_0 int"
    )


@pytest.fixture(scope="module")
def weights(docs):
    return build_cyclic_weights(docs, (1, 2, 3))


@pytest.fixture(scope="module")
def mixed(docs, weights):
    return mix_sources(docs, weights)


def group_by_source(df):
    rows_by_source = defaultdict(list)
    for row in to_records(df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def capped_shares(sizes, weights):
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    expected = {"Zulu": 1, "alpha": 2, "blank": 3, "rare": 1, "é": 2, None: 3}
    assert dict(weights.collect()) == expected


def test_sampled_size_is_within_half_a_document_of_capped_target(mixed, weights):
    rows_by_source = group_by_source(mixed)
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    targets = capped_shares(sizes, dict(weights.collect()))
    assert sum(map(len, rows_by_source.values())) == sum(SOURCE_COUNTS.values()) + 4
    for name, rows in rows_by_source.items():
        min_copies = targets[name] // (sizes[name] or 1)
        for row in rows:
            assert row["size"] == len((row["text"] or "").split())
            assert (row["source_size"], row["plan_0"]) == (sizes[name], 1)
            assert row["target"] == pytest.approx(targets[name])
            assert min_copies <= row["copies"] <= min(min_copies + 1, 3)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        max_doc_size = max(row["size"] for row in rows if row["doc_id"] != -2)
        assert abs(sampled_size - targets[name]) <= max_doc_size / 2


def test_sampling_probability_scales_with_sqrt_of_document_size(mixed):
    rows = group_by_source(mixed)["Zulu"]
    sampled_words = (
        rows[0]["target"] - 3_000
    )  # The 3,000-word document is always selected
    scale = sampled_words / sum(row["size"] ** 1.5 for row in rows if row["size"] < 100)
    for size in (4, 9, 36, 64):
        sampling_rate = fmean(row["copies"] for row in rows if row["size"] == size)
        assert sampling_rate == pytest.approx(scale * size**0.5, abs=0.06)
    assert [row["copies"] for row in rows if row["doc_id"] == -2] == [1]


def test_mixing_is_independent_of_partitioning(docs, weights, mixed, configured):
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    configured("spark.sql.shuffle.partitions", "3")
    assert_same_rows(mix_sources(docs.repartition(5), weights), mixed)


def test_explode_copies_returns_one_row_per_copy(mixed):
    assert explode_copies(mixed).count() == sum(
        row["copies"] for row in to_records(mixed)
    )


def test_sampling_plan_computes_word_counts_once(mixed):
    assert get_physical_plan(explode_copies(mixed)).count("regexp_extract_all(") == 1


def test_sources_without_positive_weight_are_not_sampled(spark, docs):
    weight_rows = [("rare", 1.0), ("alpha", None), ("Zulu", -1.0), ("absent", 5.0)]
    weights = create_small_dataframe(spark, weight_rows, "source string, weight double")
    rows_by_source = group_by_source(mix_sources(docs, weights))
    assert {row["copies"] for row in rows_by_source.pop("rare")} == {3}
    assert {row["copies"] for rows in rows_by_source.values() for row in rows} == {0}


def test_empty_input_returns_no_rows(docs):
    empty_df = docs.limit(0)
    assert mix_sources(empty_df, build_cyclic_weights(empty_df, (1, 2))).isEmpty()
