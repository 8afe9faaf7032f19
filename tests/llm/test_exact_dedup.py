"""Tests for exact deduplication against grouping by full text, including hash collisions."""

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationml.llm import tables
from stationml.llm.exact_dedup import PolynomialHash, mark_exact_duplicates
from tests.comparing import index_by, get_physical_plan, to_records
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, fold, make_prose

LONG_TEXT = make_prose(120_000, 1)


@given(st.binary(max_size=40), st.binary(max_size=24))
def test_combined_chunk_fingerprints_match_full_fingerprint(first, second):
    polynomial = PolynomialHash(chunk_bytes=64)
    fingerprint = polynomial.chunk_hasher()
    combined = fingerprint(first) + polynomial.shift(fingerprint(second), len(first))
    expected = sum(byte * polynomial.base**i for i, byte in enumerate(first + second))
    assert fingerprint(first + second) == expected % polynomial.modulus
    assert fingerprint(first + second) == combined % polynomial.modulus


@pytest.mark.parametrize(
    ("polynomial", "texts"),
    [
        (
            PolynomialHash(),
            [
                LONG_TEXT,
                LONG_TEXT.replace("a", "A"),
                LONG_TEXT + " ",
                LONG_TEXT[:-1] + "?",
                *["hot"] * 300,
            ],
        ),
        # With a base of 1, all anagrams have the same fingerprint.
        (
            PolynomialHash(base=1, chunk_bytes=3),
            "abcdé ABCDé abcéd bacdé Bacdé abcdÉ".split(),
        ),
    ],
    ids=["long texts", "collisions"],
)
def test_keeps_largest_id_per_duplicate_group(spark, polynomial, texts):
    texts = [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS[3:]]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[fold(text)].append(doc_id)
    marked_df = mark_exact_duplicates(
        make_documents(spark, list(enumerate(texts))), polynomial=polynomial
    )
    rows = index_by(marked_df, "doc_id")
    for doc_id, text in enumerate(texts):
        group, row = groups[fold(text)], rows[doc_id]
        assert (row["text"], row["keep_id"], row["group_size"]) == (
            text,
            group[-1],
            len(group),
        )
        assert row["kept"] == (doc_id == group[-1])


def test_handles_null_ids_duplicate_rows_column_collisions_and_case_sensitivity(spark):
    rows = [(None, "a"), (-3, "a"), (-3, "a"), (-3, "A"), (None, "b")]
    docs_df = make_documents(
        spark, [(*row, 1, "old") for row in rows], ", verdict_0 int, keep_id string"
    )
    marked_rows = to_records(mark_exact_duplicates(docs_df, ignore_case=False))
    columns = ("doc_id", "keep_id", "group_size", "kept", "verdict_0")
    assert Counter(tuple(map(row.get, columns)) for row in marked_rows) == Counter(
        [
            (None, -3, 3, False, 1),
            (-3, -3, 3, True, 1),
            (-3, -3, 3, False, 1),
            (-3, -3, 1, True, 1),
            (None, None, 1, True, 1),
        ]
    )


@pytest.fixture
def stored(spark, configured, tmp_path):
    """A function that materializes documents. Broadcast joins are disabled to mimic large inputs."""
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda rows: tables.write_and_read(
        make_documents(spark, rows), str(tmp_path / "docs")
    )


def test_shuffle_joins_handle_nulls_duplicates_hash_collisions_and_large_groups(stored):
    # With a base of 1, anagrams collide and only a byte comparison can distinguish them.
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["abcd", "ABCD", "badc"] * 100,
        "alone",
        "xy",
    ]
    rows = list(enumerate(texts))
    rows += [
        *rows[-6:],
        *rows[-6:],
        (None, None),
        (None, ""),
        (None, "abcd"),
        (0, "badc"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[fold(text)].append(doc_id)
    max_id_by_text = {text: max(set(ids) - {None}) for text, ids in groups.items()}

    marked_rows = to_records(
        mark_exact_duplicates(
            stored(rows), polynomial=PolynomialHash(base=1, chunk_bytes=3)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in marked_rows) == Counter(rows)
    for row in marked_rows:
        text = fold(row["text"])
        assert (row["keep_id"], row["group_size"]) == (
            max_id_by_text[text],
            len(groups[text]),
        )
    retained_docs = [
        (fold(row["text"]), row["doc_id"]) for row in marked_rows if row["kept"]
    ]
    assert sorted(retained_docs) == sorted(max_id_by_text.items())


def test_texts_are_bloom_filtered_before_shuffle_and_never_aggregated(
    spark, stored, monkeypatch
):
    docs_df = stored([(1, "a"), (2, "A"), (3, "b")])
    plans = []
    original_write = tables.write_and_read

    def explain_and_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(tables, "write_and_read", explain_and_write)
    original_config = spark.conf.getAll
    mark_exact_duplicates(docs_df)
    (text_join_plan,) = (plan for plan in plans if "text#" in plan and "Join" in plan)
    assert text_join_plan.index("might_contain") < text_join_plan.index(") Exchange")
    assert not any(
        re.search(r"Functions .*max_by\(bytes|Broadcast", plan) for plan in plans
    )
    assert spark.conf.getAll == original_config


def test_final_join_shuffles_and_sorts_each_side_once(stored):
    plan = get_physical_plan(
        mark_exact_duplicates(stored([(1, "a"), (2, "b")])).filter("kept")
    )
    assert plan.count(") Exchange\n") == plan.count(") Sort\n") == 2


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).isEmpty()
