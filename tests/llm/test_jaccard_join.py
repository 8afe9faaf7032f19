"""Tests for the Jaccard similarity join and its helpers against an all-pairs comparison."""

import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationml.llm.components import connected_components
from stationml.llm.divide_skip import InvertedIndex
from stationml.llm.jaccard_join import mark_near_duplicates, find_similar_pairs
from stationml.llm.tables import worker_idle_timeout, scratch_tables
from stationml.runtime import create_small_dataframe
from tests.comparing import index_by, to_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    fold,
    make_prose,
    make_words,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(fold(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def all_links(texts, shingle_size, threshold):
    sets = [shingles(text, shingle_size) for text in texts]
    return {
        (left, right): len(sets[left] & sets[right])
        for left, right in combinations(range(len(texts)), 2)
        if sets[left]
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }


def naive_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate a large cluster spanning the similarity threshold, a chain, and short texts."""
    rng = random.Random(1)
    base_text = make_prose(150, 1)
    chain_words = make_words(300, 2)
    texts = [replace_random_words(base_text, seed % 6, seed) for seed in range(70)]
    texts += [
        replace_random_words(
            replace_random_words(base_text, 3, 1_000 + seed % 5), seed % 2, seed
        )
        for seed in range(15)
    ]
    texts += [" ".join(chain_words[offset : offset + 40]) for offset in range(0, 60, 3)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [f"{make_prose(60, seed)} {make_prose(30, 0)}" for seed in range(10, 30)]
    long_text = make_prose(30_000, 3)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "WORD",
        "ÉSS",
        "éss",
        base_text.upper(),
        long_text,
        replace_random_words(long_text, 99, 4),
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=20),
    st.integers(1, 9),
)
def test_divide_skip_finds_sets_meeting_min_overlap(sets, min_overlap):
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    query_id = len(sets) - 1
    overlaps = {
        set_id: len(tokens & sets[query_id])
        for set_id, tokens in enumerate(sets[:query_id])
    }
    expected = {
        set_id: overlap
        for set_id, overlap in overlaps.items()
        if overlap >= min_overlap
    }
    assert (
        dict(index.search(query_id, min_overlap, query_id, lambda _: True)) == expected
    )


def test_components_match_brute_force_with_small_shards_and_blocks(spark):
    texts = make_near_duplicate_texts()
    docs_df = make_documents(spark, list(enumerate(texts)))
    rows = index_by(
        mark_near_duplicates(docs_df, 4, 0.85, shard_bytes=40_000, block_texts=6),
        "doc_id",
    )
    labels = naive_connected_components(
        len(texts), all_links(texts, 4, Fraction(85, 100))
    )
    assert [rows[doc_id]["component_id"] for doc_id in range(len(texts))] == labels
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["n_shingles"] == len(shingles(text, 4))
        assert rows[doc_id]["kept"] == (labels[doc_id] == doc_id)


def test_similar_pairs_match_brute_force_for_distinct_texts(spark):
    texts = list(dict.fromkeys(filter(None, make_near_duplicate_texts())))
    pairs_df = find_similar_pairs(
        make_documents(spark, list(enumerate(texts))), block_texts=20
    )
    actual = {
        pair: row["n_common"]
        for pair, row in index_by(pairs_df, "left_id", "right_id").items()
    }
    assert actual == all_links(texts, 5, Fraction(4, 5))


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    text = make_prose(100, 1)
    rows = [
        (None, text),
        (5, replace_random_words(text, 1, 2)),
        (5, replace_random_words(text, 1, 2)),
        (None, "alone"),
    ]
    docs_df = make_documents(
        spark, [(*row, "mine", "old") for row in rows], ", doc_0 string, kept string"
    )
    marked_rows = to_records(mark_near_duplicates(docs_df))
    assert Counter(
        (row["doc_id"], row["component_id"], row["kept"]) for row in marked_rows
    ) == Counter([(None, 5, False), (5, 5, True), (5, 5, False), (None, None, True)])
    assert {row["doc_0"] for row in marked_rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents(spark, [])).isEmpty()


def test_worker_idle_timeout_fails_stalled_task_and_restores_config(spark):
    def stall(left, right):
        time.sleep(20)
        return left

    left, right = (spark.range(1).groupBy("id") for _ in range(2))
    original_config = spark.conf.getAll
    start_time = time.monotonic()
    with pytest.raises(Exception, match="Python worker"), worker_idle_timeout(spark, 2):
        left.cogroup(right).applyInArrow(stall, "id bigint").collect()
    assert time.monotonic() - start_time < 20 and spark.conf.getAll == original_config


def test_connected_components_on_permuted_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400)), (500, 500)]
    with scratch_tables(spark, "components") as materialize:
        edges_df = create_small_dataframe(spark, edges, "one bigint, other bigint")
        roots = dict(connected_components(edges_df, materialize).collect())
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
