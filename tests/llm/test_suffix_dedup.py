"""Tests for passage deduplication against a brute-force n-gram index."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stationml.llm.suffix_dedup import remove_repeated_passages
from stationml.llm.words import WORD_PATTERN
from tests.comparing import index_by, to_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_prose,
    split_words,
)


def brute_force_dedup(texts, width):
    ngram_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            ngram_index[tuple(words[start : start + width])].append((doc_id, start))
    removed = defaultdict(set)
    shared = defaultdict(set)
    for occurrences in ngram_index.values():
        for doc_id, start in occurrences[1:]:
            removed[doc_id].update(range(start, start + width))
        for doc_id, start in (
            occurrences if occurrences[0][0] != occurrences[-1][0] else ()
        ):
            shared[doc_id].update(range(start, start + width))
    return removed, shared


def assert_matches_brute_force(spark, texts, width, **options):
    docs = make_documents(spark, list(enumerate(texts))).withColumn(
        "doc", lit("a clashing name")
    )
    rows = index_by(remove_repeated_passages(docs, width, **options), "doc_id")
    removed, shared = brute_force_dedup(texts, width)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row, removed_positions = rows[doc_id], removed[doc_id]
        spans = [
            range(span["start_word"], span["end_word"]) for span in row["removed_spans"]
        ]
        assert [pos for span in spans for pos in span] == sorted(removed_positions)
        assert row["n_words"] == len(split_words(text))
        assert (row["n_removed_words"], row["n_shared_words"]) == (
            len(removed_positions),
            len(shared[doc_id]),
        )
        prefix, *segments = re.split(rf"({WORD_PATTERN}[\x20\x09-\x0D]*)", text or "")
        retained_words = [
            word
            for pos, word in enumerate(segments[::2])
            if pos not in removed_positions
        ]
        assert row["text"] == prefix + "".join(retained_words)
    return rows


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    passage_50 = make_prose(50, 1)
    passage_49 = make_prose(49, 2)
    long_text = make_prose(200_000, 3)
    texts = [
        f"{make_prose(30, 4)} {passage_50} one {passage_49} two",
        f"three {passage_49} four\n" + passage_50.replace(" ", "\t ") + " five",
        passage_50.upper(),
        "again " * 400,
        long_text,
        f"six {long_text[-3000:]}",
        replace_random_words(make_prose(600, 5), 4, 6),
        make_prose(600, 5),
        f"{make_prose(70, 7)} seven {make_prose(70, 7)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_brute_force(spark, texts, 50)
    assert (rows[0]["n_removed_words"], rows[1]["n_removed_words"]) == (0, 50)
    assert rows[1]["text"] == f"three {passage_49} four\nfive"


@pytest.mark.parametrize(("width", "block_rows"), [(12, 3), (1, 512)])
def test_finds_matches_across_blocks_and_distant_suffixes(
    spark, configured, width, block_rows
):
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(90)]
    texts += [
        f"{make_prose(5, seed)} {make_prose(20, 0)} {make_prose(5, -seed)}"
        for seed in range(45)
    ]
    assert_matches_brute_force(spark, texts, width, block_rows=block_rows)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = make_prose(60, 1)
    docs = make_documents(
        spark, [(None, text), (7, text), (7, text), (7, make_prose(60, 2))]
    )
    rows = to_records(remove_repeated_passages(docs))
    assert sorted((row["n_removed_words"], row["doc_id"]) for row in rows) == [
        *[(0, 7)] * 3,
        (60, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
