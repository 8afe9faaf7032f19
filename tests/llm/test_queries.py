"""Tests for the text queries on the sample dataset, and for the corpus pipeline."""

import hashlib
import html
import re
import struct
from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from stationml.llm import queries, queries_sql
from stationml.runtime import get_shared_folder
from tests.comparing import (
    assert_same_rows,
    index_by,
    get_physical_plan,
    to_records,
    run_sql,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_prose,
)


def read_table_by_key(data_dir, table_name, key):
    return index_by(pq.read_table(f"{data_dir}/{table_name}.parquet"), key)


@pytest.mark.parametrize("name", ["rule_verdicts", "near_copy_classes", "exact_copies"])
def test_query_matches_sql_reference(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_token_digests_match_tiktoken(spark, sample_dir):
    vocabulary = queries.load_byte_vocabulary()
    reference_encoding = tiktoken.Encoding(
        "bytes",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    digests_df = queries.token_round_trip(spark, sample_dir)
    assert (
        get_physical_plan(digests_df).count(") ArrowEvalPython")
        == get_physical_plan(digests_df).count("there_and_back(")
        == 1
    )
    rows = index_by(digests_df, "doc_id")
    for doc_id, doc in read_table_by_key(sample_dir, "documents", "doc_id").items():
        token_ids = reference_encoding.encode_ordinary(doc["text"])
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.96),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, sample_dir, query, label, least
):
    rows = index_by(query(spark, sample_dir), "doc_id")
    labels = read_table_by_key(sample_dir, "labels", "doc_id")
    held_out_ids = [doc_id for doc_id in labels if rows[doc_id]["held_out"]]
    assert rows.keys() == read_table_by_key(sample_dir, "documents", "doc_id").keys()
    assert (
        fmean(
            rows[doc_id]["predicted"] == labels[doc_id][label]
            for doc_id in held_out_ids
        )
        >= least
    )


def test_page_texts_extracts_article_content(spark, sample_dir):
    rows = index_by(queries.page_texts(spark, sample_dir), "page_id")
    for page_id, page in read_table_by_key(sample_dir, "pages", "page_id").items():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (rows[page_id]["text"], rows[page_id]["n_chars"]) == (text, len(text))


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    clean_rows = [(doc_id, make_prose(100, doc_id)) for doc_id in range(60)]
    low_quality_rows = [
        (100 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 200])
    ]
    duplicate_rows = [
        (-1, clean_rows[1][1].replace("a", "A")),
        clean_rows[2],
        (200, replace_random_words(clean_rows[3][1], 2, 1)),
    ]
    rows = [
        (*row, ("a", "b", None)[row[0] % 3], "mine")
        for row in clean_rows + low_quality_rows + duplicate_rows
    ]
    docs = make_documents(spark, rows, ", source string, kept string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(encoded_df.inputFiles()[0].removeprefix("file:")).parents[1]
    assert output_dir.parent == Path(get_shared_folder(spark))
    ids_by_stage = {}
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        table = pq.read_table(output_dir / stage)
        assert table.column_names == docs.columns and set(
            table["kept"].to_pylist()
        ) == {"mine"}
        ids_by_stage[stage] = sorted(table["doc_id"].to_pylist())
    assert ids_by_stage["quality_rules"] == sorted(
        row[0] for row in clean_rows + duplicate_rows
    )
    assert ids_by_stage["exact_dedup"] == [*range(60), 200]
    assert ids_by_stage["near_dedup"] == [*range(60)]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage["mix_sources"]) == {
        0: 10,
        1: 20,
        2: 30,
    }
    assert (
        sorted(row["doc_id"] for row in to_records(encoded_df))
        == ids_by_stage["mix_sources"]
    )
    assert all(
        row["decodes_exactly"] and row["n_tokens"] > 100
        for row in to_records(encoded_df)
    )
