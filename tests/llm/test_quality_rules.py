"""Tests for quality rules: metrics against a Python reference, and rule thresholds."""

import random
from collections import Counter

from stationml.llm.quality_rules import Rule, apply_quality_rules
from tests.comparing import index_by, get_physical_plan, to_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    make_words,
    split_words,
)


def naive_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "é🙂", " ", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "same " * 100_000,
        make_prose(150_000, 2),
    ]
    rows = index_by(
        apply_quality_rules(make_documents(spark, list(enumerate(texts)))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert naive_quality_metrics(text).items() <= rows[doc_id].items()


def test_low_quality_text_fails_expected_rule_and_prose_passes(spark):
    lines = [make_prose(12, seed) for seed in range(10)]
    expected_failures = {
        make_prose(50, 1): [],
        make_prose(49, 1): ["too_short"],
        None: ["too_short"],
        f"{make_prose(25, 2)} {make_prose(50, 3)} {make_prose(25, 2)}": [],
        f"{make_prose(25, 2)} {make_prose(49, 3)} {make_prose(25, 2)}": [
            "repeated_words"
        ],
        make_prose(100, 4) + "#" * 10: [],
        make_prose(100, 4) + "#" * 11: ["symbols"],
        make_prose(60, 5) + "x" * 600: ["word_length"],
        make_prose(60, 6).upper(): ["capitals"],
        " ".join(f"{word}q" for word in make_words(60, 7)): ["stop_words"],
        "\nmenu\n".join(lines) + "\nmenu\nmenu": ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["cut_off_lines"],
    }
    rows = index_by(
        apply_quality_rules(
            make_documents(spark, [(None, text) for text in expected_failures])
        ),
        "text",
    )
    assert {
        text: row["failed_rules"] for text, row in rows.items()
    } == expected_failures
    assert all(row["kept"] == (not row["failed_rules"]) for row in rows.values())


def test_handles_custom_rules_column_conflicts_and_duplicate_rows(spark):
    rows = [(1, "a b", "old", "mine")] * 2 + [(2, "a b c", None, None)]
    docs = make_documents(spark, rows, ", n_words string, verdict_0 string")
    results = to_records(
        apply_quality_rules(docs, [Rule("too_long", "n_words", at_most=2)])
    )
    assert [(row["n_words"], row["verdict_0"], row["kept"]) for row in results] == [
        (2, "mine", True),
        (2, "mine", True),
        (3, None, False),
    ]
    assert to_records(apply_quality_rules(make_documents(spark, []))) == []


def test_filtering_splits_each_text_once_without_python_udf_or_shuffle(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(apply_quality_rules(docs).filter("kept").select("doc_id"))
    assert plan.count("sort_array") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
