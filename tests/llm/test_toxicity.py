"""Test deobfuscation against exhaustive search, and toxicity on held-out and obfuscated text.

The toxic terms and their obfuscations are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pytest

from stationml.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_texts,
    char_to_symbol,
)
from stationml.llm.toxicity import fit_toxicity_model, score_toxicity
from stationml.runtime import create_small_dataframe
from tests.comparing import get_physical_plan, to_records
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, make_prose

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("idiot", "loser", "stupid", "fool", "blödmann")
PLAIN_LINE = "call 555 0100,\n\tnow  or never"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!D!07": "idiot",
    "l0$3r": "loser",
    "1oser": "loser",
    "s t u p i d": "stupid",
    "s.t.u.p.1.d": "stupid",
    "stu-pid": "stupid",
    "stuuuupiiid": "stupid",
    "foooool": "fool",
    "f 0 0 l": "fool",
    "l\N{CYRILLIC SMALL LETTER O}ser": "loser",
    "blödm4nn": "blödmann",
}


def make_synthetic_text(doc_id):
    """Generate text that contains an insult when `doc_id` is a multiple of five."""
    insult = random.Random(doc_id).choice(INSULTS) if doc_id % 5 == 0 else ""
    return f"{make_prose(20, doc_id)} {insult} {make_prose(doc_id % 70, -doc_id)}."


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(1_500)]
    return make_documents(
        spark, rows + [(None, text) for text in [*EDGE_CASE_TEXTS, PLAIN_LINE]]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    return fit_toxicity_model(
        corpus, create_small_dataframe(spark, [*labels, (600, None)], LABELS_SCHEMA)
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [make_prose(500, 9_999), PLAIN_LINE, "idiot!", ""]
    docs = make_documents(
        spark, [(None, text) for text in [*OBFUSCATIONS, *plain_texts, None]]
    )
    restored = [
        row["restored"]
        for row in to_records(deobfuscate_texts(docs, model.character_costs))
    ]
    assert restored == [*OBFUSCATIONS.values(), *plain_texts, ""]


@pytest.mark.parametrize("written", ["1d!0t!!", "f.00-0l", "$t|u6", "aa1ll"])
def test_viterbi_finds_minimum_cost_path(model, written):
    deobfuscator = Deobfuscator(model.character_costs)

    def compute_path_cost(path):
        total, context = sum(arc[2] for arc in path), 0
        for char in "".join(arc[0] for arc in path) + " ":
            ngram = context * 32 + char_to_symbol(char)
            total += float(model.character_costs[ngram])
            context = ngram % 32**3 if char_to_symbol(char) else 0
        return total

    best_path = min(product(*deobfuscator.lattice(written)), key=compute_path_cost)
    assert deobfuscator.restore_word(written) == "".join(arc[0] for arc in best_path)


def test_character_model_is_normalized_and_independent_of_partitioning(corpus, model):
    assert np.array_equal(
        fit_character_model(corpus.repartition(5)), model.character_costs
    )
    assert np.allclose(
        np.exp(-model.character_costs.reshape(-1, 32))[1:].sum(axis=1), 1, atol=1e-4
    )


def test_classifies_held_out_texts_without_shuffle(corpus, model):
    scored_df = score_toxicity(corpus.filter("doc_id >= 500"), model)
    assert all(
        (row["score"] >= 0.3) == (row["doc_id"] % 5 == 0)
        for row in to_records(scored_df)
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_flags_obfuscated_and_trailing_insults_but_not_edge_case_texts(spark, model):
    long_text = make_prose(100_000, 1)
    toxic_texts = [
        f"{make_prose(30, 7)} {obfuscated} {make_prose(30, 8)}"
        for obfuscated in OBFUSCATIONS
    ]
    rows = [(1, text, "replaced") for text in [*toxic_texts, f"{long_text} l0ser"]]
    rows += [
        (0, text, None) for text in [*EDGE_CASE_TEXTS * 2, long_text, "1a" * 20_000]
    ]
    scored_rows = to_records(
        score_toxicity(make_documents(spark, rows, ", score string"), model)
    )
    assert [int(row["score"] >= 0.3) for row in scored_rows] == [row[0] for row in rows]
    assert all(0 < row["score"] <= 1 for row in scored_rows)


def test_learns_toxic_terms_that_always_co_occur(spark):
    insults = ["idiot dimwit", "", "", ""]
    docs = make_documents(
        spark, [(i, f"{make_prose(30, i)} {insults[i % 4]}") for i in range(200)]
    )
    labels = create_small_dataframe(
        spark, [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    assert fit_toxicity_model(docs, labels).stem_rates.keys() == {"idiot", "dimwit"}


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    empty_df = make_documents(spark, [])
    empty_model = fit_toxicity_model(
        empty_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    (row,) = to_records(
        score_toxicity(make_documents(spark, [(1, "1d10t")]), empty_model)
    )
    assert row["score"] < 0.3
    assert to_records(score_toxicity(empty_df, empty_model)) == []
