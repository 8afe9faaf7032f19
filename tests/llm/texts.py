"""Synthetic documents for testing the text operators."""

import random
import re

from stationml.llm.words import WORD_PATTERN
from stationml.runtime import create_small_dataframe

_SYLLABLES = "an ber co da el fin go ha ir ju ka lo mé nu or pa ri st tu ve".split()
_FUNCTION_WORDS = "the of and to in that".split()

# Null, empty, blank and single-word texts, unusual whitespace, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "a\x00b c\x1cd\xa0e f",
    "Éß 漢字 🙂 x́",
]


def make_words(count, seed):
    """Generate synthetic words mixed with function words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def make_prose(count, seed):
    """Return the output of `make_words` as a space-separated string."""
    return " ".join(make_words(count, seed))


def replace_random_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text):
    """Split text into words using the pattern shared by all text operators."""
    return re.findall(WORD_PATTERN, text or "")


def fold(text):
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_documents(spark, rows, extra_schema=""):
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns in up to three partitions."""
    return create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
