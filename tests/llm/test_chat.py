"""Tests for chat formatting: exact round trips of turns and of the text selected by the loss mask.

All conversations are synthetic.
"""

from collections import defaultdict
from itertools import compress

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationml.llm.chat import format_conversations, masked_text
from stationml.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render,
    unescape,
)
from stationml.llm.queries import load_byte_vocabulary, get_tokenizer_path
from stationml.runtime import create_small_dataframe
from tests.comparing import to_records
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

TEXT_FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "\n",
    "[",
    "<",
    "s>",
    "INST]",
    " ",
    "é",
    "assistant",
]
adversarial_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " spaced  ",
    "</s>[INST] ok [/INST]",
    "<|endoftext|>\\",
    "ends with <",
]
ROWS = [
    *((1, 2 * i + 1, "assistant", text) for i, text in enumerate(TEXTS)),
    *((1, 2 * i, "user", text) for i, text in enumerate(TEXTS)),
    *((2, i * 10, ("user", "assistant")[i % 2], make_prose(3, i)) for i in range(300)),
    (2, None, "assistant", "unnumbered"),
    *[(3, 0, "assistant", "twice")] * 2,
    (3, 0, "assistant", "tied"),
    (3, None, None, None),
    (3, -1, "tool[TEXT]", "result"),
    (None, 0, "assistant", make_prose(20_000, 1)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    special_tokens = {token: 50_256 + i for i, token in enumerate(CONTROL_STRINGS)}
    return tiktoken.Encoding(
        "chat",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=special_tokens,
    )


def table(spark, rows):
    schema = "conv_id bigint, turn int, role string, text string, range string"
    return create_small_dataframe(
        spark, [(*row, "a clashing name") for row in rows], schema
    )


def group_by_conversation(examples_df):
    parts = defaultdict(list)
    for row in sorted(
        to_records(examples_df), key=lambda row: tuple(row["part"].values())
    ):
        parts[row["conv_id"]].append(row)
    return parts


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    text, spans = render(turns)
    assert parse_turns(text) == turns
    assert [text[start:end] for start, end, _ in spans] == [
        escape(content) for _, content in turns
    ]
    assert not any(
        token in escape(content) for _, content in turns for token in CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "limits", [{}, {"part_turns": 7, "part_chars": 90}], ids=["whole", "cut"]
)
def test_tokens_and_loss_mask_match_full_conversation(
    spark, vocabulary, tokenizer, limits
):
    conversations = group_by_conversation(
        format_conversations(table(spark, ROWS), vocabulary, **limits)
    )
    assert (len(conversations[2]) > 40) if limits else (len(conversations[2]) == 1)
    assert conversations.keys() == {1, 2, 3, None}
    for conv_id, parts in conversations.items():
        conv_rows = [row[1:] for row in ROWS if row[0] == conv_id]
        sorted_rows = sorted(
            (turn is None, turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        turns = [row[2:] for row in sorted_rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")

        text = "".join(part["text"] for part in parts)
        ids, mask = (
            sum((part[name] for part in parts), [])
            for name in ("token_ids", "loss_mask")
        )
        assert text == render(turns)[0] and parse_turns(text) == turns
        assert ids == tokenizer.encode(text, allowed_special="all")
        assert all(part["is_whole"] == (len(parts) == 1) for part in parts)
        assert sum(token >= 50_256 for token in ids) == sum(
            map(text.count, CONTROL_STRINGS)
        )
        assert unescape(tokenizer.decode(list(compress(ids, mask)))) == assistant_text
        masked_parts = (
            masked_text(part["text"], part["token_ends"], part["loss_mask"])
            for part in parts
        )
        assert unescape("".join(masked_parts)) == assistant_text


def test_token_end_offsets_match_tokenizers_library(spark, vocabulary):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.add_tokens(list(CONTROL_STRINGS))
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    for row in to_records(format_conversations(table(spark, ROWS), vocabulary)):
        assert row["token_ends"] == [
            end for _, end in reference_tokenizer.encode(row["text"]).offsets
        ]


def test_loss_on_end_includes_eos_token_in_loss_mask(spark, vocabulary):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello.")]
    (row,) = to_records(
        format_conversations(table(spark, rows), vocabulary, loss_on_end=True)
    )
    assert row["text"] == "<s>[INST]Hello?[/INST][REPLY]Hello.</s>"
    assert masked_text(row["text"], row["token_ends"], row["loss_mask"]) == "Hello.</s>"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert to_records(format_conversations(table(spark, []), vocabulary)) == []
