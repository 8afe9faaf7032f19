"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stationml.llm import bpe
from stationml.llm.merge_replay import MergeTable, replay_merges
from stationml.llm.queries import get_tokenizer_path
from stationml.runtime import create_small_dataframe
from tests.comparing import get_physical_plan, to_records
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, make_prose

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def naive_bpe_encode(word, ranks):
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=200, deadline=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    words=st.lists(st.text("ab", max_size=24), max_size=8),
)
def test_replay_merges_matches_naive_bpe_for_any_rank_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    ids, offsets = replay_merges([word.encode() for word in words], MergeTable(ranks))
    for word, start, end in zip(words, offsets, offsets[1:]):
        assert ids[start:end].tolist() == naive_bpe_encode(word.encode(), ranks)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = bpe.read_vocabulary(get_tokenizer_path(name))
    reference_tokenizer = tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "It's  we'LL\n\n 12345 <|endoftext|>   ",
        "=" * 3_001 + "a" * 2_000,
        "".join(f"a{chr(code)} {chr(code)}1 " for code in range(0x500)),
        make_prose(60_000, 1),
    ]
    docs_df = make_documents(
        spark, [(None, text, "replaced") for text in texts], ", token_ids string"
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, vocabulary, replay_bytes=4_000), vocabulary
    )
    rows = to_records(decoded_df)
    assert [row["text"] for row in rows] == texts
    for row in rows:
        assert row["token_ids"] == reference_tokenizer.encode_ordinary(
            row["text"] or ""
        )
        assert row["decoded"] == (row["text"] or "").encode()
    single_pass_df = bpe.encode_and_decode(docs_df, vocabulary)
    assert to_records(single_pass_df) == rows
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and get_physical_plan(single_pass_df).count("there_and_back(") == 1
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [70_000]]
    encoded_df = create_small_dataframe(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    rows = to_records(bpe.decode(encoded_df.coalesce(1), bpe.Vocabulary(BYTE_RANKS)))
    assert [row["decoded"] for row in rows] == [b"hi", b"", *[None] * 5]


def test_empty_input_returns_no_rows(spark):
    assert (
        to_records(bpe.encode(make_documents(spark, []), bpe.Vocabulary(BYTE_RANKS)))
        == []
    )


def test_special_tokens_are_split_first_by_longest_match():
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"?<": 256}).with_markers(
        ["<s", "<s>", "?<"]
    )
    assert [vocabulary.ranks[token] for token in (b"?<", b"<s", b"<s>")] == [
        256,
        257,
        258,
    ]
    assert list(vocabulary.splitter()("a!<s><s b")) == ["a", "!", "<s>", "<s", " b"]
    with pytest.raises(ValueError, match="marker"):
        bpe.Vocabulary(BYTE_RANKS, markers=("<s>",))


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
