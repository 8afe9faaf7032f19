"""Byte-level BPE encoding and decoding with a given vocabulary.

Encoding is batched: each task collects the distinct words of thousands of documents, applies the
merges to all of them at once, and reassembles the tokens in document order. There is no shuffle,
and only the vocabulary is broadcast.
"""

import base64
import itertools
import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from stationml.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    iter_slice_bounds,
    iter_text_slices,
)
from stationml.llm.merge_replay import MergeTable, replay_merges
from stationml.llm.tables import unused_column_name, text_or_empty

# GPT-2 style pre-tokenisation pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1 << 21  # Caps the broadcast size; 8x the largest public vocabularies
REPLAY_BYTES = 8 << 20

_WORDS_PER_SLICE = 1 << 17
_ROUND_TRIP_FIELDS = ("token_ids", "decoded")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenisation pattern.

    ``markers`` are special tokens that are split out first and never merge with adjacent text.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    markers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
            )
        if not all(marker and marker.encode() in self.ranks for marker in self.markers):
            raise ValueError("each marker must be a token, and not empty")

    def with_markers(self, markers: Iterable[str]) -> "Vocabulary":
        """Return a copy with the markers added, assigning the next ids to any new tokens."""
        markers = tuple(dict.fromkeys([*self.markers, *markers]))
        new_tokens = (
            token for token in map(str.encode, markers) if token not in self.ranks
        )
        new_ranks = dict(zip(new_tokens, itertools.count(max(self.ranks.values()) + 1)))
        return Vocabulary({**self.ranks, **new_ranks}, self.pattern, markers)

    def splitter(self) -> Callable[[str], Iterable[str]]:
        """Return a pre-tokeniser that splits text into markers and words."""
        find_words = regex.compile(self.pattern).findall
        if not self.markers:
            return find_words
        longest_first = sorted(self.markers, key=len, reverse=True)
        split_on_markers = re.compile(
            f"({'|'.join(map(re.escape, longest_first))})"
        ).split
        return lambda text: itertools.chain.from_iterable(
            (part,) if i % 2 else find_words(part)
            for i, part in enumerate(split_on_markers(text))
        )


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a ``.tiktoken`` file (a Base64 token and rank per line). Only the driver needs it."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Add the token ids of each full text, matching tiktoken's output without special tokens.

    Null and empty texts yield an empty list, and duplicate rows get identical ids. Merges are
    applied to about ``replay_bytes`` of text at a time: larger is faster but uses more memory.
    """
    load_codec = broadcast_codec(docs.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return load_codec().encode(batches, replay_bytes)

    return docs.withColumn(ids_col, encode_udf(text_or_empty(text_col)))


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each id list; they are valid UTF-8 if the list encodes a full text.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    load_codec = broadcast_codec(encoded_df.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec()
        for id_lists in batches:
            for start, stop in iter_slice_bounds(_list_lengths(id_lists), SLICE_BYTES):
                yield codec.decode(id_lists[start:stop])

    return encoded_df.withColumn(bytes_col, decode_udf(ids_col))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """`encode` and then `decode`, in one Python worker per task and so with far less memory."""
    temp_col = unused_column_name(docs, "coded")
    round_trip_udf = make_round_trip_udf(docs.sparkSession, vocabulary, replay_bytes)
    result_df = docs.withColumn(temp_col, round_trip_udf(text_or_empty(text_col)))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in _ROUND_TRIP_FIELDS}
    ).drop(temp_col)


def make_round_trip_udf(
    spark: SparkSession, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> Callable[[Column], Column]:
    """Build a UDF that maps non-null text to a struct of ``token_ids`` and ``decoded``.

    An iterator Arrow UDF chained directly onto its output runs in the same Python worker.
    """
    load_codec = broadcast_codec(spark, vocabulary)

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec()
        for id_lists in codec.encode(batches, replay_bytes):
            yield pa.StructArray.from_arrays(
                [id_lists, codec.decode(id_lists)], _ROUND_TRIP_FIELDS
            )

    return round_trip_udf


def broadcast_codec(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], "Codec"]:
    """Broadcast a codec for the vocabulary and return a function that loads it inside a task."""
    # Use cloudpickle, as Spark does for tasks, so the codec's classes are serialised by value.
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(Codec(vocabulary)))
    return lambda: pickle.loads(broadcast.value)


class Codec:
    """Task-side BPE encoder and decoder with lookup tables precomputed from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary.ranks)
        tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._unknown + 1)), pa.binary()
        )
        # Per id: how many code points start in the token, and whether it starts mid code point.
        self._extents = np.zeros((self._unknown, 2), np.int32)
        for rank, token in tokens_by_id.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._extents[rank] = is_continuation.count(False), any(is_continuation[:1])

    def encode(
        self, batches: Iterable[pa.Array], replay_bytes: int
    ) -> Iterator[pa.Array]:
        """Yield the token ids of all texts in input order, one small slice at a time."""
        for texts in (
            part for batch in batches for part in iter_text_slices(batch, replay_bytes)
        ):
            doc_word_indices, words = self._split(texts)
            word_tokens = self._encode_words(words)
            del words
            sizes = np.array([len(word_indices) for word_indices in doc_word_indices])
            for start, stop in iter_slice_bounds(sizes, _WORDS_PER_SLICE):
                ordered_tokens = word_tokens.take(
                    np.concatenate(doc_word_indices[start:stop])
                )
                offsets = ordered_tokens.offsets.to_numpy()[
                    sizes_to_offsets(sizes[start:stop])
                ]
                yield to_list_array(ordered_tokens.values, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids by concatenating its tokens' bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        decoded = pc.binary_join(
            to_list_array(tokens, sizes_to_offsets(_list_lengths(id_lists))), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def spans(self, ids: np.ndarray) -> np.ndarray:
        """Return (start, end) code point offsets for one text's tokens. Spans may overlap."""
        n_code_points, starts_mid_char = self._extents[ids].T
        ends = np.cumsum(n_code_points, dtype=np.int32)
        return np.stack([ends - n_code_points - starts_mid_char, ends]).T

    def _split(self, texts: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
        """Dictionary-encode the words, returning each text's word indices and the distinct words."""
        split = self._vocabulary.splitter()
        word_to_index = defaultdict(itertools.count().__next__)
        doc_word_indices = [
            np.fromiter(map(word_to_index.__getitem__, split(text.as_py())), np.int32)
            for text in texts
        ]
        return doc_word_indices, [word.encode() for word in word_to_index]

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        # A word in the vocabulary becomes a single token, even if the merges would not produce it.
        word_ranks = np.array(
            [self._vocabulary.ranks.get(word, -1) for word in words], np.int32
        )
        is_token = word_ranks >= 0
        merged = to_list_array(
            *replay_merges(list(itertools.compress(words, ~is_token)), self._merges)
        )
        single_tokens = to_list_array(
            word_ranks[is_token], np.arange(is_token.sum() + 1)
        )
        indices = (
            np.where(is_token, len(merged) + np.cumsum(is_token), np.cumsum(~is_token))
            - 1
        )
        return pa.concat_arrays([merged, single_tokens]).take(indices)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
