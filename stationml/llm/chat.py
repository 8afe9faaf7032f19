"""Convert conversations into training examples: text, token ids and a loss mask.

Each conversation is rendered in full and tokenised once, tracking token offsets. A binary search
over the offsets finds the tokens in the turns that contribute to the loss.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationml.batches import Batches
from stationml.llm.arrays import iter_batch_slices
from stationml.llm.bpe import REPLAY_BYTES, Codec, Vocabulary, broadcast_codec
from stationml.llm.chat_template import CONTROL_STRINGS, Turn, render
from stationml.llm.tables import salt, salt_count, text_or_empty, write_and_read
from stationml.runtime import create_work_folder

_EXAMPLES = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.struct({"range": pa.int64(), "piece": pa.int64()}),
        "is_whole": pa.bool_(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_CHARS_PER_TURN = (
    16  # Approximate delimiter overhead, so empty turns count towards the part size
)
_CHARS_PER_EXAMPLE = (
    128  # Per-example overhead, to bound how many tiny examples a task buffers
)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    part_turns: int = 4_096,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Build one example per conversation from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``part``, ``n_turns``, the formatted ``text``, and each token's id, end
    offset in code points and ``loss_mask`` flag. The mask covers the text of ``loss_roles`` turns,
    plus their closing delimiters if ``loss_on_end`` is set. Each of the template's control strings
    is a single token; any missing from the vocabulary are assigned ids at the end of it.

    A conversation exceeding ``part_turns`` or ``part_chars`` (far beyond a model's context window)
    is split at turn boundaries and distributed across tasks. Concatenating its rows in ``part``
    order reproduces the full text, tokens and mask exactly. Every other conversation produces a
    single row with ``is_whole`` set.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. A null ``conv_id`` forms its
    own group, and extra columns are ignored.
    """
    load_codec = broadcast_codec(
        turns.sparkSession, vocabulary.with_markers(CONTROL_STRINGS)
    )
    normalised_turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sorted_turns = (
        _with_turn_ranges(normalised_turns, part_turns)
        .repartition("conv_id", "range")
        .sortWithinPartitions(
            "conv_id", "range", asc_nulls_last("turn"), "role", "text"
        )
    )
    render_batches = partial(
        _render_examples, frozenset(loss_roles), loss_on_end, part_chars
    )
    return sorted_turns.mapInArrow(
        lambda batches: _encode_examples(load_codec, render_batches(batches)),
        from_arrow_schema(_EXAMPLES),
    )


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens overlapping a loss span. Both inputs are sorted [start, end) rows."""
    starts = token_spans[:, 1].searchsorted(loss_spans[:, 0], side="right")
    stops = token_spans[:, 0].searchsorted(loss_spans[:, 1], side="left")
    mask = np.zeros(len(token_spans), bool)
    for start, stop in zip(starts, stops):
        mask[start:stop] = True
    return mask


def masked_text(text: str, token_ends: Sequence[int], mask: Sequence[bool]) -> str:
    """Return the text covered by an example's loss mask, without unescaping it."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    offsets = np.concatenate([[0], token_ends])[boundaries].tolist()
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _with_turn_ranges(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``is_long`` and a turn ``range`` index, which is 0 unless the conversation is long."""
    turn_stats = turns.groupBy("conv_id").agg(
        ceil(count("*") / part_turns).alias("n_ranges"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    # Materialise the table so Spark knows its size and only broadcasts it if it is small.
    long_conversations = write_and_read(
        turn_stats.where("n_ranges > 1"),
        f"{create_work_folder(turns.sparkSession, 'chat')}/long",
    )
    salts = sequence(lit(0), lit(salt_count(turns.sparkSession) - 1))
    salted_stats = long_conversations.withColumnRenamed(
        "conv_id", "long_id"
    ).withColumn("salt", explode(salts))
    row_salt = salt(turns.sparkSession, struct("turn", "text"))
    join_condition = col("conv_id").eqNullSafe(col("long_id")) & (
        row_salt == col("salt")
    )

    first_turn = col("first")
    n_ranges = col("n_ranges")
    relative_pos = (col("turn") - first_turn) / (col("last") - first_turn + 1)
    range_index = when(first_turn.isNull(), 0).otherwise(
        coalesce(floor(relative_pos * n_ranges), n_ranges)
    )
    return turns.join(salted_stats, join_condition, "left").select(
        *turns.columns,
        range_index.alias("range"),
        n_ranges.isNotNull().alias("is_long"),
    )


def _chunk_rows(
    rows: Iterable[dict], target_chars: int, row_overhead: int
) -> Iterator[tuple[list[dict], bool]]:
    """Yield ``(chunk, is_last)`` for about every ``target_chars``, including per-row overhead."""
    chunk, chunk_chars = [], 0
    for row in rows:
        if chunk_chars >= target_chars:
            yield chunk, False
            chunk, chunk_chars = [], 0
        chunk.append(row)
        chunk_chars += len(row["text"]) + row_overhead
    if chunk:
        yield chunk, True


def _render_examples(
    loss_roles: frozenset[str], loss_on_end: bool, part_chars: int, batches: Batches
) -> Iterator[dict]:
    """Render a partition's sorted turns as untokenised examples with their ``loss_spans``."""
    rows = (
        row for batch in iter_batch_slices(batches, "text") for row in batch.to_pylist()
    )
    group_key = itemgetter("conv_id", "range", "is_long")
    for (conv_id, turn_range, is_long), group in groupby(rows, group_key):
        for chunk_index, (chunk, is_last) in enumerate(
            _chunk_rows(group, part_chars, _CHARS_PER_TURN)
        ):
            turns: list[Turn] = [(row["role"], row["text"]) for row in chunk]
            text, spans = render(turns, begin=turn_range == chunk_index == 0)
            target_spans = np.array(spans)[[role in loss_roles for role, _ in turns]]
            yield {
                "conv_id": conv_id,
                "part": (turn_range, chunk_index),
                "is_whole": not is_long and chunk_index == 0 and is_last,
                "n_turns": len(turns),
                "text": text,
                "loss_spans": target_spans[:, [0, 2 if loss_on_end else 1]],
            }


def _encode_examples(
    load_codec: Callable[[], Codec], examples: Iterable[dict]
) -> Batches:
    """Tokenise examples and add loss masks, batching them to share a pass over the BPE merges."""
    codec = load_codec()

    def add_token_fields(example: dict, ids: np.ndarray) -> dict:
        spans = codec.spans(ids)
        mask = loss_mask(spans, example["loss_spans"])
        return example | {
            "token_ids": ids,
            "token_ends": spans[:, 1],
            "loss_mask": mask,
        }

    for chunk, _ in _chunk_rows(examples, REPLAY_BYTES, _CHARS_PER_EXAMPLE):
        texts, example_iter = pa.array([example["text"] for example in chunk]), iter(
            chunk
        )
        for id_lists in codec.encode([texts], REPLAY_BYTES):
            encoded_rows = [
                add_token_fields(next(example_iter), ids.values.to_numpy())
                for ids in id_lists
            ]
            yield pa.RecordBatch.from_pylist(encoded_rows, _EXAMPLES)
