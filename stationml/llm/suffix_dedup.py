"""Deduplicate passages with a sparse suffix array, keeping the first occurrence in the corpus.

Each window of ``min_words`` words selects its minimiser, or anchor: the word n-gram with the
smallest hash. Identical windows select the same anchor, so only the suffixes that start at one,
about one in eighteen, need sorting. They are sorted in two stages:

1. By anchor, as narrow rows. A suffix that ties with neither neighbour cannot match.
2. The rest by their words. Adjacent suffixes are compared to find their longest common prefix
   (LCP), and matches are then extended to the left until they cover a full window.

Longer passages are the union of their windows. The sorted array is processed in blocks to avoid
skew, so a passage shared by a third of the corpus is spread over many tasks. Each block emits only
its earliest occurrence of a window for comparison with the other blocks.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct, when, xxhash64

from stationml.batches import Batches
from stationml.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    run_starts,
    find_runs,
    splitmix64_mix,
    positions_within_runs,
)
from stationml.llm.tables import ROW_KEY, row_key, scratch_tables, text_or_empty
from stationml.llm.words import Words, as_bytes, find_words, hash_ngrams
from stationml.runtime import checkpoint

_ANCHORS_SCHEMA = f"doc {ROW_KEY}, anchor bigint, recurs boolean"
_TIES_SCHEMA = f"doc {ROW_KEY}, anchor bigint, block bigint"
_SUFFIXES_SCHEMA = f"{_TIES_SCHEMA}, before binary, suffix binary, positions array<int>"
# Bit i of a mask represents the window that starts i words before each of the positions.
_MATCHES_SCHEMA = (
    f"doc {ROW_KEY}, anchor bigint, positions array<int>, "
    "windows bigint, later bigint, shared bigint, unsettled bigint"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("start_word", pa.int64()), ("end_word", pa.int64())])
)
_RESULT_SCHEMA = (
    "id bigint, n_words bigint, n_shared_words bigint, n_removed_words bigint, "
    "removed_spans array<struct<start_word:bigint,end_word:bigint>>, text string"
)
_UNSPLIT_BLOCK = 0  # Block id for an anchor whose suffixes all fit in one block.


class _WindowShape(NamedTuple):
    """Window size in words and the number of possible anchor positions within a window."""

    window: int
    places: int


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position within the document. Words must match
    exactly (they are compared by 64-bit hashes); whitespace differences are ignored.

    Returns one row per input row with only these columns: the id, ``n_words``, ``n_shared_words``
    (words in passages shared with another document, including the first occurrence),
    ``n_removed_words``, ``removed_spans`` (zero-based, end-exclusive word indices) and the text
    with those words and their trailing whitespace removed. Nothing is removed from null or short
    texts. Rows with the same id and text count as one document and get the same result. Null ids
    sort last, and texts with the same id are ordered by hash. ``block_rows`` only affects how work
    is split across tasks, never the result.
    """
    if min_words < 1 or block_rows < 1:
        raise ValueError("min_words and block_rows must be positive")
    shape = _WindowShape(min_words, places=min(2 * min_words // 3 + 1, 63))
    texts = docs.select(
        row_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text")
    )

    with scratch_tables(docs.sparkSession, "suffixes") as store:
        anchors = store(
            texts.mapInArrow(partial(_extract_anchors, shape), _ANCHORS_SCHEMA)
        )
        tied_anchors = anchors.orderBy("anchor", "doc").mapInArrow(
            partial(_filter_tied_anchors, block_rows), _TIES_SCHEMA
        )
        ties_by_doc = checkpoint(
            tied_anchors.groupBy("doc").agg(
                collect_set(struct("anchor", "block")).alias("ties")
            )
        )

    # Both joins partition the texts by document key, so Spark reuses a single shuffle.
    matches = (
        texts.join(ties_by_doc, "doc")
        .mapInArrow(partial(_extract_suffixes, shape), _SUFFIXES_SCHEMA)
        .repartition("anchor", "block")
        .sortWithinPartitions("anchor", "block", "suffix", "before", "doc")
        .mapInArrow(partial(_match_adjacent_suffixes, shape), _MATCHES_SCHEMA)
    )
    match_set = collect_set(struct("positions", "windows", "later", "shared")).alias(
        "matches"
    )
    matches_by_doc = _resolve_cross_block_matches(matches).groupBy("doc").agg(match_set)
    result = texts.join(matches_by_doc, "doc", "left").mapInArrow(
        partial(_remove_matched_spans, shape), _RESULT_SCHEMA
    )
    return result.toDF(id_col, *result.columns[1:-1], text_col)


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Compare each block's earliest occurrence of a window with those of the other blocks."""
    location = col("place")
    windows = col("windows")
    with_location = matches.withColumn(
        "place", struct("doc", col("positions")[0].alias("position"))
    )
    by_passage = Window.partitionBy("anchor", "passage")
    with_bounds = with_location.withColumn(
        "passage", coalesce("unsettled", xxhash64(location))
    ).withColumns(
        {
            "earliest": F.min(location).over(by_passage),
            "last_doc": F.max("doc").over(by_passage),
        }
    )
    is_shared = col("earliest.doc") != col("last_doc")
    return with_bounds.withColumns(
        {
            "later": when(location > col("earliest"), windows).otherwise(col("later")),
            "shared": when(is_shared, windows).otherwise(col("shared")),
        }
    ).filter("later != 0 OR shared != 0 OR size(positions) > 1")


def _find_minimisers(words: Words, shape: _WindowShape) -> tuple[np.ndarray, ...]:
    """Return each minimiser's word position, its hash, and the start and end of its windows."""
    anchors = hash_ngrams(words.hashes, shape.window - shape.places + 1)
    # Pack the position into the low bits so that the minimum gives the leftmost smallest anchor.
    minima = (anchors >> 32 << 32) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while width < shape.places:
        step = min(width, shape.places - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = words.window_starts(shape.window)
    min_positions = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first, count = find_runs(min_positions)
    positions = min_positions[first]
    starts = window_starts[first]
    return (
        positions,
        anchors[positions].view(np.int64),
        starts,
        starts + count - 1 + shape.window,
    )


def _extract_anchors(shape: _WindowShape, batches: Batches) -> Batches:
    """Emit one row per document and distinct anchor, flagging repeats within the document."""
    for batch in iter_batch_slices(batches, "text"):
        words = find_words(as_bytes(batch["text"]))
        positions, anchors, _, _ = _find_minimisers(words, shape)
        doc_indices = words.text_numbers(positions)
        order = np.lexsort((anchors, doc_indices))
        first, count = find_runs(doc_indices[order], anchors[order])
        rows = order[first]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices[rows]),
                "anchor": anchors[rows],
                "recurs": count > 1,
            }
        )


def _filter_tied_anchors(block_rows: int, batches: Batches) -> Batches:
    """Filter anchor-sorted rows to those that may tie, and split long runs into blocks."""
    for batch in batches:
        _, count = find_runs(batch["anchor"].to_numpy())
        is_split = count > block_rows
        is_split[[0, -1]] = True  # Boundary runs may continue in another batch or task.
        is_split = np.repeat(is_split, count)
        block_leaders = batch["doc"].take(
            np.arange(len(batch)) - positions_within_runs(count) % block_rows
        )
        _, ids, content_hashes = _key_fields(block_leaders)
        block = np.where(is_split, (content_hashes + 2 * ids) | 1, _UNSPLIT_BLOCK)
        may_tie = is_split | np.repeat(count > 1, count) | np.asarray(batch["recurs"])
        yield batch.select(["doc", "anchor"]).append_column(
            "block", pa.array(block)
        ).filter(may_tie)


def _extract_suffixes(shape: _WindowShape, batches: Batches) -> Batches:
    """Extract the words covered by each tied suffix's windows, deduplicated per document."""
    for batch in iter_batch_slices(batches, "text"):
        texts = as_bytes(batch["text"])
        words = find_words(texts)
        normalised = b" ".join(b" ".join(texts).split()) + b" "
        byte_offsets = sizes_to_offsets(words.lengths + 1)
        ties = batch["ties"].flatten()
        tie_doc_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["ties"]).to_numpy()
        )
        keys = zip(tie_doc_indices.tolist(), ties.field("anchor").to_numpy().tolist())
        blocks = dict(zip(keys, ties.field("block").to_numpy().tolist()))

        positions, anchors, starts, ends = _find_minimisers(words, shape)
        doc_indices = words.text_numbers(positions)
        byte_bounds = (
            byte_offsets[starts],
            byte_offsets[positions],
            byte_offsets[ends],
        )
        positions_by_suffix = {}
        for doc_idx, anchor, position, start, middle, end in np.column_stack(
            [doc_indices, anchors, positions - words.offsets[doc_indices], *byte_bounds]
        ).tolist():
            if (block := blocks.get((doc_idx, anchor))) is not None:
                suffix = (
                    doc_idx,
                    anchor,
                    block,
                    normalised[start:middle],
                    normalised[middle:end],
                )
                positions_by_suffix.setdefault(suffix, []).append(position)
        if positions_by_suffix:
            rows, *columns = map(pa.array, zip(*positions_by_suffix))
            yield pa.record_batch(
                [
                    batch["doc"].take(rows),
                    *columns,
                    pa.array(positions_by_suffix.values(), pa.list_(pa.int32())),
                ],
                names=["doc", "anchor", "block", "before", "suffix", "positions"],
            )


def _match_adjacent_suffixes(shape: _WindowShape, batches: Batches) -> Batches:
    """Find the windows shared by sorted suffixes and the earliest occurrence of each.

    Suffixes with a common prefix are adjacent. Within such a run, those that also match on enough
    words to the left share a window, whether or not they are direct neighbours.
    """
    for batch in batches:
        right, n_right = _build_word_hash_matrix(
            batch["suffix"], shape.window, backwards=False
        )
        left, n_left = _build_word_hash_matrix(
            batch["before"], shape.places, backwards=True
        )
        lcp = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
        doc_rank, rank = _corpus_order(batch)
        anchors = batch["anchor"].to_numpy()
        is_split = (batch["block"].to_numpy() != _UNSPLIT_BLOCK) | np.isin(
            anchors, anchors[[0, -1]]
        )
        right_hashes = np.cumsum(
            splitmix64_mix(right + np.arange(shape.window, dtype=np.uint64)), axis=1
        )

        locations = batch.select(["doc", "anchor", "positions"])
        windows, later, shared = np.zeros((3, len(batch)), np.int64)
        left_hash = np.zeros(len(batch), np.uint64)
        unresolved = []
        for left_len in range(shape.places):
            right_len = shape.window - left_len
            bit = 1 << left_len
            run_ids = sizes_to_offsets(lcp < right_len)
            rows = np.flatnonzero((n_left >= left_len) & (n_right >= right_len))
            rows = rows[np.lexsort((rank[rows], left_hash[rows], run_ids[rows]))]
            first, count = find_runs(run_ids[rows], left_hash[rows])
            earliest, last = (
                np.repeat(rows[end], count) for end in (first, first + count - 1)
            )
            windows[rows] |= bit
            later[rows[rank[rows] > rank[earliest]]] |= bit
            shared[rows[doc_rank[earliest] != doc_rank[last]]] |= bit
            rows = rows[is_split[rows] & (doc_rank[rows] == doc_rank[earliest])]
            passage_hash = (left_hash[rows] + right_hashes[rows, right_len - 1]).view(
                np.int64
            )
            unresolved.append(np.stack([rows, np.full(len(rows), bit), passage_hash]))
            left_hash = splitmix64_mix(left_hash + left[:, left_len])

        yield _build_match_batch(
            locations, windows, later, shared, pa.nulls(len(batch), pa.int64())
        )
        rows, bits, passage_hashes = np.concatenate(unresolved, axis=1)
        empty_masks = np.zeros_like(bits)
        yield _build_match_batch(
            locations.take(rows), bits, empty_masks, empty_masks, passage_hashes
        )


def _build_match_batch(
    locations: pa.RecordBatch, *match_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = [*locations.column_names, "windows", "later", "shared", "unsettled"]
    return pa.record_batch([*locations.columns, *match_columns], names=names)


def _build_word_hash_matrix(
    texts: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word hashes, one row per text, and each text's word count."""
    words = find_words(as_bytes(texts))
    counts = np.diff(words.offsets)
    columns = positions_within_runs(counts)
    if backwards:
        columns = np.repeat(counts, counts) - 1 - columns
    matrix = np.zeros((len(texts), width), np.uint64)
    matrix[np.repeat(np.arange(len(texts)), counts), columns] = words.hashes
    return matrix, counts


def _key_fields(keys: pa.StructArray) -> list[np.ndarray]:
    return [field.cast(pa.int64()).fill_null(0).to_numpy() for field in keys.flatten()]


def _corpus_order(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sort keys that order suffixes by document, and by document and position."""
    _, doc_rank = np.unique(
        np.column_stack(_key_fields(batch["doc"])), axis=0, return_inverse=True
    )
    return (
        doc_rank,
        (doc_rank << 32) + pc.list_element(batch["positions"], 0).to_numpy(),
    )


def _remove_matched_spans(shape: _WindowShape, batches: Batches) -> Batches:
    """Merge each document's duplicate windows into spans and remove them from its text."""
    for batch in iter_batch_slices(batches, "text"):
        texts = as_bytes(batch["text"])
        words = find_words(texts)
        removed, shared = _matched_word_masks(batch["matches"], words, shape)
        n_removed, n_shared = (
            np.diff(sizes_to_offsets(mask)[words.offsets]) for mask in (removed, shared)
        )
        spans = [[] for _ in texts]
        for row in np.flatnonzero(n_removed):
            word_slice, text = slice(*words.offsets[row : row + 2]), texts[row]
            edges = (
                run_starts(np.concatenate([[False], removed[word_slice], [False]]))[1:]
                - 1
            )
            spans[row] = list(zip(edges[::2], edges[1::2]))
            bounds = [
                0,
                *np.append(words.starts[word_slice], len(text))[edges],
                len(text),
            ]
            texts[row] = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        yield pa.record_batch(
            {
                "id": batch["doc"].field("id"),
                "n_words": np.diff(words.offsets),
                "n_shared_words": n_shared,
                "n_removed_words": n_removed,
                "removed_spans": pa.array(spans, _SPANS_TYPE),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _matched_word_masks(
    matches: pa.ListArray, words: Words, shape: _WindowShape
) -> list[np.ndarray]:
    """Return two boolean masks: words in a later occurrence of a window, and in a shared window."""
    flat_matches = matches.flatten()
    n_positions = pc.list_value_length(flat_matches.field("positions")).to_numpy()
    text_start = np.repeat(
        words.offsets[:-1], pc.list_value_length(matches).fill_null(0)
    )
    positions = (
        np.repeat(text_start, n_positions)
        + flat_matches.field("positions").flatten().to_numpy()
    )
    windows, later, shared = (
        np.repeat(flat_matches.field(name).to_numpy(), n_positions)
        for name in ("windows", "later", "shared")
    )
    word_masks = []
    for bitmasks in (
        np.where(positions_within_runs(n_positions) > 0, windows, later),
        shared,
    ):
        is_start = np.zeros(shape.window + len(words.hashes), bool)
        for left_len in range(shape.places):
            is_start[
                shape.window + positions[(bitmasks >> left_len) & 1 == 1] - left_len
            ] = True
        cumulative_starts = np.cumsum(is_start)
        word_masks.append(
            cumulative_starts[shape.window :] > cumulative_starts[: -shape.window]
        )
    return word_masks
