"""Route texts to candidate cells so that a Jaccard similarity join misses no matching pair.

Shingles are ordered by corpus-wide document frequency. Two matching sets share a shingle among the
rarest few of each (prefix filtering). Most texts have only unique shingles in that prefix, so they
need no routing. The rest go to the *cell* (blocking key) of each shared prefix shingle, identified
by its *leader*: the minimum 32-bit content hash of the texts that contain it. Near duplicates share
most of their shingles, so a text goes to a few cells rather than to one per shingle.

Frequencies are aggregated in two stages. Each *shard* of texts sends packed partial counts of its
distinct shingles to the *bucket* that sums them, and receives totals only for shared shingles. A
shingle that occurs in every text therefore costs one entry per shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stationml.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_starts,
    find_runs,
    positions_within_runs,
)
from stationml.llm.shingles import Similarity
from stationml.llm.words import as_bytes

# A message holds three packed uint32 arrays. Collisions merge shingles with the same bucket and
# code, and cells with the same id. Neither can cause a matching pair to be missed.
_MESSAGE_FIELDS = ("codes", "counts", "leaders")
_MESSAGES_SCHEMA = "shard int, bucket int, codes binary, counts binary, leaders binary"
_ROUTES_SCHEMA = pa.schema(
    {
        "doc": pa.struct({"late": pa.bool_(), "id": pa.int64(), "content": pa.int64()}),
        "size": pa.int64(),
        "text": pa.string(),
        "cells": pa.list_(pa.struct({"cell": pa.int64(), "rarer": pa.int64()})),
    }
)


def route_to_cells(
    texts: DataFrame, selected_docs: DataFrame, similarity: Similarity, n_shards: int
) -> DataFrame:
    """Return the shingle set ``size`` and ``cells`` of each selected ``doc`` in ``texts``.

    Each cell includes ``rarer``, the number of the text's shingles ordered before the first one in
    that cell. ``text`` is null for documents with no cells.
    """
    shard = pmod(xxhash64("doc"), lit(n_shards)).cast("int")
    # Both passes group the texts by shard, so Spark reuses a single shuffle.
    shards = texts.withColumn("shard", shard).groupBy("shard")
    selected_docs = selected_docs.select("doc", shard.alias("shard"))
    partial_counts = shards.cogroup(selected_docs.groupBy("shard")).applyInArrow(
        lambda rows, keys: _count_shard_shingles(similarity, n_shards, rows, keys),
        _MESSAGES_SCHEMA,
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, _MESSAGES_SCHEMA
    )
    counts_and_keys = global_counts.unionByName(selected_docs, allowMissingColumns=True)
    return shards.cogroup(counts_and_keys.groupBy("shard")).applyInArrow(
        lambda rows, messages: _route_by_prefix(similarity, n_shards, rows, messages),
        from_arrow_schema(_ROUTES_SCHEMA),
    )


def _select_rows_by_key(rows: pa.Table, keys: pa.ChunkedArray) -> pa.Table:
    """Select one row for each non-null document key."""
    index_by_key = {
        tuple(key.values()): i for i, key in enumerate(rows["doc"].to_pylist())
    }
    indices = sorted(
        index_by_key[tuple(key.values())] for key in keys.drop_null().to_pylist()
    )
    return rows.take(pa.array(indices, pa.int64()))


def _postings(
    similarity: Similarity, n_buckets: int, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (bucket, code) key for each shingle of each text, and the set sizes."""
    sets = similarity.shingle_sets(as_bytes(rows["text"]))
    shingle_keys = np.concatenate([np.empty(0, np.uint64), *sets]).astype(
        "<u8", copy=False
    )
    shingle_keys.view("<u4")[1::2] %= n_buckets
    return shingle_keys, np.array([len(shingles) for shingles in sets], np.int64)


def _pack_messages(
    shards: np.ndarray, buckets: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same shard and bucket into one message."""
    starts = run_starts(shards, buckets)
    offsets = pa.py_buffer(4 * np.append(starts, len(shards)).astype(np.int32))
    to_binary = partial(pa.Array.from_buffers, pa.binary(), len(starts))
    columns = [
        to_binary([None, offsets, pa.py_buffer(field.astype("<u4"))])
        for field in fields
    ]
    routing_keys = [pa.array(key[starts], pa.int32()) for key in (shards, buckets)]
    return pa.table(
        [*routing_keys, *columns], names=["shard", "bucket", *_MESSAGE_FIELDS]
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack messages into the flat arrays that `_pack_messages` takes."""
    packed = [messages[name].to_pylist() for name in _MESSAGE_FIELDS]
    lengths = [len(codes) // 4 for codes in packed[0]]
    routing_keys = [
        np.repeat(messages[name].to_numpy(), lengths) for name in ("shard", "bucket")
    ]
    return [*routing_keys, *(np.frombuffer(b"".join(field), "<u4") for field in packed)]


def _count_shard_shingles(
    similarity: Similarity, n_buckets: int, rows: pa.Table, keys: pa.Table
) -> pa.Table:
    """Compute the document frequency and leader of each distinct shingle within a shard."""
    shard = rows["shard"][0].as_py()
    rows = _select_rows_by_key(rows, keys["doc"])
    shingle_keys, sizes = _postings(similarity, n_buckets, rows)
    doc_hashes = (
        rows["doc"].combine_chunks().field("content").to_numpy().astype(np.uint32)
    )
    order = shingle_keys.argsort()
    first, counts = find_runs(shingle_keys[order])
    shingle_keys = shingle_keys[order[first]]
    leaders = np.minimum.reduceat(np.repeat(doc_hashes, sizes)[order], first)
    order = (
        shingle_keys >> 32 << 32 | leaders
    ).argsort()  # Runs of the same leader compress well.
    shingle_keys = shingle_keys[order]
    shards = np.full(len(shingle_keys), shard, np.int32)
    return _pack_messages(
        shards,
        (shingle_keys >> 32).astype(np.int32),
        shingle_keys,
        counts[order],
        leaders[order],
    )


def _merge_shingle_counts(questions: pa.Table) -> pa.Table:
    """Merge partial counts into the global count and leader of each shard's shared shingles."""
    shards, buckets, codes, counts, leaders = _unpack_messages(questions)
    order = codes.argsort()
    first, run_lengths = find_runs(codes[order])
    global_counts = np.empty_like(counts)
    global_leaders = np.empty_like(leaders)
    sums = np.add.reduceat(counts[order], first, dtype=np.uint64).clip(max=2**32 - 1)
    global_counts[order] = np.repeat(sums, run_lengths)
    global_leaders[order] = np.repeat(
        np.minimum.reduceat(leaders[order], first), run_lengths
    )
    is_shared = global_counts > 1
    return _pack_messages(
        *(
            field[is_shared]
            for field in (shards, buckets, codes, global_counts, global_leaders)
        )
    )


def _route_by_prefix(
    similarity: Similarity, n_buckets: int, rows: pa.Table, messages: pa.Table
) -> pa.Table:
    """Sort each text's shingles by frequency, unique ones first, and list its prefix's cells."""
    rows = _select_rows_by_key(rows, messages["doc"])
    shingle_keys, sizes = _postings(similarity, n_buckets, rows)
    _, buckets, codes, counts, leaders = _unpack_messages(
        messages.filter(messages["bucket"].is_valid())
    )
    shared_keys = pa.array(buckets.astype(np.uint64) << 32 | codes)
    shared_idx = pc.index_in(shingle_keys, value_set=shared_keys)
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[
        np.asarray(shared_idx.is_valid(), bool)
    ]
    shared_idx = shared_idx.drop_null().to_numpy()
    leaders = leaders[shared_idx][
        np.lexsort((leaders[shared_idx], counts[shared_idx], doc_indices))
    ]

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    ranks = (sizes - n_shared)[doc_indices] + positions_within_runs(n_shared)
    prefix = np.flatnonzero(
        ranks <= (sizes - similarity.least_overlap(sizes))[doc_indices]
    )
    _, first = np.unique(doc_indices[prefix] << 32 | leaders[prefix], return_index=True)
    route_idx = prefix[first]
    cells = pa.StructArray.from_arrays(
        [leaders[route_idx].astype(np.int64), ranks[route_idx]], names=["cell", "rarer"]
    )
    n_cells = np.bincount(doc_indices[route_idx], minlength=len(sizes))
    return pa.table(
        {
            "doc": rows["doc"],
            "size": sizes,
            "text": pc.if_else(n_cells > 0, rows["text"], None),
            "cells": to_list_array(cells, sizes_to_offsets(n_cells)),
        }
    ).cast(_ROUTES_SCHEMA)
