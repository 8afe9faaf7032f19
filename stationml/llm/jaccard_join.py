"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Exact duplicates are represented by the document with the smallest id. `shingle_cells` partitions
the representatives into cells so that every potential match shares a cell. Within a cell, a task
builds an inverted index and uses DivideSkip to find, for each text, the candidates that appear in
enough of its posting lists.

A cell too large for one task is split into blocks. Each block is searched independently, together
with the cell's most typical text, the pivot. Texts connected to the pivot are in the same component
and need not be compared with each other; only the remaining texts are queried against every block.
Tasks emit one edge per text rather than all pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from stationml.batches import Batches, summarise_partitions
from stationml.llm.arrays import iter_batch_slices
from stationml.llm.components import connected_components
from stationml.llm.divide_skip import InvertedIndex
from stationml.llm.shingle_cells import route_to_cells
from stationml.llm.shingles import Similarity
from stationml.llm.tables import (
    ROW_KEY,
    Store,
    join_dedup_decisions,
    worker_idle_timeout,
    row_key,
    scratch_tables,
    text_or_empty,
    salted_lookup_join,
    with_group_aggregates,
)
from stationml.runtime import checkpoint, compute_task_count

SHARD_BYTES = 8 << 20
BLOCK_TEXTS = 256

_SHINGLES_PER_TEXT = 1_000  # a longer text counts as multiple texts when sizing blocks
_BYTES_PER_KEY = 64  # per-row overhead, so shards of empty texts are also bounded
# A worker processes a shard in a second or two. Treat it as stalled after this long without output.
_STALL_SECONDS, _STALL_SECONDS_PER_MB = 45, 2
# Roles of the texts in a tile, in sort order. Each text is queried against the rows before it.
_INDEXED, _BOTH, _PIVOT, _QUERY = range(4)
_LINKS_SCHEMA = f"cell bigint, doc {ROW_KEY}, linked {ROW_KEY}, reaches_pivot boolean"
_PAIRS_SCHEMA = f"one {ROW_KEY}, other {ROW_KEY}, n_common bigint, n_union bigint"


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Flag near-duplicates by adding ``n_shingles``, ``copy_of``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets, ignoring ASCII case, is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and one row
    of that document is marked ``kept``. ``copy_of`` is the smallest id with identical text.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words match
    nothing. Null ids sort last, and rows with the same id and text count as one document. Shingles
    are compared by 64-bit hash. A task uses about twenty times ``shard_bytes`` of memory and
    searches ``block_texts`` texts at a time; neither setting affects the result.
    """
    key = row_key(id_col, text_col)
    with scratch_tables(docs.sparkSession, "near-copies") as store:
        join = _JaccardJoin(shingle_words, threshold, store, block_texts)
        doc_to_representative, routes = join.prepare(docs, key, text_col, shard_bytes)
        roots = connected_components(join.spanning_links(routes), store).toDF(
            "model", "root"
        )
        representatives = routes.select(col("doc").alias("model"), "size").join(
            roots, "model", "left"
        )
        root = when(col("size") == 0, col("doc")).otherwise(coalesce("root", "model"))
        decisions = salted_lookup_join(
            doc_to_representative, representatives, ["model"], "doc"
        ).select(
            "doc",
            col("size").alias("n_shingles"),
            col("model.id").alias("copy_of"),
            root["id"].alias("component_id"),
            (root == col("doc")).alias("kept"),
        )
        return join_dedup_decisions(docs, key, checkpoint(decisions))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return all pairs of distinct texts that match as defined in `mark_near_duplicates`.

    Each text is identified by its ``copy_of`` id. The columns are ``left_id``, ``right_id`` (the
    larger id), ``n_common`` (shared shingles) and ``jaccard``. The output grows quadratically with
    cluster size, so use this for analysis rather than deduplication.
    """
    with scratch_tables(docs.sparkSession, "similar-pairs") as store:
        join = _JaccardJoin(shingle_words, threshold, store, block_texts)
        _, routes = join.prepare(docs, row_key(id_col, text_col), text_col, shard_bytes)
        pairs = join.all_links(routes).select(
            col("one.id").alias("left_id"),
            col("other.id").alias("right_id"),
            "n_common",
            (col("n_common") / col("n_union")).alias("jaccard"),
        )
        return checkpoint(pairs)


class _JaccardJoin:
    """The Spark steps of a Jaccard similarity self-join."""

    def __init__(
        self, shingle_words: int, threshold: float, store: Store, block_texts: int
    ) -> None:
        self.similarity = Similarity(
            shingle_words, Fraction(threshold).limit_denominator()
        )
        self.store = store
        n_slots = F.sum(ceil(col("size") / _SHINGLES_PER_TEXT))
        self.n_blocks = least(ceil(n_slots / block_texts), count("*"))

    def prepare(
        self, docs: DataFrame, key: Column, text_col: str, shard_bytes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Map each ``doc`` to its representative (``model``) and route representatives to cells."""
        texts = docs.select(key.alias("doc"), text_or_empty(text_col).alias("text"))
        digest = unhex(sha2("text", 256)).alias("digest")
        digests = texts.select("doc", digest, octet_length("text").alias("bytes"))
        digests = self.store(digests.distinct())
        doc_to_representative = with_group_aggregates(
            digests, ["digest"], "doc", model=F.min("doc")
        )
        doc_to_representative = self.store(doc_to_representative.select("doc", "model"))
        row_bytes = col("bytes") + _BYTES_PER_KEY
        total_bytes, max_row_bytes = digests.agg(
            F.sum(row_bytes), F.max(row_bytes)
        ).first()
        n_shards = compute_task_count(
            docs.sparkSession, total_bytes or 0, shard_bytes / 16, shard_bytes
        )
        routes = route_to_cells(
            texts,
            doc_to_representative.filter("doc = model"),
            self.similarity,
            n_shards,
        )
        timeout_seconds = _STALL_SECONDS + _STALL_SECONDS_PER_MB * (
            (shard_bytes + (max_row_bytes or 0)) >> 20
        )
        with worker_idle_timeout(docs.sparkSession, timeout_seconds):
            return doc_to_representative, self.store(routes)

    def spanning_links(self, routes: DataFrame) -> DataFrame:
        """Return enough edges to preserve the connected components of the similarity graph."""
        members = self._members(routes)
        is_pivot = col("doc") == col("pivot")
        blocks = when(is_pivot, _all_blocks("n_blocks")).otherwise(
            array(_assigned_block("n_blocks"))
        )
        tiles = members.withColumn("block", explode(blocks)).select(
            "doc",
            _tile_key("block", "block"),
            when(is_pivot, _PIVOT).otherwise(_BOTH).alias("role"),
        )
        intra_block_edges = self.store(
            self._search(tiles, routes, _find_spanning_links, _LINKS_SCHEMA)
        )
        unresolved = members.filter("n_blocks > 1").join(
            intra_block_edges.filter("NOT reaches_pivot"), ["cell", "doc"], "left_semi"
        )
        cross_block_edges = self._search(
            self._against_blocks(unresolved, members),
            routes,
            _find_spanning_links,
            _LINKS_SCHEMA,
        )
        return intra_block_edges.union(cross_block_edges).select("doc", "linked")

    def all_links(self, routes: DataFrame) -> DataFrame:
        """Return all distinct matching pairs."""
        members = self._members(routes)
        tiles = self._against_blocks(members, members)
        return self._search(tiles, routes, _pairs, _PAIRS_SCHEMA).distinct()

    def _members(self, routes: DataFrame) -> DataFrame:
        """Return the candidate texts in each cell, with the cell's pivot and block count."""
        members = with_group_aggregates(
            routes.select("doc", "size", inline("cells")),
            ["cell"],
            "doc",
            having=col("n_members") > 1,
            n_members=count("*"),
            n_blocks=self.n_blocks,
            least_size=F.min("size"),
            pivot=min_by("doc", struct(col("rarer") / col("size"), "doc")),
        )
        # A pair is handled in the cell of its rarest shared shingle, so rarer ones add no overlap.
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        max_overlap = col("size") - col("rarer")
        min_size_sum = col("size") + col("least_size")
        candidates = members.filter(
            max_overlap * (numerator + denominator) >= min_size_sum * numerator
        )
        return self.store(candidates.select("cell", "doc", "size", "n_blocks", "pivot"))

    def _against_blocks(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        """Build tiles that pair each query block with every indexed block in the same cell."""
        queries = self.store(queries)
        query_block_counts = self.store(
            queries.groupBy("cell").agg(self.n_blocks.alias("n_asking"))
        )
        queries = salted_lookup_join(queries, query_block_counts, ["cell"], "doc")
        members = salted_lookup_join(members, query_block_counts, ["cell"], "doc")
        queries = queries.withColumn("block", explode(_all_blocks("n_blocks")))
        members = members.withColumn("block", explode(_all_blocks("n_asking")))
        return queries.select(
            "doc",
            _tile_key(_assigned_block("n_asking"), "block"),
            lit(_QUERY).alias("role"),
        ).union(
            members.select(
                "doc", _tile_key("block", _assigned_block("n_blocks")), lit(_INDEXED)
            )
        )

    def _search(
        self, tiles: DataFrame, routes: DataFrame, find: Callable, schema: str
    ) -> DataFrame:
        """Repartition the texts by tile and apply ``find`` to each tile."""
        texts = routes.filter(col("text").isNotNull()).select("doc", "text")
        rows = tiles.join(texts, "doc").repartition("tile")
        sorted_rows = rows.sortWithinPartitions("tile", "role", "doc")
        return summarise_partitions(
            sorted_rows, partial(_map_tiles, self.similarity, find), schema
        )


def _assigned_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc", "cell"), col(n_blocks_col))


def _all_blocks(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _tile_key(query_block: Column | str, indexed_block: Column | str) -> Column:
    return array("cell", query_block, indexed_block).alias("tile")


def _map_tiles(
    similarity: Similarity, find: Callable, batches: Batches
) -> Iterator[tuple]:
    rows = (
        row
        for batch_slice in iter_batch_slices(batches, "text")
        for row in batch_slice.to_pylist()
    )
    for _, tile in groupby(rows, itemgetter("tile")):
        yield from find(similarity, list(tile))


def _matches(
    similarity: Similarity, tile: list[dict], should_compare: Callable[[int, int], bool]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield row indices, overlap and union size for each match allowed by ``should_compare``."""
    shingle_sets = similarity.shingle_sets([row["text"].encode() for row in tile])
    sizes = [len(shingles) for shingles in shingle_sets]
    index = InvertedIndex(shingle_sets)
    min_size = min(sizes)
    n_indexed = sum(row["role"] != _QUERY for row in tile)
    for query, (row, size) in enumerate(zip(tile, sizes)):
        if row["role"] == _INDEXED:
            continue
        min_overlap = max(
            similarity.least_overlap(size), similarity.required_overlap(size, min_size)
        )
        candidates = index.search(
            query, min_overlap, min(query, n_indexed), partial(should_compare, query)
        )
        for candidate, overlap in candidates:
            if overlap >= similarity.required_overlap(size, sizes[candidate]):
                yield query, candidate, overlap, size + sizes[candidate] - overlap


def _find_spanning_links(similarity: Similarity, tile: list[dict]) -> Iterator[tuple]:
    """Link each text to the first text of its component within the tile, using union-find."""
    parent = list(range(len(tile)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for query, match, _, _ in _matches(
        similarity, tile, lambda i, j: find_root(i) != find_root(j)
    ):
        low_root, high_root = sorted((find_root(query), find_root(match)))
        parent[high_root] = low_root
    pivot_root = next(
        (find_root(idx) for idx, row in enumerate(tile) if row["role"] == _PIVOT), None
    )
    for idx, row in enumerate(tile):
        yield row["tile"][0], row["doc"], tile[find_root(idx)]["doc"], find_root(
            idx
        ) == pivot_root


def _pairs(similarity: Similarity, tile: list[dict]) -> Iterator[tuple]:
    """Yield every match in a tile between a query and an indexed text with a smaller key."""
    keys = [tuple(row["doc"].values()) for row in tile]
    for query, match, *sizes in _matches(
        similarity, tile, lambda i, j: keys[i] > keys[j]
    ):
        yield tile[match]["doc"], tile[query]["doc"], *sizes
