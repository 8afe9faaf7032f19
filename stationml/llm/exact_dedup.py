"""Exact deduplication using composable polynomial fingerprints, verified by byte comparison.

The fingerprint of bytes b is ``sum(b[i] * base**i) % modulus``. For a concatenation x + y, it is
the fingerprint of x plus that of y times ``base**len(x)``. This lets separate tasks hash the chunks
of a very large text; each hash is shifted by its chunk's offset and Spark sums the results.

Fingerprints can collide, so candidate duplicates are compared chunk by chunk with their group's
canonical document. Any that differ from it are regrouped and compared with each other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    every,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from stationml.llm.arrays import make_sliced_udf
from stationml.llm.tables import (
    Store,
    join_dedup_decisions,
    bloom_filtered_joins,
    row_key,
    salt_count,
    scratch_tables,
    text_or_empty,
    with_group_aggregates,
)
from stationml.runtime import checkpoint

_GROUP_KEYS = ["fingerprint", "length"]
_MEMBER_COLUMNS = ["doc", "n_rows", "keeper"]
_DOCS_PER_SALT = 32  # Number of documents that share one replica of the canonical text


@dataclass(frozen=True)
class PolynomialHash:
    """Fingerprint parameters. They affect performance only, never the deduplication result."""

    base: int = 0x1F3D5B79A3C5E719
    modulus: int = 2**61 - 1
    chunk_bytes: int = 1 << 16

    def __post_init__(self) -> None:
        # These limits keep the dot product of the bytes and each half of the powers within 64 bits.
        if not (1 < self.modulus < 2**62 and 0 < self.chunk_bytes <= 1 << 23):
            raise ValueError(
                "the modulus must be below 2**62 and a chunk at most 8 MiB"
            )

    def chunk_hasher(self) -> Callable[[bytes], int]:
        """Return a function that computes the fingerprint of one chunk."""
        powers = [1]
        while len(powers) < self.chunk_bytes:
            powers.append(powers[-1] * self.base % self.modulus)
        power_halves = np.array(np.divmod(np.array(powers), 1 << 31))

        def hash_chunk(chunk: bytes) -> int:
            high, low = (
                power_halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
            ).tolist()
            return ((high << 31) + low) % self.modulus

        return hash_chunk

    def shift(self, fingerprint: int, offset: int) -> int:
        """Return the contribution of a chunk at byte ``offset`` to the full text's fingerprint."""
        return fingerprint * pow(self.base, offset, self.modulus) % self.modulus


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore_case: bool = True,
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the largest id per duplicate group.

    ``ignore_case`` lowercases ASCII letters only; nothing else is normalised. Null texts are
    treated as empty. Exactly one row per group is kept, even among identical rows, and every row
    counts towards ``group_size``. Null ids have the lowest priority. Texts may be of any length,
    and no group, however large, is collected into a single task.
    """
    key = row_key(id_col, text_col, nulls_last=False)
    return join_dedup_decisions(
        docs,
        key,
        _compute_dedup_decisions(docs, key, text_col, ignore_case, polynomial),
    )


def _compute_dedup_decisions(
    docs: DataFrame,
    key: Column,
    text_col: str,
    ignore_case: bool,
    polynomial: PolynomialHash,
) -> DataFrame:
    texts = docs.select(
        key.alias("doc"), text_or_empty(text_col).cast("binary").alias("bytes")
    )
    normalise = bytes.lower if ignore_case else bytes
    with scratch_tables(docs.sparkSession, "exact-copies") as store:
        fingerprints = store(_compute_fingerprints(texts, normalise, polynomial))
        fingerprints = store(_with_canonical_docs(fingerprints))
        unique_docs = fingerprints.filter("n_docs = 1").select(
            *_MEMBER_COLUMNS, col("n_rows").alias("group_size")
        )

        candidates = texts.join(fingerprints.filter("n_docs > 1"), "doc")
        normalise_udf = make_sliced_udf(
            lambda: _make_array_mapper(normalise, pa.binary()), "binary"
        )
        with bloom_filtered_joins(docs.sparkSession):
            chunks = store(
                _chunks(candidates, polynomial).withColumn(
                    "bytes", normalise_udf("bytes")
                )
            )
        verified_docs = with_group_aggregates(
            _verify_duplicates(chunks, store),
            ["keeper"],
            "doc",
            group_size=F.sum("n_rows"),
        )

        all_docs = unique_docs.unionByName(verified_docs)
        is_canonical = (col("doc") == col("keeper")).alias("kept")
        keep_id = col("keeper.id").alias("keep_id")
        return checkpoint(all_docs.select("doc", keep_id, "group_size", is_canonical))


def _make_array_mapper(
    func: Callable, output_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    return lambda chunks: pa.array(
        [func(chunk) for chunk in chunks.to_pylist()], output_type
    )


def _chunks(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Explode ``bytes`` into chunks with their ``offset``. An empty text yields one empty chunk."""
    size = lit(polynomial.chunk_bytes)
    offsets = sequence(lit(0), greatest(length("bytes") - 1, lit(0)), size)
    chunk = substring("bytes", col("offset") + 1, size)
    return texts.withColumn("offset", explode(offsets)).withColumn("bytes", chunk)


def _compute_fingerprints(
    texts: DataFrame, normalise: Callable[[bytes], bytes], polynomial: PolynomialHash
) -> DataFrame:
    """Compute each document's ``fingerprint``, ``length`` and input row count, ``n_rows``."""

    def make_hasher() -> Callable[[pa.Array], pa.Array]:
        hasher = polynomial.chunk_hasher()
        return _make_array_mapper(lambda chunk: hasher(normalise(chunk)), pa.int64())

    @arrow_udf("bigint")
    def shift_fingerprints(fingerprints: pa.Array, offsets: pa.Array) -> pa.Array:
        terms = map(polynomial.shift, fingerprints.to_pylist(), offsets.to_pylist())
        return pa.array(terms, pa.int64())

    def hash_chunks(chunks: DataFrame) -> DataFrame:
        hashed = chunks.select(
            "doc",
            "offset",
            length("bytes").alias("length"),
            make_sliced_udf(make_hasher, "bigint")("bytes").alias("fingerprint"),
        )
        return hashed.groupBy(*hashed.columns).agg(count("*").alias("n_rows"))

    # Hash single-chunk texts without shuffling them; repartition longer texts by chunk.
    is_long = length("bytes") > polynomial.chunk_bytes
    short_fingerprints = hash_chunks(
        texts.filter(~is_long).withColumn("offset", lit(0))
    )
    terms = hash_chunks(
        _chunks(texts.filter(is_long), polynomial).repartition("doc", "offset")
    )
    terms = terms.withColumn(
        "term", shift_fingerprints("fingerprint", "offset").cast("decimal(19,0)")
    )
    long_fingerprints = terms.groupBy("doc").agg(
        (F.sum("term") % polynomial.modulus).cast("bigint").alias("fingerprint"),
        F.sum("length").alias("length"),
        F.max("n_rows").alias("n_rows"),
    )
    return long_fingerprints.unionByName(short_fingerprints.drop("offset"))


def _with_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    """Add ``n_docs`` and ``keeper`` (the largest document key) per fingerprint and length."""
    return with_group_aggregates(
        fingerprints, _GROUP_KEYS, "doc", n_docs=count("*"), keeper=F.max("doc")
    )


def _verify_duplicates(chunks: DataFrame, store: Store) -> DataFrame:
    """Resolve each document's ``keeper``: the byte-identical document with the largest key.

    One pass is enough unless different texts collide on both fingerprint and length.
    """
    verified = []
    while True:
        canonical = chunks.filter("doc = keeper")
        candidates = chunks.filter("doc != keeper")
        comparisons = store(_compare_to_canonical(candidates, canonical))
        verified += [
            canonical.select(_MEMBER_COLUMNS).distinct(),
            comparisons.filter("equal").select(_MEMBER_COLUMNS),
        ]
        collisions = comparisons.filter("NOT equal").select(
            "doc", "n_rows", *_GROUP_KEYS
        )
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, verified)
        regrouped = _with_canonical_docs(collisions)
        chunks = store(chunks.select("doc", "offset", "bytes").join(regrouped, "doc"))


def _compare_to_canonical(candidates: DataFrame, canonical: DataFrame) -> DataFrame:
    """Flag each candidate as ``equal`` if all its chunks match those of its canonical document.

    Large groups are salted to avoid skew, with the canonical chunks replicated for each salt.
    """
    # Deduplicate repeated canonical rows, or each copy would be compared with the whole group.
    deduplicated = canonical.filter("n_rows > 1").dropDuplicates(["doc", "offset"])
    canonical = canonical.filter("n_rows = 1").unionByName(deduplicated)

    max_salts = lit(salt_count(candidates.sparkSession))
    n_salts = least(ceil(col("n_docs") / _DOCS_PER_SALT), max_salts)
    exploded_salt = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    replicas = canonical.select(
        *_GROUP_KEYS, "offset", exploded_salt, col("bytes").alias("model")
    )
    salted = candidates.withColumn("salt", pmod(xxhash64("doc"), n_salts))
    chunk_pairs = salted.join(replicas.hint("merge"), [*_GROUP_KEYS, "offset", "salt"])
    all_equal = every(col("bytes") == col("model")).alias("equal")
    return chunk_pairs.groupBy(*_MEMBER_COLUMNS, *_GROUP_KEYS).agg(all_equal)
