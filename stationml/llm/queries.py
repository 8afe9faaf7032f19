"""Text operator queries over a dataset directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html). By default, vocabulary files are read from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, arrow_udf, col, crc32, length, lit

from stationml.llm import bpe
from stationml.llm.arrays import make_sliced_udf
from stationml.llm.exact_dedup import mark_exact_duplicates
from stationml.llm.html_extraction import extract_main_text
from stationml.llm.jaccard_join import mark_near_duplicates
from stationml.llm.mixing import mix_sources, build_cyclic_weights
from stationml.llm.quality_classifier import fit_quality_classifier, score_quality
from stationml.llm.quality_rules import BASE_RULES, apply_quality_rules
from stationml.llm.suffix_dedup import remove_repeated_passages
from stationml.llm.tables import text_or_empty
from stationml.llm.toxicity import fit_toxicity_model, score_toxicity
from stationml.llm.words import as_bytes

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary of 50,256 tokens."""
    return bpe.read_vocabulary(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and bytes."""

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_lists, decoded = batch.flatten()
            all_ids = id_lists.values.to_numpy().astype("<u4")
            token_ids = [
                all_ids[start:end]
                for start, end in pairwise(id_lists.offsets.to_numpy())
            ]
            fields = {
                "n_tokens": [len(ids) for ids in token_ids],
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in token_ids],
                "decoded_sha256": [
                    hashlib.sha256(text).hexdigest() for text in as_bytes(decoded)
                ],
            }
            yield pa.record_batch(fields).to_struct_array()

    digests = compute_digests(
        bpe.make_round_trip_udf(spark, load_byte_vocabulary())(text_or_empty("text"))
    ).alias("digests")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and flags for failing a base rule and passing all rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_near_duplicates(docs, shingle_words=4, threshold=0.85)
    return marked.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.3)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each text and mark exact duplicates, ignoring ASCII case and keeping the highest id."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).hexdigest() for text in as_bytes(texts)]
        )

    digest = make_sliced_udf(lambda: hash_texts, "string")(text_or_empty("text")).alias(
        "text_sha256"
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with sources weighted 1, 2, 3, 1, ... in name order."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
