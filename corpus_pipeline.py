"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, so stages
can be run, inspected and rerun individually.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stationml.llm import bpe
from stationml.llm.exact_dedup import mark_exact_duplicates
from stationml.llm.jaccard_join import mark_near_duplicates
from stationml.llm.mixing import mix_sources, explode_copies, build_cyclic_weights
from stationml.llm.quality_rules import apply_quality_rules
from stationml.llm.queries import SOURCE_WEIGHTS, load_byte_vocabulary, read_table
from stationml.llm.tables import text_or_empty, write_and_read
from stationml.runtime import create_work_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all prose quality rules."""
    return _apply_filter_operator(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return _apply_filter_operator(
        docs, lambda df: mark_exact_duplicates(df).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return _apply_filter_operator(
        docs, lambda df: mark_near_duplicates(df).filter("kept")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents, up to three times, to match source weights 1, 2, 3, 1, ..."""
    weights = build_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _apply_filter_operator(
        docs, lambda df: explode_copies(mix_sources(df, weights))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether it round-trips exactly."""
    return bpe.encode_and_decode(docs, load_byte_vocabulary()).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty("text").cast("binary")).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents``, writing each result to the shared folder."""
    work_folder = create_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{work_folder}/{name}")
    return docs


def _apply_filter_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return its rows with the original columns of ``docs`` unchanged.

    Pass-through columns are temporarily renamed so that operator outputs cannot overwrite them.
    """
    input_cols = ("doc_id", "text", "source")
    aliases = [
        name if name in input_cols else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
