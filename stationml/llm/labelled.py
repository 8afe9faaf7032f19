"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from stationml.llm.tables import text_or_empty


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    id_col: str,
    text_col: str,
    seed: int,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for the ``max_docs`` labelled ids with the lowest hash.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels gets label 1,
    and an id with multiple texts gets the one that sorts first. Only the sampled ids are broadcast,
    so the documents are filtered before any shuffle.
    """
    normalised_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        normalised_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(max_docs)
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sample = texts.join(broadcast(sampled_labels), "id")
    return sample.groupBy("id", "label").agg(F.min("text").alias("text"))
