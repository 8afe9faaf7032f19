"""Train a byte-level text quality classifier on labelled documents and score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationml.llm.arrays import make_sliced_udf
from stationml.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_texts,
    train_network,
)
from stationml.llm.labelled import labelled_sample
from stationml.llm.tables import text_or_empty
from stationml.llm.words import as_bytes
from stationml.runtime import SEED


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_docs: int = 8_000,
    max_chunks: int = 6,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ByteNetwork:
    """Fit a `ByteNetwork` on a `labelled_sample` of at most ``max_docs`` documents.

    Executors reduce each document to at most ``max_chunks`` evenly spaced chunks, so by default the
    collected sample is at most 25 MB regardless of corpus size. If the sample is empty or has only
    one class, the network predicts the smoothed proportion of label 1 for every text.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(as_bytes(texts))
        sampled_chunks = (
            doc_chunks[
                np.linspace(0, len(doc_chunks) - 1, min(len(doc_chunks), max_chunks))
                .round()
                .astype(int)
            ]
            for doc_chunks in np.split(chunks, np.cumsum(counts)[:-1])
        )
        return pa.array(
            [doc_chunks.astype("<u2").tobytes() for doc_chunks in sampled_chunks],
            pa.binary(),
        )

    sample = labelled_sample(docs, labels, label_col, max_docs, id_col, text_col, seed)
    chunks = make_sliced_udf(lambda: sample_chunks, "binary")("text")
    rows = sorted(sample.select("id", "label", chunks.alias("chunks")).collect())
    examples = [
        np.frombuffer(row.chunks, "<u2").reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return train_network(examples, np.array([row.label for row in rows]), seed)


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1, using the full text as the only input.

    A null or empty text is scored as a single chunk of padding. Duplicate rows get the same score.
    No shuffle is needed, and the network (130 kB) is serialised in the task closure.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(as_bytes(texts)))

    return docs.withColumn(
        score_col,
        make_sliced_udf(lambda: score_batch, "double")(text_or_empty(text_col)),
    )
