"""Score documents for toxicity after normalising leetspeak, spacing and repetition.

Toxic texts differ from non-toxic ones in only a few words, so the model is a noisy-OR: each
occurrence of a learned word stem has an independent probability of making the text toxic. Stems
are learned from labelled documents in any language; there is no built-in word list.
"""

import math
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    regexp_extract_all,
    when,
)

from stationml.llm.arrays import make_sliced_udf
from stationml.llm.deobfuscation import (
    Deobfuscator,
    WordCache,
    fit_character_model,
    deobfuscate_texts,
)
from stationml.llm.labelled import labelled_sample
from stationml.llm.noisy_or import Evidence, fit_rates
from stationml.llm.tables import scratch_tables, text_or_empty
from stationml.runtime import SEED

# A token's stems are its prefixes of these lengths, plus the full token with a trailing space.
_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(4, 9)
_MIN_PRECISION = 0.3
_MIN_GAIN = 3.0  # log-likelihood gain, in nats


class ToxicityModel(NamedTuple):
    """Noisy-OR model that scores a text as ``1 - exp(-(base rate + sum of its stem rates))``."""

    character_costs: np.ndarray
    base_rate: float
    stem_rates: Mapping[str, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_docs: int = 16_000,
    max_stems: int = 4_000,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all documents and learn stem rates from the labelled ones.

    Stems are learned from the deobfuscated texts of a `labelled_sample` of at most ``max_docs``.
    Spark counts them and keeps the ``max_stems`` most associated with toxic texts; only their
    counts are collected to the driver. Without toxic labels, every text gets the same low score.
    """
    costs = fit_character_model(docs, text_col)
    sample = labelled_sample(docs, labels, label_col, max_docs, id_col, text_col, seed)
    with scratch_tables(docs.sparkSession, "toxicity") as materialise:
        sample = materialise(deobfuscate_texts(sample, costs, restored_col="text"))
        n_toxic, n_docs = sample.agg(count_if(col("label") == 1), count("*")).first()
        counts = materialise(_count_stems(sample))
        candidates = materialise(
            _rank_candidate_stems(counts, (n_toxic + 1) / (n_docs + 2)).limit(max_stems)
        )
        negative_counts = dict(candidates.collect())
        matches = counts.filter("toxic_id IS NOT NULL").join(
            broadcast(candidates), "stem"
        )
        matches = matches.toArrow().sort_by(
            [("toxic_id", "ascending"), ("stem", "ascending")]
        )
    # Ties in gain go to the first stem, so sort the longest prefixes first.
    stems = sorted(negative_counts, key=lambda stem: (-len(stem.strip()), stem))
    evidence = Evidence(
        texts=np.unique(matches["toxic_id"].to_numpy(), return_inverse=True)[1],
        features=pc.index_in(matches["stem"], pa.array(stems, pa.string())).to_numpy(),
        counts=matches["n"].to_numpy(),
        negative_counts=np.array([negative_counts[stem] for stem in stems]),
        n_positive=n_toxic,
        n_negative=n_docs - n_toxic,
    )
    return ToxicityModel(costs, *_fit_stem_rates(stems, evidence))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a toxicity probability column, computed solely from the full deobfuscated text.

    Null and empty texts are scored at the base rate, and duplicate rows get the same score. No
    shuffle is needed; the model (4 MB plus at most ``max_stems`` stems) is broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_batch_scorer() -> Callable[[pa.Array], pa.Array]:
        costs, base_rate, stem_rates = broadcast_model.value
        deobfuscator = Deobfuscator(costs)
        prefixes = set(map(_stem_prefix, stem_rates))

        def compute_word_rate(raw_word: str) -> float:
            rate = 0.0
            for token in _LETTERS.findall(deobfuscator.restore_word(raw_word)):
                if _stem_prefix(token) in prefixes:
                    stems = {token + " ", *(token[:length] for length in _STEM_LENGTHS)}
                    rate += math.fsum(stem_rates.get(stem, 0) for stem in stems)
            return rate

        rate_cache = WordCache(compute_word_rate)

        def score_text(text: str) -> float:
            words = deobfuscator.join_spelled_out(text).split()
            return -math.expm1(-base_rate - sum(map(rate_cache.__getitem__, words)))

        return lambda texts: pa.array(map(score_text, texts.to_pylist()), pa.float64())

    return docs.withColumn(
        score_col, make_sliced_udf(make_batch_scorer, "double")(text_or_empty(text_col))
    )


def _count_stems(sample: DataFrame) -> DataFrame:
    """Count stem occurrences per toxic text, grouping all non-toxic texts under a null id."""
    token = col("letters")
    toxic_id = when(col("label") == 1, col("id"))
    tokens = explode(regexp_extract_all("text", lit(r"\p{L}+"), 0)).alias("letters")
    token_counts = (
        sample.select(toxic_id.alias("toxic_id"), tokens)
        .groupBy("toxic_id", "letters")
        .count()
    )
    stems = array(
        concat(token, lit(" ")),
        *(
            when(F.length(token) >= length, token.substr(1, length))
            for length in _STEM_LENGTHS
        ),
    )
    occurrences = token_counts.withColumn("stem", explode(stems)).filter(
        "stem IS NOT NULL"
    )
    return occurrences.groupBy("stem", "toxic_id").agg(F.sum("count").alias("n"))


def _rank_candidate_stems(counts: DataFrame, toxic_prior: float) -> DataFrame:
    """Return candidate stems with their non-toxic counts, highest estimated gain first."""
    stems = counts.groupBy("stem").agg(
        count("toxic_id").alias("toxic"),
        F.sum(when(col("toxic_id").isNull(), col("n")).otherwise(0)).alias("harmless"),
    )
    precision = col("toxic") / (col("toxic") + col("harmless"))
    gain = col("toxic") * log(precision / toxic_prior)
    candidates = stems.filter(
        (col("toxic") > 1) & (precision >= _MIN_PRECISION) & (gain > 0)
    )
    return candidates.orderBy(gain.desc(), "stem").select("stem", "harmless")


def _fit_stem_rates(
    stems: list[str], evidence: Evidence
) -> tuple[float, dict[str, float]]:
    """Fit the noisy-OR model and return the base rate and all positive stem rates.

    Insults co-occur, so a few of them explain all toxic texts and the rest would not be selected.
    A second fit, excluding the words already selected, assigns rates to those too.
    """
    base_rate, rates = fit_rates(evidence, _MIN_GAIN)
    prefixes = np.array([_stem_prefix(stem) for stem in stems], str)
    remaining_evidence = evidence.only(~np.isin(prefixes, prefixes[rates > 0]))
    rates += fit_rates(remaining_evidence, 2 * _MIN_GAIN)[1]
    return base_rate, {
        stem: float(rate) for stem, rate in zip(stems, rates) if rate > 0
    }


def _stem_prefix(letters: str) -> str:
    return letters[: _STEM_LENGTHS[0]].strip()
