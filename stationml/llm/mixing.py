"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

The integer part of a source's target-to-size ratio gives the guaranteed copies of each of its
documents. The remainder is filled by a sample with a fixed word budget: each document gets an
inclusion probability and is ranked by random odds divided by its inclusion odds, and the sample is
a prefix of that ranking.

To avoid sorting a whole source, ranks are aggregated into bins, and only the bin containing the
cutoff is sorted to find the last rank to include. Documents are then checked against that cutoff
map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from stationml.llm.tables import (
    with_pushdown_barrier,
    salt,
    scratch_tables,
    unused_column_name,
    text_or_empty,
    salted_lookup_join,
    write_and_read,
)
from stationml.llm.words import WORD_PATTERN
from stationml.runtime import SEED, checkpoint, create_work_folder

BIN_DOCS = 200


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``budget_share`` of the total
    word count, is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources by weight. A source's sampled
    word count is within half a document of its target. Inclusion probability is proportional to
    ``size ** size_exponent``: the default favours whole documents over fragments, and 0 samples
    uniformly.

    Null is treated as its own source. A source without a positive weight gets no copies. Null texts
    and texts without words get only the guaranteed copies. The random draw depends only on seed, id
    and text, so results are reproducible, and rows with the same id, text and source are sampled
    together or not at all.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be 1 or more"
        )
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    source = _source_key(source_col)
    size = regexp_count(text, lit(WORD_PATTERN)).cast("bigint")
    draw = xxhash64(lit(seed), id_col, text)

    with scratch_tables(spark, "mix") as store:
        doc_stats = store(
            docs.select(source.alias("source"), size.alias("size"), draw.alias("draw"))
        )
        sources = store(_join_source_weights(doc_stats, weights, size_exponent))
        quotas = store(_compute_quotas(sources, budget_share, max_copies))
        candidates = salted_lookup_join(
            doc_stats.filter("size > 0"), quotas.filter("rest > 0"), ["source"], "draw"
        )
        rank = _sampling_rank(col("draw"), col("size"), col("chance"), size_exponent)
        cutoffs = _compute_rank_cutoffs(store(candidates.withColumn("rank", rank)))
        plans = quotas.join(cutoffs, "source", "left")
        # Write the table out so Spark knows its size and broadcasts it only if it is small.
        salts = doc_stats.select("source", salt(spark, "draw").alias("salt")).distinct()
        plans = write_and_read(
            salts.join(plans, "source"), f"{create_work_folder(spark, 'mix')}/plans"
        )

    plan_col = unused_column_name(docs, "plan")
    plan = col(plan_col)
    join_condition = (source == plan["source"]) & (salt(spark, draw) == plan["salt"])
    is_sampled = (
        _sampling_rank(draw, col("size"), plan["chance"], size_exponent)
        <= plan["last_rank"]
    )
    columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["certain"]
        + when((col("size") > 0) & is_sampled, 1).otherwise(0),
    }
    docs_with_plan = docs.join(
        plans.select(struct("*").alias(plan_col)), join_condition
    )
    return (
        docs_with_plan.withColumn("size", with_pushdown_barrier(size))
        .withColumns(columns)
        .drop(plan_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row from `mix_sources` ``copies`` times, adding a zero-based ``copy`` index."""
    selected_docs = mixed_docs.filter(col("copies") > 0)
    return selected_docs.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def build_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code-point order, nulls last."""
    sources = docs.select(col(source_col).cast("string").alias("source")).distinct()
    sorted_sources = checkpoint(
        sources.orderBy(asc_nulls_last("source")).withColumn(
            "part", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sorted_sources.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(asc_nulls_last("source"))
    )
    weight = lit([float(value) for value in pattern])[
        (col("earlier") + row_number - 1) % len(pattern)
    ]
    return sorted_sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("name"))


def _join_source_weights(
    doc_stats: DataFrame, weights: DataFrame, size_exponent: float
) -> DataFrame:
    size = col("size")
    sources = doc_stats.groupBy("source").agg(
        count("*").alias("n_docs"),
        F.sum(size).alias("source_size"),
        F.sum(ceil(size * _sampling_weight(size, size_exponent))).alias(
            "weighted_size"
        ),
    )
    weight = F.sum(greatest(nanvl("weight", lit(0.0)), lit(0.0))).alias("weight")
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(weight)
    return sources.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _compute_quotas(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies (``certain``) and remainder (``rest``)."""
    size = col("source_size")
    weight = col("weight")
    cap = size * max_copies

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_below_cap = weight * words_per_weight < cap
        capped_words = F.sum(when(is_below_cap, 0).otherwise(cap))
        share = try_divide(
            F.sum(size) * budget_share - capped_words, F.sum(when(is_below_cap, weight))
        )
        (next_words_per_weight,) = sources.agg(share).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight

    targets = sources.withColumn(
        "target", least(weight * words_per_weight, cap.cast("double"))
    )
    guaranteed_copies = coalesce(floor(try_divide("target", size)), lit(0))
    remainder = col("target") - guaranteed_copies * size
    return targets.select(
        "source",
        "source_size",
        "target",
        guaranteed_copies.alias("certain"),
        remainder.alias("rest"),
        try_divide(remainder, "weighted_size").alias("chance"),
        ceil(least(col("n_docs") / BIN_DOCS, sqrt("n_docs"))).alias("n_bins"),
    )


def _sampling_weight(size: Column, size_exponent: float) -> Column:
    return F.pow(greatest(size, lit(1)), size_exponent)


def _sampling_rank(
    draw: Column, size: Column, base_prob: Column, size_exponent: float
) -> Column:
    """Rank by q / (1 + q), where q is random odds over inclusion odds; ``draw`` breaks ties."""
    uniform = (shiftrightunsigned(draw, 12) + 0.5) / 2**52
    inclusion_prob = least(base_prob * _sampling_weight(size, size_exponent), lit(1.0))
    q_numerator = uniform * (1 - inclusion_prob)
    q_denominator = (1 - uniform) * inclusion_prob
    return struct(
        try_divide(q_numerator, q_numerator + q_denominator).alias("odds"),
        draw.alias("draw"),
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff rank, where the cumulative word count is closest to ``rest``."""
    binned = ranked.withColumn("bin", floor(col("rank.odds") * col("n_bins")))
    bins = binned.groupBy("source", "bin", "rest").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("size")
    cutoff_bins = bins.withColumn("before", preceding_size).filter(
        "before < rest AND rest <= before + size"
    )

    cutoff_bin_docs = binned.select("source", "bin", "rank", "size").join(
        cutoff_bins.drop("size"), ["source", "bin"]
    )
    rank_sizes = cutoff_bin_docs.groupBy("source", "rest", "before", "rank").agg(
        F.sum("size").alias("size")
    )
    cumulative_size = col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank")
    )
    rank_sizes = rank_sizes.withColumn(
        "helps", cumulative_size - col("size") / 2 < col("rest")
    )
    min_rank = F.min("rank")
    below_min_rank = min_rank.withField("draw", try_subtract(min_rank["draw"], lit(1)))
    cutoff = coalesce(F.max(when(col("helps"), col("rank"))), below_min_rank)
    return rank_sizes.groupBy("source").agg(cutoff.alias("last_rank"))
