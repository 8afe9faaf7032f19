"""Model explainability: coefficients, gain and permutation importance, and partial dependence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from stationml.batches import Batches, summarise_partitions, to_matrix
from stationml.models.linear import LinearModel
from stationml.models.records import Model, UnusableModelError, from_record
from stationml.models.shipping import distribute_models
from stationml.models.trees import LEAF, Tree, TreeModel
from stationml.operators.sampling import with_random_draw
from stationml.runtime import SEED, create_small_dataframe
from stationml.schema import LABEL


def coefficients(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the coefficients in model order, in degrees per standard deviation of each feature.

    The result is empty if ``model`` is None.
    """
    terms = zip(model.features, model.coefficients) if model else ()
    return create_small_dataframe(
        spark,
        ((feature, index, value) for index, (feature, value) in enumerate(terms)),
        "feature string, feature_index int, coefficient double",
    )


def filter_valid_models(models_df: DataFrame) -> DataFrame:
    """Filter a model table to the models that can score clean rows."""

    def is_valid_model(record: pa.StructScalar) -> bool:
        try:
            from_record(record)
        except UnusableModelError:
            return False
        return True

    @arrow_udf("boolean")
    def is_valid_model_udf(records: pa.Array) -> pa.Array:
        return pa.array(map(is_valid_model, records), pa.bool_())

    return models_df.filter(is_valid_model_udf(struct(*models_df.columns)))


def compute_feature_importances(models_df: DataFrame) -> DataFrame:
    """Rank the features of each ensemble in a model table by total variance reduction.

    Each split contributes its gain weighted by its row count. Forest gains are normalised per tree
    so all trees count equally. Boosted gains are summed as is, because later trees matter far less.
    """
    ensembles_df = models_df.filter(col("model_family").isin("forest", "boosted"))
    trees_df = ensembles_df.select(
        "*", posexplode("trees.nodes").alias("tree", "nodes")
    )
    splits_df = trees_df.select("*", inline("nodes")).filter(col("feature") != LEAF)
    tree_gains_df = splits_df.groupBy(
        "model_name",
        "model_family",
        "tree",
        get("input_cols", "feature").alias("feature"),
    ).agg(F.sum(col("gain") * col("row_count")).alias("credit"))
    total_tree_gain = F.sum("credit").over(Window.partitionBy("model_name", "tree"))
    normaliser = when(col("model_family") == "forest", total_tree_gain).otherwise(1)
    gains_df = tree_gains_df.select(
        "model_name", "feature", try_divide("credit", normaliser).alias("credit")
    )
    all_features_df = ensembles_df.select("model_name", explode("input_cols"), lit(0.0))
    by_feature = gains_df.union(all_features_df).groupBy("model_name", "feature")
    totals_df = by_feature.agg(F.sum("credit").alias("credit"))
    model_window = Window.partitionBy("model_name")
    importance = coalesce(
        try_divide("credit", F.sum("credit").over(model_window)), lit(0.0)
    )
    return totals_df.select(
        "model_name", "feature", importance.alias("importance")
    ).withColumn(
        "importance_rank",
        row_number().over(model_window.orderBy(desc("importance"), "feature")),
    )


def compute_permutation_importance(
    df: DataFrame, model: Model | None, seed: int = SEED
) -> DataFrame:
    """Compute the model's RMSE before and after permuting each feature across all rows.

    Rows are ordered randomly, and each takes the feature's value from its neighbour in that order.
    A single shuffle is reused for all features.
    """
    features = model.features if model else ()
    load_models = distribute_models(df.sparkSession, [model])

    def sum_squared_errors(batches: Batches) -> Iterator[tuple]:
        (loaded_model,) = load_models()

        def compute_sse(labels: np.ndarray, inputs: np.ndarray) -> float:
            return np.square(labels - loaded_model.predict(inputs)).sum()

        num_rows, base_sse, permuted_sse = 0, 0.0, np.zeros(len(features))
        for batch in batches:
            labels, inputs = batch[LABEL].to_numpy(), to_matrix(batch, features)
            num_rows, base_sse = num_rows + batch.num_rows, base_sse + compute_sse(
                labels, inputs
            )
            for index in range(len(features)):
                permuted_inputs = inputs.copy()
                permuted_inputs[index] = np.roll(inputs[index], 1)
                permuted_sse[index] += compute_sse(labels, permuted_inputs)
        if num_rows:
            yield from (
                (name, num_rows, base_sse, sse)
                for name, sse in zip(features, permuted_sse)
            )

    randomised_df = with_random_draw(
        df.filter(lit(bool(features))).select(LABEL, *features), seed
    )
    partials_df = summarise_partitions(
        randomised_df.repartition("draw").sortWithinPartitions("draw"),
        sum_squared_errors,
        "feature string, n bigint, base double, shuffled double",
    )
    return partials_df.groupBy("feature").agg(
        F.sum("n").alias("n"),
        *(
            sqrt(F.sum(name) / F.sum("n")).alias(f"rmse_{name}")
            for name in ("base", "shuffled")
        ),
    )


def compute_partial_dependence(
    df: DataFrame, model: TreeModel | None, num_points: int = 9
) -> DataFrame:
    """Compute the mean prediction at evenly spaced grid points across each feature's range.

    The result is exact over all rows without rescoring them for each feature and grid point; see
    `_sum_partial_dependence`. The input is scanned twice, first to find the feature ranges.
    """
    features = model.features if model else ()
    min_max_exprs = [struct(F.min(name), F.max(name)) for name in features]
    num_rows, *ranges = df.agg(count("*"), *min_max_exprs).first()
    grid_schema = "feature string, grid_index int, feature_value double"
    if not (num_rows and features):
        return create_small_dataframe(
            df.sparkSession, [], f"{grid_schema}, mean_prediction double"
        )
    load_models = distribute_models(df.sparkSession, [model])
    low, high = np.hsplit(np.array(ranges, float), 2)
    grid = low + np.arange(num_points) * (high - low) / (num_points - 1)

    def sum_predictions(batches: Batches) -> Iterator[tuple]:
        totals, (loaded_model,) = np.zeros(grid.shape), load_models()
        for batch in batches:
            inputs = to_matrix(batch, features)
            for weight, tree in loaded_model.terms():
                totals += weight * _sum_partial_dependence(tree, inputs, grid)
        for (feature_index, grid_index), total in np.ndenumerate(totals):
            yield features[feature_index], grid_index, grid[
                feature_index, grid_index
            ], total

    partials_df = summarise_partitions(
        df.select(*features), sum_predictions, f"{grid_schema}, total double"
    )
    by_grid_point = partials_df.groupBy("feature", "grid_index", "feature_value")
    return by_grid_point.agg((F.sum("total") / num_rows).alias("mean_prediction"))


def _sum_partial_dependence(
    tree: Tree, inputs: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Sum a tree's predictions over a batch, with each feature fixed at each of its grid values.

    With one feature fixed, a row reaches a leaf if the grid value satisfies the splits on that
    feature and the row satisfies all the others. A single traversal can therefore compute every
    sum by tracking, per feature, a bitset of matching rows and a mask of matching grid values.
    """
    sums = np.zeros(grid.shape)
    stack = [
        (0, np.packbits(np.ones(inputs.shape, bool), axis=1), np.ones(grid.shape, bool))
    ]
    while stack:
        node, row_mask, grid_mask = stack.pop()
        feature = tree.feature[node]
        threshold = tree.threshold[node]
        if feature == LEAF:
            sums += (
                tree.prediction[node]
                * np.bitwise_count(row_mask).sum(axis=1)[:, None]
                * grid_mask
            )
            continue
        left_row_mask = np.packbits(inputs[feature] <= threshold)
        left_grid_mask = grid[feature] <= threshold
        for child, branch_row_mask, branch_grid_mask in (
            (tree.left_child[node], left_row_mask, left_grid_mask),
            (tree.right_child[node], ~left_row_mask, ~left_grid_mask),
        ):
            child_row_mask = row_mask & branch_row_mask
            child_grid_mask = grid_mask.copy()
            child_row_mask[feature] = row_mask[feature]
            child_grid_mask[feature] &= branch_grid_mask
            stack.append((child, child_row_mask, child_grid_mask))
    return sums
