"""Score clean batch or streaming DataFrames with fitted models, without a shuffle.

Linear models are evaluated as native Spark expressions. Tree ensembles have thousands of branches,
far beyond Spark's code generation limits, so their arrays are evaluated in an Arrow UDF instead.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    lit,
    posexplode_outer,
    struct,
)

from stationml.batches import to_matrix
from stationml.models.records import Model
from stationml.models.shipping import distribute_models
from stationml.models.trees import Tree, TreeModel
from stationml.schema import FEATURES, require_columns


def with_prediction(df: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's ``prediction``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.filter(lit(False)).withColumn("prediction", lit(None).cast("double"))
    scored_df = with_predictions(df, [model])
    return scored_df.withColumn("prediction", col("predictions")[0]).drop("predictions")


def score_with_each_model(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and ``prediction``."""
    # With a non-outer explode, Spark would infer a filter on the array and score every row twice.
    scored_df = with_predictions(
        df.filter(lit(bool(models))), list(models.values())
    ).select(*df.columns, posexplode_outer("predictions").alias("_model", "prediction"))
    model_names = lit(list(models)).cast("array<string>")
    return scored_df.select(
        get(model_names, "_model").alias("model_name"), *df.columns, "prediction"
    )


def with_predictions(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``predictions``, an array with one element per model, in a single pass.

    Only the feature columns used by the models are required.
    """
    require_columns(df, _get_required_features(models))
    ensembles = [model for model in models if isinstance(model, TreeModel)]
    if ensembles:
        df = df.withColumn("_sums", _predict_ensembles(df.sparkSession, ensembles))
    predictions = array(
        *(
            (
                col("_sums")[ensembles.index(model)]
                if model in ensembles
                else model.prediction()
            )
            for model in models
        )
    )
    return df.withColumn("predictions", predictions.cast("array<double>")).drop("_sums")


def _get_required_features(models: Sequence[Model]) -> list[str]:
    return [
        name for name in FEATURES if any(name in model.features for model in models)
    ]


def _predict_ensembles(spark: SparkSession, ensembles: Sequence[TreeModel]) -> Column:
    """Return an array column of ensemble predictions, evaluating shared trees only once."""
    load_models = distribute_models(spark, ensembles)

    @arrow_udf("array<double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = load_models()
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            sums = np.zeros((len(models), len(batch)))
            tree_predictions: dict[Tree, np.ndarray] = {}
            for total, model in zip(sums, models):
                feature_matrix = to_matrix(batch, model.features)
                for weight, tree in model.terms():
                    if tree not in tree_predictions:
                        tree_predictions[tree] = tree.predict(feature_matrix)
                    total += weight * tree_predictions[tree]
            yield pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, len(models)), sums.T.ravel()
            )

    return predict_batches(struct(*_get_required_features(ensembles)))
