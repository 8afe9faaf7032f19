"""Convert between this package's models and fitted MLlib pipelines.

MLlib model internals cannot be read or set from Python, so both conversions go through MLlib's
persistence format (JSON and Parquet) in a temporary directory.
"""

import json
import time
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, greatest, lit, struct

from stationml.models.linear import LinearModel
from stationml.models.records import (
    Model,
    UnusableModelError,
    validate_features,
    require_loadable,
)
from stationml.models.settings import Boosted, Forest, Linear
from stationml.models.trees import Tree, TreeModel
from stationml.runtime import scratch_folder, create_small_dataframe
from stationml.sources import storage

_REGRESSORS = {
    Linear.family: LinearRegressionModel,
    Forest.family: RandomForestRegressionModel,
    Boosted.family: GBTRegressionModel,
}

_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""


def from_pipeline(spark: SparkSession, pipeline: PipelineModel) -> Model:
    """Convert a fitted pipeline of an assembler, an optional scaler and a regressor to a model.

    Feature names are case-insensitive.
    """
    match pipeline.stages:
        case [VectorAssembler() as assembler, RandomForestRegressionModel() as forest]:
            settings = Forest(forest.getNumTrees, forest.getMaxDepth())
            return _to_tree_model(spark, assembler, forest, settings)
        case [VectorAssembler() as assembler, GBTRegressionModel() as boosted]:
            settings = Boosted(
                boosted.getNumTrees, boosted.getMaxDepth(), boosted.getStepSize()
            )
            return _to_tree_model(spark, assembler, boosted, settings)
        case [VectorAssembler() as assembler, LinearRegressionModel() as linear]:
            return _to_linear_model(assembler, linear, np.ones(linear.numFeatures))
        case [
            VectorAssembler() as assembler,
            StandardScalerModel(),
            LinearRegressionModel(),
        ]:
            _, scaler, linear = pipeline.stages
            is_scale_only = scaler.getWithStd() and not scaler.getWithMean()
            if is_scale_only and linear.getFeaturesCol() == scaler.getOutputCol():
                return _to_linear_model(assembler, linear, scaler.std.toArray())
    stage_types = ", ".join(type(stage).__name__ for stage in pipeline.stages)
    raise UnusableModelError(f"cannot convert a pipeline of {stage_types}")


def to_pipeline(spark: SparkSession, model: Model) -> PipelineModel:
    """Export a model as an equivalent MLlib pipeline that can be used without this package."""
    model_cls = _REGRESSORS[model.family]
    metadata = _build_metadata(spark, model_cls, model.params) | {
        "numFeatures": len(model.features)
    }
    if isinstance(model, LinearModel):
        tables = {"data": _build_linear_data(spark, model)}
    else:
        metadata |= {
            "numTrees": len(model.trees),
            "defaultParamMap": {"impurity": "variance"},
        }
        tables = {
            "data": _build_node_data(spark, model),
            "treesMetadata": _build_tree_data(spark, model),
        }
    with scratch_folder(spark, "regressor") as tmp_dir:
        storage.create_json(
            spark, f"{tmp_dir}/metadata/part-00000", metadata, indent=None
        )
        for name, df in tables.items():
            df.write.parquet(f"{tmp_dir}/{name}")
        regressor = model_cls.read().session(spark).load(tmp_dir)
    assembler = VectorAssembler(inputCols=list(model.features), outputCol="features")
    return PipelineModel([assembler, regressor])


def _get_feature_names(assembler: VectorAssembler) -> tuple[str, ...]:
    return validate_features([name.lower() for name in assembler.getInputCols()])


def _to_linear_model(
    assembler: VectorAssembler, regressor: LinearRegressionModel, scales: np.ndarray
) -> LinearModel:
    params = Linear(regressor.getRegParam(), regressor.getElasticNetParam()).params()
    coefficients = regressor.coefficients.toArray()
    return LinearModel(
        _get_feature_names(assembler), params, scales, coefficients, regressor.intercept
    )


def _to_tree_model(
    spark: SparkSession,
    assembler: VectorAssembler,
    regressor: RandomForestRegressionModel | GBTRegressionModel,
    settings: Forest | Boosted,
) -> TreeModel:
    require_loadable(regressor.totalNumNodes)
    with scratch_folder(spark, "trees") as tmp_dir:
        regressor.write().session(spark).save(f"{tmp_dir}/model")
        saved_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
            f"{tmp_dir}/model/data"
        )
        nodes_df = saved_df.select("treeID", "nodeData.*").select(
            "treeID",
            "id",
            col("split.featureIndex").alias("feature"),
            coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
                "threshold"
            ),
            col("leftChild").alias("left_child"),
            col("rightChild").alias("right_child"),
            "prediction",
            greatest("gain", lit(0.0)).alias("gain"),
            get("impurityStats", 0).cast("bigint").alias("row_count"),
        )
        table = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
    roots = np.flatnonzero(table["id"].to_numpy() == 0)
    arrays = {
        name: np.split(table[name].to_numpy(), roots[1:])
        for name in table.column_names[2:]
    }
    trees = tuple(Tree(**dict(zip(arrays, parts))) for parts in zip(*arrays.values()))
    weights = tuple(regressor.treeWeights)
    return TreeModel(
        settings.family,
        _get_feature_names(assembler),
        settings.params(),
        trees,
        weights,
    )


def _build_metadata(
    spark: SparkSession, model_cls: type, params: dict[str, float]
) -> dict:
    return {
        "class": f"org.apache.spark.ml.regression.{model_cls.__name__}",
        "uid": model_cls.__name__,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "paramMap": {
            name: value for name, value in params.items() if hasattr(model_cls, name)
        },
        "defaultParamMap": {},
    }


def _build_linear_data(spark: SparkSession, model: LinearModel) -> DataFrame:
    schema = "intercept double, coefficients array<double>, scale double"
    df = create_small_dataframe(spark, [(model.intercept, model.slopes, 1.0)], schema)
    return df.withColumn("coefficients", array_to_vector(col("coefficients")))


def _build_tree_data(spark: SparkSession, model: TreeModel) -> DataFrame:
    metadata = json.dumps(_build_metadata(spark, DecisionTreeRegressionModel, {}))
    rows = ((tree_id, metadata, weight) for tree_id, weight in enumerate(model.weights))
    return create_small_dataframe(
        spark, rows, "treeID int, metadata string, weights double"
    )


def _build_node_data(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Build MLlib's node table. Impurity is 0 because models do not store per-node variance."""
    tree_tables = (
        pa.table(
            {
                "tree": np.full(len(tree), tree_id),
                "id": np.arange(len(tree)),
                **asdict(tree),
            }
        )
        for tree_id, tree in enumerate(map(Tree.in_level_order, model.trees))
    )
    count = col("row_count")
    mean = col("prediction")
    split = struct(
        col("feature").alias("featureIndex"),
        array("threshold").alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node = struct(
        col("id").cast("int").alias("id"),
        "prediction",
        lit(0.0).alias("impurity"),
        array(count, count * mean, count * mean * mean).alias("impurityStats"),
        count.alias("rawCount"),
        "gain",
        col("left_child").alias("leftChild"),
        col("right_child").alias("rightChild"),
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(pa.concat_tables(tree_tables))
    return nodes_df.select(
        col("tree").cast("int").alias("treeID"), node.alias("nodeData")
    )
