"""Save, load and publish models, and read model tables."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode

from stationml.models.mllib import from_pipeline
from stationml.models.records import (
    MODEL_SCHEMA,
    Model,
    UnusableModelError,
    from_record,
    build_model_table,
    require_loadable,
)
from stationml.runtime import scratch_folder
from stationml.sources import storage
from stationml.sources.outputs import mark_output, require_replaceable
from stationml.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

_MODEL_FILE = "part-00000.parquet"


def read_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> dict[str, Model]:
    """Load the valid models in a model table, optionally filtered by ``names``, sorted by name.

    Each model's features are validated against the clean columns, and its arrays and node
    references are checked for completeness. Missing or invalid models are logged with the reason
    and skipped. The table can be any size, but the requested models combined must pass
    `require_loadable`.
    """
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(path)
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(*names))
    records = {
        record["model_name"].as_py(): record
        for record in _collect_model_records(models_df)
    }
    models = {}
    for name in sorted(names or records):
        try:
            if name not in records:
                raise UnusableModelError("it is not in the table")
            models[name] = from_record(records[name])
        except UnusableModelError as error:
            logger.warning("Skipping the model %r of %s: %s", name, path, error)
    return models


def save_model(
    spark: SparkSession, model: Model, folder: str, name: str | None = None
) -> None:
    """Save a model as a single-row model table, fully replacing any previous model.

    The table is one file, renamed into place once complete, so a failed save leaves the previous
    model intact.
    """
    require_replaceable(spark, folder, "model")
    mark_output(spark, folder, "model")
    with scratch_folder(spark, "_draft", inside=folder) as temp_folder:
        model_df = build_model_table(spark, {name or model.family: model})
        model_df.coalesce(1).write.parquet(temp_folder, mode="append")
        (part_file,) = (
            entry
            for entry in storage.list_names(spark, temp_folder)
            if entry.startswith("part-")
        )
        storage.move_over(
            spark, f"{temp_folder}/{part_file}", f"{folder}/{_MODEL_FILE}"
        )


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> None:
    """Save a fitted MLlib pipeline for ``PipelineModel.load``, overwriting any previous one."""
    require_replaceable(spark, folder, "MLlib pipeline")
    pipeline.write().session(spark).overwrite().save(folder)
    mark_output(spark, folder, "MLlib pipeline")


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a saved MLlib pipeline as is. Use `load_model` to convert it for this package's jobs."""
    return PipelineModel.read().session(spark).load(folder)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model from a model table, a `ModelRegistry` or a saved MLlib pipeline.

    Raises `UnusableModelError` unless the folder contains exactly one complete model.
    """
    try:
        if storage.exists(spark, f"{folder}/stages"):
            return from_pipeline(spark, load_pipeline(spark, folder))
        registry = ModelRegistry(spark, folder)
        if registry.version():
            return registry.load()
        return _load_single_model(spark.read.schema(MODEL_SCHEMA).parquet(folder))
    except (UnusableModelError, PySparkException, Py4JJavaError) as error:
        summary = str(error).splitlines()[0]
        raise UnusableModelError(
            f"{folder} holds no complete model: {summary}"
        ) from error


class ModelRegistry:
    """A folder-backed registry of the current model and all previous versions.

    Publishing is atomic, so an interrupted job never leaves a partially published model.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder)

    def version(self) -> int:
        """Return the latest version number, which is the number of models published."""
        return self._table.version()

    def note(self, version: int | None = None) -> dict:
        """Return the metadata published with the given version, by default the latest."""
        return self._table.note(version)

    def publish(self, model: Model, name: str, metadata: dict | None = None) -> None:
        """Publish a model as the new current version."""
        self._table.replace(
            build_model_table(self._table.spark, {name: model}), metadata
        )

    def load(self, version: int | None = None) -> Model:
        """Load the model at the given version, by default the latest."""
        return _load_single_model(self._table.read(version))


def _collect_model_records(models_df: DataFrame) -> list[pa.StructScalar]:
    """Collect a model table to the driver, after checking its total tree node count."""
    trees = models_df.select(explode("trees.nodes").alias("nodes"))
    require_loadable(trees.agg(F.sum(array_size("nodes"))).first()[0] or 0)
    return [
        record
        for batch in models_df.toArrow().to_batches()
        for record in batch.to_struct_array()
    ]


def _load_single_model(model_df: DataFrame) -> Model:
    count = model_df.count()
    if count != 1:
        raise UnusableModelError(f"expected one model and found {count}")
    return from_record(_collect_model_records(model_df)[0])
