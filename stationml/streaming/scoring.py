"""Streaming jobs that score the report feed with a model."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stationml.models.records import Model
from stationml.operators.cleaning import clean
from stationml.operators.corrections import MESSAGE_ORDER, get_latest_by_key
from stationml.operators.residuals import with_residual
from stationml.operators.scoring import with_prediction
from stationml.schema import LABEL, REPORT_KEY
from stationml.sources.model_store import ModelRegistry
from stationml.sources.tables import BatchedTable
from stationml.streaming.streams import (
    LiveTable,
    append_to_table,
    for_each_batch,
    get_snapshot_table,
)


def score_messages(messages: DataFrame, model: Model | None) -> DataFrame:
    """Return the prediction and residual for each valid message, including redeliveries.

    A valid temperature label is not required.
    """
    valid_df = clean(messages, keep=["message_id"], require_label=False)
    scored_df = with_residual(with_prediction(valid_df, model))
    return scored_df.select("message_id", *REPORT_KEY, LABEL, "prediction", "residual")


def start_scoring(
    messages: DataFrame, model: Model | None, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stateless query that appends `score_messages` output to the ``predictions`` table."""
    return append_to_table(
        score_messages(messages, model), folder, "predictions", every
    )


def start_scoring_from_registry(
    messages: DataFrame, registry: ModelRegistry, folder: str, every: str | None = None
) -> LiveTable:
    """Like `start_scoring`, but use the registry's latest model at the start of each batch.

    A separate job trains and publishes models, so scoring never blocks on training.
    ``model_version`` records which registry version produced each prediction.
    """
    if not registry.version():
        raise ValueError("publish a first model before scoring starts")
    load_cached_model = lru_cache(maxsize=1)(registry.load)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        version = registry.version()
        return score_messages(batch_df, load_cached_model(version)).withColumn(
            "model_version", lit(version)
        )

    schema = f"{score_messages(messages, None).schema.toDDL()}, model_version int"
    table = BatchedTable(messages.sparkSession, f"{folder}/predictions", schema)
    query = for_each_batch(
        messages,
        lambda batch_df, batch_id: table.put(score_batch(batch_df), batch_id),
        folder,
        "predictions",
        every,
    )
    return LiveTable(query, table.read)


def start_latest_estimates(
    messages: DataFrame, model: Model | None, folder: str, every: str | None = None
) -> LiveTable:
    """Upsert each station's latest valid report and its prediction into the ``latest`` table.

    Each batch is reduced to one message per station before scoring, then merged into the table.
    Keeping the latest record is idempotent, so no deduplication state is needed.
    """
    order_by = ("observed_at", *MESSAGE_ORDER)
    valid_df = clean(messages, keep=MESSAGE_ORDER, require_label=False)

    def score_latest(df: DataFrame) -> DataFrame:
        scored_df = with_prediction(get_latest_by_key(df, ["station"], order_by), model)
        return scored_df.select("station", *order_by, LABEL, "prediction")

    table = get_snapshot_table(messages.sparkSession, folder, "latest")
    table.create(score_latest(valid_df).schema)

    def upsert(batch_df: DataFrame, _: int) -> None:
        table.replace(
            get_latest_by_key(
                score_latest(batch_df).unionByName(table.read()), ["station"], order_by
            )
        )

    return LiveTable(
        for_each_batch(valid_df, upsert, folder, "latest", every), table.read
    )
