"""Streaming jobs that retrain the model and publish it to a `ModelRegistry`."""

from pyspark.sql import DataFrame

from stationml.models.linear import fit_linear
from stationml.models.moments import Moments
from stationml.models.settings import Boosted, Linear, Settings
from stationml.operators.cleaning import clean
from stationml.operators.corrections import deduplicate_messages
from stationml.operators.moments import compute_moments
from stationml.operators.splitting import get_training_set
from stationml.plans.serving import promote_if_better
from stationml.runtime import create_small_dataframe
from stationml.sources.model_store import ModelRegistry
from stationml.sources.tables import BatchedTable
from stationml.streaming.streams import LiveTable, for_each_batch, state_on_disk


def start_linear_refit(
    reports: DataFrame,
    folder: str,
    every: str | None = None,
    settings: Linear = Linear(),
) -> LiveTable:
    """After each batch, publish the exact linear fit on all training rows so far to ``model``.

    The fit is incremental, so no report is read twice. The cumulative moments and batch ID are
    committed atomically with the model, and each batch adds only its own moments. The returned
    table contains the model's coefficients and intercept.
    """
    spark = reports.sparkSession
    registry = ModelRegistry(spark, f"{folder}/model")

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        metadata = registry.note()
        if metadata and metadata["batch"] >= batch_id:
            return
        moments = compute_moments(batch_df)
        if not moments.n:
            return
        if metadata:
            moments += Moments.from_bytes(bytes.fromhex(metadata["moments"]))
        metadata = {
            "batch": batch_id,
            "n_train": moments.n,
            "moments": moments.to_bytes().hex(),
        }
        registry.publish(fit_linear(moments, settings), settings.family, metadata)

    def read_coefficients() -> DataFrame:
        rows = []
        if version := registry.version():
            model = registry.load(version)
            n_train = registry.note(version)["n_train"]
            terms = [
                *zip(model.features, model.coefficients),
                ("intercept", model.intercept),
            ]
            rows = [(term, coefficient, n_train) for term, coefficient in terms]
        return create_small_dataframe(
            spark, rows, "term string, coefficient double, n_train bigint"
        )

    query = for_each_batch(
        get_training_set(clean(reports)), refit, folder, "model", every
    )
    return LiveTable(query, read_coefficients)


def start_retraining(
    messages: DataFrame,
    old_rows: DataFrame,
    registry: ModelRegistry,
    folder: str,
    every: str | None = None,
    settings: Settings = Boosted(),
) -> LiveTable:
    """Append the feed's cleaned rows to the ``history`` table and run `promote_if_better` on it.

    Each batch retrains from scratch on the cleaned ``old_rows`` and the history, so use a long
    trigger interval.
    """
    clean_df = deduplicate_messages(clean(messages, keep=["message_id"]))
    history = BatchedTable(
        messages.sparkSession, f"{folder}/history", clean_df.schema.toDDL()
    )

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        if not history.put(batch_df, batch_id).isEmpty():
            promote_if_better(old_rows, history.read(), registry, settings)

    with state_on_disk(messages.sparkSession):
        return LiveTable(
            for_each_batch(clean_df, retrain, folder, "history", every), history.read
        )
