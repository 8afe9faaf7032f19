"""Streaming jobs. Each runs until the dataset is fully processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from stationml.plans.serving import cached_for_retraining
from stationml.queries import dataset
from stationml.runtime import create_work_folder
from stationml.schema import FEED_SCHEMA, LABEL, OBSERVATIONS_SCHEMA
from stationml.sources.files import restore_files
from stationml.streaming import ingest, learning, monitoring, scoring
from stationml.streaming.streams import read_parquet_stream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files with a file source stream and return the clean rows.

    The files arrive in three batches, in upload order, and the stream is restarted for each.
    """
    landing_folder = create_work_folder(spark, "station-files")
    work_folder = create_work_folder(spark, "file-ingest")
    for batch_df in _split_into_periods(
        dataset.read_file_uploads(spark, data_dir), "uploaded_at", 3
    ):
        restore_files(batch_df, "file_name", "file_bytes", landing_folder)
        ingested_df = ingest.start_file_ingest(
            spark, landing_folder, work_folder
        ).final()
    return ingested_df


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's clean rows, deduplicated by message, and quarantine invalid messages."""
    work_folder = create_work_folder(spark, "feed-cleaning")
    clean_stream, quarantine_stream = ingest.start_feed_cleaning(
        dataset.read_feed_stream(spark, data_dir), work_folder
    )
    quarantine_stream.query.awaitTermination()
    return clean_stream.final()


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid feed delivery, whether or not it has an observed temperature."""
    model = dataset.load_saved_model(spark, data_dir)
    work_folder = create_work_folder(spark, "feed-scoring")
    return scoring.start_scoring(
        dataset.read_feed_stream(spark, data_dir), model, work_folder
    ).final()


def stream_latest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observed and predicted temperature for each station."""
    model = dataset.load_saved_model(spark, data_dir)
    work_folder = create_work_folder(spark, "latest-estimates")
    estimates_stream = scoring.start_latest_estimates(
        dataset.read_feed_stream(spark, data_dir), model, work_folder
    )
    return estimates_stream.final().select(
        "station", "message_id", "observed_at", LABEL, "prediction"
    )


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's daily RMSE, R-squared and bias to detect model drift."""
    model = dataset.load_saved_model(spark, data_dir)
    work_folder = create_work_folder(spark, "error-monitor")
    messages_df = dataset.read_feed_stream(spark, data_dir)
    return monitoring.start_error_monitor(messages_df, model, work_folder).final()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid measurements by arrival hour and field to detect feed failures early."""
    work_folder = create_work_folder(spark, "quality-monitor")
    return monitoring.start_quality_monitor(
        dataset.read_feed_stream(spark, data_dir), work_folder
    ).final()


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a linear model as reports stream in and return its coefficients and intercept."""
    path = dataset.table_path(data_dir, "observations")
    reports_df = read_parquet_stream(spark, path, OBSERVATIONS_SCHEMA)
    return learning.start_linear_refit(
        reports_df, create_work_folder(spark, "linear-refit")
    ).final()


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid delivery with the best model available when it arrived.

    The feed is replayed in four batches of about equal size, in arrival order. A scoring stream
    starts with the active saved model and runs throughout. While the second and third batches
    are delivered and scored, a retraining stream refits boosted trees on the preceding reports.
    ``model_version`` increases each time a better model is promoted. The result is empty if there
    is no initial saved model.
    """
    feed_df = dataset.feed(spark, data_dir)
    registry = dataset.create_model_registry(spark, data_dir)
    if not registry.version():
        return scoring.score_messages(feed_df, None).withColumn("model_version", lit(0))
    landing_folder = create_work_folder(spark, "feed")
    work_folder = create_work_folder(spark, "retrain-and-swap")
    messages_df = read_parquet_stream(spark, landing_folder, FEED_SCHEMA)
    historical_df = dataset.clean_rows(spark, data_dir)
    first_batch_df, *retraining_batches, last_batch_df = _split_into_periods(
        feed_df, "received_at", 4
    )

    with (
        cached_for_retraining(historical_df),
        scoring.start_scoring_from_registry(
            messages_df, registry, work_folder, "0.2 seconds"
        ) as scoring_stream,
    ):

        def deliver_batch(batch_df: DataFrame) -> None:
            batch_df.write.parquet(landing_folder, mode="append")
            scoring_stream.query.processAllAvailable()

        deliver_batch(first_batch_df)
        for batch_df in retraining_batches:
            with learning.start_retraining(
                messages_df, historical_df, registry, work_folder
            ) as retraining_stream:
                retraining_stream.await_input()
                deliver_batch(batch_df)
                retraining_stream.final()
        deliver_batch(last_batch_df)
    return scoring_stream.read()


def _split_into_periods(
    df: DataFrame, time_col: str, num_periods: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive time periods with approximately equal row counts."""
    epoch_seconds = expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {time_col})"
    )
    quantiles = [index / num_periods for index in range(1, num_periods)]
    boundaries = df.agg(percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    period_index = sum(
        ((epoch_seconds > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.filter(period_index == index) for index in range(num_periods)]
