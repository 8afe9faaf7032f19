"""Export experiment results. Depending on the model families, the output folder contains:

- ``model``: the model with the lowest cross-validated RMSE
- ``metrics``: one JSON record per family
- ``linear_coefficients``, ``forest_importances``, ``boosted_importances``: CSV reports
- ``linear_residuals``: a 10% sample of test predictions and residuals, as Parquet
- ``boosted_curve``: training and test RMSE after each iteration, as CSV
- ``status.json``: whether the last export was ``complete``, and its ``families``
"""

import operator
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from stationml.models.records import Model, build_model_table
from stationml.models.settings import Boosted, Forest, Linear
from stationml.operators.evaluation import rmse_by_iteration
from stationml.operators.explanation import coefficients, compute_feature_importances
from stationml.operators.fitting import SplitDataset
from stationml.operators.residuals import sample_residuals
from stationml.operators.scoring import with_prediction
from stationml.operators.splitting import TEST, TRAIN, fold_names
from stationml.operators.tuning import Tuned
from stationml.runtime import run_in_parallel
from stationml.sources import reports, storage
from stationml.sources.model_store import save_model
from stationml.sources.outputs import replace_output, require_replaceable

_REPORTS = {
    Linear.family: ("coefficients", "residuals"),
    Forest.family: ("importances",),
    Boosted.family: ("importances", "curve"),
}


def select_best_result(results: Sequence[Tuned]) -> Tuned:
    """Return the result with the lowest validation RMSE. The test set does not affect selection."""
    return min(
        results, key=lambda result: (result.rmse_validation, result.settings.family)
    )


def require_exportable(
    spark: SparkSession, folder: str, families: Collection[str]
) -> None:
    """Raise if exporting these families would leave stale reports or overwrite unrelated data.

    Other families' reports could be mistaken for new output, and this job must not delete them.
    """
    other_reports = {
        f"{family}_{name}"
        for family in _REPORTS
        if family not in families
        for name in _REPORTS[family]
    }
    if stale_reports := sorted(
        name for name in other_reports if storage.exists(spark, f"{folder}/{name}")
    ):
        raise FileExistsError(
            f"{folder} holds {', '.join(stale_reports)} from a run with other families;"
            " move them away or choose another folder"
        )
    require_replaceable(spark, f"{folder}/model", "model")


def export_results(
    data: SplitDataset,
    results: Sequence[Tuned],
    folder: str,
    train_fraction: float | None,
) -> None:
    """Write all outputs, overwriting existing ones. Any failed write fails the job.

    The model is written last, so a failure leaves the previous model intact. If ``train_fraction``
    is None, the split ratio reported in the metrics is computed from the row counts.
    """
    spark = data.spark
    families = [result.settings.family for result in results]
    if train_fraction is None:
        train_fraction = data.count(*fold_names()) / data.count(*fold_names(), TEST)
    data_split = "/".join(
        f"{round(100 * fraction, 2):g}"
        for fraction in (train_fraction, 1 - train_fraction)
    )
    metrics = [
        (
            result.settings.family,
            result.settings.params(),
            result.rmse_test,
            result.r2_test,
        )
        for result in results
    ]
    writers = [
        partial(
            reports.write_metrics,
            spark,
            metrics,
            f"{folder}/metrics",
            data_split=data_split,
        ),
        *(
            writer
            for result in results
            for writer in _build_report_writers(data, result.model, folder)
        ),
    ]
    require_exportable(spark, folder, families)
    storage.update_json(spark, f"{folder}/status.json", {"complete": False})
    run_in_parallel(spark, operator.call, writers)
    save_model(spark, select_best_result(results).model, f"{folder}/model")
    storage.update_json(
        spark, f"{folder}/status.json", {"complete": True, "families": families}
    )


def _build_report_writers(
    data: SplitDataset, model: Model, folder: str
) -> Iterator[Callable[[], None]]:
    """Yield callables that write the reports for the model's family."""
    prefix = f"{folder}/{model.family}"
    if model.family == Linear.family:
        residuals_df = sample_residuals(with_prediction(data.rows(TEST), model))
        yield partial(replace_output, residuals_df, f"{prefix}_residuals", "residuals")
        coefficients_df = coefficients(data.spark, model)
        yield partial(
            reports.write_coefficients, coefficients_df, f"{prefix}_coefficients"
        )
    else:
        importances_df = compute_feature_importances(
            build_model_table(data.spark, {model.family: model})
        )
        yield partial(
            reports.write_importances, importances_df, f"{prefix}_importances"
        )
    if model.family == Boosted.family:
        split_col = when(col("part") == TEST, TEST).otherwise(TRAIN)
        split_df = data.rows(*fold_names(), TEST).withColumn("split", split_col)
        curve_df = rmse_by_iteration(
            split_df, {model.family: model}, "split", (TRAIN, TEST)
        )
        yield partial(reports.write_curve, curve_df, f"{prefix}_curve")
