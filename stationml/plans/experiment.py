"""Experiment pipeline: clean, split, tune each model family, evaluate, and export the results.

See `stationml.plans.export` for the contents of the output folder.
"""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationml.models.settings import (
    FAMILIES,
    STANDARD_GRID,
    SUMMARY_SCHEMA,
    Settings,
    group_by_family,
    summary_values,
)
from stationml.operators.cleaning import clean
from stationml.operators.fitting import SplitDataset, cached_parts
from stationml.operators.splitting import (
    BUCKETS,
    TEST,
    TRAIN_BUCKETS,
    fold_names,
    fold_assignment,
    get_target_train_fraction,
    with_split,
)
from stationml.operators.tuning import Tuned, cross_validation, tune, tune_families
from stationml.plans.export import (
    select_best_result,
    export_results,
    require_exportable,
)
from stationml.plans.ingest import ingest_archives
from stationml.plans.progress import Progress, fingerprint
from stationml.runtime import create_small_dataframe
from stationml.schema import CLEAN_COLUMNS, require_columns
from stationml.sources.archives import list_archives, read_archive_checksums
from stationml.sources.csv_folder import read_csv_folder
from stationml.sources.model_store import load_model, save_model
from stationml.sources.outputs import replace_output
from stationml.sources.parquet import read_reports


def run_experiment_on_rows(
    rows: DataFrame, output_folder: str, candidates: Sequence[Settings] = STANDARD_GRID
) -> DataFrame:
    """Run the experiment on clean rows with a ``split`` column; return one summary row per family.

    The rows can come from a stored clean table, or from `with_split` with any key, seed or train
    fraction. If a fold or the test set is empty, nothing is written and the summary is empty.
    """
    require_columns(rows, [*CLEAN_COLUMNS, "split"])
    require_exportable(rows.sparkSession, output_folder, group_by_family(candidates))
    results = []
    with cached_parts(rows, fold_assignment()) as data:
        if data.has(*fold_names(), TEST):
            results = tune_families(data, candidates, cross_validation())
            export_results(
                data, results, output_folder, get_target_train_fraction(rows)
            )
    return _build_summary(data, results)


def run_experiment_on_reports(
    reports: DataFrame,
    output_folder: str,
    candidates: Sequence[Settings] = STANDARD_GRID,
) -> DataFrame:
    """Run the experiment on raw reports, with the default split."""
    return run_experiment_on_rows(with_split(clean(reports)), output_folder, candidates)


def run_experiment_on_csv_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    candidates: Sequence[Settings] = STANDARD_GRID,
) -> DataFrame:
    """Run the experiment on station CSV files: a folder, a glob pattern or a single file."""
    return run_experiment_on_reports(
        read_csv_folder(spark, input_path), output_folder, candidates
    )


def run_resumable_experiment(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    candidates: Sequence[Settings] = STANDARD_GRID,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run the experiment on a folder of archives, resuming after the last completed step.

    The steps are ingest, clean and split, tune each family, and export. A step is marked complete
    only after its output is fully written, and completed steps are skipped. Changed archives or
    candidates raise `ChangedJobError`. The summary's ``reused`` column flags families tuned by a
    previous run. With ``stop_after``, the run ends after that family and returns None.
    """
    families = group_by_family(candidates)
    if stop_after is not None and stop_after not in families:
        raise ValueError(f"stop_after must be one of {', '.join(families)}")
    require_exportable(spark, output_folder, families)
    stages_dir = f"{output_folder}/stages"
    job_identity = {
        "input": fingerprint(
            read_archive_checksums(list_archives(spark, archive_folder))
        ),
        "settings": list(map(repr, candidates)),
    }
    progress = Progress(spark, f"{output_folder}/progress", job_identity)
    reused_families = [family for family in families if progress.result(family)]

    if progress.result("ingest") is None:
        ingest_archives(spark, archive_folder, stages_dir)
        progress.finish("ingest")
    if progress.result("clean") is None:
        split_df = with_split(clean(read_reports(spark, f"{stages_dir}/raw")))
        folds_df = split_df.select(*CLEAN_COLUMNS, fold_assignment().alias("part"))
        replace_output(folds_df, f"{stages_dir}/clean", "clean rows")
        progress.finish("clean")

    results = []
    with closing(SplitDataset(spark.read.parquet(f"{stages_dir}/clean"))) as data:
        for family in families if data.has(*fold_names(), TEST) else ():
            results.append(
                _load_or_tune(
                    data, families[family], progress, f"{stages_dir}/{family}"
                )
            )
            if family == stop_after:
                return None
    if results and progress.result("export") is None:
        export_results(data, results, output_folder, TRAIN_BUCKETS / BUCKETS)
        progress.finish("export")
    return _build_summary(data, results).withColumn(
        "reused", col("family").isin(reused_families)
    )


def _load_or_tune(
    data: SplitDataset,
    candidates: Sequence[Settings],
    progress: Progress,
    model_folder: str,
) -> Tuned:
    """Load a family's result from a previous run, or tune the family and save the result."""
    family = candidates[0].family
    if saved_result := progress.result(family):
        settings = FAMILIES[family](**saved_result["settings"])
        return Tuned(
            settings, load_model(data.spark, model_folder), *saved_result["scores"]
        )
    result = tune(data, candidates, cross_validation())
    save_model(data.spark, result.model, model_folder)
    progress.finish(
        family, {"settings": asdict(result.settings), "scores": result.scores}
    )
    return result


def _build_summary(data: SplitDataset, results: Sequence[Tuned]) -> DataFrame:
    split_counts = data.count(*fold_names()), data.count(TEST)
    return create_small_dataframe(
        data.spark,
        (
            (
                *summary_values(result.settings),
                *result.scores,
                *split_counts,
                result is select_best_result(results),
            )
            for result in results
        ),
        f"{SUMMARY_SCHEMA}, cv_rmse double, rmse_test double, r2_test double,"
        " n_train bigint, n_test bigint, saved boolean",
    )
