"""Run stationml batch jobs on folders accessible to all executors."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationml.models.mllib import to_pipeline
from stationml.models.records import ModelTooLargeError, UnusableModelError
from stationml.models.settings import (
    FAMILIES,
    STANDARD_GRID,
    WIDE_GRID,
    Settings,
    TreeSettings,
)
from stationml.operators.cleaning import clean
from stationml.operators.evaluation import evaluate_models
from stationml.operators.quality import compute_cleaning_funnel
from stationml.operators.splitting import get_test_set, with_split
from stationml.plans.experiment import run_experiment_on_rows, run_resumable_experiment
from stationml.plans.ingest import get_monthly_table, publish_clean_table
from stationml.plans.progress import ChangedJobError
from stationml.plans.search import search_grid
from stationml.plans.serving import fit_and_save, score_folder
from stationml.runtime import create_small_dataframe
from stationml.schema import FEATURES, MissingColumnsError
from stationml.sources.archives import extract_archives, read_archives
from stationml.sources.csv_folder import audit_csv_files, read_csv_folder
from stationml.sources.model_store import load_model, save_pipeline
from stationml.sources.parquet import read_reports

_GRIDS = {"standard": STANDARD_GRID, "wide": WIDE_GRID}
_READERS = {"csv": read_csv_folder, "parquet": read_reports, "archives": read_archives}
_RAW_FORMATS = tuple(_READERS)
_ALL_FORMATS = (*_READERS, "clean")
_TREE_OPTIONS = ("num_trees", "max_depth", "max_bins", "max_memory_mb", "seed")
_INPUT_HELP = "a folder, a wildcard path in quotes, or a file"
_INPUT_ERRORS = (
    ChangedJobError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    ModelTooLargeError,
    UnusableModelError,
)
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    options = _build_parser().parse_args(argv)
    conf = _DEFAULT_CONF | dict(options.conf)
    builder = SparkSession.builder.appName(f"stationml {options.command}").config(
        map=conf
    )
    try:
        summary_df = options.job(
            SparkSession.getActiveSession() or builder.getOrCreate(), options
        )
    except _INPUT_ERRORS as error:
        raise SystemExit(f"stationml {options.command}: {error}") from error
    if summary_df is not None:
        summary_df.show(100, truncate=False)


def _run_unpack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Unpack a folder of tar.gz archives."""
    return (
        extract_archives(spark, options.input, options.output).groupBy("status").count()
    )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show which CSV files yield the fewest clean rows, and why."""
    return audit_csv_files(spark, options.input).orderBy("n_clean", "file_name")


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show how many reports each cleaning rule drops."""
    return compute_cleaning_funnel(_read_input_reports(spark, options))


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write cleaned rows to a table that later runs can read with --format clean."""
    table = publish_clean_table(
        {options.format: _read_input_reports(spark, options)}, options.output
    )
    return table.read().groupBy("split").count().orderBy("split")


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune and evaluate model families, and save the best. Runs on archives are resumable."""
    if options.format == "archives":
        return run_resumable_experiment(
            spark, options.input, options.output, _select_candidates(options)
        )
    return run_experiment_on_rows(
        _rows(spark, options), options.output, _select_candidates(options)
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a cross-validated grid search, resuming from scores saved in the output folder."""
    return search_grid(
        _rows(spark, options), options.output, _select_candidates(options)
    )


def _run_fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save a tree model on the selected features; other readings may be missing."""
    settings = FAMILIES[options.family](
        features=dict.fromkeys(options.features),
        **{
            name: value
            for name in _TREE_OPTIONS
            if (value := getattr(options, name)) is not None
        },
    )
    if (
        fit_and_save(_read_input_reports(spark, options), settings, options.output)
        is None
    ):
        raise FileNotFoundError(f"{options.input} holds no usable training rows")


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate a saved model on the test set."""
    models = {options.model: load_model(spark, options.model)}
    return evaluate_models(get_test_set(_rows(spark, options)), models)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a saved model's prediction for every CSV row that has the required features."""
    model = load_model(spark, options.model)
    result = score_folder(spark, model, options.input, options.output, model.features)
    counts = [(result.n_lines, result.n_unusable)]
    return create_small_dataframe(spark, counts, "n_lines bigint, n_unusable bigint")


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a saved model as an MLlib pipeline readable by PipelineModel.load."""
    save_pipeline(
        spark, to_pipeline(spark, load_model(spark, options.model)), options.output
    )


def _read_input_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _READERS[options.format](spark, options.input)


def _rows(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "clean":
        return get_monthly_table(spark, options.input).read()
    return with_split(clean(_read_input_reports(spark, options)))


def _select_candidates(options: argparse.Namespace) -> list[Settings]:
    return [
        settings
        for settings in _GRIDS[options.grid]
        if settings.family in options.families
    ]


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationml", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf_entry,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        *path_args: str,
        formats: Sequence[str] = (),
        grid: str = "",
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path_arg in path_args:
            help_text = _INPUT_HELP if path_arg == "input" else f"the {path_arg} folder"
            command.add_argument(path_arg, help=help_text)
        if formats:
            command.add_argument("--format", choices=formats, default="csv")
        if grid:
            command.add_argument("--grid", choices=_GRIDS, default=grid)
            command.add_argument(
                "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
            )
        return command

    add_command("unpack", _run_unpack, "input", "output")
    add_command("audit", _run_audit, "input")
    add_command("profile", _run_profile, "input", formats=_RAW_FORMATS)
    add_command("clean", _run_clean, "input", "output", formats=_RAW_FORMATS)
    add_command(
        "experiment",
        _run_experiment,
        "input",
        "output",
        formats=_ALL_FORMATS,
        grid="standard",
    )
    add_command("search", _search, "input", "output", formats=_ALL_FORMATS, grid="wide")
    fit_parser = add_command("fit", _run_fit, "input", "output", formats=_RAW_FORMATS)
    tree_families = [
        name for name, cls in FAMILIES.items() if issubclass(cls, TreeSettings)
    ]
    fit_parser.add_argument(
        "--family", choices=tree_families, default=tree_families[-1]
    )
    fit_parser.add_argument("--features", nargs="+", choices=FEATURES, default=FEATURES)
    for name in _TREE_OPTIONS:
        fit_parser.add_argument(f"--{name.replace('_', '-')}", type=int)
    add_command("evaluate", _run_evaluate, "model", "input", formats=_ALL_FORMATS)
    add_command("score", _run_score, "model", "input", "output")
    add_command("export", _run_export, "model", "output")
    return parser
