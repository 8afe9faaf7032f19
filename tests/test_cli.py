"""End-to-end CLI tests, from uploaded archives to model export."""

import gzip

import pytest
from pyspark.ml import PipelineModel

from stationml.cli import main
from tests.building import (
    archive_bytes,
    csv_bytes,
    make_report,
    make_weather_reports,
    write_files,
)


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = (
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines
        )
        return [dict(zip(header, row)) for row in rows]

    archive = archive_bytes(
        [("a.csv", csv_bytes([*make_weather_reports(200), make_report(slp="99999,9")]))]
    )
    upload_dir = write_files(tmp_path / "uploads", {"2024.tar.gz": archive})
    csv_dir, table_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("files", "table", "out")
    )

    assert run_cli("unpack", upload_dir, csv_dir) == [{"status": "ok", "count": "1"}]
    assert run_cli("profile", upload_dir, "--format", "archives")[-1]["n_out"] == "200"
    assert (
        len(run_cli("search", csv_dir, f"{output_dir}/search", "--families", "linear"))
        == 9
    )
    assert sum(int(row["count"]) for row in run_cli("clean", csv_dir, table_dir)) == 200
    (tuning_result,) = run_cli(
        "experiment", table_dir, output_dir, "--format", "clean", "--families", "linear"
    )
    (metrics,) = run_cli("evaluate", f"{output_dir}/model", csv_dir)
    assert float(metrics["rmse"]) == pytest.approx(float(tuning_result["rmse_test"]))
    counts = run_cli(
        "score", f"{output_dir}/model", csv_dir, f"{output_dir}/predictions"
    )
    assert counts == [{"n_lines": "201", "n_unusable": "1"}]
    main(["export", f"{output_dir}/model", f"{output_dir}/mllib"])
    assert PipelineModel.load(f"{output_dir}/mllib").stages[-1].numFeatures == 12


def test_fits_and_scores_trees_on_selected_features_with_glob_and_file_paths(
    spark, tmp_path, capsys
):
    content = csv_bytes(
        [report | {"slp": "99999,9"} for report in make_weather_reports(100)]
    )
    input_dir = write_files(
        tmp_path / "in", {"a.csv": content, "b.csv.gz": gzip.compress(content)}
    )
    fit_args = [
        "--features",
        "hour",
        "dew_point",
        "--num-trees",
        "1",
        "--max-bins",
        "8",
    ]
    main(["fit", f"{input_dir}/*.csv", f"{tmp_path}/model", *fit_args])
    main(
        ["score", f"{tmp_path}/model", f"{input_dir}/b.csv.gz", f"{tmp_path}/estimates"]
    )
    assert spark.read.parquet(f"{tmp_path}/estimates").count() == 100
    main(["audit", f"{input_dir}/*.gz"])
    assert "|b.csv.gz |ok    |100 " in capsys.readouterr().out


def test_rejects_conf_option_without_value(capsys):
    with pytest.raises(SystemExit):
        main(["--conf", "spark.checkpoint.dir", "profile", "reports"])
    assert "KEY=VALUE" in capsys.readouterr().err


def test_invalid_input_exits_with_readable_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="stationml export: .* holds no complete model"
    ):
        main(["export", str(tmp_path), f"{tmp_path}/out"])
