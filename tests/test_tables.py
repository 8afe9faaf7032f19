"""Tests for table storage and report output."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from stationml.schema import MissingColumnsError
from stationml.sources import outputs, storage
from stationml.sources.outputs import replace_output
from stationml.sources.parquet import read_by_month, read_reports, write_by_month
from stationml.sources.reports import read_metrics, write_metrics, write_report
from stationml.sources.tables import BatchedTable, VersionedTable
from tests.building import make_raw_table, make_report
from tests.comparing import index_by, read_csv_report, get_physical_plan


def values(df):
    return sorted(map(tuple, df.collect()))


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3), {"run": 1})
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert (table.version(), table.note(), table.read().count()) == (1, {"run": 1}, 3)


def test_table_can_be_overwritten_with_data_read_from_itself(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create("id bigint")
    for i in range(5):
        table.replace(table.read().union(spark.range(i, i + 1)))
    assert table.version() == 6
    assert values(table.read()) == [(0,), (1,), (2,), (3,), (4,)]
    assert values(table.read(version=2)) == [(0,)]


def test_replace_partitions_preserves_other_partition_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["month"])
    table.replace(
        spark.createDataFrame([(1, "old"), (2, "old")], "month int, age string")
    )
    files_before = set(table.read().inputFiles())
    table.replace_partitions(
        spark.createDataFrame([(2, "new"), (3, "new")], table.read().schema)
    )
    assert values(table.read()) == [(1, "old"), (2, "new"), (3, "new")]
    assert [
        "month=1" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]


def test_retention_only_deletes_writes_from_same_table_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep_last=2)
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert len(list(tmp_path.glob("write=*"))) == 3
    assert (table.read(version=1).count(), table.read().count()) == (1, 4)
    (unused_dir,) = table.unused_folders(keep_last=2)
    assert spark.read.parquet(unused_dir).count() == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    storage.create_json(spark, f"{tmp_path}/step.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        storage.create_json(spark, f"{tmp_path}/step.json", {"by": "second"})
    assert storage.read_json(spark, f"{tmp_path}/step.json") == {"by": "first"}


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.put(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(table.read()) == [(0,), (1,)]
    assert values(table.read(last_batch=0)) == [(0,)]


def test_replace_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    replace_output(spark.range(1), str(tmp_path), "numbers")
    (tmp_path / "paper.tex").write_text("precious")
    for path in (tmp_path, tmp_path / "paper.tex"):
        with pytest.raises(FileExistsError, match="will not replace"):
            replace_output(spark.range(1), str(path), "numbers")
    assert (tmp_path / "paper.tex").read_text() == "precious"


def test_replace_output_does_not_overwrite_inputs_or_other_output_types(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    replace_output(spark.range(3), f"{tmp_path}/raw", "raw reports")
    for name in ("input", "raw"):
        with pytest.raises(FileExistsError, match="will not replace"):
            replace_output(spark.range(1), f"{tmp_path}/{name}", "estimates")
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 3


def test_monthly_table_is_fully_overwritten_and_supports_partition_pruning(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    write_by_month(
        make_raw_table(spark, [make_report(obs_date="2024-01-01")]), output_dir
    )
    write_by_month(
        make_raw_table(spark, [make_report(), make_report(obs_date="2024-02-30")]),
        output_dir,
    )
    stored_df = read_by_month(spark, output_dir)
    assert values(stored_df.select("obs_month")) == [("2024-04",), ("unknown",)]
    assert "PartitionFilters: [isnotnull(obs_month" in get_physical_plan(
        stored_df.filter("obs_month = '2024-04'")
    )


def test_partitioned_write_coalesces_tasks_above_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "_UNMERGED_WRITERS", 5)
    monkeypatch.setattr(outputs, "_WRITERS_PER_CORE", 0)
    df = spark.range(0, 400, numPartitions=40).withColumn("odd", col("id") % 2)
    replace_output(df, str(tmp_path), "numbers", partition_by=["odd"])
    assert len(list(tmp_path.glob("odd=*/*.parquet"))) == 10
    assert values(spark.read.parquet(str(tmp_path))) == values(df)


def test_parquet_missing_required_column_is_rejected(spark, tmp_path):
    missing_slp_df = make_raw_table(spark, [make_report()]).drop("slp")
    missing_slp_df.write.parquet(str(tmp_path / "obs_month=2024-04"))
    for read_fn in (read_reports, read_by_month):
        with pytest.raises(MissingColumnsError, match="slp"):
            read_fn(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="slp"):
        write_by_month(missing_slp_df, str(tmp_path))


def test_parquet_reader_normalizes_csv_column_names(spark, tmp_path):
    reports_df = make_raw_table(spark, [make_report()])
    renamed_df = reports_df.toDF(
        *(name.upper().removeprefix("OBS_") for name in reports_df.columns)
    )
    renamed_df.write.parquet(str(tmp_path / "raw"))
    assert read_reports(spark, str(tmp_path / "raw")).columns == reports_df.columns


def test_write_report_produces_single_sorted_csv(spark, tmp_path):
    df = spark.range(20).select(
        (-col("id")).alias("rank"), (col("id") / 3).alias("third")
    )
    for _ in range(2):
        write_report(df, str(tmp_path), "rank", {"third": "Third"})
    assert read_csv_report(tmp_path) == [
        ["Third"],
        *([repr(n / 3)] for n in reversed(range(20))),
    ]


def test_write_metrics_produces_one_record_per_model_rounded_to_four_decimals(
    spark, tmp_path
):
    write_metrics(spark, [("stale", {}, 1.0, 1.0)], str(tmp_path))
    scores = [
        ("a", {"maxDepth": 5}, 1.00005, -0.12345),
        ("b", {"regParam": 0.01}, None, None),
    ]
    write_metrics(spark, scores, str(tmp_path))
    metrics_by_model = index_by(
        [json.loads(path.read_text()) for path in tmp_path.glob("*.json")], "model"
    )
    assert (
        metrics_by_model.keys() == {"a", "b"}
        and metrics_by_model["b"]["rmse_test"] is None
    )
    assert metrics_by_model["a"] == {
        "model": "a",
        "selection": "2-fold CV",
        "best_params": {"maxDepth": 5},
        "rmse_test": 1.0001,
        "r2_test": -0.1235,
        "data_split": "70/30",
    }


def test_read_metrics_supports_json_lines_and_multiline_json(spark, tmp_path):
    a, b, c = ({"model": name, "best_params": {"k": 1}} for name in ("a", "b", "}\n{"))
    Path(tmp_path / "pretty.json").write_text(json.dumps(a, indent=2))
    Path(tmp_path / "lines.json").write_text(f"{json.dumps(b)}\n{json.dumps(c)}\n")
    metrics_df = read_metrics(spark, str(tmp_path)).select(
        "model", col("best_params")["k"]
    )
    assert values(metrics_df) == [("a", 1.0), ("b", 1.0), ("}\n{", 1.0)]
