"""Tests for saving, loading, validating and publishing models."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.pandas.types import to_arrow_schema

from stationml.models import records
from stationml.models.mllib import to_pipeline
from stationml.models.records import MODEL_SCHEMA, UnusableModelError, to_record
from stationml.queries import scoring as queries
from stationml.sources import storage
from stationml.sources.model_store import (
    ModelRegistry,
    load_model,
    read_models,
    save_model,
    save_pipeline,
)
from tests.building import (
    SimulatedCrash,
    make_model_record,
    make_tree_node,
    make_raw_table,
    stop,
    make_weather_reports,
)
from tests.comparing import index_by


def tree(*nodes):
    return {"trees": [{"weight": 1.0, "nodes": list(nodes)}]}


INVALID_RECORD_OVERRIDES = {
    "unknown family": {"model_family": "neural"},
    "unknown feature": {"input_cols": ["hour", "humidity"]},
    "label as feature": {"input_cols": ["hour", "temperature"]},
    "short list": {
        "model_family": "linear",
        "scales": [1.0, 1.0],
        "coefficients": [1.0],
    },
    "gap in list": {
        "model_family": "linear",
        "scales": [1.0, None],
        "coefficients": [1.0, 1.0],
    },
    "no trees": {"trees": []},
    "null tree": {"trees": [None]},
    "no nodes": tree(),
    "null node": tree(make_tree_node(0.0, 1, 0.0, 1, 2), None, make_tree_node(1.0)),
    "feature out of range": tree(
        make_tree_node(0.0, 2, 0.0, 1, 2), make_tree_node(1.0), make_tree_node(1.0)
    ),
    "link out of range": tree(make_tree_node(0.0, 1, 0.0, 1, 7), make_tree_node(1.0)),
    "missing link": tree(make_tree_node(0.0, 1, 0.0, 1, -1), make_tree_node(1.0)),
    "cycle": tree(make_tree_node(0.0, 1, 0.0, 1, 0), make_tree_node(1.0)),
}


@pytest.fixture(scope="module")
def spoiled_dir(spark, tmp_path_factory):
    """Return a dataset directory in which every model except ``stump`` is invalid."""
    dataset_dir = tmp_path_factory.mktemp("spoiled")
    rows = [
        make_model_record(name, **overrides)
        for name, overrides in (INVALID_RECORD_OVERRIDES | {"stump": {}}).items()
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(MODEL_SCHEMA))
    pq.write_table(table, dataset_dir / "saved_models.parquet")
    make_raw_table(spark, make_weather_reports(20)).write.parquet(
        f"{dataset_dir}/observations.parquet"
    )
    return str(dataset_dir)


def models_equal(left, right):
    return to_record("", left).equals(to_record("", right))


def test_each_family_round_trips_and_overwrites_previous_model(
    spark, saved_models, tmp_path
):
    for model in saved_models.values():
        save_model(spark, model, str(tmp_path))
        assert models_equal(load_model(spark, str(tmp_path)), model)


def test_record_round_trip_is_lossless(saved_models, saved_records):
    for name, model in saved_models.items():
        assert to_record(name, model).to_pylist() == [saved_records[name]]


def test_saved_pipeline_loads_with_mllib_and_load_model(spark, saved_models, tmp_path):
    model = saved_models["boosted_small"]
    model_dir = str(tmp_path / "model")
    save_pipeline(spark, to_pipeline(spark, saved_models["linear_ridge"]), model_dir)
    save_pipeline(spark, to_pipeline(spark, model), model_dir)
    assert PipelineModel.load(model_dir).stages[-1].getNumTrees == 20
    loaded = load_model(spark, model_dir)
    assert (loaded.features, loaded.weights) == (model.features, model.weights)
    assert len(storage.list_names(spark, f"{model_dir}/stages")) == 2


def test_failed_save_preserves_previous_model(
    spark, saved_models, tmp_path, monkeypatch
):
    save_model(spark, saved_models["linear_ridge"], str(tmp_path))
    files_before = set(tmp_path.iterdir())
    monkeypatch.setattr(storage, "move_over", stop)
    with pytest.raises(SimulatedCrash):
        save_model(spark, saved_models["boosted_small"], str(tmp_path))
    assert models_equal(load_model(spark, str(tmp_path)), saved_models["linear_ridge"])
    assert set(tmp_path.iterdir()) == files_before


def test_save_does_not_overwrite_input_table(spark, saved_models, spoiled_dir):
    with pytest.raises(FileExistsError, match="will not replace"):
        save_model(
            spark, saved_models["linear_ridge"], f"{spoiled_dir}/observations.parquet"
        )


def test_all_loaders_enforce_node_limit_on_requested_models_only(
    spark, saved_models, sample_dir, tmp_path, monkeypatch
):
    large_model = saved_models["boosted_final"]
    table_path = f"{sample_dir}/saved_models.parquet"
    save_model(spark, large_model, f"{tmp_path}/saved")
    save_pipeline(spark, to_pipeline(spark, large_model), f"{tmp_path}/exported")
    ModelRegistry(spark, f"{tmp_path}/published").publish(large_model, "large")
    monkeypatch.setattr(
        records, "MAX_LOADED_NODES", sum(map(len, large_model.trees)) - 1
    )
    assert list(read_models(spark, table_path, ["boosted_small"])) == ["boosted_small"]
    with pytest.raises(records.ModelTooLargeError):
        read_models(spark, table_path)
    for name in ("saved", "exported", "published"):
        with pytest.raises(records.ModelTooLargeError):
            load_model(spark, f"{tmp_path}/{name}")


def test_incomplete_model_directory_raises_clear_error(spark, saved_models, tmp_path):
    save_model(spark, saved_models["boosted_small"], str(tmp_path / "cut"))
    for path in tmp_path.glob("cut/*.parquet"):
        path.write_bytes(path.read_bytes()[:100])
    (tmp_path / "empty").mkdir()
    (tmp_path / "half" / "stages").mkdir(parents=True)
    for name in ("cut", "empty", "half", "absent"):
        with pytest.raises(UnusableModelError, match=f"{name} holds no complete model"):
            load_model(spark, str(tmp_path / name))


def test_invalid_models_are_logged_and_skipped(spark, spoiled_dir, caplog):
    assert list(read_models(spark, f"{spoiled_dir}/saved_models.parquet")) == ["stump"]
    assert all(repr(name) in caplog.text for name in INVALID_RECORD_OVERRIDES)


def test_multi_model_queries_use_only_valid_models(spark, spoiled_dir):
    assert index_by(
        queries.model_leaderboard(spark, spoiled_dir), "model_name"
    ).keys() == {"stump"}
    assert sorted(map(tuple, queries.rank_features(spark, spoiled_dir).collect())) == [
        ("stump", "dew_point", 1.0, 1),
        ("stump", "hour", 0.0, 2),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.estimate_missing_temperature,
        queries.mllib_export,
        queries.partial_dependence,
        queries.permutation_importance,
        queries.reevaluate_saved_model,
        queries.residual_sample,
        queries.score_csv_folder,
        queries.worst_stations,
    ],
)
def test_query_returns_no_rows_when_model_is_missing(spark, spoiled_dir, query):
    assert query(spark, spoiled_dir).collect() == []


def test_interrupted_publish_preserves_previous_version(
    spark, saved_models, tmp_path, monkeypatch
):
    old = saved_models["linear_ridge"]
    new = saved_models["boosted_small"]
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(old, "old")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "create_json", stop)
        registry.publish(new, "new")
    assert models_equal(load_model(spark, str(tmp_path)), old)
    registry.publish(new, "new")
    assert models_equal(load_model(spark, str(tmp_path)), new) and models_equal(
        registry.load(version=1), old
    )
