"""Serialise models to and from table rows, the storage format shared by all model families."""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stationml.models.linear import LinearModel
from stationml.models.trees import LEAF, Tree, TreeModel
from stationml.schema import FEATURES

Model = LinearModel | TreeModel

_NODE = pa.struct(
    [
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("left_child", pa.int32()),
        ("right_child", pa.int32()),
        ("prediction", pa.float64()),
        ("gain", pa.float64()),
        ("row_count", pa.int64()),
    ]
)
_TREE = pa.struct([("weight", pa.float64()), ("nodes", pa.list_(_NODE))])
_RECORD = pa.schema(
    [
        ("model_name", pa.string()),
        ("model_family", pa.string()),
        ("params", pa.string()),
        ("input_cols", pa.list_(pa.string())),
        ("scales", pa.list_(pa.float64())),
        ("coefficients", pa.list_(pa.float64())),
        ("intercept", pa.float64()),
        ("trees", pa.list_(_TREE)),
    ]
)
MODEL_SCHEMA = from_arrow_schema(_RECORD)

# Maximum number of tree nodes (44 bytes each) that one fit or load may bring into driver memory.
MAX_LOADED_NODES = 40_000_000


class ModelTooLargeError(ValueError):
    """Raised when models have more than `MAX_LOADED_NODES` nodes."""


class UnusableModelError(ValueError):
    """Raised when a stored model is incomplete or cannot be applied to clean rows."""


def require_loadable(n_nodes: int) -> None:
    """Raise if the trees would not fit in driver memory. Call this before collecting them."""
    if n_nodes > MAX_LOADED_NODES:
        raise ModelTooLargeError(
            f"{n_nodes} tree nodes exceed the limit of {MAX_LOADED_NODES}"
        )


def build_model_table(spark: SparkSession, models: dict[str, Model]) -> DataFrame:
    """Build a DataFrame with schema `MODEL_SCHEMA` and one row per named model."""
    records = [to_record(name, model) for name, model in models.items()]
    table = pa.Table.from_batches(records) if records else _RECORD.empty_table()
    return spark.createDataFrame(table, MODEL_SCHEMA)


def to_record(name: str, model: Model) -> pa.RecordBatch:
    """Serialise a model to one row, including its feature order, scaling, settings and weights."""
    columns = {
        "model_name": [name],
        "model_family": [model.family],
        "params": [json.dumps(model.params)],
        "input_cols": [model.features],
    }
    if isinstance(model, LinearModel):
        columns |= {"scales": [model.scales], "coefficients": [model.coefficients]}
        columns |= {"intercept": [model.intercept], "trees": [[]]}
    else:
        columns |= {
            "scales": [[]],
            "coefficients": [[]],
            "intercept": [0.0],
            "trees": _serialise_trees(model),
        }
    return pa.RecordBatch.from_pydict(columns, _RECORD)


def _serialise_trees(model: TreeModel) -> pa.ListArray:
    columns = [
        pa.array(
            np.concatenate([getattr(tree, field.name) for tree in model.trees]),
            field.type,
        )
        for field in _NODE
    ]
    offsets = np.cumsum([0, *map(len, model.trees)])
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, type=_NODE)
    )
    trees = pa.StructArray.from_arrays(
        [pa.array(model.weights, pa.float64()), nodes], type=_TREE
    )
    return pa.ListArray.from_arrays([0, len(trees)], trees)


def from_record(record: pa.StructScalar) -> Model:
    """Deserialise a model from a table row, raising `UnusableModelError` if it is invalid."""
    family = record["model_family"].as_py()
    features = validate_features(record["input_cols"].as_py() or [])
    params = _parse_numeric_params(record["params"].as_py())
    if family == "linear":
        scales, coefficients, intercept = (
            _to_finite_array(record[name].as_py(), name)
            for name in ("scales", "coefficients", "intercept")
        )
        if not len(features) == len(scales) == len(coefficients):
            raise UnusableModelError(
                "it needs one scale and one coefficient per feature"
            )
        return LinearModel(features, params, scales, coefficients, float(intercept))
    if family not in ("forest", "boosted"):
        raise UnusableModelError(f"its family {family!r} is unknown")
    tree_structs = record["trees"].values
    if not tree_structs or tree_structs.null_count:
        raise UnusableModelError("its list of trees is empty or has a gap")
    trees = tuple(
        _deserialise_tree(nodes.values, len(features))
        for nodes in tree_structs.field("nodes")
    )
    weights = _to_finite_array(tree_structs.field("weight").to_pylist(), "tree weights")
    return TreeModel(family, features, params, trees, tuple(weights.tolist()))


def validate_features(names: list[str]) -> tuple[str, ...]:
    """Check that a model's input names are unique and in `FEATURES`, and return them as a tuple."""
    unknown = [name for name in names if name not in FEATURES]
    if unknown:
        raise UnusableModelError(f"clean rows have no features {unknown}")
    if len(set(names)) < len(names):
        raise UnusableModelError("it lists a feature twice")
    return tuple(names)


def _deserialise_tree(nodes: pa.StructArray | None, feature_count: int) -> Tree:
    if not nodes or any(column.null_count for column in nodes.flatten()):
        raise UnusableModelError("a tree is empty or has a gap")
    tree = Tree(**{field.name: nodes.field(field.name).to_numpy() for field in _NODE})
    if tree.feature.min() < LEAF or tree.feature.max() >= feature_count:
        raise UnusableModelError(
            "a tree splits on a feature that the model does not list"
        )
    _to_finite_array(tree.prediction[tree.feature == LEAF], "leaf values")
    try:
        tree.levels()
    except ValueError as error:
        raise UnusableModelError(str(error)) from None
    return tree


def _to_finite_array(values: object, field_name: str) -> np.ndarray:
    array = np.asarray(values, dtype=float)
    if not np.isfinite(array).all():
        raise UnusableModelError(f"its {field_name} must be finite")
    return array


def _parse_numeric_params(text: str | None) -> dict[str, float]:
    """Parse a JSON object of finite numbers, returning an empty dict for any other input.

    Invalid params are not an error because scoring does not use them.
    """
    try:
        params = json.loads(text or "")
    except ValueError:
        return {}
    if not isinstance(params, dict):
        return {}
    all_numeric = all(
        type(value) in (int, float) and math.isfinite(value)
        for value in params.values()
    )
    return params if all_numeric else {}
