"""Distribute models of any size to Spark tasks.

Small models are serialised in the task closure. Large ones are written once to shared storage;
Spark fetches that file once per executor, and its Python workers memory-map it to share a single
copy. Either way, each task has the whole model, so one pass over the rows is enough.
"""

import mmap
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from stationml.models.records import Model
from stationml.models.trees import Tree, TreeModel
from stationml.runtime import create_work_folder
from stationml.sources import storage

# Maximum number of tree nodes (44 bytes each) to serialise in a task closure.
MAX_INLINE_NODES = 2_000_000


def distribute_models(
    spark: SparkSession, models: Sequence[Model]
) -> Callable[[], Sequence[Model]]:
    """Return a function that loads the models in a task without duplicating shared trees."""
    ensembles = [model for model in models if isinstance(model, TreeModel)]
    trees = list(dict.fromkeys(tree for model in ensembles for tree in model.trees))
    if sum(map(len, trees)) <= MAX_INLINE_NODES:
        return lambda: models

    filename = f"trees-{uuid.uuid4().hex}.bin"
    layouts = []
    path = storage.qualify_path(
        spark, f"{create_work_folder(spark, 'trees')}/{filename}"
    )
    storage.write_bytes(spark, path, _serialise_tree_arrays(trees, layouts))
    spark.sparkContext.addFile(path)
    tree_indices = {tree: index for index, tree in enumerate(trees)}
    model_stubs = [_replace_trees(model, tree_indices) for model in models]

    def load_models() -> Sequence[Model]:
        with open(SparkFiles.get(filename), "rb") as file:
            data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        mapped_trees = [_load_mapped_tree(data, *layout) for layout in layouts]
        return [_replace_trees(stub, mapped_trees) for stub in model_stubs]

    return load_models


def _replace_trees(model: Model, replacements: dict | list) -> Model:
    if not isinstance(model, TreeModel):
        return model
    return replace(model, trees=tuple(replacements[tree] for tree in model.trees))


def _serialise_tree_arrays(
    trees: Sequence[Tree], layouts: list[tuple[bytes, list[slice]]]
) -> Iterator[bytes]:
    """Yield each array's bytes, appending each tree's metadata and byte ranges to ``layouts``."""
    offset = 0
    for tree in trees:
        # Store the traversal tables too, so tasks need no private memory for a tree.
        buffers, byte_ranges, state = [], [], vars(tree) | {"walk": replace(tree).walk}
        layouts.append(
            (
                pickle.dumps(state, protocol=5, buffer_callback=buffers.append),
                byte_ranges,
            )
        )
        for buffer in buffers:
            content = bytes(buffer.raw())
            byte_ranges.append(slice(offset, offset + len(content)))
            content += bytes(-len(content) % 8)
            offset += len(content)
            yield content


def _load_mapped_tree(data: memoryview, state: bytes, places: list[slice]) -> Tree:
    arrays = pickle.loads(state, buffers=[data[byte_range] for byte_range in places])
    traversal_tables = arrays.pop("walk")
    tree = Tree(**arrays)
    vars(tree)["walk"] = traversal_tables
    return tree
