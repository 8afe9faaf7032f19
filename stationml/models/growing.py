"""Train forests and boosted trees that match MLlib's, using a far more compact row format.

A model depends only on its training rows, settings and seed. The number of cores affects only how
many fits run concurrently.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
from pyspark import RDD
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence

from stationml.models.binning import (
    SharedBootstrapSamples,
    assemble_chunks,
    build_binned_pieces,
    find_thresholds,
    assign_chunks_to_tasks,
    pack_rows,
    unpack_rows,
)
from stationml.models.learners import (
    BoostedRows,
    SharedPass,
    boost,
    grow_forest,
    uses_histogram_subtraction,
)
from stationml.models.records import require_loadable
from stationml.models.settings import Boosted, Forest, Linear, Settings
from stationml.models.trees import Tree, TreeModel
from stationml.runtime import (
    SharedResultCache,
    checkpoint,
    run_in_parallel,
    release_checkpoint,
)
from stationml.schema import FEATURES, LABEL

# Each tree level runs a Spark job that merges one histogram per node and partition. Scaling the
# partition count with the square root of the row count balances that cost against per-task work.
_ROWS_OF_ONE_TASK = 15_000
_MAX_TASK_ROWS = 4_000_000
_COPIES_PER_RUN = 1_000

# Passes for boosting and deep forests coalesce partitions, so that each task has enough rows to
# amortise its startup cost and the histograms it emits.
_LEAST_TASK_ROWS = 250_000
_TASK_ROWS_PER_LEAF = 128
_MAX_SHALLOW_DEPTH = 10

# Every pass ships the partially built trees to its tasks. A forest that might exceed this many
# nodes is trained as several smaller ones.
MAX_GROWING_NODES = 2**21
_MAX_BLOCKS_AT_ONCE = 5


@dataclass(frozen=True)
class PinnedRows:
    """Cleaned training rows, evenly partitioned and deterministically ordered.

    Sampling depends on partition and position, so both are derived from the row values rather than
    the read order, and a partition must be identical when recovered after executor loss. A
    checkpoint guarantees this. When used as a context manager, releases the checkpoint on exit.
    """

    rows: DataFrame
    count: int
    partitions: int
    draws: SharedBootstrapSamples = field(
        default_factory=SharedBootstrapSamples, repr=False, compare=False
    )
    _shared: SharedResultCache = field(
        default_factory=SharedResultCache, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        count: int,
        bootstrap_samples: SharedBootstrapSamples | None = None,
    ) -> "PinnedRows":
        """Repartition, sort and checkpoint rows of a known count, for reuse across fits.

        Sharing ``bootstrap_samples`` between datasets saves time without affecting the models.
        """
        partitions = math.ceil(
            max(math.sqrt(count / _ROWS_OF_ONE_TASK), count / _MAX_TASK_ROWS, 1)
        )
        bootstrap_samples = bootstrap_samples or SharedBootstrapSamples()
        bootstrap_samples.expect(count, partitions)
        # Run-length encode duplicate rows for the shuffle, capping the run length to avoid skew.
        remaining = sequence(F.count("*"), lit(1), lit(-_COPIES_PER_RUN)).alias("left")
        runs = (
            rows.groupBy(*rows.columns)
            .agg(remaining)
            .withColumn("left", explode("left"))
        )
        sorted_runs = runs.repartition(partitions, *runs.columns).sortWithinPartitions(
            *runs.columns
        )
        copies = explode(sequence(lit(1), least("left", lit(_COPIES_PER_RUN))))
        partitioned_df = sorted_runs.select("*", copies).select(*rows.columns)
        return cls(partitioned_df, count, partitions, bootstrap_samples).kept()

    def kept(self) -> "PinnedRows":
        """Return a copy backed by its own checkpoint."""
        packs = checkpoint(self.packs)
        pinned = replace(self, rows=unpack_rows(packs, self.rows.schema))
        pinned._shared.get("packs", lambda: packs)
        return pinned

    @property
    def packs(self) -> DataFrame:
        """The rows as packed chunks, the format used for checkpointing and training."""
        return self._shared.get("packs", partial(pack_rows, self.rows))

    @property
    def room_for_fits(self) -> int:
        """The number of concurrent fits on these rows needed to keep every core busy."""
        return max(
            self.rows.sparkSession.sparkContext.defaultParallelism // self.partitions, 1
        )

    @property
    def sizes(self) -> list[int]:
        """The number of rows in each partition."""

        def count_rows() -> dict[int, int]:
            return dict(self.packs.groupBy("part").sum("size").collect())

        sizes = self._shared.get("sizes", count_rows)
        return [sizes.get(partition, 0) for partition in range(self.partitions)]

    def tasks(self, settings: Forest | Boosted) -> int:
        """Return the maximum number of tasks per training pass."""
        if isinstance(settings, Forest) and settings.max_depth <= _MAX_SHALLOW_DEPTH:
            return self.partitions
        min_rows = max(_LEAST_TASK_ROWS, _TASK_ROWS_PER_LEAF << settings.max_depth)
        partitions_per_task = math.ceil(
            min(min_rows, _MAX_TASK_ROWS / 2) / max(*self.sizes, 1)
        )
        return math.ceil(self.partitions / partitions_per_task)

    def groups(self, settings: Forest | Boosted) -> list[int]:
        """Map each partition to the task that aggregates its histograms."""
        num_tasks = self.tasks(settings)
        return [
            partition * num_tasks // self.partitions
            for partition in range(self.partitions)
        ]

    def chunks(
        self, settings: Forest | Boosted, thresholds: Sequence[np.ndarray]
    ) -> RDD:
        """Return the rows as chunks binned with the given thresholds."""
        pieces = build_binned_pieces(
            self.packs, self.partitions, settings.features, thresholds
        )
        return self._chunks(pieces, settings, thresholds)

    def _chunks(
        self, pieces: RDD, settings: Forest | Boosted, thresholds: Sequence[np.ndarray]
    ) -> RDD:
        if isinstance(settings, Forest):
            pieces = pieces.union(
                self.draws.pieces(self.rows.sparkSession, self.sizes, settings)
            )
        return assemble_chunks(pieces, self.partitions, settings, thresholds)

    def binned(self, settings: Forest | Boosted) -> tuple[RDD, list[np.ndarray]]:
        """Return chunks for one fit to cache, and their bin edges. Same-seed fits share bins."""
        if not any(self.sizes):
            raise ValueError("cannot fit a model without rows")

        def bin_rows() -> tuple[RDD, list[np.ndarray]]:
            edges = find_thresholds(self.packs, self.sizes, settings)
            return (
                build_binned_pieces(
                    self.packs, self.partitions, settings.features, edges
                ),
                edges,
            )

        key = settings.features, settings.max_bins, settings.seed
        pieces, thresholds = self._shared.get(("bins", key), bin_rows)
        num_bootstraps = settings.num_trees if isinstance(settings, Forest) else 0
        build_chunks = partial(self._chunks, pieces, settings, thresholds)
        chunks = self._shared.get(("chunks", key, num_bootstraps), build_chunks)
        partition_to_task, max_tasks = self.groups(settings), self.tasks(settings)
        if isinstance(settings, Boosted) and uses_histogram_subtraction(
            partition_to_task, thresholds, settings
        ):
            # Task startup is a large share of these short passes, so use few tasks per core.
            cores = self.rows.sparkSession.sparkContext.defaultParallelism
            num_tasks = min(
                max_tasks,
                cores * math.ceil(2 * sum(self.sizes) / (cores * _MAX_TASK_ROWS)),
            )
            partition_to_task = [
                group * num_tasks // max_tasks for group in partition_to_task
            ]
        return assign_chunks_to_tasks(chunks, partition_to_task), thresholds

    def shared_pass(self, settings: Forest) -> SharedPass:
        """Return a function that caches pass results across forests that differ only in depth."""
        key = (
            lineage(replace(settings, max_depth=0)),
            settings.num_trees,
            self.tasks(settings),
        )
        return lambda pass_index, run_pass: self._shared.get(
            ("pass", key, pass_index), run_pass
        )

    def close(self) -> None:
        """Release the checkpoint."""
        release_checkpoint(self.packs)

    def __enter__(self) -> "PinnedRows":
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def build_pipeline(settings: Settings, scale: bool = True) -> Pipeline:
    """Build an MLlib pipeline for clean rows: assembler, optional scaler (linear only), regressor."""
    features = FEATURES if isinstance(settings, Linear) else settings.features
    stages = [VectorAssembler(inputCols=list(features), outputCol="features")]
    match settings:
        case Linear():
            if scale:
                stages.append(
                    StandardScaler(inputCol="features", outputCol="scaled_features")
                )
            regressor = LinearRegression(featuresCol=stages[-1].getOutputCol())
        case Forest():
            # Cache node ids to avoid shipping the partially built forest with every stage.
            regressor = RandomForestRegressor(seed=settings.seed, cacheNodeIds=True)
            regressor.setFeatureSubsetStrategy(str(settings.features_per_split))
        case Boosted():
            regressor = GBTRegressor(seed=settings.seed)
    return Pipeline(
        stages=[*stages, regressor.setParams(labelCol=LABEL, **settings.params())]
    )


def lineage(settings: Forest | Boosted) -> tuple:
    """Return a key of all the settings that determine a model's trees, except the tree count."""
    if isinstance(settings, Forest):
        return (
            replace(settings, num_trees=0, feature_subset="all"),
            settings.features_per_split,
        )
    return (replace(settings, num_trees=0),)


def fit_trees(pinned: PinnedRows, settings: Forest | Boosted) -> TreeModel:
    """Fit a forest or boosted trees."""
    return fit_sizes(pinned, [settings])[0]


def fit_sizes(
    pinned: PinnedRows, candidates: Sequence[Forest | Boosted]
) -> list[TreeModel]:
    """Fit candidates that share a `lineage`, with the same results as fitting each separately.

    Work is reused only where it is exact: a shorter boosting run is a prefix of a longer one, and
    a forest consists of blocks of trees that depend only on their position in it.
    """
    largest = _get_largest_candidate(pinned, candidates)
    if isinstance(largest, Forest):
        trees_by_block = {}

        def store_block(block: range, trees: Sequence[Tree]) -> None:
            trees_by_block[block] = trees
            require_loadable(
                sum(
                    len(tree)
                    for block_trees in trees_by_block.values()
                    for tree in block_trees
                )
            )

        grow_blocks(pinned, candidates, store_block)
        return [
            _model(
                candidate,
                (
                    (tree, 1.0)
                    for block in iter_tree_blocks(candidate)
                    for tree in trees_by_block[block]
                ),
            )
            for candidate in candidates
        ]
    chunks, thresholds = pinned.binned(largest)
    with closing(BoostedRows(pinned.rows.sparkSession, chunks)) as rows:
        iterations = boost(rows, pinned.groups(largest), thresholds, largest)
        weighted_trees = [(builder.tree(), weight) for builder, weight in iterations]
    require_loadable(sum(len(tree) for tree, _ in weighted_trees))
    return [
        _model(candidate, weighted_trees[: candidate.num_trees])
        for candidate in candidates
    ]


def _get_largest_candidate(
    pinned: PinnedRows, candidates: Sequence[Forest | Boosted]
) -> Forest | Boosted:
    """Return the candidate with the most trees. Raise ValueError unless all can be fit together."""
    if not pinned.count:
        raise ValueError("cannot fit a model without rows")
    if len(set(map(lineage, candidates))) != 1:
        raise ValueError(
            "candidates that are fitted together may differ in their size only"
        )
    for candidate in candidates:
        _validate_tree_settings(candidate)
    return max(candidates, key=lambda candidate: candidate.num_trees)


def _validate_tree_settings(settings: Forest | Boosted) -> None:
    valid_size = settings.num_trees >= 1 and 0 <= settings.max_depth <= 30
    valid_binning = settings.max_bins >= 2 and settings.max_memory_mb >= 0
    if not (
        valid_size
        and valid_binning
        and (isinstance(settings, Forest) or 0 < settings.step_size <= 1)
    ):
        raise ValueError(f"settings out of range: {settings}")


def _model(
    settings: Forest | Boosted, weighted_trees: Iterable[tuple[Tree, float]]
) -> TreeModel:
    return TreeModel(
        settings.family, settings.features, settings.params(), *zip(*weighted_trees)
    )


def iter_tree_blocks(settings: Forest) -> Iterator[range]:
    """Yield each block's tree indices. Blocks end at 20, 50, 100, 200, ..., or sooner if deep."""
    max_size = max(MAX_GROWING_NODES >> (settings.max_depth + 1), 1)
    boundaries = (factor * 10**power for power in count(1) for factor in (2, 5, 10))
    start = 0
    while start < settings.num_trees:
        stop = min(next(boundaries), settings.num_trees)
        yield from (
            range(first, min(first + max_size, stop))
            for first in range(start, stop, max_size)
        )
        start = stop


def grow_blocks(
    pinned: PinnedRows,
    forests: Sequence[Forest],
    callback: Callable[[range, Sequence[Tree]], None],
) -> None:
    """Train the blocks of forests that share a `lineage`, in parallel as idle cores allow.

    Each block and its trees are passed to ``callback``, one at a time, and are not retained.
    """
    spark = pinned.rows.sparkSession
    settings = _get_largest_candidate(pinned, forests)
    callback_lock = threading.Lock()

    def grow_block(block: range) -> None:
        # The partition id is added to the seed, so block seeds must be far apart.
        block_settings = replace(
            settings, num_trees=len(block), seed=settings.seed + (block.start << 32)
        )
        trees = grow_forest(
            spark,
            *pinned.binned(block_settings),
            block_settings,
            pinned.shared_pass(block_settings),
        )
        with callback_lock:
            callback(block, trees)

    blocks = dict.fromkeys(
        block for forest in forests for block in iter_tree_blocks(forest)
    )
    # Run at least two blocks: even a pass with more tasks than cores leaves some idle near its end.
    parallelism = max(
        spark.sparkContext.defaultParallelism // pinned.tasks(settings), 2
    )
    run_in_parallel(
        spark,
        grow_block,
        sorted(blocks, key=len, reverse=True),
        min(parallelism, _MAX_BLOCKS_AT_ONCE),
    )


def boost_with_early_stopping(
    pinned: PinnedRows, is_validation: Column, settings: Boosted, min_gain: float = 0.01
) -> TreeModel:
    """Fit up to ``settings.num_trees`` boosted trees, stopping once validation error plateaus.

    The first tree that lowers the validation MSE by less than ``min_gain`` times its new value is
    discarded and ends training. The criterion is relative, so it is independent of label scale.
    """
    _validate_tree_settings(settings)
    # Errors this small relative to the labels are rounding noise, so reducing them is not a gain.
    (max_abs_label,) = pinned.rows.agg(F.max(F.abs(LABEL))).first()
    noise_floor = math.ldexp(0.01, 2 * (math.frexp(max_abs_label)[1] - 32))
    spark = pinned.rows.sparkSession
    weighted_trees = []
    best_mse = math.inf
    with ExitStack() as stack:
        # Binning reads the training rows three times and the validation rows once.
        train = stack.enter_context(
            replace(pinned, rows=pinned.rows.filter(~is_validation)).kept()
        )
        train_chunks, thresholds = train.binned(settings)
        validation_chunks = replace(
            pinned, rows=pinned.rows.filter(is_validation)
        ).chunks(settings, thresholds)
        train_rows = stack.enter_context(closing(BoostedRows(spark, train_chunks)))
        validation_rows = stack.enter_context(
            closing(BoostedRows(spark, validation_chunks))
        )
        for builder, weight in boost(
            train_rows, train.groups(settings), thresholds, settings
        ):
            validation_rows.add(builder, weight)
            mse = validation_rows.mean_squared_error()
            if weighted_trees and (
                mse >= best_mse or best_mse - mse < min_gain * max(mse, noise_floor)
            ):
                break
            weighted_trees.append((builder.tree(), weight))
            best_mse = mse
    require_loadable(sum(len(tree) for tree, _ in weighted_trees))
    return _model(replace(settings, num_trees=len(weighted_trees)), weighted_trees)
