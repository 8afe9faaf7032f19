"""Fit models of any family, either once on a DataFrame or repeatedly on its splits."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stationml.functions.metrics import rmse
from stationml.models import shipping
from stationml.models.binning import SharedBootstrapSamples
from stationml.models.growing import (
    PinnedRows,
    iter_tree_blocks,
    fit_sizes,
    fit_trees,
    grow_blocks,
)
from stationml.models.linear import LinearModel, fit_linear
from stationml.models.moments import Moments
from stationml.models.records import Model
from stationml.models.settings import Forest, Linear, Settings
from stationml.models.trees import Tree, TreeModel
from stationml.operators.evaluation import evaluate_models
from stationml.operators.moments import compute_moments_by_key, compute_moments
from stationml.operators.scoring import with_prediction
from stationml.operators.splitting import TEST
from stationml.runtime import cached, checkpoint, run_in_parallel, release_checkpoint
from stationml.schema import CLEAN_COLUMNS, FEATURES, LABEL


class BinnedDataCache:
    """Cache that lets tree fits on equivalent DataFrames share one shuffle and binning step."""

    def __init__(self) -> None:
        self._pinned: list[tuple[DataFrame, PinnedRows]] = []
        self._pinning = threading.Lock()

    def of(self, rows: DataFrame) -> PinnedRows:
        """Return ``rows`` prepared for tree training, caching the result until `close`."""
        with self._pinning:
            for source_df, binned_data in self._pinned:
                if source_df.columns == rows.columns and source_df.sameSemantics(rows):
                    return binned_data
            with cached(rows):
                binned_data = PinnedRows.of(rows, rows.count())
            self._pinned.append((rows, binned_data))
            return binned_data

    def close(self) -> None:
        """Release the checkpoints held by the cache."""
        while self._pinned:
            self._pinned.pop()[1].close()


def fit(
    rows: DataFrame, settings: Settings, cache: BinnedDataCache | None = None
) -> Model | None:
    """Fit a model on clean rows, or return None if empty. ``cache`` does not affect the result."""
    if isinstance(settings, Linear):
        moments = compute_moments(rows)
        return fit_linear(moments, settings) if moments.n else None
    with closing(BinnedDataCache()) as local_cache:
        binned_data = (cache or local_cache).of(rows.select(LABEL, *settings.features))
        return fit_trees(binned_data, settings) if binned_data.count else None


def fit_and_evaluate_forests(
    binned_data: PinnedRows, forests: Sequence[Forest], rows: DataFrame
) -> list[float]:
    """Fit forests that differ only in size and return each one's RMSE on ``rows``.

    Predictions are accumulated as each block of trees is trained, so the models are not retained.
    """
    features, prediction_cols = forests[0].features, [
        f"forest_{index}" for index in range(len(forests))
    ]
    totals_df = checkpoint(
        rows.select(LABEL, *features).withColumns(
            dict.fromkeys(prediction_cols, lit(0.0))
        )
    )

    def accumulate_predictions(block: range, trees: Sequence[Tree]) -> None:
        nonlocal totals_df
        model = TreeModel(
            Forest.family, features, {}, tuple(trees), (1.0,) * len(trees)
        )
        updates = {
            name: col(name) + col("prediction") * (len(block) / forest.num_trees)
            for name, forest in zip(prediction_cols, forests)
            if block in iter_tree_blocks(forest)
        }
        updated_df = checkpoint(
            with_prediction(totals_df, model).withColumns(updates).drop("prediction")
        )
        release_checkpoint(totals_df)
        totals_df = updated_df

    try:
        grow_blocks(binned_data, forests, accumulate_predictions)
        return list(
            totals_df.agg(*(rmse(col(name)) for name in prediction_cols)).first()
        )
    finally:
        release_checkpoint(totals_df)


class SplitDataset:
    """Clean rows divided into splits by a ``part`` column, such as two folds and a test set.

    Moments for all splits are computed in one pass, so counts and linear model fitting and scoring
    need no further scans. The ``test`` split can be scored but never used for training.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.spark = rows.sparkSession
        self._rows = rows
        self._moments = dict(compute_moments_by_key(rows, "part"))
        self._pinned: dict[tuple, PinnedRows] = {}
        self._pinning: dict[tuple, threading.Lock] = {}
        self._draws = SharedBootstrapSamples()

    def rows(self, *parts: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self._rows.filter(col("part").isin(*parts))

    def moments(self, *parts: str) -> Moments:
        """Return the pooled moments of the given splits."""
        return Moments.pooled(
            self._moments[part] for part in parts if part in self._moments
        )

    def count(self, *parts: str) -> int:
        """Return the total row count of the given splits."""
        return self.moments(*parts).n

    def has(self, *parts: str) -> bool:
        """Return whether all of the given splits are non-empty."""
        return all(map(self.count, parts))

    def pinned(self, *parts: str, features: tuple[str, ...] = FEATURES) -> PinnedRows:
        """Prepare the given splits for tree training. Fits on the same data share a checkpoint."""
        key = (frozenset(parts), features)
        with self._pinning.setdefault(key, threading.Lock()):
            if key not in self._pinned:
                rows = self.rows(*parts).select(LABEL, *features)
                self._pinned[key] = PinnedRows.of(rows, self.count(*parts), self._draws)
        return self._pinned[key]

    def fit(self, settings: Settings, *parts: str) -> Model:
        """Fit a model, including its feature scaling, using only the given splits."""
        return self.fit_group([settings], *parts)[0]

    def fit_group(self, group: Sequence[Settings], *parts: str) -> list[Model]:
        """Batch version of `fit` for linear candidates or tree models that differ only in size."""
        _require_no_test_rows(parts)
        if isinstance(group[0], Linear):
            return [fit_linear(self.moments(*parts), settings) for settings in group]
        return fit_sizes(self.pinned(*parts, features=group[0].features), group)

    def errors(
        self,
        groups: Sequence[Sequence[Settings]],
        train_parts: Sequence[str],
        part: str,
    ) -> list[float]:
        """Fit each group as in `fit_group` and compute every model's RMSE on ``part`` in one pass.

        A group of very large forests must be passed on its own. It is then evaluated incrementally
        without keeping the models in memory.
        """
        _require_no_test_rows(train_parts)
        group, *other_groups = groups
        if isinstance(first := group[0], Forest) and not other_groups:
            max_leaves = min(2**first.max_depth, self.count(*train_parts))
            if (
                2 * max_leaves * max(forest.num_trees for forest in group)
                > shipping.MAX_INLINE_NODES
            ):
                binned_data = self.pinned(*train_parts, features=first.features)
                return fit_and_evaluate_forests(binned_data, group, self.rows(part))
        model_groups = run_in_parallel(
            self.spark,
            lambda candidates: self.fit_group(candidates, *train_parts),
            groups,
        )
        return [error for error, _ in self.score(list(chain(*model_groups)), part)]

    def close(self) -> None:
        """Release the checkpoints created for tree training."""
        while self._pinned:
            self._pinned.popitem()[1].close()

    def score(
        self, models: Sequence[Model], part: str, *extra_parts: str
    ) -> list[tuple[float | None, float | None]]:
        """Return each model's RMSE and R-squared on the union of the given splits."""
        if all(isinstance(model, LinearModel) for model in models):
            moments = self.moments(part, *extra_parts)
            return [(model.rmse(moments), model.r2(moments)) for model in models]
        models_by_name = {str(index): model for index, model in enumerate(models)}
        metric_rows = evaluate_models(
            self.rows(part, *extra_parts), models_by_name
        ).collect()
        scores = {row.model_name: row for row in metric_rows}
        return [(scores[name].rmse, scores[name].r2) for name in models_by_name]


def _require_no_test_rows(parts: Sequence[str]) -> None:
    if TEST in parts:
        raise ValueError("test rows must not influence a fit")


@contextmanager
def cached_parts(rows: DataFrame, part: Column) -> Iterator[SplitDataset]:
    """Yield a `SplitDataset` cached within the context, so raw reports are cleaned only once."""
    with cached(rows.select(*CLEAN_COLUMNS, part.alias("part"))) as split_df:
        with closing(SplitDataset(split_df)) as dataset:
            yield dataset
