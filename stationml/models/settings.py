"""Hyperparameters and search grids for the three model families."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import product
from typing import ClassVar

from stationml.runtime import SEED
from stationml.schema import FEATURES, LABEL


@dataclass(frozen=True)
class Linear:
    """Least squares on scaled features with an elastic net penalty (0 is ridge, 1 is lasso)."""

    family: ClassVar[str] = "linear"
    reg_param: float = 0.01
    elastic_net_param: float = 0.0

    def __post_init__(self) -> None:
        if self.reg_param < 0 or not 0 <= self.elastic_net_param <= 1:
            raise ValueError(f"penalty out of range: {self}")

    def params(self) -> dict[str, float]:
        """Return the hyperparameters keyed by MLlib name."""
        return {"regParam": self.reg_param, "elasticNetParam": self.elastic_net_param}


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Settings shared by both tree families.

    These are the ``features`` to split on, in model order, the maximum number of bins per feature,
    and MLlib's memory budget for the histograms of one pass.
    """

    features: tuple[str, ...] = FEATURES
    max_bins: int = 32
    max_memory_mb: int = 256

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if LABEL in self.features:
            raise ValueError(f"{LABEL} is the label and cannot be a feature")
        if unknown := [name for name in self.features if name not in FEATURES]:
            raise ValueError(f"unknown features: {', '.join(unknown)}")
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("list at least one feature, and none twice")

    def learner_params(self) -> dict[str, float]:
        """Return the non-default bin and memory settings keyed by MLlib name."""
        configured, defaults = (
            {"maxBins": settings.max_bins, "maxMemoryInMB": settings.max_memory_mb}
            for settings in (self, TreeSettings)
        )
        return {
            name: value for name, value in configured.items() if value != defaults[name]
        }


@dataclass(frozen=True)
class Forest(TreeSettings):
    """Random forest: the mean of regression trees, each trained on its own bootstrap sample."""

    family: ClassVar[str] = "forest"
    num_trees: int = 50
    max_depth: int = 10
    feature_subset: str = "auto"
    seed: int = SEED

    @property
    def features_per_split(self) -> int:
        """The number of features sampled at each split: a third, the square root or all."""
        num_features = len(self.features)
        sizes = {
            "auto": num_features / 3,
            "sqrt": math.sqrt(num_features),
            "all": num_features,
        }
        if self.feature_subset not in sizes:
            raise ValueError(f"feature_subset must be one of {', '.join(sizes)}")
        return math.ceil(sizes[self.feature_subset])

    def params(self) -> dict[str, float]:
        """Return the numeric hyperparameters keyed by MLlib name."""
        return {
            "numTrees": self.num_trees,
            "maxDepth": self.max_depth,
        } | self.learner_params()


@dataclass(frozen=True)
class Boosted(TreeSettings):
    """Gradient-boosted regression trees with squared loss."""

    family: ClassVar[str] = "boosted"
    num_trees: int = 50
    max_depth: int = 5
    step_size: float = 0.1
    seed: int = SEED

    def params(self) -> dict[str, float]:
        """Return the hyperparameters keyed by MLlib name."""
        gbt_params = {
            "maxIter": self.num_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.step_size,
        }
        return gbt_params | self.learner_params()


Settings = Linear | Forest | Boosted
FAMILIES = {
    settings_cls.family: settings_cls for settings_cls in (Linear, Forest, Boosted)
}

# Columns that identify a candidate in reports covering several model families.
SUMMARY_SCHEMA = "family string, reg_param double, elastic_net_param double, num_trees int, max_depth int"


def grid(settings_cls: type[Settings], **values: list) -> tuple[Settings, ...]:
    """Build every combination of the given values, with the last parameter varying fastest.

    Ties in tuning go to the earlier candidate, so list the cheaper values first.
    """
    return tuple(
        settings_cls(**dict(zip(values, combo))) for combo in product(*values.values())
    )


def group_by_family(candidates: Iterable[Settings]) -> dict[str, list[Settings]]:
    """Group candidates by model family, preserving input order."""
    families = defaultdict(list)
    for candidate in candidates:
        families[candidate.family].append(candidate)
    return dict(families)


def summary_values(settings: Settings, *extra_fields: str) -> tuple:
    """Return the `SUMMARY_SCHEMA` and ``extra_fields`` values, with None where not applicable."""
    names = ("reg_param", "elastic_net_param", "num_trees", "max_depth", *extra_fields)
    return settings.family, *map(asdict(settings).get, names)


# One untuned model of each family.
DEFAULT_MODELS = (Linear(), Forest(), Boosted())

# Default search grids for experiments.
LINEAR_GRID = grid(
    Linear, reg_param=[0.01, 0.1, 0.5], elastic_net_param=[0.0, 0.5, 1.0]
)
FOREST_GRID = grid(Forest, num_trees=[20, 50], max_depth=[5, 10])
BOOSTED_GRID = grid(Boosted, num_trees=[20, 50], max_depth=[3, 5])
STANDARD_GRID = LINEAR_GRID + FOREST_GRID + BOOSTED_GRID

# Grid for the extended hyperparameter search.
WIDE_GRID = (
    *grid(Linear, reg_param=[0.0, 0.01, 0.1], elastic_net_param=[0.0, 0.5, 1.0]),
    *grid(
        Forest,
        num_trees=[50, 100, 300],
        max_depth=[8, 12, 16],
        feature_subset=["auto", "sqrt"],
    ),
    *grid(Boosted, num_trees=[100, 200], max_depth=[4, 6, 8], step_size=[0.05, 0.1]),
)
