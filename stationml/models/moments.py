"""Counts, means and covariances of the label and the features.

These moments are sufficient statistics for fitting and evaluating a linear model. Moments computed
on separate sets of rows can be merged to give the moments of their union.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from stationml.schema import VARIABLES

_N_VARIABLES = len(VARIABLES)


@dataclass(frozen=True, eq=False)
class Moments:
    """Moments of `VARIABLES` over a set of rows. ``a + b`` merges the moments of two sets."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray  # Sums of products of deviations from the mean.

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one row per variable and at least one column."""
        mean = values.mean(axis=1)
        centred = values - mean[:, None]
        min_max = values.min(axis=1), values.max(axis=1)
        return cls(values.shape[1], mean, *min_max, centred @ centred.T)

    @classmethod
    def empty(cls) -> "Moments":
        """Return the moments of an empty dataset."""
        zeros = np.zeros(_N_VARIABLES)
        return cls(0, zeros, zeros, zeros, np.zeros((_N_VARIABLES, _N_VARIABLES)))

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into a single aggregate."""
        return sum(partials, cls.empty())

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant variables."""
        return self.low < self.high

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix, with exact zeros for constant variables."""
        return self.scatter * np.outer(self.varies, self.varies) / max(self.n, 1)

    def sample_std(self) -> np.ndarray:
        """Return each variable's sample standard deviation, exactly 0 if it is constant."""
        return np.sqrt(self.scatter.diagonal() / max(self.n - 1, 1)) * self.varies

    def to_bytes(self) -> bytes:
        """Serialise to a compact binary format for storage in tables and files."""
        arrays = [[self.n], self.mean, self.low, self.high, self.scatter.ravel()]
        return np.concatenate(arrays, dtype="<f8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Moments":
        """Deserialise the output of `to_bytes`."""
        values = np.frombuffer(data, "<f8")
        rows = values[1:].reshape(-1, _N_VARIABLES)
        return cls(int(values[0]), rows[0], rows[1], rows[2], rows[3:])
