"""Sparse noisy-OR model: a text is positive with probability ``1 - exp(-base - counts @ rates)``."""

from typing import NamedTuple

import numpy as np

_CANDIDATE_RATES = (0.1, 0.3, 1.0, 3.0)
_PRIOR_COUNT = 4  # pseudocount added to each feature's occurrences in negative texts
_REFIT_STEPS = 30


class Evidence(NamedTuple):
    """Sufficient statistics for the likelihood. Negative texts contribute only their totals.

    The first three arrays hold the positive texts in COO format: text index, feature index, count.
    """

    texts: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    negative_counts: np.ndarray
    n_positive: int
    n_negative: int

    def only(self, feature_mask: np.ndarray) -> "Evidence":
        """Filter the positive entries to the features selected by ``feature_mask``."""
        entry_mask = feature_mask[self.features]
        return Evidence(
            self.texts[entry_mask],
            self.features[entry_mask],
            self.counts[entry_mask],
            *self[3:]
        )


def fit_rates(evidence: Evidence, min_gain: float) -> tuple[float, np.ndarray]:
    """Fit the base rate and the per-feature rates, most of which are 0.

    Uses greedy forward selection: add the feature with the largest log-likelihood gain and refit
    all rates, until no feature gains at least ``min_gain`` nats.
    """
    exposure = evidence.negative_counts + _PRIOR_COUNT
    base_rate, rates = 0.1, np.zeros(len(exposure))
    while True:
        active_evidence = evidence.only(rates > 0)
        for _ in range(_REFIT_STEPS):
            base_rate, rates = _refit_step(active_evidence, exposure, base_rate, rates)
        total_rates = _totals(active_evidence, base_rate, rates)[evidence.texts]
        gains = np.zeros((len(_CANDIDATE_RATES), len(rates)))
        for rate_gains, rate in zip(gains, _CANDIDATE_RATES):
            log_ratios = np.log(
                np.expm1(-total_rates - rate * evidence.counts) / np.expm1(-total_rates)
            )
            rate_gains += (
                np.bincount(evidence.features, log_ratios, len(rates)) - rate * exposure
            )
        gains[:, rates > 0] = 0
        if gains.max(initial=0) < min_gain:
            return float(base_rate), rates
        rate_idx, feature_idx = np.unravel_index(gains.argmax(), gains.shape)
        rates[feature_idx] = _CANDIDATE_RATES[rate_idx]


def _totals(evidence: Evidence, base_rate: float, rates: np.ndarray) -> np.ndarray:
    contributions = rates[evidence.features] * evidence.counts
    return base_rate + np.bincount(evidence.texts, contributions, evidence.n_positive)


def _refit_step(
    evidence: Evidence, exposure: np.ndarray, base_rate: float, rates: np.ndarray
) -> tuple[float, np.ndarray]:
    """Apply one damped multiplicative update to the rates.

    At the optimum, each rate's gradient from the positive texts equals its exposure.
    """
    total_rates = _totals(evidence, base_rate, rates)
    text_grads = np.exp(-total_rates) / -np.expm1(-total_rates)
    feature_grads = np.bincount(
        evidence.features, text_grads[evidence.texts] * evidence.counts, len(rates)
    )
    # Pseudocounts of 0.5 positive and 5 negative texts keep the base rate positive and finite.
    base_ratio = (text_grads.sum() + 0.5 / base_rate) / (evidence.n_negative + 5)
    multipliers = (feature_grads / exposure).clip(0.5, 2) ** (1 / (2 + 4 * rates))
    return base_rate * base_ratio**0.5, rates * multipliers
