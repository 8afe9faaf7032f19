"""Word n-gram shingling and the overlap bounds implied by a Jaccard threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from stationml.llm.arrays import SLICE_BYTES, run_starts, iter_slice_bounds
from stationml.llm.words import find_words, hash_ngrams


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
        """
        sets = []
        for start, stop in iter_slice_bounds(
            np.array([len(text) for text in texts], int), SLICE_BYTES
        ):
            words = find_words([text.lower() for text in texts[start:stop]])
            ngram_hashes = hash_ngrams(words.hashes, self.width)
            for first, end in pairwise(words.offsets.tolist()):
                if end - first < self.width:
                    sets.append(
                        hash_ngrams(words.hashes[first:end], max(end - first, 1))
                    )
                else:
                    sorted_hashes = np.sort(ngram_hashes[first : end - self.width + 1])
                    sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return sets

    def least_overlap(self, size):
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def required_overlap(self, size: int, other_size: int) -> int:
        """Return the overlap that two sets of these sizes need to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))
