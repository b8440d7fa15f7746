"""Find all maximal-scoring segments of a sequence and estimate their statistical significance.

The algorithm is from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (1999). The statistics follow Karlin and Altschul (1990).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    # Prefix sums before and after the segment, and the index of the nearest earlier candidate
    # with a lower starting prefix sum.
    before: float
    after: float
    lower: int


def maximal_segments(
    positions: Iterable[int], prefix_sums: Iterable[float], scores: Iterable[float]
) -> list[tuple[int, int, float]]:
    """Return every maximal segment as (start, exclusive end, score), in linear time.

    Pass only the positive ``scores``, each with its position and the sum of all scores before it.
    This is sufficient because a maximal segment always starts and ends on a positive score.
    """
    candidates: list[_CandidateSegment] = []
    for position, sum_before, score in zip(positions, prefix_sums, scores):
        start, sum_after, idx = position, sum_before + score, len(candidates) - 1
        while True:
            while idx >= 0 and candidates[idx].before >= sum_before:
                idx = candidates[idx].lower
            if idx < 0 or candidates[idx].after >= sum_after:
                break
            start, _, sum_before, _, lower_idx = candidates[idx]
            del candidates[idx:]
            idx = lower_idx
        candidates.append(
            _CandidateSegment(start, position + 1, sum_before, sum_after, idx)
        )
    return [
        (start, end, sum_after - sum_before)
        for start, end, sum_before, sum_after, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model for segment scores in clean text.

    A text of n words is expected to have ``rate * n * exp(-decay * s)`` segments scoring above s.
    The maximum score therefore follows a Gumbel distribution whose mode grows with log n.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_words: int, n_segments: int, total_score: float) -> Self:
        """Fit to clean-text segments by maximum likelihood, adding a pseudo-segment of score 1."""
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each score for clean text of the given length."""
        log_expected = np.log(self.rate * n_words) - self.decay * scores
        # Below this floor, the p-value equals the expected count, which would underflow.
        clamped = np.maximum(log_expected, -30)
        return clamped - log_expected - np.log(-np.expm1(-np.exp(clamped)))
