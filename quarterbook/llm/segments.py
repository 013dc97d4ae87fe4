"""Find all maximal scoring segments of a sequence in linear time.

Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (1999).
"""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in sequence order.

    These are the highest-scoring segment and, recursively, those to its left and right.

    A candidate's ``lower`` points to the nearest earlier candidate that starts at a lower prefix
    sum. Following these pointers skips each candidate at most once.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    positive_steps = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    stack: list[_Candidate] = []
    for index, total_before, total_after in positive_steps:
        start, lower = index, len(stack) - 1
        while lower >= 0:
            previous = stack[lower]
            if previous.total_before < total_before:
                if previous.total_after >= total_after:
                    break
                start = previous.start
                total_before = previous.total_before
                del stack[lower:]
            lower = previous.lower
        stack.append(_Candidate(start, index + 1, total_before, total_after, lower))
    return [
        Segment(cand.start, cand.end, cand.total_after - cand.total_before)
        for cand in stack
    ]
