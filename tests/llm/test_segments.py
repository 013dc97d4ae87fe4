"""Tests for the linear-time maximal segment search against a recursive reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.segments import find_maximal_segments


def reference_segments(scores, start, end):
    spans = [
        (left, right)
        for left in range(start, end)
        for right in range(left + 1, end + 1)
    ]
    scored_spans = [
        (sum(scores[left:right]), left - right, left, right) for left, right in spans
    ]
    score, _, left, right = max(scored_spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best = (left, right, score)
    return [
        *reference_segments(scores, start, left),
        best,
        *reference_segments(scores, right, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_avoids_quadratic_time_on_long_downward_trend():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000
