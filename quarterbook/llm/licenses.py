"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

For bigram sets A and B, Dice is ``2 * |A & B| / (|A| + |B|)``. It can reach a threshold ``t`` only
if neither set is more than ``(2 - t) / t`` times the size of the other, which prunes most
templates before any comparison.
"""

import heapq
import re
import sys
import tomllib
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get
from pyspark.sql.pandas.types import from_arrow_type

from quarterbook.llm.documents import valid_utf8_text

Templates = Mapping[str, Sequence[str]]

_WORD = re.compile(r"[^\W_]+")
_VERSION_MARK = re.compile(r"v\.? ?(?=\d)")
# Spelling variants that are equivalent in a licence, mapped to their canonical form.
_SPELLING_REPLACEMENTS = {
    "&": " and ",
    "©": " c ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https": "http",
    "licence": "license",
    "organisation": "organization",
}
_MATCH = {
    "license": pa.string(),
    "dice": pa.float64(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_MATCHES = pa.list_(pa.struct(_MATCH))


class Match(NamedTuple):
    """A licence match spanning the normalised words from ``start`` to ``end`` (exclusive)."""

    license: str
    dice: float
    start: int
    end: int


def _iter_template_variants(
    entries: Sequence[str | Mapping[str, str]],
) -> Iterator[str]:
    for entry in entries:
        if isinstance(entry, str):
            yield entry
        else:
            yield entry["terms"]
            yield "\n".join(
                [entry.get("opening", ""), entry["terms"], entry.get("appendix", "")]
            )


def read_templates(path: str | None = None) -> Templates:
    """Read each licence's template variants from a TOML file, by default the bundled one.

    A table with ``opening``, ``terms`` and ``appendix`` yields two variants: the terms alone and
    the full text.
    """
    toml_path = (
        Path(path) if path else Path(__file__).with_name("license_templates.toml")
    )
    raw_templates = tomllib.loads(toml_path.read_text(encoding="utf-8"))
    return {
        name: list(_iter_template_variants(entries))
        for name, entries in raw_templates.items()
    }


def normalised_words(text: str) -> list[str]:
    """Tokenize text, normalising case and spelling and dropping punctuation and comment markers."""
    text = unicodedata.normalize("NFKC", text).casefold()
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return _WORD.findall(_VERSION_MARK.sub(" version ", text))


def _previous_bigram_positions(words: list[str]) -> np.ndarray:
    """Return the position of each bigram's previous occurrence, or -1 if there is none."""
    last_seen, prev_positions = {}, []
    for position, bigram in enumerate(pairwise(words)):
        prev_positions.append(last_seen.get(bigram, -1))
        last_seen[bigram] = position
    return np.array(prev_positions)


class _CandidateWindows(NamedTuple):
    """Windows with the same ``start`` that match a template of ``size`` bigrams.

    ``hits`` is a boolean mask of the text's bigrams that occur in the template.
    """

    license: str
    size: int
    hits: np.ndarray
    start: int
    ends: np.ndarray
    dice: np.ndarray


class _MatchCandidate(NamedTuple):
    match: Match
    size: int
    hits: np.ndarray


def _select_non_overlapping(
    windows_desc: Iterator[_CandidateWindows], num_words: int
) -> Iterator[_MatchCandidate]:
    """Yield the non-overlapping windows with the highest total score, from left to right.

    Greedy selection could pick a window spanning halves of two copies and miss one of them. The
    score is the template size times Dice cubed, so that a close match beats a loose match to a
    similar, longer template. It is then squared, so that a full text outscores its parts.
    """
    best_score_from = np.zeros(num_words + 1)
    prev_start = num_words
    candidates = []
    for name, size, hits, start, ends, dice in windows_desc:
        best_score_from[start:prev_start], prev_start = (
            best_score_from[prev_start],
            start,
        )
        total_scores = (size * dice**3) ** 2 + best_score_from[ends]
        best_index = total_scores.argmax()
        if total_scores[best_index] >= best_score_from[start]:
            best_score_from[start] = total_scores[best_index]
            match = Match(name, float(dice[best_index]), start, int(ends[best_index]))
            candidates.append(_MatchCandidate(match, size, hits))
    prev_end = 0
    for candidate in reversed(candidates):
        if candidate.match.start >= prev_end:
            prev_end = candidate.match.end
            yield candidate


def _is_continuation(fragment: _MatchCandidate, neighbour: _MatchCandidate) -> bool:
    """Check whether a smaller match is just the title or last line of its neighbour."""
    hits_before = neighbour.hits[fragment.match.start : neighbour.match.start]
    hits_after = neighbour.hits[neighbour.match.end - 1 : fragment.match.end - 1]
    return fragment.size < neighbour.size and hits_before.all() and hits_after.all()


def _extend_matches(
    candidates: Iterator[_MatchCandidate], num_words: int
) -> Iterator[Match]:
    """Extend each match over its leading and trailing words, even if they only repeat bigrams."""
    merged: list[_MatchCandidate] = []
    for candidate in candidates:
        if merged and _is_continuation(merged[-1], candidate):
            merged[-1] = candidate._replace(
                match=candidate.match._replace(start=merged[-1].match.start)
            )
        elif not (merged and _is_continuation(candidate, merged[-1])):
            merged.append(candidate)
    max_end = num_words
    for match, _, hits in reversed(merged):
        end = match.end
        while end < max_end and hits[end - 1]:
            end += 1
        yield match._replace(end=end)
        max_end = match.start


class LicenseMatcher:
    """Matches texts against licence templates, which are stored sorted by size."""

    def __init__(self, templates: Templates, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = threshold
        # The epsilon avoids pruning a pair that lies exactly on the bound.
        self._size_ratio = (2 - threshold) / threshold + 1e-9
        # Intern words so that each is serialized to the tasks once, even if templates share it.
        variants = [
            (name, frozenset(pairwise(map(sys.intern, normalised_words(text)))))
            for name, texts in templates.items()
            for text in texts
        ]
        self._templates = sorted(variants, key=lambda variant: len(variant[1]))
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        if 0 in self._sizes:
            raise ValueError("A template needs at least two words")
        self._known = frozenset().union(*(bigrams for _, bigrams in variants))

    def matches(self, text: str) -> list[Match]:
        """Return the non-overlapping licence matches in a text, longest first."""
        words = normalised_words(text)
        templates = list(self._admitted(words))
        if not templates:
            return []
        prev_positions = _previous_bigram_positions(words)
        window_iters = (
            self._windows(words, prev_positions, *template) for template in templates
        )
        windows = heapq.merge(
            *window_iters, key=attrgetter("start", "license"), reverse=True
        )
        selected = _select_non_overlapping(windows, len(words))
        return sorted(_extend_matches(selected, len(words)), key=self._precedence)

    def _precedence(self, match: Match) -> tuple:
        """Return a sort key that ranks longer and more similar matches first."""
        return -(match.end - match.start) * match.dice**2, match.license, match.start

    def _admitted(self, words: list[str]) -> Iterator[tuple[str, frozenset]]:
        known_bigrams = self._known.intersection(pairwise(words))
        cutoff_index = bisect_right(self._sizes, len(known_bigrams) * self._size_ratio)
        for name, template in self._templates[:cutoff_index]:
            if len(known_bigrams & template) * self._size_ratio >= len(template):
                yield name, template

    def _windows(
        self,
        words: list[str],
        prev_positions: np.ndarray,
        name: str,
        template: frozenset,
    ) -> Iterator[_CandidateWindows]:
        """Yield all windows that reach the threshold, in descending order of start.

        ``first_seen`` holds each distinct bigram's first position from the window start onwards.
        Dice changes only at those positions, so the work per start is bounded by the template
        size, however repetitive the text is.
        """
        hits = np.fromiter(map(template.__contains__, pairwise(words)), bool)
        starts, size = np.flatnonzero(hits), len(template)
        combined_sizes = (
            size + 1 + np.arange(min(int(size * self._size_ratio), len(hits)))
        )
        first_seen = np.empty(0, int)
        prev_start = len(hits)
        index = len(starts) - 1
        while index >= 0:
            start = int(starts[index])
            first_seen = np.concatenate([np.arange(start, prev_start), first_seen])
            prev_start = start
            first_seen = first_seen[prev_positions[first_seen] < start][
                : len(combined_sizes)
            ]
            is_shared = hits[first_seen]
            denominators = combined_sizes[: len(first_seen)]
            dice = 2 * is_shared.cumsum() / denominators
            is_match = is_shared & (dice >= self._threshold)
            if is_match.any():
                yield _CandidateWindows(
                    name, size, hits, start, first_seen[is_match] + 2, dice[is_match]
                )
                index -= 1
            else:
                # Each start adds at most one shared bigram, so skip one start per missing bigram.
                num_missing = ((self._threshold - dice) * denominators).min() / (
                    2 - self._threshold
                )
                index -= max(1, int(num_missing))


def scan_licenses(
    docs: DataFrame,
    templates: Templates | None = None,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licences anywhere in each row's text, without a shuffle.

    ``templates`` maps a licence name to its variants, both full texts and short notices.
    Returns ``doc_id``, the ``license`` and ``dice`` of the longest match, and all ``matches``
    with zero-based ``start`` and ``end`` offsets in normalised words. Ties are broken by name.

    A text without a match, including null or empty text, has null ``license`` and ``dice`` and
    empty ``matches``. Duplicate rows are preserved.
    """
    matcher = LicenseMatcher(
        read_templates() if templates is None else templates, threshold
    )

    @arrow_udf(from_arrow_type(_MATCHES))
    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.array((matcher.matches(text.as_py()) for text in texts), _MATCHES)

    doc_matches = docs.select(
        col(id_col).alias("doc_id"),
        find_licenses(valid_utf8_text(text_col)).alias("matches"),
    )
    top_match = get("matches", 0)
    return doc_matches.withColumn("main", top_match).select(
        "doc_id", "main.license", "main.dice", "matches"
    )
