"""Detect toxic passages as the maximal scoring segments of a text's per-word log-odds.

Toxic words score above zero and ordinary ones slightly below, so a passage is detected regardless
of how much clean text surrounds it. Its significance follows the extreme-value distribution of
Karlin and Altschul (1990): ``n`` clean words are expected to contain ``rate * n * exp(-decay * s)``
segments scoring at least ``s`` by chance. ``toxicity_training`` fits the model.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from quarterbook.llm.documents import valid_utf8_text
from quarterbook.llm.segments import Segment, find_maximal_segments

WORD = re.compile(r"\w+")
STEM_LENGTHS = (7, 6, 5, 4, 3)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def candidate_stems(word: str) -> list[str]:
    """Return fallback stems, longest first, for an out-of-vocabulary word or inflection."""
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)]


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds of informative words and stems, with ``other`` as the default."""

    log_odds: dict[str, float]
    other: float

    def word_score(self, word: str) -> float:
        """Return the log-odds of a word, ignoring case."""
        word = word.lower()
        if word[: STEM_LENGTHS[-1]] not in self._openings:
            return self.other
        matches = (
            token for token in (word, *candidate_stems(word)) if token in self.log_odds
        )
        return self.log_odds.get(next(matches, None), self.other)

    @cached_property
    def _openings(self) -> set[str]:
        return {token[: STEM_LENGTHS[-1]] for token in self.log_odds}

    def scan(self, texts: Iterable[str]) -> Iterator[tuple[str, int, list[Segment]]]:
        """Yield each text with its word count and all its maximal segments."""
        for text in texts:
            scores = np.fromiter(map(self.word_score, WORD.findall(text)), float)
            yield text, len(scores), find_maximal_segments(scores)


@dataclass(frozen=True)
class SegmentNullModel:
    """Null distribution of segment scores in clean text, with a p-value threshold."""

    rate: float
    decay: float
    significance: float

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log p-value of a segment score in ``num_words`` clean words."""
        log_expected = math.log(self.rate * num_words) - self.decay * score
        p_value = -math.expm1(-math.exp(log_expected))
        return -math.log(p_value) if p_value else -log_expected

    def is_significant(self, surprisal: float) -> bool:
        """Return whether a surprisal (negative log p-value) meets the significance threshold."""
        return surprisal >= -math.log(self.significance)

    def evidence(self, scores: Sequence[float], num_words: int) -> float:
        """Sum the surprisals of the top-scoring segment and all other significant segments."""
        surprisals = sorted(
            (self.surprise(score, num_words) for score in scores), reverse=True
        )
        return sum(surprisals[:1]) + sum(filter(self.is_significant, surprisals[1:]))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null model on clean text, and a logistic mapping from evidence to a score."""

    lexicon: Lexicon
    chance: SegmentNullModel
    intercept: float
    slope: float

    def judge(self, texts: Iterable[str]) -> Iterator[tuple[float, list[tuple]]]:
        """Yield the toxicity score and significant passages of each text."""
        for text, num_words, segments in self.lexicon.scan(texts):
            evidence = self.chance.evidence(
                [segment.score for segment in segments], num_words
            )
            score = (1 + math.tanh((self.intercept + self.slope * evidence) / 2)) / 2
            yield score, list(self._passages(text, num_words, segments))

    def _passages(
        self, text: str, num_words: int, segments: list[Segment]
    ) -> Iterator[tuple]:
        spans = []
        for start, end, log_odds in segments:
            surprisal = self.chance.surprise(log_odds, num_words)
            if self.chance.is_significant(surprisal):
                spans = spans or [word.span() for word in WORD.finditer(text)]
                yield spans[start][0], spans[end - 1][1], log_odds, math.exp(-surprisal)


def _predict_toxicity(model: ToxicityModel, text_col: str) -> Column:
    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.judge(text.as_py() for text in texts), _PREDICTION_TYPE)

    return predict(valid_utf8_text(text_col))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``passages`` for every row.

    Each passage has 0-based ``start`` and ``end`` character offsets, ``log_odds`` and a
    ``p_value``. Full texts are scanned in linear time, without a shuffle. A null or empty text
    gets the same score as a text without toxic words. Duplicate rows are preserved.
    """
    scored = docs.select(
        col(id_col).alias("doc_id"), _predict_toxicity(model, text_col).alias("found")
    )
    return scored.select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows, with all their columns, whose text scores below ``threshold``."""
    return docs.where(_predict_toxicity(model, text_col)["score"] < threshold)
