"""Train a :class:`~quarterbook.llm.toxicity.ToxicityModel` from document-level labels.

Examples are split into folds. One lexicon is trained on all examples, and each fold is scored by
a lexicon trained without it. Calibration therefore uses scores on unseen text, as at inference.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.llm.documents import valid_utf8_text
from quarterbook.llm.simhash import shingle_hashes
from quarterbook.llm.toxicity import (
    STEM_LENGTHS,
    WORD,
    SegmentNullModel,
    Lexicon,
    ToxicityModel,
    candidate_stems,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import materialize

NUM_FOLDS = 4
# Lexicon n holds out fold n, so the last lexicon is trained on all folds.
_LEXICON_IDS = range(NUM_FOLDS + 1)
_CLASS_LABELS = ("toxic", "clean")

# Minimum Jaccard similarity of word bigrams for two examples to count as near-duplicates.
MIN_COPY_SIMILARITY = 0.5
# A token is discriminative if it passes a G-test at about p = 0.0001 and is several times more
# likely in toxic text. The rest would only add noise, so they are pooled into one "other" token.
MIN_G_STATISTIC = 15.0
MIN_ODDS_RATIO = 4.0
# Pseudo-counts per token for the Dirichlet prior, which is centred on a word's longest
# discriminative stem, falling back to the corpus rate.
PRIOR_COUNTS = 2.0
# Cap on the number of documents that a single word contributes to the counts of its stems.
MAX_TEXTS_PER_WORD = 2
# Neutral words need a minimum penalty, or a toxic segment would never end.
MIN_WORD_COST = 0.005
# Prior intercept and slope for the logistic calibration, and the L2 penalty toward them.
CALIBRATION_PRIOR = (-4.0, 0.5)
CALIBRATION_PRIOR_WEIGHT = 0.1

_MIN_HASH_FACTORS = np.random.default_rng(0).integers(
    0, 1 << 64, (4, 2), np.uint64
) | np.uint64(1)
_SEGMENT_SCORES_SCHEMA = pa.schema(
    {"toxic": pa.bool_(), "words": pa.int64(), "scores": pa.list_(pa.float64())}
)


def _minhash_band_keys(text: Column) -> Column:
    """Compute LSH band keys of two MinHashes each. Near-duplicates likely share at least one."""

    def compute_band_keys(content: bytes) -> list[int]:
        hashes = shingle_hashes(content, 2)
        if not len(hashes):
            return [0] * len(_MIN_HASH_FACTORS)
        return [
            int((hashes * a).min() ^ (hashes * b).min()) >> 1
            for a, b in _MIN_HASH_FACTORS
        ]

    @arrow_udf("array<bigint>")
    def band_keys_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_band_keys(text.as_py()) for text in texts), pa.list_(pa.int64())
        )

    return band_keys_udf(text.cast("binary"))


def _is_near_duplicate(text: Column, other_text: Column) -> Column:
    def is_similar(*contents: bytes) -> bool:
        if contents[0] == contents[1]:
            return True
        left, right = (set(shingle_hashes(content, 2).tolist()) for content in contents)
        return len(left & right) >= MIN_COPY_SIMILARITY * len(left | right)

    @arrow_udf("boolean")
    def is_similar_udf(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(texts, other_texts)
        return pa.array(
            (is_similar(a.as_py(), b.as_py()) for a, b in pairs), pa.bool_()
        )

    return is_similar_udf(text.cast("binary"), other_text.cast("binary"))


def _find_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of near-duplicates of the lowest-id example in each LSH bucket."""
    # Add a hash of all keys as an extra band, so duplicates are still compared when an unrelated
    # document has the lowest id in each of their other buckets.
    keys = posexplode(array_append("keys", xxhash64("keys"))).alias("band", "key")
    banded = examples.select("doc_id", "toxic", keys)
    bucket_cols = ["toxic", "band", "key"]
    buckets = banded.groupBy(bucket_cols).agg(
        F.min("doc_id").alias("elder"), count("*").alias("n")
    )
    members = join_skewed(banded, buckets.where("n > 1"), bucket_cols).where(
        "doc_id != elder"
    )
    candidates = materialize(members.select("doc_id", "elder").distinct())
    candidate_texts = examples.select("doc_id", "text").join(
        broadcast(candidates), "doc_id"
    )
    canonical_texts = examples.selectExpr("doc_id AS elder", "text AS elder_text").join(
        broadcast(candidates.select("elder")), "elder", "left_semi"
    )
    pairs = join_skewed(candidate_texts, canonical_texts, ["elder"])
    return pairs.where(_is_near_duplicate(col("text"), col("elder_text"))).select(
        "doc_id"
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample examples, assign a ``fold`` and drop near-duplicates, which would bias word counts."""
    matched_labels = labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    strata = (matched_labels.where(col("toxic") == toxic) for toxic in (True, False))
    samples = (
        df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_per_label) for df in strata
    )
    examples = materialize(
        texts.join(broadcast(reduce(DataFrame.union, samples)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("keys", _minhash_band_keys(col("text")))
        .withColumn("fold", pmod(F.hash("text"), lit(NUM_FOLDS)))
    )
    duplicate_ids = broadcast(materialize(_find_duplicate_ids(examples)))
    return examples.join(duplicate_ids, "doc_id", "left_anti").select(
        "fold", "toxic", "text"
    )


def _texts_by_class(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, list[str]]]:
    for fold in range(NUM_FOLDS):
        for toxic in (True, False):
            mask = pc.and_(
                pc.equal(batch["fold"], fold), pc.equal(batch["toxic"], toxic)
            )
            if texts := batch["text"].filter(mask).to_pylist():
                yield fold, toxic, texts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each word, per batch, fold and class."""
    for batch in batches:
        for fold, toxic, texts in _texts_by_class(batch):
            counts = Counter()
            for text in texts:
                counts.update(set(map(str.lower, WORD.findall(text))))
            if counts:
                columns = {"fold": [fold] * len(counts), "toxic": [toxic] * len(counts)}
                yield pa.record_batch(
                    columns | {"token": list(counts), "n": list(counts.values())}
                )


def _document_frequencies(sample: DataFrame) -> DataFrame:
    """Return each word's ``toxic`` and ``clean`` document counts, as arrays indexed by lexicon."""
    counts = sample.mapInArrow(
        _count_tokens, "fold bigint, toxic boolean, token string, n bigint"
    )

    def sum_per_lexicon(in_class: Column) -> Column:
        terms = (
            when(in_class & (col("fold") != n), col("n")).otherwise(0)
            for n in _LEXICON_IDS
        )
        return array(*map(F.sum, terms))

    return materialize(
        counts.groupBy("token").agg(
            sum_per_lexicon(col("toxic")).alias("toxic"),
            sum_per_lexicon(~col("toxic")).alias("clean"),
        )
    )


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each word into one row per ``stem``, matching :func:`candidate_stems`."""
    lengths = words.withColumn("letters", explode(lit(list(STEM_LENGTHS))))
    stem = concat(F.left("token", "letters"), lit("*")).alias("stem")
    return lengths.where(col("letters") < length("token")).select(*words.columns, stem)


def _stem_counts(words: DataFrame) -> DataFrame:
    """Sum word counts by stem, capping each word's contribution so that none dominates."""

    def capped_sum(label: str, lexicon_id: int) -> Column:
        doc_count = col("toxic")[lexicon_id] + col("clean")[lexicon_id]
        scaled = (
            col(label)[lexicon_id]
            * MAX_TEXTS_PER_WORD
            / greatest(doc_count, lit(MAX_TEXTS_PER_WORD))
        )
        return F.round(F.sum(scaled), 6)

    sums = (
        array(*(capped_sum(label, n) for n in _LEXICON_IDS)).alias(label)
        for label in _CLASS_LABELS
    )
    return _explode_stems(words).groupBy(col("stem").alias("token")).agg(*sums)


def _explode_by_lexicon(counts: DataFrame, *extra_cols: str) -> DataFrame:
    pairs = posexplode(arrays_zip(*_CLASS_LABELS)).alias("lexicon", "texts")
    return counts.select("token", pairs, *extra_cols).select(
        "lexicon", "token", "texts.*", *extra_cols
    )


def _select_discriminative_tokens(
    words: DataFrame, toxic_shares: list[float], max_tokens: int
) -> list[Row]:
    """Select words and stems that indicate toxicity, plus even neutral words with those stems."""
    toxic = col("toxic")
    clean = col("clean")
    share = lit(toxic_shares)[col("lexicon")]

    def deviance(observed: Column, expected_share: Column) -> Column:
        ratio = try_divide(observed, (toxic + clean) * expected_share)
        return coalesce(2 * observed * log(ratio), lit(0.0))

    selected = _explode_by_lexicon(words.union(_stem_counts(words))).where(
        (toxic * (1 - share) >= MIN_ODDS_RATIO * clean * share)
        & (deviance(toxic, share) + deviance(clean, 1 - share) >= MIN_G_STATISTIC)
    )
    sort_keys = (desc("toxic"), desc("clean"), "token", "lexicon")
    limit = max_tokens * len(_LEXICON_IDS)
    selected = materialize(selected.orderBy(*sort_keys).limit(limit))
    stems = broadcast(selected.select("lexicon", col("token").alias("stem")))
    stem_matches = _explode_stems(words).join(stems, "stem", "left_semi")
    stem_words = (
        _explode_by_lexicon(stem_matches, "stem")
        .join(stems, ["lexicon", "stem"])
        .drop("stem")
    )
    return (
        selected.unionByName(stem_words)
        .distinct()
        .orderBy(*sort_keys)
        .limit(limit)
        .collect()
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _build_lexicon(tokens: list[Row], toxic_total: int, clean_total: int) -> Lexicon:
    base_rate = toxic_total / (toxic_total + clean_total)

    def smoothed_rate(row: Row, prior_rate: float) -> float:
        return (row.toxic + PRIOR_COUNTS * prior_rate) / (
            row.toxic + row.clean + PRIOR_COUNTS
        )

    rates = {
        row.token: smoothed_rate(row, base_rate)
        for row in tokens
        if row.token.endswith("*")
    }
    words = [row for row in tokens if row.token not in rates]
    for word in words:
        stem_rates = (
            rates[stem] for stem in candidate_stems(word.token) if stem in rates
        )
        rates[word.token] = smoothed_rate(word, next(stem_rates, base_rate))
    toxic_others = toxic_total - sum(word.toxic for word in words)
    clean_others = clean_total - sum(word.clean for word in words)
    other_log_odds = min(
        math.log(toxic_others / clean_others) - _logit(base_rate), -MIN_WORD_COST
    )
    log_odds = {
        token: _logit(rate) - _logit(base_rate) for token, rate in rates.items()
    }
    neutral = (
        token for token, value in log_odds.items() if value < math.log(MIN_ODDS_RATIO)
    )
    return Lexicon(log_odds | dict.fromkeys(neutral, other_log_odds), other_log_odds)


def _train_lexicons(sample: DataFrame, max_tokens: int) -> list[Lexicon]:
    counts = _document_frequencies(sample)
    sums = _explode_by_lexicon(counts).groupBy("lexicon").sum(*_CLASS_LABELS)
    totals_by_id = {
        lexicon: (toxic + 1, clean + 1) for lexicon, toxic, clean in sums.collect()
    }
    totals = [totals_by_id.get(lexicon, (1, 1)) for lexicon in _LEXICON_IDS]
    toxic_shares = [toxic / (toxic + clean) for toxic, clean in totals]
    tokens = _select_discriminative_tokens(counts, toxic_shares, max_tokens)
    return [
        _build_lexicon([row for row in tokens if row.lexicon == n], *totals[n])
        for n in _LEXICON_IDS
    ]


def _score_out_of_fold(sample: DataFrame, lexicons: list[Lexicon]) -> list[Row]:
    """Return ``toxic``, ``words`` and the out-of-fold segment ``scores`` for each example."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, toxic, texts in _texts_by_class(batch):
                _, word_counts, doc_segments = zip(*lexicons[fold].scan(texts))
                scores = [
                    [segment.score for segment in segments] for segments in doc_segments
                ]
                yield pa.record_batch(
                    [[toxic] * len(texts), list(word_counts), scores],
                    schema=_SEGMENT_SCORES_SCHEMA,
                )

    return sorted(
        sample.mapInArrow(
            score_batches, from_arrow_schema(_SEGMENT_SCORES_SCHEMA)
        ).collect()
    )


def _fit_null_model(clean_examples: list[Row], significance: float) -> SegmentNullModel:
    """Fit the null model by maximum likelihood.

    One pseudo-segment of score 1 is added, because the theoretical decay rate of log-odds is 1.
    """
    scores = [1.0, *(score for example in clean_examples for score in example.scores)]
    word_count = 1 + sum(example.words for example in clean_examples)
    return SegmentNullModel(
        len(scores) / word_count, len(scores) / sum(scores), significance
    )


def _fit_calibration(evidence: list[float], labels: list[bool]) -> list[float]:
    """Fit a logistic regression using Newton's method with a backtracking line search."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    targets, coefs = np.array(labels, float), np.array(CALIBRATION_PRIOR)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        prior_diff = candidate - CALIBRATION_PRIOR
        log_loss = np.logaddexp(0, logits).sum() - targets @ logits
        return log_loss + CALIBRATION_PRIOR_WEIGHT * prior_diff @ prior_diff / 2

    for _ in range(25):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - targets) + CALIBRATION_PRIOR_WEIGHT * (
            coefs - CALIBRATION_PRIOR
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + CALIBRATION_PRIOR_WEIGHT * np.eye(2)
        step, current_loss = np.linalg.solve(hessian, gradient), loss(coefs)
        candidates = (coefs - step / 2**halvings for halvings in range(20))
        coefs = next(
            (trial for trial in candidates if loss(trial) <= current_loss), coefs
        )
    return coefs.tolist()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 20_000,
    max_tokens: int = 100_000,
    significance: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents that ``labels`` marks 1 (toxic) or 0 (clean).

    The sample is limited to the ``examples_per_label`` ids with the lowest hash for each label.
    Scores are calibrated to the sample's class balance. The lexicon is shipped to every task and
    is capped at about ``max_tokens`` words and stems. A segment is reported if its p-value is at
    most ``significance``.

    Null labels and null ids are ignored. An id with both labels is treated as toxic, and an id
    with several texts uses the one that sorts first. Without examples of both classes, the
    lexicon has no toxic words and the model scores every text low.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), valid_utf8_text(text_col).alias("text")
    )
    raw_labels = labels.select(id_col, col(label_col).cast("int")).toDF(
        "doc_id", "label"
    )
    doc_labels = (
        raw_labels.dropna().groupBy("doc_id").agg((F.max("label") > 0).alias("toxic"))
    )
    sample = _sample_training_examples(texts, doc_labels, examples_per_label)
    lexicons = _train_lexicons(sample, max_tokens)
    examples = _score_out_of_fold(sample, lexicons) if lexicons[-1].log_odds else []
    null_model = _fit_null_model(
        [example for example in examples if not example.toxic], significance
    )
    evidence = [
        null_model.evidence(example.scores, example.words) for example in examples
    ]
    coefs = _fit_calibration(evidence, [example.toxic for example in examples])
    return ToxicityModel(lexicons[-1], null_model, *coefs)
