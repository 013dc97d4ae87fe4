"""Similarity self-join for words within edit distance 2, using prefix filtering.

One edit removes at most two of a word's bigrams. With bigrams sorted by ascending frequency, the
``k`` rarest shared by two matching words are therefore among the ``k + 4`` rarest of each. Every
``k``-combination of that prefix is a signature. Words are joined on signatures, and edit distance
is computed only for the resulting candidates. There are no false negatives, the signature count is
independent of word length, and common stems have no rare bigrams to generate candidates from.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from quarterbook.operators.joins import join_many_to_many
from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions

MAX_DISTANCE = 2
SIGNATURE_BIGRAMS = 4

_MAX_MISSING_BIGRAMS = 2 * MAX_DISTANCE
_PREFIX_LENGTH = SIGNATURE_BIGRAMS + _MAX_MISSING_BIGRAMS


def _rarest_bigrams(words: DataFrame) -> DataFrame:
    """Return each word's ``rarest`` bigrams in order, padded with tokens shared by all words.

    Also adds a 64-bit ``mask`` in which each of the word's bigrams is hashed to one bit.
    """
    delimited_word = concat(lit("^"), "word", lit("$"))
    bigrams = array_distinct(regexp_extract_all(delimited_word, lit("(?=(..))")))
    word_bigrams = words.select("word", explode(bigrams).alias("bigram"))
    # Safe to broadcast: the alphabet size bounds the number of distinct bigrams.
    with_counts = word_bigrams.join(
        broadcast(word_bigrams.groupBy("bigram").count()), "bigram"
    )
    sorted_bigrams = sort_array(collect_list(struct("count", "bigram")))["bigram"]
    padding = lit([f"#{i}" for i in range(_PREFIX_LENGTH)])
    prefix = F.slice(concat(sorted_bigrams, padding), 1, _PREFIX_LENGTH)
    mask = bit_or(expr("shiftleft(1L, pmod(hash(bigram), 64))"))
    return with_counts.groupBy("word").agg(prefix.alias("rarest"), mask.alias("mask"))


def _passes_bitmask_filter(mask: str, other_mask: str) -> Column:
    """Check whether two words could match. Each bit set only in ``mask`` implies a missing bigram."""
    return (
        bit_count(col(mask).bitwiseAND(bitwise_not(other_mask))) <= _MAX_MISSING_BIGRAMS
    )


def candidate_pairs(words: DataFrame) -> DataFrame:
    """Generate candidate pairs with ``word < other``, one row per shared signature.

    The bitmask filter prunes pairs that cannot match, which is much cheaper than edit distance.
    """
    repartitioned = words.select("word").repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    index_sets = array(
        *(lit(list(c)) for c in combinations(range(_PREFIX_LENGTH), SIGNATURE_BIGRAMS))
    )
    selected_bigrams = (
        col("rarest")[col("choice")[i]] for i in range(SIGNATURE_BIGRAMS)
    )
    signatures = (
        materialize(_rarest_bigrams(repartitioned.distinct()))
        .withColumn("choice", explode(index_sets))
        .select("word", "mask", xxhash64(*selected_bigrams).alias("signature"))
    )
    candidates = join_many_to_many(
        signatures, signatures.toDF("other", "other_mask", "signature"), "signature"
    )
    passes_filter = _passes_bitmask_filter(
        "mask", "other_mask"
    ) & _passes_bitmask_filter("other_mask", "mask")
    return candidates.filter(passes_filter & (col("word") < col("other"))).select(
        "word", "other"
    )


def find_similar_pairs(words: DataFrame) -> DataFrame:
    """Return pairs with ``word < other`` and a Levenshtein ``distance`` of 1 or 2.

    Words must contain only uppercase ASCII letters and digits.
    """
    similar_length = F.abs(length("word") - length("other")) <= MAX_DISTANCE
    distance = levenshtein("word", "other", MAX_DISTANCE)
    matches = candidate_pairs(words).filter(similar_length & (distance > 0))
    return matches.distinct().withColumn("distance", distance)
