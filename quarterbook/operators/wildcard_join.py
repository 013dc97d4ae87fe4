"""Wildcard matching of search terms against texts, using an n-gram index to avoid a cross join.

A text can only match a term if it contains all of the term's literal n-grams. Each term is
therefore joined to the texts on its rarest n-gram, and only those candidates are tested against
the full pattern. Wildcard-only terms just require a minimum text length.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    regexp_replace,
    repeat,
    rlike,
    sequence,
    split,
    substr,
    transform,
    when,
)

from quarterbook.functions.names import lowercase_ascii, search_pattern
from quarterbook.operators.joins import join_many_to_many, join_skewed
from quarterbook.operators.ranking import first_per_key
from quarterbook.scratch import checkpoint

NGRAM_SIZES = (1, 2, 3, 4, 6, 8)


def matches_term(term: Column, columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` contains a match for the search term."""
    pattern = search_pattern(term)
    return reduce(or_, (rlike(name, pattern) for name in columns))


def normalize_term(term: Column) -> Column:
    """Normalize a term by lowercasing ASCII letters and removing redundant ``%`` wildcards."""
    collapsed = regexp_replace(lowercase_ascii(term), "%(?=_*+%)", "")
    # At either end of the term, only the number of ``_`` wildcards matters.
    return regexp_replace(collapsed, r"\A(_*+)%|%(?=_*+\z)", "$1")


def _explode_ngrams(df: DataFrame, id_column: str) -> DataFrame:
    """Explode ``text`` into n-grams of length ``size``, each paired with ``id_column``."""
    last_start = F.length("text") - col("size") + 1
    starts = when(last_start > 0, sequence(lit(1), last_start))
    ngram = substr("text", "start", "size").alias("gram")
    return df.withColumn("start", explode(starts)).select(id_column, ngram)


def _extract_term_ngrams(terms: DataFrame) -> DataFrame:
    """Extract each term's n-grams, using the largest size that fits its longest literal segment."""
    split_terms = terms.select(
        "term", split(lowercase_ascii(col("term")), "[%_]+").alias("literals")
    )
    max_length = array_max(transform("literals", lambda literal: F.length(literal)))
    ngram_size = array_max(
        F.filter(lit(list(NGRAM_SIZES)), lambda size: size <= max_length)
    )
    literals = split_terms.withColumn("size", ngram_size).withColumn(
        "text", explode("literals")
    )
    return _explode_ngrams(literals, "term").distinct()


def _build_ngram_index(
    df: DataFrame, key: str, columns: Sequence[str], term_ngrams: DataFrame
) -> DataFrame:
    """Build an inverted index from n-gram to row key, limited to the n-grams in ``term_ngrams``."""
    sizes_in_use = term_ngrams.agg(collect_set(F.length("gram"))).scalar()
    texts = df.select(key, lowercase_ascii(concat_ws("%", *columns)).alias("text"))
    ngrams = _explode_ngrams(texts.withColumn("size", explode(sizes_in_use)), key)
    return join_skewed(
        ngrams, term_ngrams.select("gram").distinct(), ["gram"], "left_semi"
    ).distinct()


def _match_wildcard_only_terms(
    terms: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Match wildcard-only terms by text length, which requires no join."""
    wildcard_terms = terms.filter(col("term").rlike(r"\A_*+\z"))
    term_lengths = wildcard_terms.agg(collect_set(F.length("term"))).scalar()
    max_length = greatest(lit(0), *map(F.length, columns))
    matching_lengths = F.filter("lengths", lambda length: length <= max_length)
    matches = df.withColumn("lengths", term_lengths).withColumn(
        "length", explode(matching_lengths)
    )
    return matches.select(repeat(lit("_"), "length").alias("term"), *df.columns)


def wildcard_join(
    terms: DataFrame, df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join each term to every row that matches it in any of ``columns``.

    Terms must be normalized with :func:`normalize_term`, and ``key`` must be unique in ``df``.
    """
    term_ngrams = checkpoint(_extract_term_ngrams(terms.select("term").distinct()))
    index = checkpoint(_build_ngram_index(df, key, columns, term_ngrams))
    frequencies = index.groupBy("gram").agg(count("*").alias("frequency"))
    # An n-gram found in no row has a null frequency and sorts first, so its term has no candidates.
    with_frequencies = join_skewed(term_ngrams, frequencies, ["gram"], "left")
    rarest_ngrams = first_per_key(with_frequencies, ["term"], ["frequency", "gram"])
    candidates = join_many_to_many(index, rarest_ngrams, "gram").select("term", key)
    matches = join_skewed(candidates, df, [key]).filter(
        matches_term(col("term"), columns)
    )
    return matches.unionByName(_match_wildcard_only_terms(terms, df, columns))
