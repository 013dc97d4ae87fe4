"""Exact deduplication: find candidates with the cuckoo-filter index, then compare their texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, unhex

from quarterbook.llm.digest_index import DigestIndex
from quarterbook.llm.documents import (
    doc_key_columns,
    select_kept_documents,
    materialize_lookup,
    text_or_empty,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import materialize


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, used as its :class:`DigestIndex` key."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents with identical text.

    Returns for every input row ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` (whether the row has that id), ``digest`` and ``text_hash``.

    All digests are inserted into a :class:`DigestIndex`. A document whose digest occurs only once
    is unique. The rest are grouped by digest and full text, so a hash collision cannot merge
    different texts. Partial aggregation means that each task sends a frequent text to that
    comparison only once.

    Null text is treated as empty. Duplicate rows are each counted and returned. A null id is kept
    only if its group has no non-null id.
    """
    text = text_or_empty(text_col)
    hashed_docs = docs.select(
        *doc_key_columns(id_col, text_col),
        hash_fn(text).alias("digest"),
        text.alias("text")
    )
    digests = materialize(hashed_docs.drop("text"))
    index = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    duplicate_digests = materialize_lookup(
        index.keys.filter("copies > 1").select("digest")
    )

    unique_docs = join_skewed(
        digests, duplicate_digests, ["digest"], "left_anti"
    ).withColumns({"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")})
    candidates = materialize(
        join_skewed(hashed_docs, duplicate_digests, ["digest"], "left_semi")
    )
    groups = candidates.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified_docs = join_skewed(candidates, groups, ["digest", "text"]).drop("text")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(verified_docs).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_exact_duplicates` group."""
    keep_flags = find_exact_duplicates(docs, id_col, text_col)
    return select_kept_documents(docs, keep_flags, id_col, text_col).select("row.*")
