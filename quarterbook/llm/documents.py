"""Helpers to extract document keys and text, and to filter full rows by an operator's results."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from quarterbook.operators.joins import broadcast_if_small, join_skewed
from quarterbook.scratch import materialize


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def valid_utf8_text(text_col: str) -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, as Python requires."""
    return make_valid_utf8(text_or_empty(text_col))


def doc_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a document key that tolerates null or duplicate ids."""
    return [
        col(id_col).alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def doc_join_key() -> Column:
    """Combine the :func:`doc_key_columns` into a single null-safe join ``key``."""
    return struct("doc_id", "text_hash").alias("key")


def row_order(df: DataFrame) -> Column:
    """Return a sort key for a Parquet table's write order, falling back to partition order.

    Spark reads the largest files first, so reading a sorted table does not preserve its order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    # Part numbers can exceed their five-digit padding, so sort by file name length first.
    name = metadata["file_name"]
    return struct(
        length(name).alias("digits"), name.alias("file"), metadata["row_index"]
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small, to avoid shuffling text."""
    return broadcast_if_small(materialize(df))


def select_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``key`` and full ``row`` of each kept document, deduplicated by key.

    ``keep_flags`` has the :func:`doc_key_columns` and a ``kept`` flag for every row of ``docs``.
    Among rows with the same id and text, an arbitrary one is kept. The lookup table holds only
    rejected and duplicated documents, so the join is small when the corpus is clean.
    """
    key_stats = keep_flags.groupBy(doc_join_key()).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    rejected_or_duplicated = materialize_lookup(key_stats.filter("NOT kept OR n > 1"))
    key = struct(*doc_key_columns(id_col, text_col))
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    unique_docs = join_skewed(keyed_docs, rejected_or_duplicated, ["key"], "left_anti")
    duplicates = join_skewed(
        keyed_docs, rejected_or_duplicated.filter("kept"), ["key"], "left_semi"
    )
    return unique_docs.unionByName(duplicates.dropDuplicates(["key"]))
