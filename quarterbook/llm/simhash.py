"""Near-duplicate detection using SimHash fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from quarterbook.llm.documents import (
    doc_key_columns,
    select_kept_documents,
    text_or_empty,
)
from quarterbook.llm.popcount_join import find_spanning_edges
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import materialize

SEED = 42
_VOTE_BATCH_SIZE = 1 << 16


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of every shingle of ``shingle_size`` words.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined by spaces. A text with
    fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return np.empty(0, "<u8")
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces[shingle_size - 1 :], len(normalized))
    spans = zip(memoryview(starts), memoryview(ends))
    return np.fromiter(
        (xxh64_intdigest(normalized[start:end], SEED) for start, end in spans), "<u8"
    )


def _majority_bits(hashes: np.ndarray) -> int:
    """Return the bits set in more than half of the hashes, as a signed 64-bit integer."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def simhash_fingerprint(text: Column, shingle_size: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text. A text without words has fingerprint zero."""
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes(text.as_py(), shingle_size) for text in texts)
        return pa.array(map(_majority_bits, hashes), pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    For every input row, returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest
    id), ``group_size``, ``kept`` (whether the row has that id) and ``text_hash``. No matching pair
    is missed. Texts are read once and never shuffled, and fingerprints are deduplicated before the
    search.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    each counted and returned. ``component_id`` is null only if every id in the group is null.
    """
    fingerprint = simhash_fingerprint(text_or_empty(text_col), shingle_size).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        docs.select(*doc_key_columns(id_col, text_col), fingerprint)
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    # Materialize the edges; otherwise each task would run two Python workers, which stay resident.
    edges = materialize(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    components = connected_components(edges)
    membership = distinct.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint",
        "first",
        "n",
        coalesce("component", "fingerprint").alias("component"),
    )
    groups = membership.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("group_size")
    )
    labels = join_skewed(membership, groups, ["component"])
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return join_skewed(fingerprinted, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "group_size", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicates`."""
    labels = find_near_duplicates(docs, shingle_size, max_distance, id_col, text_col)
    return select_kept_documents(docs, labels, id_col, text_col).select("row.*")
