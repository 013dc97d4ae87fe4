"""Exact token counting that skips BPE merges for pre-tokens known to be a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import LongType, StructField, StructType

from quarterbook.llm.bpe import (
    ByteLevelBpe,
    FragmentCache,
    split_into_fragments,
    iter_text_blocks,
)
from quarterbook.llm.documents import valid_utf8_text, text_or_empty


def find_single_token_strings(bpe: ByteLevelBpe) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token as a standalone pre-token.

    Vocabulary membership does not guarantee this: a higher-priority merge can prevent a string
    from merging into its own token. Each string is therefore run through the merges once, up front.
    """
    vocabulary = bpe.tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        token
        for token, token_id in vocabulary.items()
        if bpe.merge(token) == [token_id]
    )


class TokenCounter:
    """Counts tokens using a set lookup for single-token pre-tokens and BPE merges for the rest."""

    def __init__(self, bpe: ByteLevelBpe):
        self._bpe = bpe
        self._whole = find_single_token_strings(bpe)
        self._known_counts = FragmentCache(pa.int64())

    def count_block(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        fragments = split_into_fragments(texts)
        counts = self._known_counts.look_up(fragments.distinct, self._count_fragment)
        return np.diff(fragments.totals_before(counts.to_numpy()))

    def _count_fragment(self, fragment: str) -> int:
        if self._bpe.has_special(fragment):
            return len(self._bpe.encode(fragment))
        count = 0
        for pre_token in self._bpe.pre_tokens(fragment):
            count += 1 if pre_token in self._whole else len(self._bpe.merge(pre_token))
        return count


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for every row, without a shuffle.

    Counts match the ``tokenizers`` library on the full text, with no special tokens added. The
    broadcast depends only on the vocabulary. A null or empty text has zero bytes and zero tokens,
    and duplicate rows are preserved.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(ByteLevelBpe(tokenizer_path))
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            counts = pa.array(counter.value.count_block(block["text"]))
            yield block.drop_columns("text").append_column("n_tokens", counts)

    texts = docs.select(
        col(id_col).alias("doc_id"),
        octet_length(text_or_empty(text_col)).cast("bigint").alias("n_bytes"),
        valid_utf8_text(text_col).alias("text"),
    )
    schema = StructType(
        [*texts.drop("text").schema, StructField("n_tokens", LongType())]
    )
    return texts.mapInArrow(add_token_counts, schema)
