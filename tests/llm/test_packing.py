"""Tests for sequence packing: pattern selection and the text-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import jobs
from quarterbook.llm.bin_slack import find_min_slack_fill, generate_packing_patterns
from quarterbook.llm.bpe import resolve_tokenizer_path
from quarterbook.llm.documents import row_order
from quarterbook.llm.packing import (
    assemble_sequences,
    pack_in_order,
    pack_chunks,
    tokenize_and_chunk,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    inject_task_failure,
    sample_rows,
)

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    return [(doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows]


def sequence_sizes(packed, capacity):
    """Yield each sequence's token count, asserting contiguous IDs and offsets and no overflow."""
    sequences = defaultdict(list)
    for chunk in packed:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        yield sum(lengths)


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_min_slack_fill_matches_brute_force(histogram, capacity):
    selected = find_min_slack_fill(dict(sorted(histogram.items())), capacity)
    fills = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert sum(selected.elements()) == max(
        total for total in map(sum, fills) if total <= capacity
    )
    assert selected <= Counter(histogram)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_bounded_number_of_patterns_covers_all_chunks(histogram):
    packed_counts = Counter()
    patterns = list(generate_packing_patterns(histogram, 64))
    for pattern, num_sequences in patterns:
        assert sum(pattern.elements()) <= 64
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 64


def test_patterns_fill_sequences_where_best_fit_leaves_slack():
    assert list(generate_packing_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_packs_sample_data_losslessly_with_little_padding(spark, sample_dir):
    packed = jobs.packed_pieces(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(chunk_ids),
            zlib.crc32(np.array(chunk_ids, "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in reference_token_ids(
            sample_rows(sample_dir, "documents", "doc_id", "text")
        )
        for start in range(0, len(ids), 2048)
        if (chunk_ids := ids[start : start + 2048])
    ]
    assert sorted(chunk[:5] for chunk in packed) == sorted(expected)
    sizes = list(sequence_sizes(packed, 2048))
    assert sum(sizes) > 0.995 * 2048 * len(sizes)


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs = inject_task_failure(make_documents(spark, EDGE_CASE_ROWS))
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    sequences = assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs, path, 1, 100), 100), 7, 100
    )
    chunks = []
    for _, num_tokens, offsets, content in sequences.collect():
        ids = np.frombuffer(content, "<u4").tolist()
        assert ids[num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
        chunks += [
            ids[start:end] for start, end in zip(offsets, [*offsets[1:], num_tokens])
        ]
    encoded_docs = [ids for _, ids in reference_token_ids(EDGE_CASE_ROWS)]
    expected = [
        ids[start : start + 100]
        for ids in encoded_docs
        for start in range(0, len(ids), 100)
    ]
    assert sorted(chunks) == sorted(expected)
    assert jobs.build_packing_layout(make_documents(spark, [])).collect() == []


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_on_a_cluster):
    chunks = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 11, id % 32 + 1) AS length"
    )
    packed = pack_chunks(chunks, 32)
    assert set(sorted(sequence_sizes(packed.collect(), 32))[-1000:]) == {32}
    assert collect_tuples(pack_chunks(chunks.repartition(3), 32)) == collect_tuples(
        packed
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    chunks = spark.createDataFrame([(length,)], "length int")
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(chunks, 8)
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_in_order(chunks, ["length"], 8)


def test_ordered_packing_preserves_phases_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    chunks = spark.range(6000).selectExpr(
        "id AS position",
        "if(id % 3 = 0, 5, id % 20 + 1) AS length",
        "-1 AS phase",
        "-1 AS offset",
    )
    packed = pack_in_order(chunks, ["position"], 32, 500).collect()
    sizes = list(sequence_sizes(packed, 32))
    assert sum(sizes) > 0.99 * 32 * len(sizes)
    training_order = [
        chunk.position for chunk in sorted(packed, key=lambda chunk: chunk.sequence_id)
    ]
    assert sorted(training_order) == list(range(6000))
    assert [position // 500 for position in training_order] == [
        i // 500 for i in range(6000)
    ]
    assert collect_tuples(
        pack_in_order(chunks.repartition(3), ["position"], 32, 500)
    ) == sorted(packed)


def test_row_order_preserves_sort_order_regardless_of_file_sizes(spark, tmp_path):
    sorted_df = spark.range(0, 600, 1, 12).selectExpr(
        "id", "sequence(0, id) AS _metadata"
    )
    sorted_df.write.parquet(str(tmp_path / "sorted"))
    for df in (sorted_df, spark.read.parquet(str(tmp_path / "sorted"))):
        ordered_rows = collect_tuples(df.select(row_order(df), "id"))
        assert [row_id for _, row_id in ordered_rows] == list(range(600))


def test_sequences_follow_stored_document_order(spark, tmp_path):
    positions = spark.range(0, 40, 1, 4)
    full_length_docs = positions.selectExpr(
        "id * 7 % 10 AS doc_id", "repeat('a ', 2047) AS text"
    )
    full_length_docs.write.parquet(str(tmp_path / "mix"))
    packed = jobs.build_ordered_packing_layout(
        spark.read.parquet(str(tmp_path / "mix"))
    )
    assert collect_tuples(packed, "sequence_id", "doc_id") == [
        (i, i * 7 % 10) for i in range(40)
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_ordered_and_unordered_packing_produce_same_chunks(spark, rows):
    ordered = jobs.build_ordered_packing_layout(
        inject_task_failure(make_documents(spark, rows))
    )
    unordered = jobs.build_packing_layout(make_documents(spark, rows))
    assert ordered.dtypes == unordered.dtypes
    assert collect_tuples(ordered, *unordered.columns[:5]) == collect_tuples(
        unordered, *unordered.columns[:5]
    )
    assert sorted(sequence_sizes(ordered.collect(), 2048)) == sorted(
        sequence_sizes(unordered.collect(), 2048)
    )
