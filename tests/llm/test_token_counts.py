"""Tests for block-wise BPE and token counts against full-text encoding with `tokenizers`."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quarterbook.llm import bpe, jobs
from quarterbook.llm.bpe import ByteLevelBpe, iter_text_blocks, resolve_tokenizer_path
from quarterbook.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, sample_rows

EDGE_CASE_CHARS = [*" \n\t\x1c\x85\xa0\u1680\u2003\u3000\u0301.,'sS1İΣßé×言😀"]
EDGE_CASE_CHARS += ["  ", ".\n", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=20
).map("".join)


@cache
def loaded(name):
    return ByteLevelBpe(resolve_tokenizer_path(name))


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]


def assert_same_ids(name, texts):
    ids, offsets = loaded(name).encode_block(pa.array(["skipped", *texts]).slice(1))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == loaded(name).encode(text)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_block_encoding_matches_per_text_encoding(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_block_encoding_handles_common_unicode_scripts(name):
    assert_same_ids(
        name, [f"a{c}b  {c} {c}. \n {c}.\n{c}" for c in map(chr, range(0x3100))]
    )


def test_single_token_strings_exclude_unreachable_vocabulary_entries(tmp_path):
    vocabulary = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    tiny_bpe = ByteLevelBpe(str(tmp_path / "tiny.json"))
    assert set(vocabulary) - find_single_token_strings(tiny_bpe) == {"abc"}
    assert TokenCounter(tiny_bpe).count_block(pa.array(["abc", "ab"])).tolist() == [
        2,
        1,
    ]


def test_counter_skips_merging_single_token_strings(monkeypatch):
    tokenizer = loaded(jobs.COUNTING_TOKENIZER)
    calls = []
    counter = TokenCounter(tokenizer)
    merge = tokenizer.merge
    monkeypatch.setattr(
        tokenizer,
        "merge",
        lambda pre_token: calls.append(pre_token) or merge(pre_token),
    )
    counter.count_block(pa.array(["The house, the zxqv and the zxqv."]))
    assert calls == ["Ġzxqv"]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, "?")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        ByteLevelBpe(str(tmp_path / "words.json"))


def test_blocks_contain_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 10)
    texts = ["", "a" * 35, "", "bb", "ccccccccc", "d", ""]
    batch = pa.record_batch({"text": texts})
    blocks = [block["text"].to_pylist() for block in iter_text_blocks([batch])]
    assert len(blocks) > 1 and all(blocks) and sum(blocks, []) == texts


def test_count_tokens_handles_edge_cases(spark):
    path = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    result = count_tokens(make_documents(spark, EDGE_CASE_ROWS), path)
    assert collect_tuples(result) == sort_rows(reference_token_counts(EDGE_CASE_ROWS))
    assert "Exchange" not in physical_plan(result)
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_token_counts_match_reference_on_sample_data(spark, sample_dir):
    counts = reference_token_counts(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = sorted((*row, row[2] > 512) for row in counts)
    assert collect_tuples(jobs.document_token_counts(spark, sample_dir)) == expected


def test_cache_enforces_fragment_length_and_total_size_limits(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 100)
    length_cache = bpe.FragmentCache(pa.int64())
    cache_misses = []

    def compute_length(fragment):
        cache_misses.append(fragment)
        return len(fragment)

    long_fragment = "言" * 22
    overflow_fragments = ["c" * size for size in range(1, 20)]
    for block in (
        ["a", long_fragment, "bb"],
        [*overflow_fragments, "bb"],
        [],
        ["bb", long_fragment, "a", "c"],
    ):
        result = length_cache.look_up(pa.array(block, pa.string()), compute_length)
        assert result.to_pylist() == list(map(len, block))
    assert cache_misses == [
        "a",
        long_fragment,
        "bb",
        *overflow_fragments,
        long_fragment,
        "c",
    ]
