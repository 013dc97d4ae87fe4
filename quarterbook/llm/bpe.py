"""Batched byte-level BPE encoding that matches the output of the ``tokenizers`` library.

Encoding texts one at a time spends most of its time on repeated words. This module splits a block
of texts at pre-token boundaries and calls the library only for distinct, uncached fragments.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

BLOCK_BYTES = 2 << 20
CACHE_BYTES = 16 << 20
# Longer fragments rarely repeat and would waste cache space.
MAX_CACHED_FRAGMENT_LENGTH = 64

# Latin, Greek and Cyrillic letters are non-combining, so they can be normalized independently.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x391, 0x482)]))
)

_PROBE_TEXT = "It's  a Trial, of 12 Wörter...\n\n Слова \tΟΔΟΣ, 言葉 é.x camelCase I'll.\nGo.  End "


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(string.ascii_letters.encode())
# Continuation bytes of U+00C0 to U+00FF (lead byte 0xC3), except the non-letters U+00D7 and U+00F7.
_ACCENTED_CONTINUATION_BYTES = _byte_mask(bytes(range(0x80, 0xC0))) & ~_byte_mask(
    "×÷".encode()
)
# Excludes 0xC2 and 0xE1 to 0xE3, the lead bytes of multi-byte whitespace characters.
_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_WORD_START_BYTES = _LETTERS | _byte_mask(string.digits.encode() + _LEAD_BYTES)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Fragments(NamedTuple):
    """Dictionary-encoded text fragments.

    Text ``i`` consists of the ``distinct`` fragments at indices ``order[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray

    def totals_before(self, fragment_values: np.ndarray) -> np.ndarray:
        """Return the prefix sum at each of ``bounds``, given one value per distinct fragment."""
        prefix_sums = np.zeros(len(self.order) + 1, np.int64)
        np.cumsum(fragment_values[self.order], out=prefix_sums[1:])
        return prefix_sums[self.bounds]


class FragmentCache:
    """Size-bounded cache without eviction, since frequent fragments tend to appear early."""

    def __init__(self, value_type: pa.DataType):
        self._type = value_type
        schema = pa.schema({"fragment": pa.string(), "value": value_type})
        self._entries = schema.empty_table()
        self._bytes = 0

    def look_up(self, distinct: pa.Array, compute: Callable[[str], object]) -> pa.Array:
        """Return the value for each distinct fragment, calling ``compute`` on cache misses."""
        indices = pc.index_in(self._entries["fragment"], distinct)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        uncached = distinct.take(miss_indices)
        computed = pa.array(
            map(compute, uncached.to_numpy(zero_copy_only=False)), self._type
        )
        cached = self._entries["value"].filter(indices.is_valid())
        self._remember(pa.table([uncached, computed], schema=self._entries.schema))
        values = pa.concat_arrays([*cached.chunks, computed])
        return values.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(
                pc.binary_length(entries["fragment"]), MAX_CACHED_FRAGMENT_LENGTH
            )
        )
        if cacheable.num_rows and self._bytes + cacheable.nbytes <= CACHE_BYTES:
            self._entries = pa.concat_tables([self._entries, cacheable])
            self._bytes += cacheable.nbytes


def _find_safe_split_points(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield byte offsets that are pre-token boundaries regardless of context.

    These occur before a space that precedes a word, between a Latin letter and a period or comma,
    and at the start of a word that follows a period or comma and a single newline.
    """

    def get_bytes(offsets: np.ndarray) -> np.ndarray:
        return data.take(offsets, mode="clip")

    spaces = np.flatnonzero(data == ord(" "))
    yield spaces[_WORD_START_BYTES[get_bytes(spaces + 1)]]
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    accented = (get_bytes(punct - 2) == 0xC3) & _ACCENTED_CONTINUATION_BYTES[
        get_bytes(punct - 1)
    ]
    yield punct[_LETTERS[get_bytes(punct - 1)] | accented]
    yield punct[
        (get_bytes(punct + 1) == ord("\n")) & _WORD_START_BYTES[get_bytes(punct + 2)]
    ] + 2


def split_into_fragments(texts: pa.Array) -> Fragments:
    """Split texts into fragments that can be encoded independently; most are a single word."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[np.concatenate([text_offsets, *_find_safe_split_points(data)])] = True
    splits = np.flatnonzero(is_split)
    fragments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, *map(pa.py_buffer, (splits, data))
    )
    encoded = fragments.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Fragments(
        distinct, encoded.indices.to_numpy(), splits.searchsorted(text_offsets)
    )


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into similar-sized blocks of up to ``BLOCK_BYTES`` of ``text`` plus one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        target_offsets = np.linspace(0, ends[-1], ends[-1] // BLOCK_BYTES + 2)[:-1]
        starts = np.unique(ends.searchsorted(target_offsets))
        for start, end in zip(starts, [*starts[1:], len(ends)]):
            yield batch.slice(start, end - start)


class ByteLevelBpe:
    """Exposes the individual pipeline steps of a ``tokenizers`` file, which only the driver reads.

    Special tokens in the text are encoded as such, but none are added. Truncation and padding are
    disabled.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._model = self.tokenizer.model
        self._known_ids = FragmentCache(pa.binary())
        error = ValueError(
            f"{path} is not a byte-level BPE tokenizer that works word by word"
        )
        if not isinstance(self._model, BPE) or self.tokenizer.pre_tokenizer is None:
            raise error
        self._spelling = self._letter_spellings()
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).strip()}]+"
        )
        probe = "  ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        if self.encode_block(pa.array([probe]))[0].tolist() != self.encode(probe):
            raise error

    def encode(self, text: str) -> list[int]:
        """Encode a text to token ids using the full ``tokenizers`` pipeline."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def has_special(self, fragment: str) -> bool:
        """Return whether a fragment contains a special token, which only :meth:`encode` handles."""
        return self._special.search(fragment) is not None

    def pre_tokens(self, fragment: str) -> list[str]:
        """Split a fragment into byte-level pre-tokens, which BPE merges independently."""
        if self._plain_word.fullmatch(fragment):
            return [fragment.translate(self._spelling)]
        return self._pre_tokenize(fragment)

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids."""
        return [token.id for token in self._model.tokenize(pre_token)]

    def encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the end offset."""
        fragments = split_into_fragments(texts)
        packed = self._known_ids.look_up(fragments.distinct, self._packed_ids)
        offsets = fragments.totals_before(
            pc.binary_length(packed).to_numpy() // np.uintc().itemsize
        )
        id_buffer = packed.cast(pa.large_binary()).take(fragments.order).buffers()[2]
        return np.frombuffer(id_buffer, np.uintc, offsets[-1]), offsets

    def _packed_ids(self, fragment: str) -> bytes:
        if self._plain_word.fullmatch(fragment):
            return array("I", self.merge(fragment.translate(self._spelling))).tobytes()
        return array("I", self.encode(fragment)).tobytes()

    def _pre_tokenize(self, text: str) -> list[str]:
        if (normalizer := self.tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from each letter, and a leading space, to its byte-level form.

        A word's pre-token is the concatenation of these forms.
        """
        pre_tokens = {
            ord(letter): self._pre_tokenize(letter) for letter in _PLAIN_LETTERS
        }
        table = {
            letter: tokens[0]
            for letter, tokens in pre_tokens.items()
            if len(tokens) == 1
        }
        return table | {ord(" "): self._pre_tokenize(" a")[0].removesuffix("a")}
