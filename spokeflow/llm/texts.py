"""Vectorised text utilities: Arrow UDF batching, word splitting, and word and shingle hashing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from spokeflow.llm.ragged import Ragged, concat_ranges, slice_by_budget

_SLICE_BYTES = 1024**2

# Minimum size counted per text when slicing, since results use memory even for empty texts.
_MIN_TEXT_BYTES = 512

_SPACE = ord(" ")

# Byte translation tables that map word delimiters to a space.
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WHITESPACE_AND_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pN\pM]+"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    text: Column | str,
    result_type: str | pa.DataType,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice from ``iter_text_slices``, returning one value per full text."""

    @arrow_udf(
        result_type if isinstance(result_type, str) else from_arrow_type(result_type)
    )
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(part) for part in iter_text_slices(texts, slice_bytes)]
        )

    return map_batch(make_valid_utf8(text))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield slices of about ``slice_bytes`` from a batch, replacing nulls with empty strings.

    This bounds a task's working memory regardless of Spark's batch size. Texts are never split.
    """
    texts = texts.cast(pa.string()).fill_null("")
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    yield from (texts[row_slice] for row_slice in slice_by_budget(sizes, slice_bytes))
    # Python workers are reused across tasks, so Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, grouped by text via ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            word_bytes = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            return mix64(word_bytes + n_remaining.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_block(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_idx] - 1) // 8
        idx = np.repeat(long_word_idx, n_extra_blocks)
        offset = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            idx,
            hash_block(self.starts[idx] + offset, self.lengths[idx] - offset),
        )
        return Ragged(hashes, self.offsets)


def split_words(texts: pa.StringArray) -> WordSpans:
    """Split texts on ASCII whitespace without normalising the words."""
    return _find_word_spans(texts, _WHITESPACE_TABLE)


def split_ascii_lower_words(texts: pa.StringArray) -> WordSpans:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    return _find_word_spans(texts, _WHITESPACE_TABLE.lower())


def split_normalized_words(texts: pa.StringArray) -> WordSpans:
    """Split texts into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    return _find_word_spans(pc.utf8_lower(cleaned), _WHITESPACE_AND_PUNCTUATION_TABLE)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` word hashes, in order. Shorter texts produce no shingles."""
    n_words = len(words.values)
    padded = np.pad(words.values, (0, width))
    hashes = words.values.copy()
    for shift in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[shift : shift + n_words]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _find_word_spans(texts: pa.StringArray, translation_table: bytes) -> WordSpans:
    raw, bounds = Ragged.from_binary(pc.binary_join_element_wise("", texts, " "))
    data = np.frombuffer(
        raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[0::2] + 1
    return WordSpans(
        data, starts, edges[1::2] - edges[0::2], np.searchsorted(starts, bounds)
    )
