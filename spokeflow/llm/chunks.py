"""Word-level chunking and caching, which cuts tokenization work severalfold as words repeat."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from spokeflow.llm.ragged import Ragged

_MAX_REMEMBERED = 2**19
_MAX_REMEMBERED_LENGTH = 64


class ChunkCache[T](dict[str, T]):
    """A bounded cache that memoizes ``compute`` for short chunks."""

    def __init__(self, compute: Callable[[str], T]):
        self._compute = compute

    def __missing__(self, chunk: str) -> T:
        result = self._compute(chunk)
        if len(chunk) <= _MAX_REMEMBERED_LENGTH:
            self[chunk] = result
        return result

    def results(self, chunks: pa.StringArray) -> list[T]:
        if len(self) > _MAX_REMEMBERED:
            self.clear()
        return [self[chunk] for chunk in chunks.to_numpy(zero_copy_only=False)]


def split_distinct_chunks(
    texts: pa.StringArray, whitespace: bytes, punctuation: bytes = b""
) -> tuple[pa.StringArray, Ragged]:
    """Split texts where ``whitespace`` follows a word or ``punctuation`` follows a lowercase letter.

    Returns the distinct chunks and each text's chunk indices. Concatenating a text's chunks
    reproduces the text.
    """
    data, text_offsets = Ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    delimiter_table = bytes(byte in whitespace + punctuation for byte in range(256))
    is_boundary[2:-1] = np.frombuffer(
        data[2:].tobytes().translate(delimiter_table), bool
    )
    positions = np.flatnonzero(is_boundary)
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
    follows_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )
    # Lowercase letters here are a to z and U+00E0 to U+00F6.
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    follows_letter |= (lead_byte == 0xC3) & (prev_byte >= 0xA0) & (prev_byte <= 0xB6)
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, follows_word, follows_letter
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, text_offsets)
    )
