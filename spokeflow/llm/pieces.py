"""Tokenization of documents into pieces that fit within a training sequence."""

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import Model

from spokeflow.llm.chunks import ChunkCache, split_distinct_chunks
from spokeflow.llm.ragged import Ragged, concat_ranges
from spokeflow.llm.texts import iter_text_slices

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 2 * 1024**2

# Punctuation that does not appear in contractions or special tokens.
_PUNCTUATION = b'!"#$%&()*,.:;?'
_LOWERCASE_SINGLE_LINE_TABLE = bytes.maketrans(b"\n", b" ").lower()

# Tokenizers match special tokens and compose accents before lowercasing, so text that may contain
# a special token, or a combining mark after an uppercase letter, must be passed through unchanged.
_CASE_SENSITIVE_PATTERN = r"<\||[A-Z]\pM"

Chunking = Callable[[pa.StringArray], tuple[pa.StringArray, Ragged]]


def whole_texts(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Treat each text as a single chunk. Compatible with any tokenizer."""
    return split_distinct_chunks(texts, b"")


def cased_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Chunk by word for tokenizers that split before whitespace and add no prefix to the text."""
    return split_distinct_chunks(texts, b" \n")


def uncased_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Chunk by word for tokenizers that lowercase, drop whitespace and split on punctuation."""
    data, offsets = Ragged.from_binary(texts)
    lowercased = np.frombuffer(
        data.tobytes().translate(_LOWERCASE_SINGLE_LINE_TABLE), np.uint8
    )
    normalized = Ragged(lowercased, offsets).to_binary().view(pa.string())
    normalized = pc.if_else(
        pc.match_substring_regex(texts, _CASE_SENSITIVE_PATTERN), texts, normalized
    )
    chunks, chunk_indices = split_distinct_chunks(normalized, b" ", _PUNCTUATION)
    return pc.ascii_ltrim(chunks, " "), chunk_indices


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with ``tokenizer``, without adding special tokens, and appends ``end_id``.

    Each distinct chunk is encoded once per task. The finest ``chunking`` compatible with the
    tokenizer produces the same ids as encoding whole texts and is several times faster.
    """

    tokenizer: Tokenizer
    end_id: int
    chunking: Chunking = whole_texts

    def encode(self, texts: pa.StringArray) -> Ragged:
        chunks, chunk_indices = self.chunking(texts)
        encoded = pa.array(self._memory.results(chunks), pa.binary()).take(
            chunk_indices.values
        )
        ids, chunk_offsets = Ragged.from_binary(encoded, np.uint32)
        doc_offsets = chunk_offsets[chunk_indices.offsets]
        return Ragged.of_sizes(
            np.insert(ids, doc_offsets[1:], self.end_id), np.diff(doc_offsets) + 1
        )

    @cached_property
    def _memory(self) -> ChunkCache[bytes]:
        return ChunkCache(self._packed_ids)

    @cached_property
    def _bare_model(self) -> Model | None:
        """The tokenizer's model if preprocessing leaves lowercase ASCII words intact, else None."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        word = ascii_lowercase
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        is_unchanged = (
            (normalizer is None or normalizer.normalize_str(word) == word)
            and (
                pre_tokenizer is None
                or pre_tokenizer.pre_tokenize_str(word) == [(word, (0, len(word)))]
            )
            and not any(token.content.isalpha() for token in added_tokens)
        )
        return self.tokenizer.model if is_unchanged else None

    def _packed_ids(self, chunk: str) -> bytes:
        # Skip preprocessing where possible: it takes two thirds of the time even as a no-op.
        if chunk and self._bare_model is not None and not chunk.lstrip(ascii_lowercase):
            ids = [token.id for token in self._bare_model.tokenize(chunk)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the token offset in the document.
    Only documents longer than ``max_length`` are split, into full-length pieces and a remainder.
    A null or empty text produces one piece containing only the end token. Each row is treated as a
    separate document, including duplicates and rows with a null id. Other columns are ignored.
    """
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return texts.mapInArrow(partial(_tokenize_batches, encoder, max_length), schema)


def _tokenize_batches(
    encoder: DocumentEncoder, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pieces one slice at a time, since token ids use more memory than the source text."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids = encoder.encode(texts)
            n_pieces = -(-ids.sizes // max_length)
            doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            start = max_length * piece_idx
            pieces = Ragged(
                ids.values, np.r_[ids.offsets[doc_idx] + start, len(ids.values)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": pieces.sizes,
                    "ids": pieces.to_binary(),
                }
            )
            row_offset += len(texts)
