"""Test chunking against whole-text tokenization, and packing via round trips and a lower bound."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.packing import pack_pieces, assemble_sequences, pack_sum_of_squares
from spokeflow.llm.pieces import (
    DocumentEncoder,
    cased_words,
    tokenize_into_pieces,
    uncased_words,
    whole_texts,
)
from tests.comparing import to_row_multiset
from tests.llm.made_up import DOCS_SCHEMA, make_text

FRAGMENTS = [*"aAΣİé÷7.,*' \t\n\xa0\x1c\u0301\u2003語", "'s", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@pytest.fixture(scope="module")
def encoder() -> DocumentEncoder:
    return queries.load_training_encoder()


@pytest.fixture(scope="module", params=[whole_texts, cased_words, uncased_words])
def chunked(request) -> DocumentEncoder:
    filename = (
        "word_bpe_49k.json" if request.param is uncased_words else "byte_bpe_50k.json"
    )
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return DocumentEncoder(tokenizer, 1, request.param)


def iter_reference_chunks(encoder: DocumentEncoder, rows, max_length: int):
    for doc_id, text in rows:
        ids = [
            *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoder.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = np.array(ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    sorted_df = packed.sort_values("offset")
    ends = sorted_df.groupby("sequence_id").length.cumsum()
    assert (
        list(ends - sorted_df.length) == list(sorted_df.offset)
        and ends.max() <= capacity
    )


@given(TEXTS_STRATEGY)
@example(["The <|ENDOFTEXT|>\nend", "The\nend", "W\u030a H\u0331.\nJ\u030c", "w\u030a"])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_whole_text_encoding(chunked, texts):
    expected = [
        [*chunked.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts
    ]
    assert chunked.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@given(st.lists(st.integers(1, 12), max_size=40))
@settings(deadline=None)
def test_bin_assignment_minimizes_sum_of_squares(lengths):
    def placement_cost(bin_id: int, length: int) -> int:
        gap_counts = Counter(gap - length * (i == bin_id) for i, gap in enumerate(gaps))
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = []
    for length, assigned_bin, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 12), strict=True
    ):
        candidates = [
            (placement_cost(n, length), gap)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidates:
            assert (placement_cost(assigned_bin, length), gaps[assigned_bin]) == min(
                candidates
            )
        else:
            gaps.append(12)
        assert offset == 12 - gaps[assigned_bin]
        gaps[assigned_bin] -= length


def test_query_packs_all_tokens_near_optimally(spark, corpus, corpus_texts, encoder):
    plan = queries.packing_plan(spark, corpus).toArrow()
    chunks = iter_reference_chunks(encoder, corpus_texts.items(), 4096)
    expected = Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in chunks)
    assert to_row_multiset(plan.drop_columns(["sequence_id", "offset"])) == expected
    packed = plan.to_pandas()
    assert_contiguous(packed, 4096)
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 4096) + 1


def test_edge_case_rows_round_trip_across_shards(cluttered, encoder, as_if_large):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "a " * 63), (4, "a " * 64)]
    rows += [(5, make_text(1, 20_000))] + [(6, "the same")] * 300
    rows += [(n, make_text(n, n % 17)) for n in range(10, 200)]
    packed = pack_pieces(
        tokenize_into_pieces(cluttered(rows), encoder, 64), 64, shard_pieces=200
    )
    packed_pdf = packed.toPandas()
    assert_contiguous(packed_pdf, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    unpacked = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed.collect()
    )
    assert unpacked == Counter(iter_reference_chunks(encoder, rows, 64))


def test_preserves_extra_columns_and_overwrites_placement_columns(cluttered):
    packed = pack_pieces(cluttered([(3,), (2,), (2,)], "length int"), 4)
    placements = to_row_multiset(
        packed.select("length", "sequence_id", "offset", "shard")
    )
    assert placements == Counter(
        [(3, 0, 0, "extra"), (2, 1, 0, "extra"), (2, 1, 2, "extra")]
    )


def test_empty_input_produces_no_sequences(frame, encoder):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(frame([], DOCS_SCHEMA), encoder, 8), 8)
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 9, np.nan])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_sum_of_squares(np.array([length]), 8)
