"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from spokeflow.llm.chunks import ChunkCache, split_distinct_chunks
from spokeflow.llm.expressions import prefix_sums
from spokeflow.llm.minhash import min_bands_required, compute_minhash_signatures
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import (
    split_normalized_words,
    map_texts,
    hash_shingles,
    split_words,
    iter_text_slices,
)

TEXT_STRATEGY = st.text("aAé É\0\t\n.”\xa0", max_size=40) | st.text("ab", max_size=40)
TEXTS_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)


def assert_hashes_one_to_one(hashes: Ragged, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    pairs = set(
        zip(hashes.values.tolist(), (x for row in expected for x in row), strict=True)
    )
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    words = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    hashes = split_words(pa.array(texts)).hashes()
    assert_hashes_one_to_one(hashes, words)
    assert_hashes_one_to_one(
        hash_shingles(hashes, 3), [list(zip(w, w[1:], w[2:])) for w in words]
    )
    normalized_words = [re.findall(r"\w+", text.lower()) for text in texts]
    assert_hashes_one_to_one(
        split_normalized_words(pa.array(texts)).hashes(), normalized_words
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_chunks_round_trip_without_splitting_whitespace(texts):
    chunks, chunk_indices = split_distinct_chunks(
        pa.array(["before", *texts])[1:], b" \n"
    )
    for i, text in enumerate(texts):
        text_chunks = chunks.take(chunk_indices.row(i)).to_pylist()
        assert "".join(text_chunks) == text
        assert all(
            a == a.rstrip() and b[0] in " \n"
            for a, b in zip(text_chunks, text_chunks[1:])
        )


def test_chunk_cache_reuses_results_until_full(monkeypatch):
    monkeypatch.setattr("spokeflow.llm.chunks._MAX_REMEMBERED", 2)
    computed = []
    cache = ChunkCache(lambda chunk: computed.append(chunk) or chunk.upper())
    for chunks in ("ab", "bc", "ca"):
        assert cache.results(pa.array(list(chunks))) == list(chunks.upper())
    assert computed == list("abcca")


def test_slices_are_bounded_without_splitting_long_texts():
    texts = ["a" * 600, None, "b" * 5000, "c" * 600, "d" * 600]
    slices = [
        part.to_pylist() for part in iter_text_slices(pa.array(texts), slice_bytes=1000)
    ]
    assert slices == [[texts[0], ""], [texts[2]], texts[3:]]


def test_invalid_utf8_does_not_fail_task(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    df = spark.range(1).select(lit(b"a\xff b").cast("string").alias("text"))
    n_words = map_texts(
        lambda texts: pa.array(split_normalized_words(texts).hashes().sizes),
        "text",
        "bigint",
    )
    assert df.select(n_words).first() == (2,)


@pytest.mark.parametrize("n_shared", [10, 34])
def test_minhash_agreement_has_binomial_mean_and_variance(n_shared):
    union = np.random.default_rng(0).integers(2**63, size=(2000, 40), dtype=np.uint64)
    size = 20 + n_shared // 2
    subsets = union[:, :size], union[:, -size:]
    left, right = (
        compute_minhash_signatures(Ragged.of_matrix(subset), 256) for subset in subsets
    )
    agreement = (left == right).mean(axis=1)
    jaccard = n_shared / 40
    assert agreement.mean() == pytest.approx(jaccard, abs=0.003)
    assert agreement.var() == pytest.approx(jaccard * (1 - jaccard) / 256, rel=0.15)


def test_band_count_is_minimal_for_false_negative_rate():
    n_bands = min_bands_required(0.85, 8, 1e-6)
    assert (1 - 0.85**8) ** n_bands <= 1e-6 < (1 - 0.85**8) ** (n_bands - 1)


def test_prefix_sums_handle_any_array_length(frame):
    df = frame(
        [(list(range(n)),) for n in (0, 1, 2, 3, 8, 9, 100)], "numbers array<int>"
    )
    for numbers, totals in df.select("numbers", prefix_sums(col("numbers"))).collect():
        assert totals == np.cumsum(numbers).tolist()
