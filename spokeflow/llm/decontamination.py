"""Detect benchmark items in training documents using SimHash over item-sized windows.

A window's fingerprint has one bit for each of 64 random hyperplanes (Charikar, 2002), so similar
texts differ in few bits. Multi-index hashing finds every item within a Hamming radius: if two
fingerprints are that close, one of their blocks is within the radius divided by the number of
blocks (Norouzi, Punjani and Fleet, 2012). Candidates are verified by exact weighted Jaccard
similarity.

A small benchmark's index is sent to every task, which avoids shuffling the documents. A larger
benchmark is joined to them on shingle, and each candidate text is compared only with the items it
could contain. Both strategies return the same rows, and neither truncates any text.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    rint,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm.bloom import BloomFilter
from spokeflow.llm.passages import TOLERANCE, PassageMatcher, InvertedIndex
from spokeflow.llm.ragged import Ragged, concat_ranges, slice_by_budget
from spokeflow.llm.texts import split_normalized_words, map_texts, hash_shingles
from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import materialize

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16

# Per-item overhead added to the text size when estimating the index size.
_ITEM_BYTES = 32

# Estimated size of an item word, and the budget for texts plus items in one verification batch.
_WORD_BYTES, _VERIFIED_BYTES = 8, 1024**2

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "hamming_distance": pa.int32(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_VERIFIED_SCHEMA = pa.schema(
    {"identity": pa.string(), "matches": pa.list_(_MATCH_TYPE)}
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and search settings for contamination detection.

    A window has as many shingles of ``shingle_words`` words as the item. It matches if its
    fingerprint is within ``radius`` bits of the item's and their weighted Jaccard similarity is
    at least ``min_similarity``. The default radius misses about one in a thousand windows with
    similarity 0.8, and never a verbatim copy. An item shingle that occurs in ``n`` items has weight
    ``1 / (1 + ln n)``, which downweights shared instructions; all others have weight 1. An item
    with fewer words than a shingle matches wherever its exact word sequence occurs.

    A benchmark with up to about ``index_bytes`` of item text fits in a single index and needs one
    pass over the documents. A larger one needs three passes, regardless of its size.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 19
    n_blocks: int = 5
    index_bytes: int = 8 * 1024**2

    def item_shingles(self, words: Ragged) -> Ragged:
        """Return each item's shingles in order. A short item gets one shingle of all its words."""
        widths = np.minimum(words.sizes, self.shingle_words)
        sizes = np.where(widths, words.sizes - widths + 1, 0)
        shingles = Ragged.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            positions = concat_ranges(shingles.offsets[rows], sizes[rows])
            shingles.values[positions] = hash_shingles(words.take(rows), width).values
        return shingles


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row for each document and item (``item_id``, ``text``) that occurs in it.

    Each row has both ids and the best window's ``similarity``, ``hamming_distance`` and span from
    ``start_word`` to ``end_word`` (exclusive). Ties go to the earliest window. Words are
    case-insensitive runs of letters and digits. A text on either side that is null or has no words
    never matches. Duplicate documents produce duplicate rows, items that share an id count as one,
    null ids are preserved, and other columns are ignored.
    """
    benchmark = _Benchmark(items, overlap)
    if benchmark.is_small:
        return docs.select("doc_id", inline(benchmark.index().matches("text")))
    match_lookup = Lookup(benchmark.matches_by_identity(docs), ["identity"])
    keyed_docs = docs.select("doc_id", _text_identity_key().alias("identity"))
    return match_lookup.attach(keyed_docs).select("doc_id", inline("matches"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns."""
    benchmark = _Benchmark(items, overlap)
    if benchmark.is_small:
        return docs.where(size(benchmark.index().matches("text")) == 0)
    join_key = f"identity_{uuid.uuid4().hex[:8]}"
    match_lookup = Lookup(
        benchmark.matches_by_identity(docs).select(col("identity").alias(join_key)),
        [join_key],
    )
    return match_lookup.attach(
        docs.withColumn(join_key, _text_identity_key()), "left_anti"
    ).drop(join_key)


class HammingIndex:
    """Finds all 64-bit fingerprints in a probe's group that are within ``radius`` bits of it."""

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, n_blocks: int
    ):
        if not 4 <= n_blocks <= _FINGERPRINT_BITS:
            raise ValueError(
                f"a fingerprint is cut into 4 to {_FINGERPRINT_BITS} blocks"
            )
        self._fingerprints = fingerprints
        self._radius = radius
        block_bounds = np.linspace(0, _FINGERPRINT_BITS, n_blocks + 1).astype(np.uint64)
        self._shifts = block_bounds[:-1]
        self._n_values = np.uint64(1) << np.diff(block_bounds)
        flip_masks = [
            np.arange(n_values, dtype=np.uint64) for n_values in self._n_values
        ]
        self._flips = [
            masks[np.bitwise_count(masks) <= radius // n_blocks] for masks in flip_masks
        ]
        self._postings = InvertedIndex(self._keys(fingerprints, groups))

    def within_radius(self, probes: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
        """Return the probe index, fingerprint index and distance of each pair within the radius."""
        keys = self._keys(probes, groups)
        neighbour_keys = [
            keys[:, [block]] ^ masks for block, masks in enumerate(self._flips)
        ]
        probe_idx, candidate_idx = self._postings.pairs(np.hstack(neighbour_keys))
        distance = np.bitwise_count(
            probes[probe_idx] ^ self._fingerprints[candidate_idx]
        )
        return [
            column[distance <= self._radius]
            for column in (probe_idx, candidate_idx, distance)
        ]

    def _keys(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Pack one key per block, high to low bits: group, block offset, value (up to 16 bits)."""
        blocks = (fingerprints[:, None] >> self._shifts) % self._n_values
        return (
            groups.astype(np.uint64)[:, None] * _FINGERPRINT_BITS + self._shifts
        ) << 16 | blocks


class _ShortItemIndex:
    """Exact-match index of items shorter than a shingle, keyed by the hash of all their words."""

    def __init__(
        self, item_indices: np.ndarray, hashes: np.ndarray, n_words: np.ndarray
    ):
        self._numbers = item_indices
        self._widths = np.unique(n_words)
        self._postings = InvertedIndex(hashes[:, None])

    def matches(self, words: Ragged) -> Iterator[tuple]:
        """Yield the text index, item index and match fields of each item's first hit per text."""
        for width in self._widths:
            ngrams = hash_shingles(words, width)
            position, item_idx = self._postings.pairs(ngrams.values[:, None])
            text_idx = np.searchsorted(ngrams.offsets, position, "right") - 1
            start = position - ngrams.offsets[text_idx]
            for hit in np.unique(
                text_idx * len(self._numbers) + item_idx, return_index=True
            )[1]:
                yield text_idx[hit], self._numbers[item_idx[hit]], 1.0, 0, start[
                    hit
                ], start[hit] + width


class _ItemIndex:
    """In-memory search index over a bounded number of fingerprinted items."""

    def __init__(self, items: pa.Table, overlap: OverlapConfig):
        self._overlap = overlap
        self._ids = items["item_id"].to_pylist()
        shingle_sets = _to_unsigned_hashes(items["shingles"])
        n_words = items["n_words"].to_numpy()
        sizes = n_words - overlap.shingle_words + 1
        self._long = np.flatnonzero(sizes > 0)
        short_idx = np.flatnonzero(sizes <= 0)
        self._short = _ShortItemIndex(
            short_idx, shingle_sets.take(short_idx).values, n_words[short_idx]
        )
        shingle_sets = shingle_sets.take(self._long)
        sizes = sizes[self._long]
        n_items = Ragged.from_arrow(items["n_items"]).take(self._long)
        self._items = PassageMatcher(
            shingle_sets,
            sizes,
            _compute_shingle_weights(shingle_sets.values, n_items.values),
        )
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)[self._long]
        self._hamming = HammingIndex(
            fingerprints, sizes, overlap.radius, overlap.n_blocks
        )

    def matches(self, text: Column | str) -> Column:
        return map_texts(
            partial(self.search, weigh=self._items.weights), text, pa.list_(_MATCH_TYPE)
        )

    def search(self, texts: pa.StringArray, weigh: Callable) -> pa.Array:
        """Return each text's matches. ``weigh`` maps shingles to their benchmark-wide weights."""
        words = split_normalized_words(texts).hashes()
        best = [{} for _ in range(len(texts))]
        all_matches = chain(self._short.matches(words), self._in_windows(words, weigh))
        for text_idx, item_idx, *match_fields in all_matches:
            item_id = self._ids[item_idx]
            match = item_id, *match_fields
            best[text_idx][item_id] = min(
                best[text_idx].get(item_id, match), match, key=_match_sort_key
            )
        return pa.array(
            [list(by_item.values()) for by_item in best], pa.list_(_MATCH_TYPE)
        )

    def _in_windows(self, words: Ragged, weigh: Callable) -> Iterator[tuple]:
        """Yield the text index, item index and match fields of each matching window."""
        width = self._overlap.shingle_words
        shingles = hash_shingles(words, width)
        n_shingles = shingles.sizes
        for windows in self._items.windows(
            shingles, self._overlap.min_similarity, False
        ):
            fingerprints = _fingerprints(windows.sets, weigh(windows.sets.values))
            candidates = self._hamming.within_radius(fingerprints, windows.size)
            for window_idx, item_idx, distance in zip(*candidates, strict=True):
                similarity = self._similarity(
                    windows.sets.row(window_idx), self._items.sets.row(item_idx)
                )
                if similarity < self._overlap.min_similarity - TOLERANCE:
                    continue
                text_idx = windows.text[window_idx]
                start = windows.start[window_idx]
                last = min(start + windows.size[window_idx], n_shingles[text_idx]) - 1
                yield text_idx, self._long[
                    item_idx
                ], similarity, distance, start, last + width

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        is_shared = window.take(np.searchsorted(window, item), mode="clip") == item
        weights = self._items.weights(item)
        return weights[is_shared].sum() / (
            weights.sum() + (len(window) - is_shared.sum())
        )


class _Benchmark:
    """The items' shingle sets, weights and fingerprints, computed by Spark tasks."""

    def __init__(self, items: DataFrame, overlap: OverlapConfig):
        texts = items.select("item_id", make_valid_utf8("text").alias("text"))
        distinct_items = texts.where(col("text").isNotNull()).distinct()
        keyed_items = materialize(
            distinct_items.withColumn("item", monotonically_increasing_id()),
            "benchmark",
        )
        (n_bytes,) = keyed_items.agg(
            zeroifnull(F.sum(octet_length("text") + _ITEM_BYTES))
        ).first()
        self._overlap = overlap
        self.is_small = n_bytes <= overlap.index_bytes

        def build_shingle_sets(texts: pa.StringArray) -> pa.Array:
            words = split_normalized_words(texts).hashes()
            shingles = _to_signed_hashes(overlap.item_shingles(words).distinct())
            return pa.StructArray.from_arrays(
                [words.sizes, shingles], ["n_words", "shingles"]
            )

        @arrow_udf("bigint")
        def fingerprint(shingles: pa.Array, n_items: pa.Array) -> pa.Array:
            weights = _weights(Ragged.from_arrow(n_items).values)
            return pa.array(
                _fingerprints(_to_unsigned_hashes(shingles), weights).view(np.int64)
            )

        shingle_struct = map_texts(
            build_shingle_sets, "text", "n_words bigint, shingles array<bigint>"
        )
        item_shingles = keyed_items.withColumn("own", shingle_struct).select(
            "item",
            "item_id",
            "own.n_words",
            posexplode("own.shingles").alias("place", "shingle"),
        )
        item_shingles = materialize(item_shingles, "item-shingles")
        common_shingles = (
            item_shingles.groupBy("shingle")
            .agg(count("*").alias("n"))
            .where(col("n") > 1)
        )
        common_shingles = materialize(common_shingles, "common-shingles")
        self._shingles = item_shingles.join(common_shingles, "shingle", "left").fillna(
            1, "n"
        )

        sorted_shingles = sort_array(collect_list(struct("place", "shingle", "n")))
        aggregated = self._shingles.groupBy("item", "item_id", "n_words").agg(
            sorted_shingles["shingle"].alias("shingles"),
            sorted_shingles["n"].alias("n_items"),
        )
        self._items = aggregated.withColumn(
            "fingerprint", fingerprint("shingles", "n_items")
        )

    def index(self) -> _ItemIndex:
        """Collect all items into a single index. Use only when ``is_small`` is true."""
        return _ItemIndex(self._items.toArrow(), self._overlap)

    def matches_by_identity(self, docs: DataFrame) -> DataFrame:
        """Return the ``identity`` and ``matches`` of each distinct text that contains an item."""
        valid_text = make_valid_utf8("text")
        texts = docs.select(
            valid_text.alias("text"), xxhash64(valid_text).alias("digest")
        )
        hits = materialize(self._hits(texts), "benchmark-hits")
        pairs = (
            hits.join(self._anchors(hits), "shingle")
            .select("digest", "item")
            .distinct()
        )
        pairs = materialize(pairs, "benchmark-suspects")
        candidate_texts = (
            Lookup(pairs.select("digest").distinct(), ["digest"])
            .attach(texts)
            .distinct()
        )

        # Batch each text's candidate items, since one text may quote much of the benchmark.
        cumulative_words = F.sum("n_words").over(
            Window.partitionBy("digest").orderBy("item")
        )
        item_batches = (
            pairs.join(self._items, "item")
            .withColumn(
                "lot", floor(cumulative_words * _WORD_BYTES / self._overlap.index_bytes)
            )
            .groupBy("digest", "lot")
            .agg(collect_list(struct(*self._items.columns)).alias("items"))
        )
        common_by_digest = hits.where(col("n") > 1).groupBy("digest")
        common_shingles = common_by_digest.agg(
            collect_list(struct("shingle", "n")).alias("common")
        )
        candidates = candidate_texts.join(item_batches, "digest").join(
            common_shingles, "digest", "left"
        )
        verified = candidates.withColumn("identity", _text_identity_key()).mapInArrow(
            partial(_verify_candidates, self._overlap),
            from_arrow_schema(_VERIFIED_SCHEMA),
        )

        match = col("match")
        span = match.start_word, match.end_word
        sort_key = struct(
            -rint(match.similarity / TOLERANCE), *span, match.hamming_distance
        )
        return (
            verified.select("identity", explode("matches").alias("match"))
            .groupBy("identity", match.item_id)
            .agg(min_by(match, sort_key).alias("best"))
            .groupBy("identity")
            .agg(collect_list("best").alias("matches"))
        )

    def _hits(self, texts: DataFrame) -> DataFrame:
        """Return a row per text ``digest`` and benchmark ``shingle`` in it, with item count ``n``."""
        width = least("n_words", lit(self._overlap.shingle_words))
        (widths,) = self._shingles.agg(collect_set(width)).first()
        bloom_filter = BloomFilter(self._shingles, "shingle")

        def prefilter_shingles(texts: pa.StringArray) -> pa.Array:
            words = split_normalized_words(texts).hashes()
            values = np.zeros(0, np.uint64)
            text_idx = np.zeros(0, np.int64)
            for shingles in (hash_shingles(words, width) for width in widths):
                shingles = shingles.where(
                    bloom_filter.passes(shingles.values)
                ).distinct()
                values = np.r_[values, shingles.values]
                text_idx = np.r_[text_idx, shingles.owners()]
            sizes = np.bincount(text_idx, minlength=len(texts))
            return _to_signed_hashes(
                Ragged.of_sizes(values[np.argsort(text_idx)], sizes)
            )

        shingle_col = explode(
            map_texts(prefilter_shingles, "text", "array<bigint>")
        ).alias("shingle")
        shingle_counts = self._shingles.select("shingle", "n").distinct()
        return (
            texts.select("digest", shingle_col)
            .distinct()
            .join(shingle_counts, "shingle")
        )

    def _anchors(self, hits: DataFrame) -> DataFrame:
        """Select each item's anchor shingles for prefix filtering, lowest document frequency first.

        The remaining shingles have too little weight for a match, so a match requires an anchor.
        """
        weight = 1 / (1 + log("n"))
        by_item = Window.partitionBy("item")
        cumulative_weight = F.sum(weight).over(
            by_item.orderBy(desc_nulls_last("count"), "shingle")
        )
        min_weight = (self._overlap.min_similarity - 2 * TOLERANCE) * F.sum(
            weight
        ).over(by_item)
        with_doc_freq = self._shingles.join(
            hits.groupBy("shingle").count(), "shingle", "left"
        )
        flagged = with_doc_freq.withColumn("is_anchor", cumulative_weight >= min_weight)
        return flagged.where("is_anchor").select("item", "shingle")


def _verify_candidates(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the candidate items of each batch of texts and search those texts for them."""
    for batch in batches:
        n_words = batch["items"].flatten().field("n_words").to_numpy()
        n_words = Ragged.of_sizes(
            n_words, batch["items"].value_lengths().to_numpy()
        ).sums()
        sizes = pc.binary_length(batch["text"]).to_numpy() + _WORD_BYTES * n_words
        for sub_batch in (
            batch[row_slice] for row_slice in slice_by_budget(sizes, _VERIFIED_BYTES)
        ):
            yield pa.record_batch(
                [sub_batch["identity"], _search_items(overlap, sub_batch)],
                _VERIFIED_SCHEMA,
            )


def _search_items(overlap: OverlapConfig, batch: pa.RecordBatch) -> pa.Array:
    items = pa.Table.from_struct_array(batch["items"].flatten())
    unique_idx = np.unique(items["item"].to_numpy(), return_index=True)[1]
    common_shingles, n_items = (
        field.to_numpy() for field in batch["common"].flatten().flatten()
    )
    common_weights = _compute_shingle_weights(common_shingles.view(np.uint64), n_items)
    return _ItemIndex(items.take(unique_idx), overlap).search(
        batch["text"].cast(pa.string()),
        lambda shingles: common_weights.reindex(shingles, fill_value=1.0).to_numpy(),
    )


def _fingerprints(shingle_sets: Ragged, weights: np.ndarray) -> np.ndarray:
    """Compute each non-empty set's SimHash: a weighted majority vote of its hashes on each bit."""
    fingerprints = np.zeros(shingle_sets.n_rows, np.uint64)
    for row_slice in slice_by_budget(shingle_sets.sizes, _SHINGLE_BATCH_SIZE):
        start, end = shingle_sets.offsets[[row_slice.start, row_slice.stop]]
        bits = np.unpackbits(shingle_sets.values[start:end].view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        votes = (bits - 0.5) * weights[start:end, None]
        majority_bits = (
            np.add.reduceat(votes, shingle_sets.offsets[row_slice] - start) > 0
        )
        fingerprints[row_slice] = np.packbits(majority_bits).view(np.uint64)
    return fingerprints


def _weights(n_items: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.log(n_items))


def _compute_shingle_weights(hashes: np.ndarray, n_items: np.ndarray) -> pd.Series:
    """Return the weight of each shingle that occurs in multiple items."""
    weights = pd.Series(_weights(n_items[n_items > 1]), hashes[n_items > 1])
    return weights[~weights.index.duplicated()]


def _match_sort_key(match: tuple) -> tuple:
    """Order matches by descending similarity, breaking ties by earliest position."""
    _, similarity, distance, start, end = match
    return -round(similarity / TOLERANCE), start, end, distance


def _text_identity_key() -> Column:
    """Return a collision-resistant text key. Collisions in the shorter digest only add candidates."""
    return sha2(make_valid_utf8("text"), 256)


def _to_signed_hashes(hashes: Ragged) -> pa.ListArray:
    return Ragged(hashes.values.view(np.int64), hashes.offsets).to_arrow()


def _to_unsigned_hashes(hashes: pa.Array | pa.ChunkedArray) -> Ragged:
    values, offsets = Ragged.from_arrow(hashes)
    return Ragged(values.view(np.uint64), offsets)
