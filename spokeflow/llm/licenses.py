"""License notice detection using MinHash LSH over sliding windows and exact containment checks.

Windows are at least twice the template length and overlap by half, so every notice fits entirely
inside one. That window's Jaccard similarity to the template has a known lower bound, which
determines the number of bands needed for the target false negative rate. The template index is
shipped to the executors, so documents are neither shuffled nor truncated.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from spokeflow.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from spokeflow.llm.minhash import min_bands_required, compute_minhash_signatures
from spokeflow.llm.passages import TOLERANCE, PassageMatcher, InvertedIndex
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import split_normalized_words, mix64, map_texts, hash_shingles

# Two 32-bit hashes make one 64-bit key.
_ROWS_PER_BAND = 2

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "family": pa.string(),
        "containment": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


class _Notice(NamedTuple):
    license: str
    family: str
    containment: float
    start_word: int
    end_word: int


class _Match(NamedTuple):
    notice: _Notice
    n_shingles: int


class LicenseIndex:
    """LSH index that finds spans containing at least ``min_containment`` of a template's shingles.

    A notice no longer than its template is missed with probability at most ``miss_probability``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
        min_containment: float = 0.8,
        shingle_words: int = 3,
        miss_probability: float = 1e-4,
    ):
        self._templates = templates
        self._width = shingle_words
        self._share = min_containment
        shingles = self._shingles(
            pa.array([template.text for template in templates], pa.string())
        )
        if not shingles.sizes.all():
            raise ValueError(f"a template needs at least {shingle_words} words")
        sets = shingles.distinct()
        window_sizes = 2 << np.ceil(np.log2(shingles.sizes)).astype(int)
        n_shared = min_containment * sets.sizes
        min_jaccard = (n_shared / (window_sizes + sets.sizes - n_shared)).min(initial=1)
        self.n_bands = min_bands_required(min_jaccard, _ROWS_PER_BAND, miss_probability)
        self._passages = PassageMatcher(sets, window_sizes)
        self._postings = InvertedIndex(self._band_keys(sets, window_sizes))

    def notices(self, text: Column | str = "text") -> Column:
        """Return an array column of all license notices in the text, ordered by position."""
        return map_texts(self._notices, text, pa.list_(_NOTICE_TYPE))

    def _notices(self, texts: pa.StringArray) -> pa.Array:
        shingles = self._shingles(texts)
        matches_by_text = [[] for _ in range(len(texts))]
        for windows in self._passages.windows(shingles, self._share, half_steps=True):
            candidate_pairs = self._postings.pairs(
                self._band_keys(windows.sets, windows.size)
            )
            for window_idx, template_idx in zip(*candidate_pairs, strict=True):
                text_idx = windows.text[window_idx]
                start = windows.start[window_idx]
                window = shingles.row(text_idx)[
                    start : start + windows.size[window_idx]
                ]
                matches_by_text[text_idx] += self._verified(template_idx, window, start)
        return pa.array(
            [_resolve_overlapping_matches(matches) for matches in matches_by_text],
            pa.list_(_NOTICE_TYPE),
        )

    def _verified(
        self, template_idx: int, window: np.ndarray, start: int
    ) -> Iterator[_Match]:
        """Yield the matches in a window that meet the containment threshold.

        A window can contain several notices, so each run of matching shingles is tried as a start.
        """
        template_set, (license, family, _) = (
            self._passages.sets.row(template_idx),
            self._templates[template_idx],
        )
        hits = np.flatnonzero(np.isin(window, template_set))
        for run_start in hits[np.diff(hits, prepend=-2) > 1]:
            _, positions, _ = np.intersect1d(
                window[run_start:], template_set, return_indices=True
            )
            containment = len(positions) / len(template_set)
            if containment < self._share - TOLERANCE:
                return
            span = start + run_start, start + run_start + positions.max() + self._width
            yield _Match(_Notice(license, family, containment, *span), len(positions))

    def _shingles(self, texts: pa.StringArray) -> Ragged:
        return hash_shingles(split_normalized_words(texts).hashes(), self._width)

    def _band_keys(self, sets: Ragged, window_sizes: np.ndarray) -> np.ndarray:
        bands = compute_minhash_signatures(sets, self.n_bands * _ROWS_PER_BAND).view(
            np.uint64
        )
        return bands + mix64(window_sizes.astype(np.uint64))[:, None]


def find_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``license``, ``family``, ``containment`` and span.

    The span runs from ``start_word`` to ``end_word`` (exclusive), where words are case-insensitive
    alphanumeric runs. Overlapping matches are resolved by highest containment, then most shingles,
    shortest span, earliest start and license name. Null and empty texts produce no rows, duplicate
    rows produce duplicate notices, null ids are passed through, and other columns are ignored.
    """
    return docs.select("doc_id", inline((index or LicenseIndex()).notices("text")))


def _resolve_overlapping_matches(matches: list[_Match]) -> list[_Notice]:
    """Greedily select the best non-overlapping notices and return them ordered by position.

    A span straddling two adjacent copies also matches, but is longer and so ranks below both.
    """

    def sort_key(match: _Match) -> tuple:
        notice, n_shingles = match
        n_words = notice.end_word - notice.start_word
        return (
            -notice.containment,
            -n_shingles,
            n_words,
            notice.start_word,
            notice.license,
        )

    covered_words, selected = set(), []
    for notice, _ in sorted(matches, key=sort_key):
        words = range(notice.start_word, notice.end_word)
        if covered_words.isdisjoint(words):
            covered_words.update(words)
            selected.append(notice)
    return sorted(selected, key=lambda notice: notice.start_word)
