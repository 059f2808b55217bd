"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Each text is a bag of hashed terms: words, word shapes and repeated n-grams. The space is spanned by
the top singular vectors of the labelled documents' TF-IDF matrix (Deerwester et al., 1990). The
labelled vectors are shipped to every task, so scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spokeflow.llm.examples import sample_labelled_texts
from spokeflow.llm.texts import WordSpans, map_texts, hash_shingles, split_words

# Byte classes used to encode word shapes. Lowercase letters and non-ASCII bytes are class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,:;'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id for class_id, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars
        )
        for byte in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_N_SHAPES = _N_BYTE_CLASSES**3

# Term vector layout: word shapes, one slot for the repeated n-gram count, then hashed words.
_REPEATS, _FIRST_WORD = _N_SHAPES, _N_SHAPES + 1
_PHRASE_WORDS = 3

_COSINE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the term-to-latent-space projection and the labelled unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the cosine-weighted fraction of each full text's neighbours that have label 1.

        Examples tied with the k-th neighbour are included. A text with no similar example, such as
        a null or empty one, falls back to the positive rate across all examples, or 0.5 if the
        model has none.
        """
        return map_texts(self._scores, text, "double")

    def _scores(self, texts: pa.StringArray) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        vectors = _normalize_rows(
            _term_weights(len(self.projection), texts) @ self.projection
        )
        batch_size = max(_COSINE_BATCH_SIZE // len(self.labels), 1)
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return pa.array(np.concatenate([self._vote(batch) for batch in batches]))

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        cosines = vectors @ self.examples.T
        kth = -min(self.n_neighbours, len(self.labels))
        text_idx, neighbour_idx = np.nonzero(
            cosines >= np.partition(cosines, kth)[:, [kth]]
        )
        weights = np.maximum(cosines[text_idx, neighbour_idx], 0)
        total_weight = np.bincount(text_idx, weights, len(vectors))
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        default_scores = np.full(len(vectors), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=default_scores, where=total_weight > 0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_word_terms: int = 1536,
    n_dimensions: int = 64,
    n_neighbours: int = 9,
) -> QualityModel:
    """Fit a quality model on the ``docs`` labelled in ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` documents are used. This bounds both the data collected to the driver
    (two bytes per example per term) and the model size (four bytes per example per dimension).
    """
    n_terms = _FIRST_WORD + n_word_terms
    packed_weights = map_texts(partial(_packed_term_weights, n_terms), "text", "binary")
    examples = sample_labelled_texts(docs, labels, max_examples)
    rows = sorted(
        examples.select("doc_id", "label", packed_weights.alias("terms")).collect()
    )
    weights = np.empty((len(rows), n_terms), np.float32)
    for i, row in enumerate(rows):
        weights[i] = np.frombuffer(row.terms, np.float16)

    idf = 1 + np.log(
        (1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)), dtype=np.float32
    )
    weights *= idf
    basis = _top_singular_vectors(_normalize_rows(weights), n_dimensions)
    return QualityModel(
        projection=idf[:, None] * basis,
        examples=_normalize_rows(weights @ basis),
        labels=np.array([row.label for row in rows], float),
        n_neighbours=n_neighbours,
    )


def _term_weights(n_terms: int, texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of term counts. Scaling all counts preserves a vector's direction."""
    words = split_words(texts)
    hashes = words.hashes()
    word_terms = _FIRST_WORD + (hashes.values % (n_terms - _FIRST_WORD)).view(np.int64)
    row_starts = hashes.owners() * n_terms
    flat_indices = np.r_[
        row_starts + word_terms, row_starts + _encode_word_shapes(words)
    ]
    counts = np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
        -1, n_terms
    )
    shingles = hash_shingles(hashes, _PHRASE_WORDS)
    counts[:, _REPEATS] = shingles.sizes - shingles.distinct().sizes
    return np.sqrt(counts, dtype=np.float32)


def _packed_term_weights(n_terms: int, texts: pa.StringArray) -> pa.Array:
    rows = _normalize_rows(_term_weights(n_terms, texts)).astype(np.float16)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _encode_word_shapes(words: WordSpans) -> np.ndarray:
    """Return a shape id for each word, based on the classes of its first, middle and last bytes."""
    first, middle, last = (
        _BYTE_TO_CLASS[words.data[words.starts + offset]]
        for offset in (0, words.lengths // 2, words.lengths - 1)
    )
    return (first * _N_BYTE_CLASSES + middle) * _N_BYTE_CLASSES + last


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Compute top right singular vectors by subspace iteration (Halko, Martinsson, Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * n_components), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
