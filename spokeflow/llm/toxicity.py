"""Toxicity classification by positive-unlabelled (PU) learning, with no negative labels.

The corpus is a mix of toxic and clean text in a known proportion, the class prior. A classifier's
risk on clean text is therefore its risk on the corpus minus its prior-weighted risk on the
confirmed toxic examples. A flexible model would drive that estimate below zero by overfitting,
so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

Training uses the whole corpus, split into shards of bounded size. One linear classifier is fitted
to each shard together with the toxic examples, and Spark averages the resulting weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
)

from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import split_normalized_words, map_texts, iter_text_slices
from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import materialize

# Each word also yields a prefix of this length as its stem, so inflected forms share a term.
_STEM_BYTES = 4

# Cue counts in longer texts are normalised to this many terms, so chance matches do not add up.
_PAGE_TERMS = 400
_SAMPLE_SCHEMA = "cues array<int>, scale double"

# Thresholds for selecting a term as a cue: the number of examples that contain it, and the
# log-likelihood ratio of that count against the count expected from the corpus.
_MIN_EXAMPLES, _MIN_EVIDENCE = 2, 4.0

# Adam hyperparameters and the L1 regularisation strength.
_N_STEPS = 300
_STEP_SIZE = 0.15
_MOMENTUM = 0.9
_SMOOTHING = 0.99
_SPARSITY = 1e-5


class Sample(NamedTuple):
    """Document features: the index of each cue occurrence and a length normalisation factor.

    ``copies`` is the sample weight, the number of documents that each row represents.
    """

    cues: Ragged
    scales: np.ndarray
    copies: np.ndarray | float = 1.0

    @classmethod
    def of_texts(cls, vocabulary: pd.Index, texts: pa.StringArray) -> "Sample":
        terms = _extract_terms(texts)
        return cls(
            _lookup_term_indices(vocabulary, terms),
            _PAGE_TERMS / np.maximum(terms.sizes, _PAGE_TERMS),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Sample":
        return cls(Ragged.from_arrow(table["cues"]), table["scale"].to_numpy())

    def to_arrow(self) -> pa.Array:
        return pa.StructArray.from_arrays(
            [self.cues.to_arrow(), self.scales], ["cues", "scale"]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's sigmoid score. ``weights`` has the cue weights, then the bias."""
        totals = np.bincount(
            self.cues.owners(), weights[self.cues.values], len(self.scales)
        )
        return np.exp(-np.logaddexp(0, -(totals * self.scales + weights[-1])))

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean of the ``scores`` and its gradient."""
        scores = self.scores(weights)
        sample_weights = np.broadcast_to(self.copies, scores.shape)
        logit_grads = scores * (1 - scores) * sample_weights / sample_weights.sum()
        occurrence_grads = np.repeat(logit_grads * self.scales, self.cues.sizes)
        cue_grads = np.bincount(self.cues.values, occurrence_grads, len(weights) - 1)
        return (
            np.average(scores, weights=sample_weights),
            np.r_[cue_grads, logit_grads.sum()],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over counts of cues, the hashed words and stems selected as features."""

    cues: pd.Index
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Score toxicity from 0 to 1. Null, empty and other texts without cues score lowest."""
        return map_texts(self._scores, text, "double")

    def _scores(self, texts: pa.StringArray) -> pa.Array:
        return pa.array(Sample.of_texts(self.cues, texts).scores(self.weights))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    shard_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on all ``docs``, labelling those with a ``doc_id`` in ``confirmed`` as toxic.

    ``prior`` is the fraction of toxic documents in the corpus. At most ``max_examples`` distinct
    confirmed texts are used, and every term significantly overrepresented in them is a feature.
    Feature selection counts duplicate texts once, in both the examples and the corpus. The risk,
    like the prior, counts every copy, though duplicate rows count as one example. If there are no
    examples, or no features are selected, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the class prior must lie between 0 and 1, not {prior}")
    docs = docs.select("doc_id", "text", xxhash64("text").alias("digest"))
    digests = materialize(docs.drop("text"), "text-digests")
    examples = _sample_examples(
        docs, digests.join(confirmed, "doc_id", "left_semi"), max_examples
    )
    n_docs = digests.count()
    cues = _select_cues(examples, docs, digests)
    if cues.empty or prior in (0, 1):
        return ToxicityModel(cues, _prior_only_weights(len(cues), prior))

    features = map_texts(
        lambda texts: Sample.of_texts(cues, texts).to_arrow(), "text", _SAMPLE_SCHEMA
    )
    example_features = examples.withColumn("own", features).select(
        "digest", "copies", "own.*"
    )
    example_table = example_features.toArrow().sort_by("digest")
    toxic = Sample.from_arrow(example_table)._replace(
        copies=example_table["copies"].to_numpy()
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = minimise_risk(toxic, Sample.from_arrow(shard), prior, len(cues))
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    # Shard by row position so that duplicate ids or texts do not cause skew.
    shard_id = pmod(
        xxhash64(monotonically_increasing_id()), math.ceil(n_docs / shard_rows)
    )
    sharded_features = docs.select(
        shard_id.alias("shard"), features.alias("own")
    ).select("shard", "own.*")
    shards = materialize(sharded_features, "toxicity-cues").groupBy("shard")
    shard_weights = shards.applyInArrow(fit_shard, "place bigint, weight double")
    mean_weights = (
        shard_weights.groupBy("place").agg(avg("weight").alias("weight")).toArrow()
    )
    return ToxicityModel(cues, mean_weights.sort_by("place")["weight"].to_numpy())


def minimise_risk(
    toxic: Sample, unlabelled: Sample, prior: float, n_cues: int
) -> np.ndarray:
    """Fit non-negative cue weights and a bias to the non-negative PU risk with sigmoid loss."""
    weights = _prior_only_weights(n_cues, prior)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(_N_STEPS):
        toxic_mean, toxic_grad = toxic.mean_score(weights)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_score(weights)
        # The risk is the false-negative term plus the false-positive term clamped at zero.
        gradient = -prior * toxic_grad
        if unlabelled_mean - prior * toxic_mean > 0:
            gradient += unlabelled_grad - prior * toxic_grad
        gradient[:-1] += _SPARSITY
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        weights -= (
            _STEP_SIZE
            * (1 - step / _N_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sample_examples(
    docs: DataFrame, toxic_digests: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct toxic texts, each with its sample weight in ``copies``.

    With priority sampling (Duffield, Lund and Thorup, 2007), a heavily duplicated text appears
    only once in the sample but keeps its share of the total weight.
    """
    digest_counts = toxic_digests.groupBy("digest").agg(
        count_distinct("doc_id").alias("copies")
    )
    uniform_draw = (pmod("digest", 2**53) + 1) / 2**53
    ranked = digest_counts.withColumn("priority", col("copies") / uniform_draw)
    candidates = materialize(
        ranked.orderBy(desc("priority"), "digest").limit(max_examples + 1), "drawn"
    )
    n_candidates, min_priority = candidates.agg(count("*"), F.min("priority")).first()
    threshold = lit(min_priority if n_candidates > max_examples else 0.0)
    sampled = candidates.where(col("priority") > threshold).withColumn(
        "copies", greatest("copies", threshold)
    )
    grouped_docs = docs.join(broadcast(sampled), "digest").groupBy("digest", "copies")
    return materialize(grouped_docs.agg(F.max("text").alias("text")), "toxic-examples")


def _select_cues(examples: DataFrame, docs: DataFrame, digests: DataFrame) -> pd.Index:
    distinct_terms = map_texts(
        lambda texts: _extract_terms(texts).distinct().to_arrow(),
        "text",
        "array<bigint>",
    )
    frequent_terms = (
        examples.select(explode(distinct_terms).alias("term"))
        .groupBy("term")
        .count()
        .where(col("count") >= _MIN_EXAMPLES)
        .toArrow()
        .sort_by("term")
    )
    terms = pd.Index(frequent_terms["term"].to_numpy())
    observed = frequent_terms["count"].to_numpy()
    if terms.empty:
        return terms
    digest_counts = digests.groupBy("digest").agg(count("*").alias("copies"))
    docs_with_counts = Lookup(
        digest_counts.where(col("copies") > 1), ["digest"]
    ).attach(docs, "left")
    expected = (
        _compute_document_frequencies(docs_with_counts, terms)
        * examples.count()
        / digest_counts.count()
    )
    log_likelihood_ratio = observed * np.log(observed / expected) - (
        observed - expected
    )
    return terms[(observed > 2 * expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)]


def _compute_document_frequencies(docs: DataFrame, terms: pd.Index) -> np.ndarray:
    """Count the distinct texts that contain each term, pre-aggregating before the shuffle.

    Each duplicate of a text contributes ``1 / copies``, which avoids a shuffle to deduplicate.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms))
        for batch in batches:
            row_weights = 1 / batch["copies"].fill_null(1).to_numpy()
            for texts in iter_text_slices(batch["text"]):
                term_indices = _lookup_term_indices(
                    terms, _extract_terms(texts).distinct()
                )
                slice_weights, row_weights = np.split(row_weights, [len(texts)])
                np.add.at(
                    counts,
                    term_indices.values,
                    np.repeat(slice_weights, term_indices.sizes),
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "n": counts[indices]})

    texts = docs.select(make_valid_utf8("text").alias("text"), "copies")
    partial_counts = texts.mapInArrow(count_partition_terms, "place bigint, n double")
    totals = partial_counts.groupBy("place").agg(rint(F.sum("n")).alias("n")).toArrow()
    return np.bincount(totals["place"].to_numpy(), totals["n"].to_numpy(), len(terms))


def _extract_terms(texts: pa.StringArray) -> Ragged:
    """Return each text's word hashes, each followed by the hash of its stem."""
    words = split_normalized_words(texts)
    stems = words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES))
    term_hashes = np.column_stack([words.hashes().values, ~stems.hashes().values])
    return Ragged(term_hashes.ravel().view(np.int64), 2 * words.offsets)


def _lookup_term_indices(vocabulary: pd.Index, terms: Ragged) -> Ragged:
    """Map terms to their indices in ``vocabulary``, dropping out-of-vocabulary terms."""
    indices = vocabulary.get_indexer(terms.values).astype(np.int32)
    return Ragged(indices, terms.offsets).where(indices >= 0)


def _prior_only_weights(n_cues: int, prior: float) -> np.ndarray:
    """Return bias-only weights that give every text a score of ``prior``."""
    with np.errstate(divide="ignore"):
        return np.r_[np.zeros(n_cues), np.log(prior) - np.log1p(-prior)]
