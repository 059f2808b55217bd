"""Test the accuracy of the toxicity and quality classifiers on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import queries
from spokeflow.llm.examples import sample_labelled_texts, get_training_labels
from spokeflow.llm.quality import fit_quality
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.toxicity import Sample, fit_toxicity, minimise_risk
from tests.llm.made_up import DOCS_SCHEMA, make_text

LABELS_SCHEMA = "doc_id bigint, label int"

# Synthetic placeholders for insults.
TOXIC_WORDS = "zorblax quimwit snarfle dweezil".split()


def scores(model, docs) -> list[float]:
    return [score for (score,) in docs.select(model.score()).collect()]


@pytest.mark.parametrize(
    ("query", "label", "threshold", "min_accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.95),
        (queries.quality_scores, "quality", 0.5, 0.99),
    ],
)
def test_held_out_accuracy(spark, corpus, duck, query, label, threshold, min_accuracy):
    scored = query(spark, corpus).toPandas()
    assert sorted(scored.doc_id) == sorted(duck.sql("FROM documents").df().doc_id)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    assert list(scored.predicted) == list(scored.score >= threshold)
    holdout = scored[scored.held_out].merge(duck.sql("FROM labels").df())
    assert (holdout.predicted == holdout[label]).mean() >= min_accuracy


def test_training_labels_exclude_invalid_and_holdout_rows(frame):
    rows = [(n, [0, 1, None, 7][n % 4]) for n in range(40)] + [(None, 1)]
    labels = get_training_labels(
        frame(rows, "doc_id bigint, toxic int"), "toxic"
    ).collect()
    assert labels == [
        (n, n % 4) for n in range(40) if n % 4 < 2 and zlib.crc32(b"%d" % n) % 3 != 1
    ]


def test_sample_size_is_capped_with_duplicate_ids(frame):
    docs = frame([(n % 10, make_text(n)) for n in range(100)], DOCS_SCHEMA)
    examples = sample_labelled_texts(
        docs, frame([(n % 50, n // 50) for n in range(100)], LABELS_SCHEMA), 6
    )
    assert [row.label for row in examples.collect()] == [1] * 6


def test_toxicity_model_trains_without_negative_labels(cluttered):
    rng = random.Random(0)
    texts = [
        " ".join([make_text(n), *rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0))])
        for n in range(600)
    ]
    positives = cluttered([(n, None) for n in [*range(0, 150, 5), 0, None, 999]])
    docs = cluttered([*enumerate(texts), (None, None), (600, "")])
    model = fit_toxicity(docs, positives, prior=0.2, shard_rows=250)
    assert [score >= 0.7 for score in scores(model, docs)[:600]] == [
        n % 5 == 0 for n in range(600)
    ]

    long_text = make_text(1000, 200_000)
    edge_cases = [None, "", long_text, long_text + " ZORBLAX, quimwit!" * 4000]
    null, empty, clean, toxic = scores(model, cluttered(enumerate(edge_cases)))
    assert null == empty <= clean < 0.3 and toxic >= 0.7


def make_toxicity_corpus() -> list[str]:
    rng = random.Random(0)
    return [
        " ".join([make_text(n), *rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0))])
        for n in range(600)
    ]


def make_long_toxic_text(text_id: int) -> str:
    """A long toxic text with many words of its own, made up for the test."""
    return " ".join([f"{text_id}x{n}" for n in range(1500)] + TOXIC_WORDS * 10)


@pytest.mark.parametrize("max_examples", [20_000, 40])
def test_toxicity_model_is_robust_to_heavily_duplicated_positives(
    cluttered, max_examples
):
    def fit_with_duplicates(n_copies: int):
        texts = (
            make_toxicity_corpus()
            + [make_long_toxic_text(n) for n in range(3)] * n_copies
        )
        positives = cluttered(
            [(n, None) for n in [*range(0, 300, 5), *range(600, len(texts))]]
        )
        prior = (120 + 3 * n_copies) / len(texts)
        return fit_toxicity(cluttered(enumerate(texts)), positives, prior, max_examples)

    model = fit_with_duplicates(1000)
    *corpus_scores, duplicate_score = scores(
        model, cluttered(enumerate([*make_toxicity_corpus(), make_long_toxic_text(0)]))
    )
    assert [score >= 0.7 for score in corpus_scores] == [n % 5 == 0 for n in range(600)]
    assert duplicate_score >= 0.7
    if max_examples > 63:
        assert model.cues.equals(fit_with_duplicates(1).cues)


def test_all_informative_terms_are_selected_as_features(frame):
    near_duplicates = [f"{make_long_toxic_text(n % 3)} post{n}" for n in range(120)]
    docs = frame(enumerate(make_toxicity_corpus() + near_duplicates), DOCS_SCHEMA)
    positives = docs.where("doc_id >= 600 OR doc_id % 10 = 0")
    model = fit_toxicity(docs, positives, prior=240 / 720)
    expected = [n % 5 == 0 or n >= 600 for n in range(720)]
    assert [score >= 0.7 for score in scores(model, docs)] == expected
    assert len(model.cues) > 4500


def test_minimise_risk_does_not_overfit_positives():
    # Feature 0 indicates toxicity. Feature 1 is spurious: it occurs in every labelled
    # positive, but also in many clean texts.
    rows = [[0, 1]] * 10, [[0]] * 5 + [[0, 1]] * 5 + [[1]] * 20 + [[]] * 70
    toxic, unlabelled = (
        Sample(Ragged.from_arrow(pa.array(r)), np.ones(len(r))) for r in rows
    )
    toxic_weight, spurious_weight, bias = minimise_risk(
        toxic, unlabelled, prior=0.1, n_cues=2
    )
    assert toxic_weight + spurious_weight + bias > 2 and spurious_weight + bias < -2


@pytest.mark.parametrize("prior", [0.0, 0.25, 1.0])
def test_toxicity_score_equals_prior_without_examples(frame, prior):
    docs = frame([(1, make_text(1)), (2, None)], DOCS_SCHEMA)
    assert scores(fit_toxicity(docs, docs.limit(0), prior), docs) == pytest.approx(
        [prior] * 2
    )


@pytest.fixture
def graded(cluttered):
    # Turn every second text into a synthetic low-quality example.
    transforms = [
        str,
        lambda t: t.upper().replace(" ", "!! "),
        str,
        lambda t: f"{t[:9]} " * 40,
    ]
    texts = [transforms[n % 4](make_text(n, 20 + n)) for n in range(120)]
    return cluttered(enumerate(texts)), cluttered(
        [(n, 1 - n % 2) for n in range(60)], LABELS_SCHEMA
    )


def test_quality_scores_for_unseen_and_edge_case_texts(graded, cluttered):
    model = fit_quality(*graded)
    assert [score >= 0.5 for score in scores(model, graded[0])] == [
        n % 2 == 0 for n in range(120)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        make_text(1, 200_000),
        f"{make_text(1, 100)} {'again ' * 200_000}",
    ]
    *empty, high_quality, low_quality = scores(
        model, cluttered([(None, text) for text in edge_cases])
    )
    assert empty == [0.5] * 3 and high_quality > 0.5 > low_quality


def test_votes_are_weighted_by_exact_cosine_similarity(graded, frame):
    docs = graded[0].where("doc_id < 60")
    labels = np.random.default_rng(0).integers(2, size=60)
    model = fit_quality(
        docs, frame(enumerate(labels.tolist()), LABELS_SCHEMA), n_neighbours=60
    )
    weights = np.maximum(model.examples @ model.examples.T, 0)
    assert scores(model, docs) == pytest.approx(
        weights @ labels / weights.sum(axis=1), abs=1e-3
    )


def test_all_tied_neighbours_vote(frame):
    docs = frame(
        [(n, "the same text") for n in range(4)] + [(4, "OTHER!!")], DOCS_SCHEMA
    )
    model = fit_quality(
        docs, frame(enumerate([1, 0, 0, 0, 1]), LABELS_SCHEMA), n_neighbours=2
    )
    assert scores(model, docs)[:4] == pytest.approx([0.25] * 4)


def test_empty_training_data_produces_neutral_models(frame):
    empty_df = frame([], DOCS_SCHEMA)
    single_doc_df = frame([(1, make_text(1))], DOCS_SCHEMA)
    assert scores(fit_quality(empty_df, frame([], LABELS_SCHEMA)), single_doc_df) == [
        0.5
    ]
    assert scores(fit_toxicity(empty_df, single_doc_df, 0.1), empty_df) == []
