"""Weakly supervised PII detection and masking using only native column expressions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A
single pass counts the vote patterns across the corpus. Expectation-maximization estimates each
labeler's reliability from these counts, and the resulting soft labels train a span classifier
(following Ratner et al., "Data programming", NeurIPS 2016). The classifier is also a column
expression, so no text is shuffled and no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from spokeflow.functions.literals import array_literal
from spokeflow.llm.expressions import bind, prefix_sums
from spokeflow.llm.label_model import (
    LabelModel,
    VotePatterns,
    estimate_reliabilities,
    train_classifier,
)
from spokeflow.llm.pii_kinds import NEGATIVE_CUES, PII_KINDS, PiiKind

LABELERS = ("regex", "gazetteer", "context")

# Classifier features in addition to the votes: regexes on the value and on the preceding text.
_VALUE_FEATURE_PATTERNS = (r"^.{16}", r"[ ().-]", r"[0-9][A-Za-z]|[A-Za-z][0-9]")
_CONTEXT_FEATURE_PATTERNS = (r"[=:] ?[\"']?\z", r"(?:\A|[.!?\n]) ?\z")
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class PiiModel:
    """Fitted PII model with estimated labeler ``reliabilities`` and span classifier ``weights``."""

    kinds: Sequence[PiiKind]
    reliabilities: LabelModel
    weights: np.ndarray

    def spans(self, text: Column) -> Column:
        """Return all PII spans, ordered by kind and then position. Null or empty text has none.

        Each span has its ``kind``, ``start`` and exclusive ``end`` in code points, the equivalent
        byte offsets, the classifier's ``probability``, and ``is_certain``, which is true when the
        format alone identifies it as PII. Spans of different kinds may overlap.
        """
        scored = transform(_find_candidate_spans(text, self.kinds), self._judged)
        return F.filter(scored, lambda span: span.is_certain | (span.probability > 0.5))

    def masked(self, text: Column) -> Column:
        """Replace each run of overlapping PII spans with a placeholder such as ``[EMAIL]``."""
        return bind(self.spans(text), partial(_mask_spans, text))

    def _judged(self, candidate: Column) -> Column:
        intercepts, feature_weights = (
            array_literal(part.tolist(), "double")
            for part in np.split(self.weights, [len(self.kinds)])
        )
        features = concat(candidate.votes, candidate.traits)
        terms = zip_with(
            features, feature_weights, lambda feature, weight: feature * weight
        )
        log_odds = aggregate(
            terms, get(intercepts, candidate.kind), lambda acc, x: acc + x
        )
        # Candidates without a positive vote are never flagged, regardless of their other features.
        has_positive_vote = array_contains(candidate.votes, 1)
        is_format_sufficient = get(
            lit([kind.form_suffices for kind in self.kinds]), candidate.kind
        )
        return struct(
            get(lit([kind.name for kind in self.kinds]), candidate.kind).alias("kind"),
            *(
                candidate[field].alias(field)
                for field in ("start", "end", "start_byte", "end_byte")
            ),
            when(has_positive_vote, 1 / (1 + exp(-log_odds)))
            .otherwise(0.0)
            .alias("probability"),
            (
                is_format_sufficient & (candidate.votes[LABELERS.index("regex")] == 1)
            ).alias("is_certain"),
        )


def fit_pii(docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS) -> PiiModel:
    """Fit a PII model on all candidate spans in ``docs``.

    With no candidates, all labelers are assumed to be fairly reliable. The driver collects at most
    one row per combination of kind, three votes and five features.
    """
    candidates = docs.select(inline(_find_candidate_spans(col("text"), kinds)))
    pattern_counts = sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    )
    n_features = len(_VALUE_FEATURE_PATTERNS) + len(_CONTEXT_FEATURE_PATTERNS)
    patterns = VotePatterns(
        kinds=np.eye(len(kinds))[[row.kind for row in pattern_counts]],
        votes=np.reshape([row.votes for row in pattern_counts], (-1, len(LABELERS))),
        traits=np.reshape([row.traits for row in pattern_counts], (-1, n_features)),
        counts=np.array([row["count"] for row in pattern_counts], float),
    )
    reliabilities = estimate_reliabilities(patterns)
    return PiiModel(kinds, reliabilities, train_classifier(patterns, reliabilities))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, which are empty for null or empty text.

    Duplicate rows and null ids are passed through, and other columns are ignored.
    """
    # The explode generator stops Spark from inlining and re-evaluating this in later projections.
    return docs.select(
        "doc_id", explode(array(model.spans(col("text")))).alias("spans")
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Mask PII in ``text``, preserving all rows, other columns and null values."""
    return docs.withColumn("text", explode(array(model.masked(col("text")))))


def _find_candidate_spans(text: Column, kinds: Sequence[PiiKind]) -> Column:
    triggers = list(dict.fromkeys(kind.trigger for kind in kinds))

    def extract_candidates(is_triggered: Column) -> Column:
        spans_by_kind = []
        for number, kind in enumerate(kinds):
            matches = regexp_extract_all(text, lit(kind.pattern), 0)
            spans = bind(matches, partial(_annotate_matches, text, number, kind))
            spans_by_kind.append(
                when(is_triggered[triggers.index(kind.trigger)], spans)
            )
        return flatten(F.filter(array(*spans_by_kind), lambda spans: spans.isNotNull()))

    return bind(
        array(*(text.rlike(trigger) for trigger in triggers)), extract_candidates
    )


def _annotate_matches(
    text: Column, number: int, kind: PiiKind, values: Column
) -> Column:
    """Add offsets, votes and features to one kind's matches, or return null if there are none.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def build_spans(gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_sums(
                transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                )
            )

        def build_span(ends: Column, value: Column, i: Column) -> Column:
            context = substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            features = [
                *map(value.rlike, _VALUE_FEATURE_PATTERNS),
                *map(context.rlike, _CONTEXT_FEATURE_PATTERNS),
            ]
            return struct(
                lit(number).alias("kind"),
                (ends.chars[i] - length(value)).alias("start"),
                ends.chars[i].alias("end"),
                (ends.bytes[i] - octet_length(value)).alias("start_byte"),
                ends.bytes[i].alias("end_byte"),
                _labeler_votes(kind, value, context).alias("votes"),
                array(*features).cast("array<int>").alias("traits"),
            )

        end_offsets = struct(
            compute_end_offsets(length).alias("chars"),
            compute_end_offsets(octet_length).alias("bytes"),
        )
        return bind(
            end_offsets,
            lambda ends: transform(values, lambda value, i: build_span(ends, value, i)),
        )

    return when(size(values) > 0, bind(split(text, kind.pattern), build_spans))


def _labeler_votes(kind: PiiKind, value: Column, context: Column) -> Column:
    """Return the votes in ``LABELERS`` order: 1 for PII, -1 for not PII, 0 to abstain."""
    return array(
        coalesce(2 * kind.is_well_formed(value).cast("int") - 1, lit(0)),
        when(value.rlike(kind.impersonal), -1)
        .when(value.rlike(kind.listed), 1)
        .otherwise(0),
        when(context.rlike(f"(?i){NEGATIVE_CUES}"), -1)
        .when(context.rlike(f"(?i){kind.cues}"), 1)
        .otherwise(0),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Merge overlapping spans and replace each merged span with a placeholder.

    Starts and ends are sorted independently: text between spans is unmasked exactly where the
    n-th smallest end is at or before the (n+1)-th smallest start.
    """

    def build_masked_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(inputs.data, start + 1, end - start).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            segment = concat(slice_text(inputs.ends[i], span.start), placeholder)
            return when(inputs.ends[i] <= span.start, segment)

        tail = slice_text(array_max(inputs.ends), length(inputs.data))
        return concat(array_join(transform(inputs.starts, build_segment), ""), tail)

    def get_start_and_kind(span: Column) -> Column:
        return struct(span.start_byte.alias("start"), span.kind.alias("kind"))

    # Byte offsets allow constant-time access, whereas code point offsets need a scan from the start.
    mask_inputs = struct(
        make_valid_utf8(text).cast("binary").alias("data"),
        sort_array(transform(spans, get_start_and_kind)).alias("starts"),
        concat(array(lit(0)), sort_array(spans.end_byte)).alias("ends"),
    )
    return when(size(spans) > 0, bind(mask_inputs, build_masked_text)).otherwise(text)
