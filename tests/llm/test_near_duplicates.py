"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import queries
from spokeflow.llm.graph import find_connected_components
from spokeflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spokeflow.llm.verification import SimilarityConfig, min_matching_hashes
from tests.comparing import assert_same_table, to_row_multiset
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, make_text, make_words


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: dict[int, str | None]) -> Counter:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0
        < 85 * len(shingles[a] | shingles[b])
        <= 100 * len(shingles[a] & shingles[b])
    ]
    group_ids = brute_force_components(shingles, edges)
    return Counter(
        (doc, len(shingles[doc]), group_ids[doc], group_ids[doc] == doc)
        for doc in shingles
    )


def test_query_matches_reference_sql(spark, corpus, duck):
    expected = duck.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(queries.near_duplicates(spark, corpus).toArrow(), expected)


def test_preserves_edges_when_groups_exceed_block_size(frame, as_if_large):
    texts = [
        replace_random_words(make_text(1, 150), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 1, 1000 + step))
    texts += [
        replace_random_words(texts[seed], 1, 2000 + seed) for seed in range(3, 120, 4)
    ]
    texts += [make_text(2)] * 90 + [
        f"{make_text(3, 80)} {make_text(seed, 12)}" for seed in range(10, 50)
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        frame(enumerate(texts), DOCS_SCHEMA), block_load=8000
    )
    assert to_row_multiset(groups) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


def test_handles_edge_case_texts_and_threshold_boundary(cluttered):
    words = make_words(4, 24)
    long_text = make_text(5, 200_000)
    texts = [None, None, "", " \t\n", "a b", "A\vB ", "a b c", "b a", "é", "É"]
    texts += ["x " * 5, "x " * 50]
    texts += [
        " ".join(words),
        " ".join(words[:21]),
        " ".join(words[4:]),
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    rows = dict(enumerate(texts, start=-5))
    assert to_row_multiset(
        find_near_duplicate_groups(cluttered(rows.items()))
    ) == brute_force_near_duplicates(rows)


def test_deduplication_keeps_one_row_per_group_and_all_columns(cluttered):
    rows = [
        (3, make_text(1)),
        (3, make_text(1)),
        (7, make_text(1)),
        (None, make_text(1)),
        (8, None),
        (9, None),
    ]
    docs = cluttered(rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_row_multiset(deduplicated) == to_row_multiset(
        cluttered([rows[0], *rows[3:]])
    )


def test_empty_input_produces_no_groups(frame):
    assert find_near_duplicate_groups(frame([], DOCS_SCHEMA)).isEmpty()


def test_pruning_bound_matches_posterior_threshold():
    rates = np.linspace(0, 1, 200_001)[1:-1]

    def posterior(n_matches: int) -> float:
        likelihood = np.exp(
            n_matches * np.log(rates) + (128 - n_matches) * np.log1p(-rates)
        )
        return likelihood[rates >= 0.85].sum() / likelihood.sum()

    min_matches = min_matching_hashes(128, 0.85, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_batch_pruning_keeps_only_similar_candidates():
    config = SimilarityConfig()
    base = make_text(1, 400)
    texts = [base] + [
        replace_random_words(base, n_edits, seed)
        for n_edits in (5, 25)
        for seed in range(100)
    ]
    bands = config.bands(config.sets(pa.array(texts)))
    assert (bands[101:] == bands[0]).any(axis=1).sum() > 20
    assert set(config.survivors(bands, 0, np.arange(1, 201))) == set(range(1, 101))


def test_connected_components_of_chain_star_and_random_graphs(frame, as_if_large):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 140), 40)
    edges = [(n, n + 1) for n in range(40)] + list(zip(shuffled, shuffled[1:]))
    edges += [(299, n) for n in range(200, 299)] * 2
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    components = find_connected_components(
        frame([*edges, (500, 500), (501, None)], "x bigint, y bigint")
    )
    assert dict(components.collect()) == brute_force_components(
        {n for edge in edges for n in edge}, edges
    )


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(percent=120)
