"""Test license detection with notices inserted at every window alignment."""

import pytest

from spokeflow.llm import queries
from spokeflow.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from spokeflow.llm.licenses import LicenseIndex, find_licenses
from tests.comparing import to_row_multiset
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, make_text


def test_distinguishes_similar_templates_at_any_offset(frame):
    cases = [
        (template, n_before)
        for template in STANDARD_TEMPLATES
        for n_before in (0, 1, 7, 30, 127)
    ]
    texts = [
        f"{make_text(1, n)}\n{template.text.upper()}.\n{make_text(2, n)}"
        for template, n in cases
    ]
    matches = find_licenses(frame(enumerate(texts), DOCS_SCHEMA)).drop("end_word")
    assert sorted(matches.collect()) == [
        (doc_id, template.license, template.family, 1.0, n)
        for doc_id, (template, n) in enumerate(cases)
    ]


def test_edited_notices_match_by_exact_containment(frame):
    def get_trigrams(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    template = LicenseTemplate("Made-Up", "restricted", make_text(1, 67))
    texts = [
        f"{make_text(2, n)} {replace_random_words(template.text, n % 8, n)} {make_text(3, 200)}"
        for n in range(300)
    ]
    containments = [
        len(get_trigrams(text) & get_trigrams(template.text)) / 65 for text in texts
    ]
    matches = find_licenses(
        frame(enumerate(texts), DOCS_SCHEMA), LicenseIndex([template])
    ).collect()
    assert sorted((row.doc_id, row.containment) for row in matches) == [
        (doc_id, score) for doc_id, score in enumerate(containments) if score >= 0.8
    ]
    assert 0.8 in containments and min(containments) < 0.8


def test_query_finds_all_license_notices(spark, corpus, corpus_texts):
    keywords = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    assert {row[:2] for row in queries.license_notices(spark, corpus).collect()} == {
        (doc_id, license)
        for doc_id, text in corpus_texts.items()
        for keyword, license in keywords.items()
        if keyword in text
    }


def test_handles_edge_case_rows(cluttered, frame):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_text(1, 300_000)} {notice}"),
        (None, notice * 2),
    ]
    matches = find_licenses(
        cluttered([*rows, (4, notice), (4, notice), (5, "the MIT License")])
    )
    assert to_row_multiset(matches.select("doc_id", "start_word", "end_word")) == {
        (3, 300_000, 300_005): 1,
        (None, 0, 5): 1,
        (None, 5, 10): 1,
        (4, 0, 5): 2,
    }
    assert find_licenses(frame([], DOCS_SCHEMA)).isEmpty()
    assert find_licenses(frame([(1, notice)], DOCS_SCHEMA), LicenseIndex([])).isEmpty()


def test_rejects_template_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseIndex([LicenseTemplate("MIT", "permissive", "MIT License")])


def test_adjacent_duplicate_notices_match_separately(frame):
    cases = [
        (template, n_between)
        for template in STANDARD_TEMPLATES
        for n_between in (0, 1, 3, 400)
    ]
    texts = [
        f"{make_text(n, n)} {template.text} {make_text(0, n_between)} {template.text}"
        for n, (template, n_between) in enumerate(cases)
    ]
    matches = find_licenses(frame(enumerate(texts), DOCS_SCHEMA)).collect()
    assert sorted((row.doc_id, row.license, row.containment) for row in matches) == [
        (n, template.license, 1.0)
        for n, (template, _) in enumerate(cases)
        for _ in range(2)
    ]
