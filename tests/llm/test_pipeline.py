"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from spokeflow.llm.queries import load_training_encoder
from spokeflow.llm.tables import CORPUS_SCHEMAS
from spokeflow.workspace import materialize
from tests.llm.made_up import replace_random_words, make_text
from tests.test_task_failures import inject_task_failures

BENCHMARK_ITEM = make_text(500, 30)
CLEAN_DOCS = {n: make_text(n, 150) for n in range(60)}
# Synthetic low-quality text and a fake email address.
LOW_QUALITY_DOCS = {n: make_text(n).upper().replace(" ", "!! ") for n in range(60, 90)}
PII_DOCS = {95: f"{make_text(95)} jo@example.org {make_text(96)}"}
DUPLICATE_DOCS = {90: CLEAN_DOCS[1], 91: replace_random_words(CLEAN_DOCS[2], 1, 0)}
CONTAMINATED_DOCS = {93: f"{make_text(93)} {BENCHMARK_ITEM} {make_text(94)}"}
EDGE_CASE_DOCS = {97: None, 98: "", 99: make_text(99, 50_000), None: make_text(100)}

ALL_DOCS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | DUPLICATE_DOCS
    | CONTAMINATED_DOCS
    | PII_DOCS
    | EDGE_CASE_DOCS
)
ROWS = [
    (n, text, None, "web", None if text is None else len(text))
    for n, text in ALL_DOCS.items()
]
ROWS += ROWS[:1]


@pytest.fixture
def write(frame, tmp_path: Path):
    def write_tables(**tables: list) -> str:
        for name in ("documents", "labels", "benchmark"):
            df = frame(tables.get(name, []), CORPUS_SCHEMAS[name])
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def folder(write) -> str:
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    return write(documents=ROWS, labels=labels, benchmark=[(1, BENCHMARK_ITEM)])


def test_stages_change_only_expected_rows_despite_task_failures(
    spark, cluttered, folder
):
    docs = cluttered(ROWS, CORPUS_SCHEMAS["documents"])
    columns = docs.columns
    expected_ids = Counter(row[0] for row in ROWS)
    *filters, (_, final_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(
        filters,
        [LOW_QUALITY_DOCS, [0, *DUPLICATE_DOCS], CONTAMINATED_DOCS, []],
        strict=True,
    ):
        docs = materialize(stage(spark, inject_task_failures(docs), folder), name)
        expected_ids -= Counter(list(dropped))
        assert (
            docs.columns == columns
            and Counter(row.doc_id for row in docs.collect()) == expected_ids
        )

    changed = [row for row in docs.collect() if row.text != ALL_DOCS[row.doc_id]]
    masked = PII_DOCS[95].replace("jo@example.org", "[EMAIL]")
    assert [(row.text, row.n_chars) for row in changed] == [(masked, len(masked))]
    assert {
        row.doc_id
        for row in final_stage(spark, inject_task_failures(docs), folder).collect()
    } == set(expected_ids)


def test_pipeline_outputs_token_ids_of_masked_texts(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in chunks} == set(CLEAN_DOCS | PII_DOCS | EDGE_CASE_DOCS)
    masked = PII_DOCS[95].replace("jo@example.org", "[EMAIL]")
    (token_ids,) = [
        np.frombuffer(row.ids, "<u4").tolist() for row in chunks if row.doc_id == 95
    ]
    assert token_ids == [*load_training_encoder().tokenizer.encode(masked).ids, 1]
    n_tokens = sum(row.length for row in chunks)
    assert len({row.sequence_id for row in chunks}) <= 1.05 * n_tokens / 4096 + 1


def test_empty_corpus_produces_no_sequences(spark, write, tmp_path):
    corpus_pipeline.main([f"--tables={write()}", f"--out={tmp_path / 'out'}"])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.isEmpty() and output_df.columns == [
        "sequence_id",
        "ids",
        "doc_ids",
        "offsets",
    ]
