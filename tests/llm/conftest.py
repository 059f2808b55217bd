"""Shared corpus and edge-case document fixtures for the LLM tests."""

import os
from collections.abc import Callable, Iterator, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeflow.llm.tables import CORPUS_SCHEMAS
from tests.llm.made_up import DOCS_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    action bands bucket cell component count cues floor host ids item_id kept kind label leader
    length load n_shingles n_tokens node offset own path piece pivot rank row rule score
    sequence_id serial shard spans start tile verdict votes
""".split()


@pytest.fixture(scope="session")
def corpus(town) -> str:
    """Return the path to a corpus of 1,000 documents."""
    return os.path.join(os.path.dirname(town.folder), "sf0.01")


@pytest.fixture(scope="session")
def duck(corpus: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="session")
def corpus_texts(duck) -> dict[int, str]:
    return dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture
def cluttered(frame) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that adds extra columns to expose name collisions."""

    def create_df(rows: Sequence[tuple], schema: str = DOCS_SCHEMA) -> DataFrame:
        df = frame(rows, schema)
        return df.withColumns(
            {c: lit("extra") for c in CONFLICTING_COLUMN_NAMES if c not in df.columns}
        )

    return create_df
