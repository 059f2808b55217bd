"""Queries that run each operator with its production settings on the full tables in a directory."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    rint,
    sha2,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from spokeflow.llm.decontamination import find_benchmark_items
from spokeflow.llm.examples import is_held_out, get_training_labels
from spokeflow.llm.licenses import find_licenses
from spokeflow.llm.near_duplicates import find_near_duplicate_groups
from spokeflow.llm.packing import pack_pieces
from spokeflow.llm.pieces import DocumentEncoder, tokenize_into_pieces, uncased_words
from spokeflow.llm.pii import find_pii, fit_pii
from spokeflow.llm.quality import fit_quality
from spokeflow.llm.tables import read_corpus_table
from spokeflow.llm.token_counts import UnigramCounter, count_tokens
from spokeflow.llm.top_k import PivotIndex
from spokeflow.llm.toxicity import fit_toxicity
from spokeflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules, infer_redirects

TOXIC_FROM, GOOD_FROM = 0.7, 0.5
SEQUENCE_LENGTH = 4096

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Naive DuckDB reference queries that produce the same results, over views named after the tables.
_SQL_DIR = resources.files("spokeflow.llm") / "sql"
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
SIMILAR_VECTORS_SQL = (_SQL_DIR / "similar_vectors.sql").read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity. Negative labels are used only to estimate the class prior."""
    docs = read_corpus_table(spark, tables, "documents")
    labels = get_training_labels(read_corpus_table(spark, tables, "labels"), "toxic")
    (prior,) = labels.agg(zeroifnull(avg("label"))).first()
    model = fit_toxicity(docs, labels.where(col("label") == 1), prior)
    return _classify_documents(docs, model.score(), TOXIC_FROM)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Find standard licence notices in the documents."""
    return find_licenses(read_corpus_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% five-word shingle similarity."""
    return find_near_duplicate_groups(read_corpus_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows each page, taking its URL aliases into account."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("action", "host", "path")
    pages = read_corpus_table(spark, tables, "pages")
    return apply_url_rules(pages, rules, infer_redirects(pages))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    docs, items = (
        read_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, items)


def packing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Assign document pieces to packed sequences, replacing their token ids with a checksum."""
    docs = read_corpus_table(spark, tables, "documents")
    pieces = tokenize_into_pieces(docs, load_training_encoder(), SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``is_certain``."""
    docs = read_corpus_table(spark, tables, "documents")
    model = fit_pii(docs)
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def count_certain(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_pii(docs, model).select(
        "doc_id",
        *(
            count_certain(kind.name).alias(f"n_{kind.name}")
            for kind in model.kinds
            if kind.form_suffices
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours."""
    docs = read_corpus_table(spark, tables, "documents")
    labels = get_training_labels(read_corpus_table(spark, tables, "labels"), "quality")
    return _classify_documents(docs, fit_quality(docs, labels).score(), GOOD_FROM)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    counter = UnigramCounter.from_sentencepiece(
        _get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_corpus_table(spark, tables, "documents"), counter)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 other vectors by quantised inner product."""

    def quantize(x: Column) -> Column:
        # Unlike floor, rint returns a double, so infinities and NaN are preserved.
        rounded = rint(64 * x)
        return when(rounded > 64 * x, rounded - 1).otherwise(rounded)

    embeddings = read_corpus_table(spark, tables, "embeddings")
    vectors = embeddings.withColumn("embedding", transform("embedding", quantize))
    queries = vectors.where(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    hits = PivotIndex(vectors).search(queries, k=20, exclude_own_id=True)
    return hits.withColumn("score", col("score").try_cast("bigint"))


def load_training_encoder() -> DocumentEncoder:
    """Load the encoder (tokenizer and end-of-document token) used to build training sequences."""
    tokenizer = Tokenizer.from_file(_get_tokenizer_path("word_bpe_49k.json"))
    return DocumentEncoder(tokenizer, end_id=1, chunking=uncased_words)


def _get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _classify_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
