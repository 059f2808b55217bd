"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages except the last preserve the input columns. Null and empty texts are
processed like any other text and tokenize to a single end-of-text token. Texts are never truncated,
and empty input produces empty output. Extra columns do not affect any stage's decisions, regardless
of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from spokeflow.llm.decontamination import drop_contaminated
from spokeflow.llm.examples import get_training_labels
from spokeflow.llm.near_duplicates import drop_near_duplicates
from spokeflow.llm.packing import pack_pieces, assemble_sequences
from spokeflow.llm.pieces import tokenize_into_pieces
from spokeflow.llm.pii import fit_pii, mask_pii
from spokeflow.llm.quality import fit_quality
from spokeflow.llm.queries import GOOD_FROM, SEQUENCE_LENGTH, load_training_encoder
from spokeflow.llm.tables import read_corpus_table
from spokeflow.llm.verification import SimilarityConfig
from spokeflow.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents by a majority vote of their nearest labelled neighbours.

    If there are no labels, all documents are kept. Ties keep the document, and null or empty texts
    get the overall majority label. Duplicate rows and rows with a null id are classified as usual.
    """
    labels = get_training_labels(read_corpus_table(spark, sf_dir, "labels"), "quality")
    return docs.where(fit_quality(docs, labels).score() >= GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% shingle similarity, keeping the smallest id in each group.

    Rows with the same id are deduplicated. Texts with no words and rows with a null id are never
    treated as near-duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null or empty texts and items never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and adjust ``n_chars`` accordingly.

    All rows are preserved, including duplicates. A null text or ``n_chars`` stays null, and
    overlapping spans are merged into one placeholder.
    """
    text_length = zeroifnull(length("text"))
    masked = mask_pii(
        docs.withColumn("n_chars", col("n_chars") - text_length), fit_pii(docs)
    )
    return masked.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence and offset.

    Only texts longer than a sequence are split. Duplicate rows are packed separately, and ties
    between candidate sequences are broken by best fit.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, load_training_encoder(), SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Build and write training sequences using the session configured by ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.tables)).write.parquet(args.out)


if __name__ == "__main__":
    main()
