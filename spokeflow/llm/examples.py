"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out() -> Column:
    """Return true for the deterministic third of ``doc_id`` values held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the non-holdout rows where ``label_col`` is 0 or 1."""
    doc_labels = labels.select("doc_id", col(label_col).alias("label"))
    return doc_labels.where(col("label").isin(0, 1) & ~is_held_out())


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``doc_id``, ``label`` and full ``text`` of at most ``max_examples`` documents.

    Sampling depends only on the ids. Rows with a null id or label are skipped. Duplicate ids
    produce one example, with the maximum label and the maximum text.
    """
    sampled_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
