"""Read folders of text files as numbered lines."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    substr,
    when,
)

from spokeflow.functions.parsing import uri_path
from spokeflow.operators.lookup import Lookup
from spokeflow.sources.paths import qualify_uri, list_scanned_files
from spokeflow.workspace import with_fixed_partitions


def read_lines(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read all files under a folder as ``file_name``, ``line_no`` (1-based) and ``line``.

    ``file_name`` is relative to the folder; only files whose names start with ``prefix`` are opened.
    Large files are read in splits. A first pass counts the lines per split without copying text.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    root = _get_root_path(spark, folder)
    if prefix:
        text_df = text_df.where(
            _relative_path(root, "_metadata.file_path").startswith(prefix)
        )
    raw_lines = with_fixed_partitions(
        text_df.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_size").alias("file_size"),
            monotonically_increasing_id().alias("serial"),
            (octet_length("value") + 1).alias("n_bytes"),
            make_valid_utf8("value").alias("raw"),
        )
    )
    offsets = _compute_split_offsets(raw_lines).withColumn(
        "file_name", _relative_path(root, "uri")
    )
    line_no = col("serial") + col("shift")
    raw = col("raw")
    ends_with_crlf = raw.endswith("\r") & (line_no <= col("n_line_feeds"))
    line = when(ends_with_crlf, left(raw, length(raw) - 1)).otherwise(raw)
    lines_with_offsets = Lookup(offsets, ["uri", "split"]).attach(raw_lines)
    return lines_with_offsets.select(
        "file_name", line_no.alias("line_no"), line.alias("line")
    )


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """List the ``file_name`` of every file that ``read_lines`` scans, including empty files."""
    files = list_scanned_files(spark.read.text(folder, recursiveFileLookup=True))
    names = files.select(
        _relative_path(_get_root_path(spark, folder), "uri").alias("file_name")
    )
    return names.where(col("file_name").startswith(prefix))


def _compute_split_offsets(raw_lines: DataFrame) -> DataFrame:
    """Compute each split's offset from ``serial`` to line number and its file's line feed count."""
    file_window = Window.partitionBy("uri")
    lines_before = F.sum("n_lines").over(file_window.orderBy("split")) - col("n_lines")
    # The reader strips a 3-byte BOM; any other size difference means no trailing line feed.
    missing_final_lf = ~(col("file_size") - F.sum("n_bytes").over(file_window)).isin(
        0, 3
    )
    return (
        raw_lines.groupBy("uri", "split", "file_size")
        .agg(
            F.min("serial").alias("first"),
            count("*").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .select(
            "uri",
            "split",
            (lines_before - col("first") + 1).alias("shift"),
            (F.sum("n_lines").over(file_window) - missing_final_lf.cast("int")).alias(
                "n_line_feeds"
            ),
        )
    )


def _get_root_path(spark: SparkSession, folder: str) -> str:
    return unquote(urlsplit(qualify_uri(spark, folder)).path).rstrip("/") + "/"


def _relative_path(root: str, uri_column: str) -> Column:
    """Return a file's path relative to ``root``, or its full path if a glob matched outside it."""
    path = uri_path(uri_column)
    return when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(path)
