"""Read and validate ZIP archives of ride CSV files.

Python only decompresses the data into blocks of complete lines, which Spark splits, parses and
casts. Validation is all-or-nothing: one bad checksum makes the whole archive unreadable. Archives
are therefore read in two passes to avoid buffering or persisting decompressed text. The first
pass validates each archive and collects its headers, and the second emits the data lines.
"""

import io
import logging
import uuid
from collections.abc import Iterator
from typing import IO, NamedTuple
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    explode,
    inline,
    isnotnull,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    split,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.functions.parsing import has_text, uri_path
from spokeflow.operators.lookup import Lookup
from spokeflow.sources.csv_lines import CsvFiles, parse_header_layout
from spokeflow.sources.paths import list_scanned_files
from spokeflow.workspace import (
    is_underpartitioned,
    repartition_round_robin,
    materialize,
)

log = logging.getLogger(__name__)

MEMBER_LINE_KEY = ("archive_id", "member_name", "line_no")

_BLOCK_BYTES = 256 * 1024
_BLOCKS_PER_BATCH = 64
_MAX_LOGGED_ARCHIVES = 20
_NAME_HASH_BITS = 31

_ZIP_GLOB = "*.[zZ][iI][pP]"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_CONTENTS_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("archive_name", pa.string()),
        ("error", pa.string()),
        ("csv_names", pa.list_(pa.string())),
        ("csv_headers", pa.list_(pa.string())),
        ("csv_bytes", pa.int64()),
        ("n_other", pa.int64()),
    ]
)
_BLOCKS_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member_name", pa.string()),
        ("header_line", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)


class UnreadableArchiveError(Exception):
    """Raised when an archive has no content, is not a ZIP file or has an unreadable member."""


class UnpackedArchives(NamedTuple):
    """CSV members of the readable archives, plus the unreadable archives with their ``error``."""

    members: CsvFiles
    unreadable: DataFrame


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of ``.zip`` files as ``archive_id``, ``archive_name`` and ``content``."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=_ZIP_GLOB)
    # Spark skips zero-byte files, so add them back: they are failed downloads and must be reported.
    archive_name = substring_index(uri_path("uri"), "/", -1).alias("archive_name")
    scanned = _to_archive_rows(files)
    empty_files = (
        list_scanned_files(files)
        .select(archive_name)
        .join(scanned, "archive_name", "anti")
    )
    empty_archives = empty_files.withColumn("archive_id", _name_hash("archive_name"))
    return scanned.unionByName(empty_archives, allowMissingColumns=True)


def stream_archives(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream non-empty ZIP files from a directory, with the same schema as ``read_archives``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(
        folder, pathGlobFilter=_ZIP_GLOB, maxFilesPerTrigger=files_per_batch
    )
    return _to_archive_rows(files)


def _to_archive_rows(files: DataFrame) -> DataFrame:
    # Pack mtime seconds above the name hash, so later downloads get higher IDs across runs.
    timestamp_bits = shiftleft(unix_seconds("modificationTime"), _NAME_HASH_BITS)
    archive_name = substring_index("path", "/", -1).alias("archive_name")
    return files.select(
        (timestamp_bits + _name_hash(archive_name)).alias("archive_id"),
        archive_name,
        "content",
    )


def _name_hash(name: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(name), 64 - _NAME_HASH_BITS)


def list_contents(archives: DataFrame) -> DataFrame:
    """Validate each archive and materialize its content metadata, or its ``error`` if unreadable.

    The metadata columns are ``csv_names``, ``csv_headers``, ``csv_bytes`` (total uncompressed CSV
    size) and ``n_other`` (number of non-CSV members).
    """
    contents = archives.mapInArrow(
        _inspect_archive_batches, from_arrow_schema(_CONTENTS_SCHEMA)
    )
    return materialize(contents, "archive-contents")


def audit_archive_contents(archives: DataFrame) -> DataFrame:
    """Report each archive's status, contents and number of files superseded by later archives."""
    contents = list_contents(archives)
    latest_member_counts = (
        contents.select("archive_id", explode("csv_names").alias("name"))
        .groupBy("name")
        .agg(F.max("archive_id").alias("archive_id"))
        .groupBy("archive_id")
        .count()
    )
    n_csv = array_size("csv_names").cast("bigint")
    status = (
        when(isnotnull("error"), "unreadable")
        .when(n_csv == 0, "no_csv")
        .otherwise("ok")
    )
    return contents.join(latest_member_counts, "archive_id", "left").select(
        "archive_id",
        "archive_name",
        status.alias("status"),
        n_csv.alias("n_csv"),
        "n_other",
        "csv_bytes",
        (n_csv - zeroifnull("count")).alias("n_replaced"),
    )


def unpack(archives: DataFrame) -> UnpackedArchives:
    """Validate the archives and parse each CSV member of the readable ones using its own header.

    Records are keyed by ``archive_id``, ``member_name`` and ``line_no``. They are not materialized,
    so each action parses the archives again. ``members.headers`` lists all CSV members, including
    empty ones.
    """
    contents = list_contents(archives)
    unreadable = filter_unreadable(contents)
    readable = Lookup(unreadable.select("archive_id"), ["archive_id"]).attach(
        archives, "left_anti"
    )
    blocks = readable.mapInArrow(_iter_block_batches, from_arrow_schema(_BLOCKS_SCHEMA))
    if is_underpartitioned(archives):
        blocks = repartition_round_robin(blocks)
    member_cols = ("archive_id", "member_name", *parse_header_layout("header_line"))
    records = (
        blocks.select(*member_cols, "first_line_no", "text")
        .select("*", posexplode(split("text", "\n")).alias("offset", "line"))
        .where(has_text("line"))
        .withColumn("line_no", col("first_line_no") + col("offset"))
        .select(*MEMBER_LINE_KEY, "line", "header", "places")
    )
    exploded_headers = inline(arrays_zip("csv_names", "csv_headers")).alias(
        "member_name", "header_line"
    )
    headers = contents.select("archive_id", exploded_headers).select(*member_cols)
    return UnpackedArchives(CsvFiles(headers, records), unreadable)


def filter_unreadable(contents: DataFrame) -> DataFrame:
    """Return the archives for which ``list_contents`` reported an ``error``."""
    return contents.where(isnotnull("error")).select(
        "archive_id", "archive_name", "error"
    )


def report_unreadable(unreadable: DataFrame, folder: str) -> None:
    """Write a report of unreadable archives under ``folder/unreadable`` and log the first few."""
    archives_to_log = unreadable.orderBy("archive_id").take(_MAX_LOGGED_ARCHIVES)
    if not archives_to_log:
        return
    report_path = f"{folder}/unreadable/run={uuid.uuid4()}"
    unreadable.hint("rebalance").write.parquet(report_path)
    for archive in archives_to_log:
        log.warning("skipped unreadable archive %d (%s): %s", *archive)
    log.warning(
        "all %d unreadable archives are listed in %s", unreadable.count(), report_path
    )


def get_csv_members(archive: ZipFile) -> dict[str, ZipInfo]:
    """Return the archive's CSV entries by name, keeping the last entry for duplicate names."""
    entries = archive.infolist()
    return {
        entry.filename: entry
        for entry in entries
        if entry.filename.lower().endswith(".csv")
    }


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each row as a dict, copying only one archive at a time out of Arrow memory."""
    for row_index in range(batch.num_rows):
        yield from batch.slice(row_index, 1).to_pylist()


def _open_validated_zip(content: bytes | None) -> ZipFile:
    if content is None:
        raise UnreadableArchiveError("no content")
    try:
        archive = ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(_BLOCK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt data can raise errors from zipfile, struct, the codecs or any decompressor.
        raise UnreadableArchiveError(f"{type(error).__name__}: {error}") from error
    return archive


def _inspect_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_rows = [
            _inspect_archive(row.pop("content")) | row for row in iter_batch_rows(batch)
        ]
        yield pa.RecordBatch.from_pylist(metadata_rows, _CONTENTS_SCHEMA)


def _inspect_archive(content: bytes | None) -> dict:
    try:
        archive = _open_validated_zip(content)
    except UnreadableArchiveError as error:
        return {"error": str(error)}
    members = get_csv_members(archive)
    return {
        "csv_names": list(members),
        "csv_headers": [
            _read_header(archive.open(entry))[0] for entry in members.values()
        ],
        "csv_bytes": sum(entry.file_size for entry in members.values()),
        "n_other": len(set(archive.namelist())) - len(members),
    }


def _iter_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for row in iter_batch_rows(batch):
            for block in _iter_line_blocks(row.pop("content")):
                buffer.append(row | block)
                if len(buffer) == _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCKS_SCHEMA)
                    buffer = []
    yield pa.RecordBatch.from_pylist(buffer, _BLOCKS_SCHEMA)


def _iter_line_blocks(content: bytes) -> Iterator[dict]:
    """Yield blocks of complete data lines from each CSV member of a readable archive."""
    archive = ZipFile(io.BytesIO(content))
    for name, entry in get_csv_members(archive).items():
        with archive.open(entry) as stream:
            header, lines_read = _read_header(stream)
            member_metadata = {"member_name": name, "header_line": header}
            while block := stream.read(_BLOCK_BYTES) + stream.readline():
                yield member_metadata | {
                    "first_line_no": lines_read + 1,
                    "text": _decode(block),
                }
                lines_read += block.count(b"\n")


def _read_header(stream: IO[bytes]) -> tuple[str | None, int]:
    for line_no, raw_line in enumerate(iter(stream.readline, b""), start=1):
        line = _decode(raw_line).removesuffix("\n")
        if line.strip(" "):
            return line, line_no
    return None, 0


def _decode(raw_bytes: bytes) -> str:
    return raw_bytes.decode("utf-8", errors="replace").replace("\r\n", "\n")
