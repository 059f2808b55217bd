"""Extract downloaded archives into the data directory that downstream jobs read."""

import hashlib
import io
import logging
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import IO, NamedTuple
from zipfile import ZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, greatest, struct
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.operators.lookup import Lookup
from spokeflow.sources.archives import (
    list_contents,
    read_archives,
    report_unreadable,
    iter_batch_rows,
    filter_unreadable,
)
from spokeflow.sources.csv_files import export_stations, read_stations
from spokeflow.sources.data_folder import RIDES_DIR, STATIONS_DIR
from spokeflow.sources.paths import qualify_uri, make_folder
from spokeflow.sources.tables import read_or_empty
from spokeflow.sources.text import read_lines

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("archive_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("path", pa.string()),
    ]
)
_COPY_BUFFER_BYTES = 4 * 1024**2
_MAX_NAME_BYTES = 240
_MAX_PATH_BYTES = 800

_UNSAFE_PATH_PATTERN = re.compile(
    r"""
      [%:\\\x00-\x1f]       # the escape sign itself, and what Hadoop paths cannot hold
    | (?:\A|(?<=/))[./_]    # parent folders, empty names, and names that Spark takes as hidden
    | (?<=\.cs)v(?=/)       # the end of a folder's name that could be a file's
    """,
    re.VERBOSE | re.IGNORECASE,
)


class LandingResult(NamedTuple):
    """All files in the rides directory, and the unreadable archives skipped by this run."""

    files: DataFrame
    unreadable: DataFrame


def run(
    spark: SparkSession, downloads_dir: str, stations_path: str, data_dir: str
) -> LandingResult:
    """Ingest a directory of ZIP archives and a station CSV file into ``data_dir``."""
    return land(
        read_archives(spark, downloads_dir),
        read_stations(spark, stations_path),
        data_dir,
    )


def land(archives: DataFrame, stations: DataFrame, data_dir: str) -> LandingResult:
    """Extract CSV members byte for byte to ``data_dir/rides`` and write ``data_dir/stations``.

    If a file name appears in several archives, within or across runs, the highest ``archive_id``
    takes precedence. Executors write to a temporary file and then move it into place, and the
    manifest is appended to last, so task retries and reruns leave no partial or duplicate output.
    Unreadable archives are listed under ``data_dir/unreadable``.
    """
    spark = archives.sparkSession
    make_folder(spark, f"{data_dir}/{RIDES_DIR}")
    contents = list_contents(archives)
    unreadable = filter_unreadable(contents)
    report_unreadable(unreadable, data_dir)
    to_extract = Lookup(
        _select_latest_members(contents, list_landed_files(spark, data_dir)),
        ["archive_id"],
    )
    # Arrow uses the s3 scheme instead of Hadoop's s3a.
    extract = partial(
        _extract_members, re.sub(r"\As3a:", "s3:", qualify_uri(spark, data_dir))
    )
    manifest_entries = to_extract.attach(archives).mapInArrow(
        extract, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest_entries.write.mode("append").parquet(f"{data_dir}/manifest")
    export_stations(stations, f"{data_dir}/{STATIONS_DIR}")
    log.info("landed the archives and the station list in %s", data_dir)
    return LandingResult(list_landed_files(spark, data_dir), unreadable)


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed ride files with their source archive, size and SHA-256 digest."""
    latest = F.max(struct("archive_id", "n_bytes", "sha256")).alias("latest")
    return (
        _read_manifest(spark, data_dir)
        .groupBy("file_name")
        .agg(latest)
        .select("file_name", "latest.*")
    )


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from landed files, mapping sanitized paths back to their archive member names."""
    escaped_entries = _read_manifest(spark, data_dir).where(
        col("path") != col("file_name")
    )
    name_lookup = Lookup(
        escaped_entries.select("path", "file_name").distinct(), ["path"]
    )
    lines = read_lines(spark, f"{data_dir}/{RIDES_DIR}").withColumnRenamed(
        "file_name", "path"
    )
    file_name = coalesce("file_name", "path").alias("file_name")
    return name_lookup.attach(lines, "left").select(file_name, "line_no", "line")


def get_landing_path(member_name: str) -> str:
    """Return an archive member's sanitized path, relative to the rides directory.

    Member names are untrusted, so characters that could cause path traversal, hidden files or name
    collisions are percent-encoded. Overlong names are truncated and prefixed with their digest.
    """
    escaped = _UNSAFE_PATH_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", member_name
    )
    path_bytes = escaped.encode()
    if (
        len(path_bytes) <= _MAX_PATH_BYTES
        and max(map(len, path_bytes.split(b"/"))) <= _MAX_NAME_BYTES
    ):
        return escaped
    return (
        f"%-{hashlib.sha256(path_bytes).hexdigest()}-{escaped.rpartition('/')[2][-40:]}"
    )


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_or_empty(
        spark, f"{data_dir}/manifest", from_arrow_schema(_MANIFEST_SCHEMA)
    )


def _select_latest_members(contents: DataFrame, landed_files: DataFrame) -> DataFrame:
    """List each archive's members that are not superseded by a newer incoming or landed archive."""
    incoming = contents.select(explode("csv_names").alias("file_name"), "archive_id")
    existing = landed_files.select("file_name", col("archive_id").alias("landed_id"))
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("archive_id").alias("archive_id"),
            F.max("landed_id").alias("landed_id"),
        )
        .where(col("archive_id") == greatest("archive_id", "landed_id"))
        .groupBy("archive_id")
        # The list size is bounded by the number of members in a single archive.
        .agg(collect_list("file_name").alias("file_names"))
    )


def _extract_members(
    data_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, data_dir = fs.FileSystem.from_uri(data_uri)
    for batch in batches:
        manifest_entries = []
        for row in iter_batch_rows(batch):
            archive = ZipFile(io.BytesIO(row["content"]))
            for name in row["file_names"]:
                with archive.open(name) as member:
                    metadata = _write_member(
                        member, file_system, data_dir, get_landing_path(name)
                    )
                manifest_entries.append(
                    {"file_name": name, "archive_id": row["archive_id"], **metadata}
                )
        yield pa.RecordBatch.from_pylist(manifest_entries, _MANIFEST_SCHEMA)


def _write_member(
    member: IO[bytes], file_system: fs.FileSystem, data_dir: str, path: str
) -> dict:
    temp_path = f"{data_dir}/_incoming/{uuid.uuid4().hex}"
    target_path = f"{data_dir}/{RIDES_DIR}/{path}"
    for file_path in (temp_path, target_path):
        file_system.create_dir(file_path.rpartition("/")[0])
    digest, n_bytes = hashlib.sha256(), 0
    with file_system.open_output_stream(temp_path, compression=None) as output:
        while chunk := member.read(_COPY_BUFFER_BYTES):
            n_bytes += output.write(chunk)
            digest.update(chunk)
    file_system.move(temp_path, target_path)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest(), "path": path}
