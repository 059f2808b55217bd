"""Queries that read, validate, land and export raw ride files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs.land import land, read_landed_lines
from spokeflow.jobs.sample_set import SAMPLE_SET_DIR, write_sample_set
from spokeflow.jobs.stage import read_malformed_lines, stage_rides, read_staged_rides
from spokeflow.schemas import ANALYSIS_COLUMNS, RIDE_COLUMNS
from spokeflow.sources import archives, csv_audit, csv_files, csv_lines
from spokeflow.sources.csv_lines import LINE_KEY, CsvFiles
from spokeflow.sources.tables import read_table
from spokeflow.workspace import new_scratch_path

log = logging.getLogger(__name__)


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ride CSV files as strings, resolving each file's columns by header name.

    Returns one row per data line. Values are unquoted but not trimmed, and are null if empty or
    missing.
    """
    return csv_lines.with_raw_ride_columns(
        _read_csv_files(spark, tables).records
    ).select(*LINE_KEY, *RIDE_COLUMNS)


def csv_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Detect schema drift and inconsistent field counts that would corrupt a positional read.

    Returns one row per file. ``n_missing`` and ``n_extra`` compare the header with the nine
    expected columns. ``n_short`` and ``n_long`` count lines with fewer or more fields than the
    header.
    """
    return csv_audit.audit_layouts(read_table(spark, tables, "ride_lines"))


def infer_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer analysis column types per file to detect numeric columns that would load as strings.

    Returns one row per file and column, with type ``empty``, ``integer``, ``double`` or ``string``.
    """
    return csv_audit.infer_types(_read_csv_files(spark, tables), ANALYSIS_COLUMNS)


def scan_sample_heads(
    spark: SparkSession, tables: str, rows_per_file: int = 300_000
) -> DataFrame:
    """Load the first rows of each ``sample_set`` file with typed columns, for quick analysis."""
    lines = read_table(spark, tables, "ride_lines")
    first_records = csv_lines.get_first_records(lines, SAMPLE_SET_DIR, rows_per_file)
    return csv_lines.with_typed_ride_columns(first_records).select(
        "file_name", "row_no", "line_no", *ANALYSIS_COLUMNS
    )


def union_by_name(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Union all CSV files by column name, write the result and report column completeness.

    Returns one row per column found in any header. Rows from files without that column count as
    nulls. The table is written to the new directory ``out``, which defaults to a path in the
    shared scratch directory. The output path is logged.
    """
    files = _read_csv_files(spark, tables)
    out = out or new_scratch_path(spark, "stacked-rides")
    unioned = csv_lines.union_files_by_name(files)
    unioned.table.write.parquet(out)
    log.info("wrote the stacked table of %d columns to %s", len(unioned.names), out)
    reloaded = spark.read.schema(unioned.table.schema).parquet(out)
    return csv_audit.compute_column_completeness(
        files.headers, unioned._replace(table=reloaded)
    )


def stage_typed_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the CSV files as a typed table partitioned by start year, and read it back.

    Returns one row per data line. ``n_malformed`` counts the numeric and timestamp values that
    failed to parse and were set to null.
    """
    return read_staged_rides(spark, _stage_rides(spark, tables)).drop("start_year")


def malformed_ride_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return raw lines whose numbers or timestamps fail to parse in staging, to report upstream."""
    return read_malformed_lines(spark, _stage_rides(spark, tables))


def scan_zip_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Read rides as strings directly from the ZIP archives, using each member's own header.

    Returns one row per data line of every readable archive. Redelivered members are not
    deduplicated. Logs a warning with the location of the unreadable archive report.
    """
    members, unreadable = archives.unpack(read_table(spark, tables, "ride_archives"))
    archives.report_unreadable(unreadable, new_scratch_path(spark, "scan"))
    return csv_lines.with_raw_ride_columns(members.records).select(
        *archives.MEMBER_LINE_KEY, *RIDE_COLUMNS
    )


def archive_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each archive's readability, contents and number of files superseded by later archives.

    Returns one row per archive with status ``ok``, ``no_csv`` or ``unreadable``. Counts are null
    for unreadable archives.
    """
    return archives.audit_archive_contents(read_table(spark, tables, "ride_archives"))


def land_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the archives into a data directory with the station list, and return a manifest.

    Returns one row per landed ride file, with its source archive, size and SHA-256 digest.
    """
    return _land_archives(spark, tables, new_scratch_path(spark, "data"))


def landed_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Land the archives and parse the files from disk into the typed rides used for training."""
    data_dir = new_scratch_path(spark, "data")
    _land_archives(spark, tables, data_dir)
    files = csv_lines.split_headers_and_records(read_landed_lines(spark, data_dir))
    return csv_lines.with_typed_ride_columns(files.records).select(
        *LINE_KEY, *RIDE_COLUMNS
    )


def make_sample_set(spark: SparkSession, tables: str) -> DataFrame:
    """Write a 50% sample of all archived rides as CSV, and return the sampled lines."""
    ride_archives = read_table(spark, tables, "ride_archives")
    return write_sample_set(ride_archives, new_scratch_path(spark, "sample")).rides


def export_rides_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the rides as CSV in the source format, and read the export back."""
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_rides(read_table(spark, tables, "rides"), export_dir)
    return csv_files.read_exported_rides(spark, export_dir)


def _read_csv_files(spark: SparkSession, tables: str) -> CsvFiles:
    return csv_lines.split_headers_and_records(read_table(spark, tables, "ride_lines"))


def _stage_rides(spark: SparkSession, tables: str) -> str:
    staging_dir = new_scratch_path(spark, "staged")
    stage_rides(read_table(spark, tables, "ride_lines"), staging_dir)
    return staging_dir


def _land_archives(spark: SparkSession, tables: str, data: str) -> DataFrame:
    ride_archives = read_table(spark, tables, "ride_archives")
    return land(ride_archives, read_table(spark, tables, "stations"), data).files
