"""Sample all archived trips for exploratory analysis."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.sampling import SAMPLE_SEED, bernoulli_sample
from spokeflow.schemas import RIDE_COLUMNS, RIDE_FIELDS
from spokeflow.sources.archives import (
    MEMBER_LINE_KEY,
    read_archives,
    report_unreadable,
    unpack,
)
from spokeflow.sources.csv_files import write_csv
from spokeflow.sources.csv_lines import (
    CsvFiles,
    union_files_by_name,
    with_raw_ride_columns,
)

log = logging.getLogger(__name__)

SAMPLE_SET_DIR = "sample_set"


class SampleResult(NamedTuple):
    """Sampled trips with their lineage, output row and column counts, and skipped archives."""

    rides: DataFrame
    n_rows: int
    n_columns: int
    unreadable: DataFrame


def run(
    spark: SparkSession,
    downloads_dir: str,
    output_dir: str,
    fraction: float = 0.5,
    seed: int = SAMPLE_SEED,
) -> SampleResult:
    """Sample trips from a directory of ZIP archives and write them to ``output_dir/sample_set``."""
    return write_sample_set(
        read_archives(spark, downloads_dir), output_dir, fraction, seed
    )


def write_sample_set(
    archives: DataFrame, output_dir: str, fraction: float = 0.5, seed: int = SAMPLE_SEED
) -> SampleResult:
    """Sample each record with probability ``fraction`` and overwrite ``output_dir/sample_set``.

    Archive members are unioned by column name, preserving any columns beyond the standard nine.
    Unreadable archives are listed under ``output_dir/unreadable``.
    """
    members, unreadable = unpack(archives)
    report_unreadable(unreadable, output_dir)
    sampled_records = bernoulli_sample(members.records, MEMBER_LINE_KEY, fraction, seed)
    canonical_headers = {field.header.lower(): field.header for field in RIDE_FIELDS}
    sample = union_files_by_name(
        CsvFiles(members.headers, sampled_records)
    ).table.withColumnsRenamed(canonical_headers)
    write_csv(sample, f"{output_dir}/{SAMPLE_SET_DIR}")
    n_rows = sampled_records.count()
    n_columns = len(sample.columns)
    log.info("wrote a sample of %d rows and %d columns", n_rows, n_columns)
    rides = with_raw_ride_columns(sampled_records).select(
        *MEMBER_LINE_KEY, *RIDE_COLUMNS
    )
    return SampleResult(rides, n_rows, n_columns, unreadable)
