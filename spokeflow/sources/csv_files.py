"""Read and write folders of well-formed CSV files with Spark's built-in CSV source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from spokeflow.functions.parsing import parse_as_type
from spokeflow.schemas import RIDE_FIELDS, STATION_FIELDS
from spokeflow.sources.paths import superseding

# RFC 4180 quoting with whitespace preserved. Spark's defaults escape with backslashes and trim.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which causes NULs to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV with headers and nulls as empty fields; ``superseding`` replaces any old export."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    with superseding(
        df.sparkSession, folder, own="{part-*.csv,_SUCCESS,_temporary}"
    ) as path:
        writer.csv(path, lineSep="\n", emptyValue="")


def export_rides(rides: DataFrame, folder: str) -> None:
    """Export rides with CSV header names, ``ride_id`` first and timestamps truncated to seconds."""
    csv_columns = [col(field.name).alias(field.header) for field in RIDE_FIELDS]
    write_csv(rides.select("ride_id", *csv_columns), folder)


def read_exported_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_rides`` back into the rides table schema."""
    fields_ddl = ", ".join(f"`{field.header}` {field.type}" for field in RIDE_FIELDS)
    reader = spark.read.schema(f"ride_id bigint, {fields_ddl}").options(**_CSV_OPTIONS)
    rides = reader.csv(
        folder, lineSep="\n", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return rides.withColumnsRenamed({field.header: field.name for field in RIDE_FIELDS})


def export_stations(stations: DataFrame, folder: str) -> None:
    """Export stations with CSV header names, ordered by ``station_row``."""
    csv_columns = [col(field.name).alias(field.header) for field in STATION_FIELDS]
    write_csv(stations.orderBy("station_row").select(*csv_columns), folder)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read stations, matching columns by header name; ``station_row`` increases in file order.

    Extra columns are ignored, missing columns are null, and files with mismatched headers fail.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False
    )
    columns = {
        name.strip().upper(): col(f"`{name}`")
        for name in raw_df.columns
        if "`" not in name
    }
    null_col = lit(None).cast("string")
    return raw_df.select(
        (monotonically_increasing_id() + 1).alias("station_row"),
        *[
            parse_as_type(columns.get(f.header, null_col), f.type).alias(f.name)
            for f in STATION_FIELDS
        ],
    )
