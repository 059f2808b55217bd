"""Data quality audits for ride CSV files: header layout, column types and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from spokeflow.functions.literals import array_literal
from spokeflow.functions.parsing import (
    INFERRED_TYPES,
    count_fields,
    has_text,
    infer_type_index,
)
from spokeflow.operators.reshape import unpivot_structs
from spokeflow.sources.csv_lines import (
    STANDARD_HEADER_NAMES,
    CsvFiles,
    UnionedCsv,
    extract_file_headers,
    explode_header_names,
    with_raw_ride_columns,
)


def audit_layouts(lines: DataFrame) -> DataFrame:
    """Check each file's header against the standard header, and its field counts against its own.

    Lines are aggregated by file and field count first, so only the counts are joined to headers.
    """
    field_count = when(has_text("line"), count_fields(col("line")))
    line_counts = lines.groupBy("file_name", field_count.alias("width")).count()
    standard_header = array_literal(STANDARD_HEADER_NAMES, "string")
    n_columns = size("header")
    n_matched = size(array_intersect("header", standard_header))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        line_counts.join(extract_file_headers(lines), "file_name", "left")
        .withColumn("header", coalesce("header", array()))
        .groupBy("file_name", "header")
        .agg(
            n_columns.alias("n_columns"),
            (len(STANDARD_HEADER_NAMES) - n_matched).alias("n_missing"),
            (n_columns - n_matched).alias("n_extra"),
            (col("header") == standard_header).alias("is_standard"),
            greatest(count_lines_where(isnotnull("width")) - 1, lit(0)).alias("n_rows"),
            count_lines_where(col("width") < n_columns).alias("n_short"),
            count_lines_where(col("width") > n_columns).alias("n_long"),
        )
        .drop("header")
    )


def infer_types(files: CsvFiles, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each ride column, per file."""
    type_names = array_literal(INFERRED_TYPES, "string")
    column_stats = [
        struct(
            get(type_names, F.max(infer_type_index(col(name)))).alias("inferred_type"),
            count(name).alias("n_values"),
            count_if(isnull(name)).alias("n_null"),
        ).alias(name)
        for name in columns
    ]
    file_stats = (
        with_raw_ride_columns(files.records).groupBy("file_name").agg(*column_stats)
    )
    return unpivot_structs(file_stats, "column_name", columns, keep=["file_name"])


def compute_column_completeness(headers: DataFrame, unioned: UnionedCsv) -> DataFrame:
    """Count files, non-null values and nulls for each column of a unioned table in one pass."""
    cells = unioned.table.select(posexplode(array("*")).alias("place", "value"))
    aggs = count("value").alias("n_values"), count_if(isnull("value")).alias("n_null")
    name = get(array_literal(unioned.names, "string"), "place")
    value_counts = (
        cells.groupBy("place").agg(*aggs).withColumn("column_name", name).drop("place")
    )
    file_counts = (
        headers.select(explode_header_names())
        .groupBy("column_name")
        .agg(count("*").alias("n_files"))
    )
    return file_counts.join(value_counts, "column_name", "left").fillna(0)
