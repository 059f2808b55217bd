"""Parse ride CSV files by header name, regardless of each file's column layout.

Spark's CSV reader maps every file in a scan to one header by position, which silently swaps
columns under schema drift. This module joins each line to its own file's header, so mixed
layouts are parsed in a single scan and only the headers are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    shiftleft,
    transform,
)

from spokeflow.functions.literals import array_literal
from spokeflow.functions.parsing import (
    has_text,
    parse_header,
    parse_as_type,
    split_raw_fields,
    unquote,
)
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.ordering import get_first_n_per_group, with_global_position
from spokeflow.schemas import RIDE_COLUMNS, RIDE_FIELDS

LINE_KEY = ("file_name", "line_no")
STANDARD_HEADER_NAMES = tuple(field.header.lower() for field in RIDE_FIELDS)

# Number of low bits in a ride id that hold the line number; the high bits hold the file number.
_LINE_BITS = 36


class CsvFiles(NamedTuple):
    """A set of CSV files split into headers and records.

    ``headers`` has one row per file and ``records`` one per data line, with its raw ``line``.
    Both include the columns from ``parse_header_layout``.
    """

    headers: DataFrame
    records: DataFrame


class UnionedCsv(NamedTuple):
    """CSV files unioned into one ``table`` of strings, with the header name of each column."""

    table: DataFrame
    names: Sequence[str]


def split_headers_and_records(lines: DataFrame) -> CsvFiles:
    """Split each file's non-blank lines into a header (the first) and data records (the rest)."""
    header_lookup = Lookup(extract_file_headers(lines), ["file_name"])
    non_blank_lines = lines.where(has_text("line"))
    records = header_lookup.attach(non_blank_lines).where(
        col("line_no") > col("header_no")
    )
    return CsvFiles(header_lookup.table.drop("header_no"), records.drop("header_no"))


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``header_no`` and ``parse_header_layout`` columns per non-blank file.

    Aggregating a string column would force Spark to sort every line. Instead, aggregate only the
    line numbers, then join back with an upper bound that lets the scan skip the rest of each file.
    """
    by_file = lines.where(has_text("line")).groupBy("file_name")
    header_keys = Lookup(by_file.agg(F.min("line_no").alias("line_no")), LINE_KEY)
    (max_header_no,) = header_keys.table.agg(F.max("line_no")).first()
    headers = header_keys.attach(
        lines.where(col("line_no") <= max_header_no).select(*LINE_KEY, "line")
    )
    return headers.select(
        "file_name", col("line_no").alias("header_no"), *parse_header_layout("line")
    )


def parse_header_layout(header_line: str) -> list[Column]:
    """Return ``header`` (normalised column names) and ``places`` (standard column indexes)."""
    names = parse_header(header_line)
    indexes = transform(
        lit(list(STANDARD_HEADER_NAMES)), lambda name: _find_field_index(names, name)
    )
    return [names.alias("header"), indexes.alias("places")]


def with_raw_ride_columns(records: DataFrame) -> DataFrame:
    """Add the nine ride columns to records as untrimmed strings."""
    return _with_fields(records).select(
        *records.columns, *_extract_standard_fields(RIDE_COLUMNS)
    )


def with_typed_ride_columns(records: DataFrame) -> DataFrame:
    """Add the nine typed ride columns and ``n_malformed``, the count of unparseable values."""
    cast_fields = [field for field in RIDE_FIELDS if field.type != "string"]
    n_non_null = sum(isnotnull(field.name).cast("int") for field in cast_fields)
    typed_columns = {
        field.name: parse_as_type(col(field.name), field.type) for field in cast_fields
    }
    return (
        with_raw_ride_columns(records)
        .withColumns({"n_malformed": n_non_null, **typed_columns})
        .withColumn("n_malformed", col("n_malformed") - n_non_null)
    )


def get_first_records(lines: DataFrame, prefix: str, n: int) -> DataFrame:
    """Return the first ``n`` records of each file whose name starts with ``prefix``."""
    records = split_headers_and_records(
        lines.where(col("file_name").startswith(prefix))
    ).records
    return get_first_n_per_group(records, "file_name", "line_no", n)


def with_ride_id(rides: DataFrame) -> DataFrame:
    """Add a unique surrogate key, ``ride_id``, that increases with file name and line number.

    Identical trips are valid, so the key must come from a ride's position rather than its values.
    """
    files = with_global_position(rides.select("file_name").distinct(), ["file_name"])
    base_ids = files.select(
        "file_name", shiftleft("position", _LINE_BITS).alias("ride_id")
    )
    rides_with_base_id = Lookup(base_ids, ["file_name"]).attach(rides)
    return rides_with_base_id.withColumn("ride_id", col("ride_id") + col("line_no"))


def union_files_by_name(files: CsvFiles, max_columns: int | None = None) -> UnionedCsv:
    """Union all records by column name into a table of strings with every header's columns.

    Ride columns come first in standard order, followed by extra columns in alphabetical order.
    Exceeding ``max_columns`` raises ``ValueError`` and usually means some files have no header.
    """
    names_df = files.headers.select(explode_header_names()).distinct()
    if max_columns is not None and names_df.count() > max_columns:
        raise ValueError(
            f"over {max_columns} column names; do some files lack a header?"
        )
    found_names = {row.column_name for row in names_df.collect()}
    standard_names = [
        name for name in STANDARD_HEADER_NAMES if name in found_names or not found_names
    ]
    extra_names = sorted(found_names.difference(standard_names))
    # Use a single expression for all extra columns, since there may be thousands.
    indexes = transform(
        array_literal(extra_names, "string"),
        lambda name: _find_field_index(col("header"), name),
    )
    values_df = _with_fields(files.records).select(
        *_extract_standard_fields(STANDARD_HEADER_NAMES),
        transform(indexes, _get_field_at).alias("others"),
    )
    select_exprs = [f"`{name}`" for name in standard_names] + [
        f"others[{i}]" for i in range(len(extra_names))
    ]
    names = standard_names + extra_names
    return UnionedCsv(
        values_df.selectExpr(*select_exprs).toDF(*_disambiguate_column_names(names)),
        names,
    )


def explode_header_names() -> Column:
    """Explode ``header`` into one ``column_name`` row per distinct non-empty name."""
    return explode(array_except("header", array(lit("")))).alias("column_name")


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique, appending underscores where they differ only in non-ASCII case."""
    columns = {}
    for name in names:
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = name
    return list(columns.values())


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", split_raw_fields(col("line")))


def _extract_standard_fields(names: Sequence[str]) -> list[Column]:
    return [
        _get_field_at(get("places", index)).alias(name)
        for index, name in enumerate(names)
    ]


def _get_field_at(place: Column) -> Column:
    """Return the unquoted field at index ``place``, or null if it is empty or out of range."""
    return unquote(get("fields", place))


def _find_field_index(names: Column, name: Column) -> Column:
    return (array_position(names, name) - 1).cast("int")
