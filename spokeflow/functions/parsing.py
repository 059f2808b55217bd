"""Expressions that split CSV lines and type their values. Bad text gives null, never an error."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    trim,
    url_decode,
    when,
)

# A field and its comma: well-formed quoting if there is any, else everything up to the comma.
# Possessive quantifiers keep the match from backtracking through long values.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_LEADING_BOM_PATTERN = r"\A *\x{FEFF}"

_LENIENT_INTEGER_PATTERN = r"\A *([+-]?[0-9]++)(?:\.0)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# What a text column can be loaded as, from the narrowest type to the widest.
INFERRED_TYPES = ("empty", "integer", "double", "string")


def has_text(line: Column | str) -> Column:
    """True for a line that holds anything but spaces."""
    return trim(line) != ""


def count_fields(line: Column) -> Column:
    """The number of fields in a line."""
    return size(split_raw_fields(line))


def split_fields(line: Column) -> Column:
    """The values of a line's fields: unquoted but untrimmed, and null if empty.

    Unlike ``from_csv`` this needs no column count, so files of any layout share one scan.
    """
    return transform(split_raw_fields(line), unquote)


def split_raw_fields(line: Column) -> Column:
    """A line's fields as written. Unlike ``split_fields``, this stays inside generated code."""
    around_quotes = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), around_quotes).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """A raw field's value: without its quotes, untrimmed, and null if empty."""
    inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return (
        when((field == "") | (field == '""'), None)
        .when(is_quoted, inner)
        .otherwise(field)
    )


def normalize_column_name(text: Column) -> Column:
    """A column name without byte order mark and outer spaces, its ASCII letters in lower case."""
    bare = trim(regexp_replace(text, _LEADING_BOM_PATTERN, ""))
    return translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def parse_header(line: Column | str) -> Column:
    """The names in a header line, position by position; a nameless column gives ``''``."""
    fields = split_fields(regexp_replace(line, _LEADING_BOM_PATTERN, ""))
    return transform(
        fields, lambda field: normalize_column_name(coalesce(field, lit("")))
    )


def uri_path(uri: Column | str) -> Column:
    """The path in a file's URI, with its escapes undone."""
    encoded = regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")
    # In a path, unlike in a query string, a plus sign stands for itself.
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def parse_as_type(text: Column, sql_type: str) -> Column:
    """Read text as ``sql_type``, ignoring the outer spaces of numbers and times.

    Whole numbers may end in ``.0``, as spreadsheets write them. Times must be real and written
    exactly ``yyyy-MM-dd HH:mm:ss``.
    """
    if sql_type in ("int", "bigint"):
        text = nullif(regexp_extract(text, _LENIENT_INTEGER_PATTERN, 1), lit(""))
    elif sql_type == "timestamp_ntz":
        text = when(text.rlike(_TIMESTAMP_PATTERN), text)
    return text.try_cast(sql_type)


def infer_type_index(text: Column) -> Column:
    """The position in ``INFERRED_TYPES`` of the first type that can hold this value."""
    as_integer = when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")
    return (
        when(text.isNull(), INFERRED_TYPES.index("empty"))
        .when(as_integer.isNotNull(), INFERRED_TYPES.index("integer"))
        .when(text.rlike(_DECIMAL_PATTERN), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
