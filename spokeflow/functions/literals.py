"""Helpers for literals that are too large to build element by element."""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in(values: Sequence[str], text: Column) -> Column:
    """Return the 0-based index of ``text`` in the distinct ``values``, or null if not found.

    Spark scans array and map literals linearly, so the values are hash-bucketed into many
    small maps.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    bucket_id = (crc32(text.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        get(array_literal(buckets, "map<string, int>"), bucket_id), text
    )
