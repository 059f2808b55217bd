"""Human-readable number formatting."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType


@arrow_udf(StringType())
def plain_decimal(values: pa.Array) -> pa.Array:
    """Format doubles as the shortest strings that round-trip, without scientific notation.

    Casting to string would produce values like ``1.0E-4`` near the equator or prime meridian.
    """
    formatted = [
        None if value is None else np.format_float_positional(value, trim="0")
        for value in values.to_pylist()
    ]
    return pa.array(formatted, pa.string())
