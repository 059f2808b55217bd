"""Reshape DataFrames from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def unpivot_structs(
    df: DataFrame,
    variable_col: str,
    struct_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``struct_cols`` into one row each, with the source column name in ``variable_col``.

    Like ``unpivot``, but for multiple values at once: each struct field becomes a column.
    """
    labelled_structs = [
        struct(lit(name).alias(variable_col), col(f"{name}.*")) for name in struct_cols
    ]
    return df.select(*keep, inline(array(*labelled_structs)))
