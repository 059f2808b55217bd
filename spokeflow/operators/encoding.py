"""Indexing and one-hot encoding of categorical columns."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnotnull, lit, when

from spokeflow.functions.literals import index_in
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.ordering import with_global_position

# ``learn_levels`` keeps up to this many levels in memory; above that, it uses a DataFrame.
MAX_LISTED_LEVELS = 4096


class LevelOrder(Enum):
    """Sort order for indexing levels. Strings compare by code point, which also breaks ties."""

    FREQUENCY = "frequency"
    ALPHABET = "alphabet"


class CategoryLevels(ABC):
    """The levels of a set of categorical columns, fixed at fit time."""

    sizes: dict[str, int]

    @property
    def n_slots(self) -> int:
        """The number of one-hot slots needed to encode all levels."""
        return sum(self.sizes.values())

    @abstractmethod
    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add a 0-based ``<category>_index``, which is null for null or unseen values."""

    def with_slots(
        self, df: DataFrame, first: int = 0, drop_last: bool = False
    ) -> DataFrame:
        """Add ``<category>_slot``: the value's one-hot vector index, or null if it has none.

        Categories occupy consecutive slots starting at ``first``. With ``drop_last``, each
        category's last level has no slot, as required by a linear model with an intercept.
        """
        slots = {}
        for category, size in self.sizes.items():
            width = max(size - 1, 0) if drop_last else size
            index = col(f"{category}_index")
            slots[f"{category}_slot"] = when(index < width, index + first)
            first += width
        return self.with_indexes(df).withColumns(slots)


class InMemoryLevels(CategoryLevels):
    """Levels held in memory for use as query plan literals and model parameters."""

    def __init__(self, levels_by_category: Mapping[str, Sequence[str]]):
        self.lists = levels_by_category
        self.sizes = {
            category: len(levels) for category, levels in levels_by_category.items()
        }

    def index(self, category: str) -> Column:
        return index_in(self.lists[category], col(category))

    def with_indexes(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{name}_index": self.index(name) for name in self.lists}
        )


class DistributedLevels(CategoryLevels):
    """Levels of any cardinality, indexed with a distributed sort and applied with joins."""

    def __init__(
        self, counts: DataFrame, categories: Sequence[str], order_by: Sequence[Column]
    ):
        self._table = with_global_position(counts, order_by, series=["category"])
        cardinalities = dict(self._table.groupBy("category").count().collect())
        self.sizes = {
            category: cardinalities.get(category, 0) for category in categories
        }

    def with_indexes(self, df: DataFrame) -> DataFrame:
        for name in self.sizes:
            indexes = self._table.where(col("category") == name).select(
                col("level").alias(name),
                col("position").cast("int").alias(f"{name}_index"),
            )
            df = Lookup(indexes, [name]).attach(df, "left")
        return df


def learn_levels(
    df: DataFrame,
    categories: Sequence[str],
    order: LevelOrder,
    weight: str | None = None,
) -> CategoryLevels:
    """Find and index the distinct non-null values of several string columns in one pass.

    ``weight`` names a column holding the number of observations each row represents.
    """
    counts = _count_levels(df, categories, weight)
    sort_keys = _sort_keys(order)
    top_levels = counts.orderBy(*sort_keys).take(MAX_LISTED_LEVELS + 1)
    if len(top_levels) > MAX_LISTED_LEVELS:
        return DistributedLevels(counts, categories, sort_keys)
    return _to_in_memory_levels(top_levels, categories)


def collect_levels(
    df: DataFrame, categories: Sequence[str], order: LevelOrder
) -> InMemoryLevels:
    """Like ``learn_levels``, but always collect to the driver, as a model must store all levels."""
    by_frequency = order is LevelOrder.FREQUENCY
    counts = _count_levels(df, categories, None).collect()
    counts.sort(key=lambda row: (-row["count"] * by_frequency, row.level))
    return _to_in_memory_levels(counts, categories)


def _count_levels(
    df: DataFrame, categories: Sequence[str], weight: str | None
) -> DataFrame:
    return (
        df.withColumn("_weight", col(weight) if weight else lit(1))
        .unpivot("_weight", list(categories), "category", "level")
        .where(isnotnull("level"))
        .groupBy("category", "level")
        .agg(F.sum("_weight").alias("count"))
    )


def _sort_keys(order: LevelOrder) -> list[Column]:
    return (
        [desc("count"), asc("level")]
        if order is LevelOrder.FREQUENCY
        else [asc("level")]
    )


def _to_in_memory_levels(
    sorted_rows: Sequence[Row], categories: Sequence[str]
) -> InMemoryLevels:
    return InMemoryLevels(
        {
            name: [row.level for row in sorted_rows if row.category == name]
            for name in categories
        }
    )
