"""Feature sets for the duration models. All use only data available when a ride starts."""

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame

from spokeflow.functions.calendar import (
    CYCLICAL_COLUMNS,
    encode_cyclical_time,
    interaction_keys,
)
from spokeflow.ml.stages import FittedStage, param
from spokeflow.operators.datasets import START_COORDINATE_COLUMNS
from spokeflow.operators.encoding import (
    LevelOrder,
    CategoryLevels,
    InMemoryLevels,
    learn_levels,
    collect_levels,
)

MODEL_INPUTS = ("start_ts", *START_COORDINATE_COLUMNS, "member_type")
NUMERIC_FEATURES = (*START_COORDINATE_COLUMNS, *CYCLICAL_COLUMNS)
CATEGORICAL_FEATURES = ("member_type", "hour_weekday", "member_weekday")
ZONE_COLUMN = "ride_cluster"


def with_time_features(df: DataFrame, from_sunday: bool) -> DataFrame:
    """Add the cyclical time features and the two interaction keys."""
    keys = interaction_keys("start_ts", "member_type")
    return df.withColumns(encode_cyclical_time("start_ts", from_sunday) | keys)


class RideEncoder(FittedStage):
    """Encodes ``MODEL_INPUTS`` as numeric features and level indexes in every model's pipeline."""

    fromSunday = param(
        "fromSunday", "whether cyclical weekdays count from Sunday 1 or Monday 0"
    )
    levelLists = param(
        "levelLists", "each category's levels, in the order of their indexes"
    )

    def levels(self) -> InMemoryLevels:
        return InMemoryLevels(self.getOrDefault(self.levelLists))

    def knows_member_type(self) -> Column:
        """Return true for rows whose exact member type was seen during fitting."""
        return self.levels().index("member_type").isNotNull()

    def indicator_names(self) -> list[str]:
        """Name every level's indicator, like ``member_type=Casual``."""
        level_lists = self.levels().lists
        return [
            f"{category}={level}"
            for category in level_lists
            for level in level_lists[category]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = with_time_features(dataset, self.getOrDefault(self.fromSunday))
        return self.levels().with_indexes(features)


def get_encoder(model: PipelineModel) -> RideEncoder:
    """Return the ``RideEncoder`` stage of a fitted pipeline."""
    return next(stage for stage in model.stages if isinstance(stage, RideEncoder))


@dataclass(frozen=True)
class FeatureSet:
    """The categorical features to use with ``NUMERIC_FEATURES``, and the encoding options."""

    name: str
    categories: tuple[str, ...]
    order: LevelOrder
    from_sunday: bool
    # One-hot encode each category instead of using a single index column.
    indicators: bool = True
    drop_rarest: bool = False
    # Use z-scores instead of only dividing by the sample standard deviation. Neither affects trees.
    centred: bool = False

    def __str__(self) -> str:
        return self.name

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns that the features are derived from."""
        return (
            (*MODEL_INPUTS, ZONE_COLUMN)
            if ZONE_COLUMN in self.categories
            else MODEL_INPUTS
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the features that require no fitting."""
        return with_time_features(df, self.from_sunday)

    def learn_levels(self, df: DataFrame) -> CategoryLevels:
        """Assign an index to each level of the categorical features in ``df``."""
        return learn_levels(self.derive(df), self.categories, self.order)

    def learn_encoder(self, df: DataFrame) -> RideEncoder:
        """Fit an encoder stage that stores the category levels found in ``df``."""
        with_interactions = df.withColumns(interaction_keys("start_ts", "member_type"))
        levels = collect_levels(with_interactions, self.categories, self.order)
        return RideEncoder(fromSunday=self.from_sunday, levelLists=levels.lists)


# For the main linear model: 13 features with two member types.
COMPACT_FEATURES = FeatureSet(
    "compact",
    ("member_type",),
    LevelOrder.FREQUENCY,
    from_sunday=True,
    drop_rarest=True,
)
# For tree models: 15 features.
INDEXED_FEATURES = FeatureSet(
    "indexed",
    CATEGORICAL_FEATURES,
    LevelOrder.FREQUENCY,
    from_sunday=True,
    indicators=False,
)
# For the model comparison: up to 196 collinear features with two member types.
WIDE_FEATURES = FeatureSet(
    "wide", CATEGORICAL_FEATURES, LevelOrder.ALPHABET, from_sunday=False, centred=True
)
# The wide feature set plus the one-hot encoded start zone.
ZONED_FEATURES = replace(
    WIDE_FEATURES, name="zoned", categories=(*CATEGORICAL_FEATURES, ZONE_COLUMN)
)
