"""Queries that expose model features as flat columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from spokeflow.functions.calendar import extract_calendar_parts, interaction_keys
from spokeflow.ml.features import (
    CATEGORICAL_FEATURES,
    COMPACT_FEATURES,
    INDEXED_FEATURES,
    NUMERIC_FEATURES,
    WIDE_FEATURES,
)
from spokeflow.operators.cleaning import DEFAULT_RULES
from spokeflow.operators.datasets import EXPLORATION_KEY, TRAINING_KEY
from spokeflow.operators.encoding import learn_levels
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.scaling import Scaler, scaled_indicator_value
from spokeflow.plans.inputs import load_comparison_rides, load_training_rides
from spokeflow.sources.tables import read_table
from spokeflow.workspace import checkpoint

_SLOT_COLUMNS = tuple(f"{category}_slot" for category in CATEGORICAL_FEATURES)
_COLUMN_ALIASES = {
    "member_type_index": "member_index",
    "member_type_slot": "member_slot",
}


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the calendar features and two interaction keys for each ride."""
    feature_cols = extract_calendar_parts("start_ts") | interaction_keys(
        "start_ts", "member_type"
    )
    return (
        read_table(spark, tables, "rides")
        .withColumns(feature_cols)
        .select("ride_id", *feature_cols)
    )


def index_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Index the three categorical features by descending frequency for the tree models.

    The most frequent value gets index 0. Ties are broken by code point order.
    """
    rides = load_training_rides(spark, tables)
    indexed = INDEXED_FEATURES.learn_levels(rides).with_indexes(
        INDEXED_FEATURES.derive(rides)
    )
    index_cols = [f"{category}_index" for category in CATEGORICAL_FEATURES]
    return indexed.select(
        *TRAINING_KEY, *CATEGORICAL_FEATURES, *index_cols
    ).withColumnsRenamed(_COLUMN_ALIASES)


def one_hot_member(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode the member type, dropping the least frequent level.

    ``slot`` is the active index among the ``n_slots`` indicators, or null for the dropped level.
    """
    rides = load_training_rides(spark, tables)
    levels = COMPACT_FEATURES.learn_levels(rides)
    return levels.with_slots(rides, drop_last=True).select(
        *TRAINING_KEY,
        "member_type",
        lit(levels.n_slots - 1).alias("n_slots"),
        col("member_type_slot").alias("slot"),
    )


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Scale the main model's features to unit standard deviation without centring them.

    Only the active member type indicator is returned, as ``member_slot`` and ``member_value``.
    """
    features = COMPACT_FEATURES.derive(load_training_rides(spark, tables))
    scaler = Scaler.unit_deviation(features, NUMERIC_FEATURES)
    type_counts = checkpoint(features.groupBy("member_type").count())
    levels = learn_levels(
        type_counts, COMPACT_FEATURES.categories, COMPACT_FEATURES.order, weight="count"
    )
    slot = col("member_type_slot")
    scaled_value = scaled_indicator_value(col("count"), scaler.n_rows)
    indicators = levels.with_slots(type_counts, drop_last=True).select(
        "member_type",
        slot.alias("member_slot"),
        when(slot.isNotNull(), scaled_value).alias("member_value"),
    )
    scaled = Lookup(indicators, ["member_type"]).attach(
        features.withColumns(scaler.scaled())
    )
    return scaled.select(
        *TRAINING_KEY, *NUMERIC_FEATURES, "member_slot", "member_value"
    )


def dummies_aligned(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode ride starts using historical levels, so unseen values cannot shift columns.

    Returns one row per distinct start. Each slot is an index into all ``n_slots`` indicators, or
    null for a missing or unseen value.
    """
    history = read_table(spark, tables, "rides").where(DEFAULT_RULES.fits_comparison())
    levels = WIDE_FEATURES.learn_levels(history.where(isnotnull("start_ts")))
    starts = WIDE_FEATURES.derive(read_table(spark, tables, "ride_starts").distinct())
    return (
        levels.with_slots(starts)
        .select("start_id", lit(levels.n_slots).alias("n_slots"), *_SLOT_COLUMNS)
        .withColumnsRenamed(_COLUMN_ALIASES)
    )


def prepare_riders(spark: SparkSession, tables: str) -> DataFrame:
    """Build the wide feature set: coordinates, cyclical time and one indicator per category level.

    The slot columns hold the indexes of the three active indicators among the ``n_features``.
    """
    rides = load_comparison_rides(spark, tables)
    levels = WIDE_FEATURES.learn_levels(rides)
    n_numeric = len(NUMERIC_FEATURES)
    n_features = lit(n_numeric + levels.n_slots).alias("n_features")
    return (
        levels.with_slots(WIDE_FEATURES.derive(rides), first=n_numeric)
        .select(*EXPLORATION_KEY, *NUMERIC_FEATURES, n_features, *_SLOT_COLUMNS)
        .withColumnsRenamed(_COLUMN_ALIASES)
    )
