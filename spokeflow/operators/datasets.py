"""Ride datasets for training, exploration and model comparison.

They differ intentionally. Training uses only features known at ride start and requires a matching
start station. Exploration keeps everything that can be plotted. Comparison filters on both the
start and end stations but allows missing values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from spokeflow.functions.calendar import (
    CYCLICAL_COLUMNS,
    extract_calendar_parts,
    encode_cyclical_time,
)
from spokeflow.functions.measures import log_duration, ride_distance
from spokeflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokeflow.operators.sampling import DEFAULT_SEED, split_exact_holdout
from spokeflow.operators.stations import join_station

TRAINING_KEY = ("ride_id", "station_row")
EXPLORATION_KEY = ("ride_id", "start_row", "end_row")
START_COORDINATE_COLUMNS = ("start_lat", "start_lon")
COORDINATE_COLUMNS = (*START_COORDINATE_COLUMNS, "end_lat", "end_lon")


def join_start_station(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join rides to their start station, adding ``station_row`` and start coordinates."""
    joined_df = join_station(rides, stations, "start", "inner")
    return joined_df.withColumnRenamed("start_row", "station_row")


def training_rides(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean rides for training and add their start coordinates and ``label``."""
    cleaned_df = rides.where(rules.fits_training())
    return join_start_station(cleaned_df, stations).withColumn("label", log_duration())


def training_dataset(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the label and features from ``training_rides``. ``rides`` may be a stream."""
    return (
        training_rides(rides, stations, rules)
        .withColumns(encode_cyclical_time("start_ts"))
        .select(
            *TRAINING_KEY,
            "member_type",
            "label",
            *START_COORDINATE_COLUMNS,
            *CYCLICAL_COLUMNS
        )
    )


def filter_complete_rides(prepared_rides: DataFrame) -> DataFrame:
    """Keep rides with the non-null start time and coordinates that models require."""
    has_start_ts, has_lat, has_lon = map(
        isnotnull, ("start_ts", *START_COORDINATE_COLUMNS)
    )
    return prepared_rides.where(has_start_ts & has_lat & has_lon)


def exploration_dataset(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich rides with both stations, calendar parts, ``label`` and ``distance``.

    Rides that start or end at a retired station are dropped. Rides with an unmatched or null
    station are kept, with nulls for the missing values.
    """
    cleaned_df = rides.where(rules.fits_exploration())
    joined_df = join_station(
        join_station(cleaned_df, stations, "start", "left"), stations, "end", "left"
    )
    return joined_df.withColumns(
        {
            "label": log_duration(),
            **extract_calendar_parts("start_ts"),
            "distance": ride_distance(),
        }
    )


def comparison_rides(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the exploration dataset, excluding invalid durations and ``Unknown`` member types."""
    return exploration_dataset(rides.where(rules.fits_comparison()), stations, rules)


def build_comparison_dataset(
    rides: DataFrame,
    stations: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    holdout_fraction: float = 0.33,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the comparison rides into a training set and a holdout of the exact given fraction."""
    cleaned_df = comparison_rides(rides, stations, rules)
    return split_exact_holdout(cleaned_df, EXPLORATION_KEY, holdout_fraction, seed)
