"""Data quality audits of the ride cleaning and join steps."""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from spokeflow.operators.cleaning import DEFAULT_RULES, CleaningRules, has_known_member
from spokeflow.operators.reshape import unpivot_structs
from spokeflow.operators.stations import has_coordinates


def count_rows_by_stage(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each stage of training data preparation, in one scan.

    Rides are aggregated per station before the join to the station table.
    """
    filters = {
        "loaded": lit(True),
        "max_duration": ~rules.is_too_long(),
        "min_duration": ~rules.is_too_short(),
        "known_member": has_known_member(),
        "active_station": ~rules.is_retired("start_station_id"),
    }
    cumulative_filters = dict(
        zip(filters, accumulate(filters.values(), and_), strict=True)
    )
    station_counts = rides.groupBy("start_station_id").agg(
        *[
            count_if(condition).alias(stage)
            for stage, condition in cumulative_filters.items()
        ],
        count_if(cumulative_filters["active_station"] & isnotnull("start_ts")).alias(
            "timed"
        ),
    )
    stage_counts = {stage: col(stage) for stage in filters} | {
        "joined": col("active_station") * col("n_listed"),
        "usable": col("timed") * col("n_positioned"),
    }
    totals = array(*[coalesce(F.sum(count), lit(0)) for count in stage_counts.values()])
    n_rows, n_previous = (get("totals", col("place") - offset) for offset in (0, 1))
    return (
        _with_station_match_counts(station_counts, stations)
        .agg(totals.alias("totals"))
        .select("totals", posexplode(lit(list(stage_counts))).alias("place", "stage"))
        .select(
            (col("place") + 1).alias("stage_no"),
            "stage",
            n_rows.alias("n_rows"),
            (n_rows - n_previous).alias("n_change"),
        )
    )


def find_rejected_rides(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rides excluded from training, with the first failed check as ``reason``."""
    reason = (
        when(isnull("duration"), "no_duration")
        .when(rules.is_too_long(), "too_long")
        .when(rules.is_too_short(), "too_short")
        .when(isnull("member_type") | ~has_known_member(), "unknown_member")
        .when(isnull("start_station_id"), "no_station")
        .when(rules.is_retired("start_station_id"), "retired_station")
        .when(isnull("n_listed"), "unlisted_station")
        .when(col("n_positioned") == 0, "no_position")
        .when(isnull("start_ts"), "no_start_time")
    )
    flagged_df = _with_station_match_counts(rides, stations).select(
        *rides.columns, reason.alias("reason")
    )
    return flagged_df.where(isnotnull("reason"))


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and NaNs separately for each column."""
    dtypes = dict(df.dtypes)

    def count_missing(name: str) -> Column:
        is_nan = isnan(name) if dtypes[name] in ("float", "double") else lit(False)
        return struct(
            F.count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(is_nan).alias("n_nan"),
        ).alias(name)

    return unpivot_structs(df.agg(*map(count_missing, columns)), "column_name", columns)


def summarize_unmatched_stations(
    rides: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize usage of station IDs that appear in rides but not in the station table."""
    visits = rides.unpivot(
        "start_ts", ["start_station_id", "end_station_id"], "end", "station_id"
    )
    return (
        visits.where(isnotnull("station_id"))
        .groupBy("station_id")
        .agg(
            count_if(col("end") == "start_station_id").alias("n_starts"),
            count_if(col("end") == "end_station_id").alias("n_ends"),
            F.min("start_ts").alias("first_used"),
            F.max("start_ts").alias("last_used"),
        )
        .join(stations, "station_id", "left_anti")
        .withColumn("is_retired", rules.is_retired("station_id"))
    )


def _with_station_match_counts(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the start station's match counts, in total and with coordinates; null if unmatched."""
    match_counts = stations.groupBy(col("station_id").alias("start_station_id")).agg(
        F.count("*").alias("n_listed"),
        count_if(has_coordinates()).alias("n_positioned"),
    )
    return rides.join(match_counts, "start_station_id", "left")
