"""Cleaning rules that determine which rides are valid for analysis."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

MEMBER = "Member"
CASUAL = "Casual"
UNKNOWN = "Unknown"
RIDER_SEGMENTS = (MEMBER, CASUAL)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for valid rides, and the predicates built from them.

    Single-column predicates return null for null input, so filtering on them drops those rows.
    """

    min_seconds: int = 180
    max_seconds: int = 5400
    # Stations that have closed but still appear in historical rides.
    retired_stations: tuple[int, ...] = (31008, 32034, 32051)

    def is_too_short(self) -> Column:
        return col("duration") < self.min_seconds

    def is_too_long(self) -> Column:
        return col("duration") > self.max_seconds

    def has_plausible_duration(self) -> Column:
        return col("duration").between(self.min_seconds, self.max_seconds)

    def is_retired(self, station_col: str) -> Column:
        return col(station_col).isin(*self.retired_stations)

    def fits_training(self) -> Column:
        """True for a valid duration, known member type and active start station. Nulls fail."""
        from_active_station = ~self.is_retired("start_station_id")
        return self.has_plausible_duration() & has_known_member() & from_active_station

    def fits_exploration(self) -> Column:
        """True if neither the start nor the end station is retired. Null stations pass."""
        valid_start, valid_end = (
            isnull(station_col) | ~self.is_retired(station_col)
            for station_col in ("start_station_id", "end_station_id")
        )
        return valid_start & valid_end

    def fits_comparison(self) -> Column:
        """True for a valid duration, no retired station and a member type other than ``Unknown``.

        Null stations and member types pass.
        """
        not_marked_unknown = isnull("member_type") | has_known_member()
        return (
            self.fits_exploration() & self.has_plausible_duration() & not_marked_unknown
        )


DEFAULT_RULES = CleaningRules()


def has_known_member() -> Column:
    """True for any non-null member type other than the exact string ``Unknown``."""
    return col("member_type") != UNKNOWN


def in_segment(*member_types: str) -> Column:
    """True if the ride's member type exactly matches one of ``member_types``."""
    return col("member_type").isin(*member_types)
