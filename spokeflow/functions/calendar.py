"""Calendar features derived from a ride's start timestamp.

Ride timestamps are wall-clock values (``timestamp_ntz``), so these features are unaffected by the
session time zone or daylight saving time.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    cos,
    dayofweek,
    hour,
    lit,
    minute,
    month,
    sin,
    to_date,
    trunc,
    weekday,
    weekofyear,
)

# Cycle length of each calendar part.
PERIODS = {"weekday": 7, "week": 53, "month": 12, "minute": 60, "hour": 24}

CYCLICAL_COLUMNS = tuple(
    f"{component}_{part}" for part in PERIODS for component in ("sin", "cos")
)


def extract_calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Extract weekday (both Monday=0 and Sunday=1 numbering), ISO week, month, hour and minute."""
    return {
        "weekday": weekday(ts),
        "weekday_from_sunday": dayofweek(ts),
        "week": weekofyear(ts),
        "month": month(ts),
        "hour": hour(ts),
        "minute": minute(ts),
    }


def encode_cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so the start and end of a cycle are adjacent."""
    angle = value * (2 * math.pi) / period
    return sin(angle), cos(angle)


def encode_cyclical_time(
    ts: Column | str, from_sunday: bool = True
) -> dict[str, Column]:
    """Return the ten ``CYCLICAL_COLUMNS``, numbering weekdays from Sunday=1 or Monday=0."""
    parts = extract_calendar_parts(ts)
    parts["month"] -= 1
    if from_sunday:
        parts["weekday"] = parts["weekday_from_sunday"]
    components = [
        component
        for part, period in PERIODS.items()
        for component in encode_cyclical(parts[part], period)
    ]
    return dict(zip(CYCLICAL_COLUMNS, components, strict=True))


def interaction_keys(ts: Column | str, member_type: Column | str) -> dict[str, Column]:
    """Cross hour and member type with weekday (Monday=0), e.g. ``8_0`` and ``Member_0``."""
    suffix = concat(lit("_"), weekday(ts).cast("string"))
    return {
        "hour_weekday": concat(hour(ts).cast("string"), suffix),
        "member_weekday": concat(member_type, suffix),
    }


def month_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(ts), "month")
