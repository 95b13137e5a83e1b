"""Date arithmetic for age tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_date(birth_datetime: Column | str) -> Column:
    """Date part of a birth timestamp.

    A ``timestamp_ntz`` keeps its wall-clock date; a zoned timestamp is read in
    the session time zone.
    """
    col = F.col(birth_datetime) if isinstance(birth_datetime, str) else birth_datetime
    return F.to_date(col)


def age_days(event_date: Column | str, birth: Column | str) -> Column:
    """Whole days from the birth date to the event date (negative before birth)."""
    return F.datediff(event_date, birth).cast("bigint")
