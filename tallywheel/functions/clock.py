"""Wall-clock arithmetic on ``timestamp_ntz`` values.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These helpers use epoch hours (hours since 1970-01-01 00:00) instead, with 24 hours in every day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
HOURS_PER_DAY_PART = 6
SATURDAY = 5


def hour_number(time: Column) -> Column:
    """Return the epoch hour that contains a timestamp."""
    return F.unix_date(time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(time)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return (
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 HOUR") * epoch_hour
    )


def floor_to_hour(time: Column) -> Column:
    return hour_start(hour_number(time))


def is_on_the_hour(time: Column) -> Column:
    return time == floor_to_hour(time)


def is_weekend(time: Column) -> Column:
    return F.weekday(time) >= SATURDAY


def calendar_columns(time: Column) -> dict[str, Column]:
    """Return the calendar columns for the model-ready dataset. Weeks are ISO weeks and Monday is day 0."""
    return {
        "hour": F.hour(time),
        "day_of_month": F.dayofmonth(time),
        "month": F.month(time),
        "year": F.year(time),
        "week": F.weekofyear(time),
        "day_of_week": F.weekday(time),
        "is_weekend": is_weekend(time),
    }


def day_part_columns(time: Column) -> dict[str, Column]:
    """Return the calendar columns for the per-source dataset.

    ``time_of_day`` is 0 (night), 1 (morning), 2 (afternoon) or 3 (evening).
    """
    return {
        "hour": F.hour(time),
        "date": time.cast("date"),
        "day": F.weekday(time),
        "is_weekend": is_weekend(time),
        "time_of_day": F.floor(F.hour(time) / HOURS_PER_DAY_PART).cast("int"),
    }


@dataclass(frozen=True)
class HourSpan:
    """An inclusive range of epoch hours."""

    first: int
    last: int

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> HourSpan:
        """Return the span covering the given calendar years, inclusive."""
        start_day, end_day = (
            (date(year, 1, 1) - date(1970, 1, 1)).days
            for year in (first_year, last_year + 1)
        )
        return cls(start_day * HOURS_PER_DAY, end_day * HOURS_PER_DAY - 1)

    @property
    def hours(self) -> int:
        return self.last - self.first + 1

    def contains(self, time: Column) -> Column:
        """Return whether a timestamp is within the span, or false if it is null."""
        return time.isNotNull() & hour_number(time).between(self.first, self.last)
