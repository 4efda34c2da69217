"""Enrich hourly rows with calendar, weather and holiday columns.

Neither join uses a broadcast hint: Spark broadcasts the weather and holiday tables when they are below the
auto-broadcast threshold, and shuffles otherwise. Neither side is deduplicated, so an hour with two weather rows or
two holidays produces two rows; the coverage and key audits report these duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.clock import calendar_columns, day_part_columns
from tallywheel.operators.frames import nullify_non_finite
from tallywheel.schemas import TIME, WEATHER_READINGS

WEATHER_COLUMNS = ("conditions", *WEATHER_READINGS)


def with_calendar(hourly: DataFrame) -> DataFrame:
    """Add hour, day of month, month, year, ISO week, day of week and weekend flag."""
    return hourly.withColumns(calendar_columns(F.col(TIME)))


def with_day_parts(hourly: DataFrame) -> DataFrame:
    """Add hour, date, day of week, weekend flag and time of day."""
    return hourly.withColumns(day_part_columns(F.col(TIME)))


def with_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the weather readings taken exactly on the hour. Missing and non-finite readings are null."""
    readings = nullify_non_finite(weather.select(TIME, *WEATHER_COLUMNS))
    return hourly.join(readings, TIME, "left").select(*hourly.columns, *WEATHER_COLUMNS)


def with_holiday_flag(hourly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, which is true when the row's date has a named holiday in the calendar."""
    calendar = holidays.select(
        "holiday_date", F.col("holiday").isNotNull().alias("is_holiday")
    )
    joined_df = hourly.join(
        calendar, F.col(TIME).cast("date") == F.col("holiday_date"), "left"
    )
    return joined_df.drop("holiday_date").fillna(False, "is_holiday")
