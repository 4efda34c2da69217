"""Demand features, shared by training and request scoring to prevent training-serving skew."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywheel.functions.clock import HOURS_PER_DAY, is_weekend

# Weather labels in the raw feed. The two rain labels are merged because heavy rain is too rare to learn from.
CONDITIONS = ("clear", "clouds", "light_rain", "heavy_rain")
RAIN_CONDITIONS = ("light_rain", "heavy_rain")
RAIN = "rain"

# Peak demand hours: morning and evening commutes on weekdays, and afternoons at weekends.
WEEKDAY_PEAK_HOURS = (7, 8, 9, 17, 18, 19)
WEEKEND_PEAK_HOURS = (12, 13, 14, 15, 16)


def merge_rain(conditions: Column) -> Column:
    """Map light and heavy rain to a single label, leaving other values unchanged."""
    return F.when(conditions.isin(*RAIN_CONDITIONS), RAIN).otherwise(conditions)


def is_peak_hour(time: Column) -> Column:
    """Return whether a timestamp is in a peak hour, using the weekday or weekend schedule as appropriate."""
    hour = F.hour(time)
    return F.when(is_weekend(time), hour.isin(*WEEKEND_PEAK_HOURS)).otherwise(
        hour.isin(*WEEKDAY_PEAK_HOURS)
    )


def cyclic_hour_features(time: Column) -> dict[str, Column]:
    """Encode the hour as sine and cosine features so that 23:00 is adjacent to midnight."""
    angle = F.hour(time) * math.tau / HOURS_PER_DAY
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def context_features(
    time: Column, is_holiday: Column, conditions: Column
) -> dict[str, Column]:
    """Return all model features except the lag features."""
    return {
        "hour": F.hour(time),
        "day_of_week": F.weekday(time),
        "is_weekend": is_weekend(time).cast("int"),
        "is_holiday": F.coalesce(is_holiday, F.lit(False)).cast("int"),
        **cyclic_hour_features(time),
        "is_peak_hour": is_peak_hour(time).cast("int"),
        "conditions": merge_rain(conditions),
    }
