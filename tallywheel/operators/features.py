"""Build the feature table used to train demand models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.demand import context_features
from tallywheel.operators.enrichment import WEATHER_COLUMNS
from tallywheel.operators.lags import with_row_lags
from tallywheel.operators.ordering import with_position
from tallywheel.schemas import DEMAND, TIME

LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168}

# Chronological sort key for prepared rows. Hours can be duplicated, so the columns that may differ break ties.
TIME_ORDER_COLUMNS = (TIME, *WEATHER_COLUMNS, "is_holiday")

# Numeric features of the demand models and the weather-only baseline. Both also use the weather category.
MODEL_FEATURES = (
    "hour",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "is_peak_hour",
    "lag_1h",
    "lag_168h",
)
BASELINE_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    "temperature_c",
    "humidity",
    "windspeed_kmh",
)
CATEGORY_COL = "conditions"


def engineer_features(
    prepared_df: DataFrame, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the model features and row-based lags, then drop incomplete rows and number the rest as ``row_no``.

    Lags are computed before rows are dropped, so an hour with missing weather still supplies lag values to later hours.
    """
    indexed_df = (
        prepared_df
        if series_cols
        else with_position(prepared_df, TIME_ORDER_COLUMNS, "_position")
    )
    # Per-series windows with the same ordering share a single sort, which keeps tied rows in a consistent order.
    order_cols = TIME_ORDER_COLUMNS if series_cols else ["_position"]
    complete_df = with_row_lags(
        indexed_df, DEMAND, LAGS, order_cols, series_cols
    ).dropna()
    features = context_features(F.col(TIME), F.col("is_holiday"), F.col(CATEGORY_COL))
    output_cols = dict.fromkeys(
        [*series_cols, "row_no", *prepared_df.columns, *features, *LAGS]
    )
    return (
        with_position(complete_df, order_cols, "row_no", series_cols)
        .withColumns(features)
        .select(*output_cols)
    )


def select_baseline_rows(prepared_df: DataFrame) -> DataFrame:
    """Drop rows with missing baseline features and number the rest chronologically as ``row_no``."""
    return with_position(
        prepared_df.dropna(subset=[*BASELINE_FEATURES, CATEGORY_COL]),
        TIME_ORDER_COLUMNS,
    )
