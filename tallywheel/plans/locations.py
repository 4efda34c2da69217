"""Jobs that build and analyse an hourly time series per pick-up location.

Trips are aggregated by location and hour first. This leaves each location with at most one row per hour, so window
partitions stay small regardless of data skew in the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import HourSpan, hour_number
from tallywheel.operators import coverage
from tallywheel.operators.features import LAGS, engineer_features
from tallywheel.operators.frames import explode_rows
from tallywheel.operators.hourly import hourly_counts, hourly_counts_by_source
from tallywheel.operators.lags import with_clock_lags, with_row_lags
from tallywheel.operators.metrics import ACTUAL, PREDICTED, regression_metrics
from tallywheel.operators.ordering import with_position
from tallywheel.operators.profiling import TAIL_PERCENTS
from tallywheel.operators.splits import with_chronological_split
from tallywheel.plans import datasets
from tallywheel.plans.audits import SERVICE_YEARS
from tallywheel.schemas import DEMAND, LOCATION, TIME
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

SERIES = (LOCATION,)


def location_hourly_rentals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count booked and walk-up trips per location and hour."""
    counts = hourly_counts_by_source(RawTables(spark, input_dir).trips(), SERIES)
    return Workspace(spark, output_dir).write("location_hourly_rentals", counts)


def location_engineered_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table, computing features separately for each location's time series."""
    features = engineer_features(
        datasets.build_prepared_dataset(spark, input_dir, SERIES), SERIES
    )
    return Workspace(spark, output_dir).write("location_engineered_features", features)


def location_clock_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add time-based demand lags of exactly one hour, one day and one week for each location."""
    return with_clock_lags(
        datasets.build_hourly_counts(spark, input_dir, SERIES), DEMAND, LAGS, SERIES
    )


def location_lag_skew(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure training-serving skew: how often row-based training lags differ from the time-based lags in requests."""

    def build_lag_columns(prefix: str) -> dict[str, int]:
        return {f"{prefix}_{lag}": lag for lag in LAGS.values()}

    hourly_df = datasets.build_hourly_counts(spark, input_dir, SERIES).withColumn(
        "hour_no", hour_number(F.col(TIME))
    )
    hourly_df = with_row_lags(
        hourly_df, "hour_no", build_lag_columns("row_hour"), TIME, SERIES
    )
    hourly_df = with_row_lags(
        hourly_df, DEMAND, build_lag_columns("row_demand"), TIME, SERIES
    )
    hourly_df = with_clock_lags(
        hourly_df, DEMAND, build_lag_columns("clock_demand"), SERIES
    )
    lag_aggs = (
        {
            "lag_size": F.lit(lag),
            "compared_rows": F.count(f"row_hour_{lag}"),
            "shifted_rows": F.count_if(
                F.col(f"row_hour_{lag}") != F.col("hour_no") - lag
            ),
            "changed_rows": F.count_if(
                F.col(f"row_demand_{lag}")
                != F.coalesce(f"clock_demand_{lag}", F.lit(0))
            ),
        }
        for lag in LAGS.values()
    )
    return hourly_df.groupBy(LOCATION).agg(explode_rows(lag_aggs))


def location_naive_forecast_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each lag as a naive forecast, giving the baseline that a location's model must beat."""
    lagged_df = with_row_lags(
        datasets.build_hourly_counts(spark, input_dir, SERIES),
        DEMAND,
        LAGS,
        TIME,
        SERIES,
    )
    exploded_lags = explode_rows(
        {"lag_size": F.lit(lag), PREDICTED: F.col(name)} for name, lag in LAGS.items()
    )
    forecasts = lagged_df.select(
        LOCATION, F.col(DEMAND).alias(ACTUAL), exploded_lags
    ).filter(F.col(PREDICTED).isNotNull())
    return regression_metrics(forecasts, [LOCATION, "lag_size"])


def _trips_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count trips per location and hour. Null timestamps get an early sentinel value so they count as out of range."""
    timestamp = F.coalesce(TIME, F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'"))
    trips = RawTables(spark, input_dir).trips().withColumn(TIME, timestamp)
    return hourly_counts(trips, SERIES).withColumnRenamed(
        DEMAND, coverage.OCCURRENCES_COL
    )


def location_coverage_audit(
    spark: SparkSession, input_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """Summarise each location's hourly trip coverage over the service period."""
    hours_open = hour_number(F.col("last_hour")) - hour_number(F.col("first_hour")) + 1
    return coverage.summarize_coverage(
        _trips_per_hour(spark, input_dir), LOCATION, span
    ).select(
        LOCATION,
        "out_of_range",
        F.col("actual").alias("present_hours"),
        F.col("missing").alias("missing_hours"),
        "first_hour",
        "last_hour",
        (hours_open - F.col("actual")).alias("inner_missing_hours"),
    )


def location_coverage_gaps(
    spark: SparkSession, input_dir: str, span: HourSpan = SERVICE_YEARS
) -> DataFrame:
    """List each location's ranges of consecutive hours with no trips."""
    return coverage.find_coverage_gaps(
        _trips_per_hour(spark, input_dir), LOCATION, span
    )


def location_demand_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles of hourly demand per location."""
    # The exact percentile buffers a location's distinct hourly counts, so memory is bounded by the number of hours.
    percentiles = F.percentile(DEMAND, [percent / 100 for percent in TAIL_PERCENTS])
    by_location = datasets.build_hourly_counts(spark, input_dir, SERIES).groupBy(
        LOCATION
    )
    return by_location.agg(
        F.count("*").alias("hour_count"),
        F.avg(DEMAND).alias("mean"),
        F.stddev_samp(DEMAND).alias("std"),
        F.min(DEMAND).alias("min_count"),
        *(
            percentiles[index].alias(f"p{percent}")
            for index, percent in enumerate(TAIL_PERCENTS)
        ),
        F.max(DEMAND).alias("max_count"),
    )


def location_chronological_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply a chronological 80/20 train/test split within each location."""
    numbered_df = with_position(
        datasets.build_hourly_counts(spark, input_dir, SERIES), [TIME], series=SERIES
    )
    return with_chronological_split(numbered_df, SERIES)
