"""Exploratory data analysis of hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.clock import hour_number
from tallywheel.functions.numeric import floor_double
from tallywheel.operators import profiling, quality
from tallywheel.operators.correlation import correlation_matrix
from tallywheel.operators.features import CATEGORY_COL
from tallywheel.operators.frames import unpivot_finite_values
from tallywheel.operators.ordering import with_rank
from tallywheel.plans import datasets
from tallywheel.plans.preparation import read_or_build_final_dataset
from tallywheel.schemas import DEMAND, LOCATION, TIME
from tallywheel.session import materialize

HISTOGRAM_BINS = 50
BINNED_READINGS = ("temperature_c", "humidity", "windspeed_kmh")
BIN_WIDTH = 5


def _numeric_columns(prepared_df: DataFrame) -> list[str]:
    return [name for name in prepared_df.columns if name not in (TIME, CATEGORY_COL)]


def _span_gap(prepared_df: DataFrame) -> DataFrame:
    first_hour = F.min(TIME)
    last_hour = F.max(TIME)
    row_count = F.count("*")
    expected_hours = hour_number(last_hour) - hour_number(first_hour) + 1
    return prepared_df.agg(
        first_hour.alias("first_hour"),
        last_hour.alias("last_hour"),
        expected_hours.alias("expected_hours"),
        row_count.alias("row_count"),
        (expected_hours - row_count).alias("gap"),
    )


def demand_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the numeric columns of the stored prepared dataset.

    Also writes reports on its time range, duplicate hours and correlations.
    """
    workspace = datasets.create_tracking_workspace(spark, input_dir, output_dir)
    prepared_df = read_or_build_final_dataset(workspace, input_dir)
    reports = {
        "columns": lambda: profiling.describe(
            prepared_df, _numeric_columns(prepared_df), profiling.TAIL_PERCENTS
        ),
        "span": _span_gap(prepared_df),
        "duplicate_hours": quality.audit_key(prepared_df, TIME),
        "correlations": lambda: correlation_matrix(
            prepared_df, _numeric_columns(prepared_df)
        ),
    }
    return workspace.within("demand_profile").write_all(reports)["columns"]


def demand_span_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the prepared dataset's row count with the number of hours in its time range."""
    return _span_gap(datasets.build_prepared_dataset(spark, input_dir))


def demand_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute equal-width histograms of raw and log hourly demand to show its skew."""
    demand_df = materialize(
        datasets.build_prepared_dataset(spark, input_dir).selectExpr(
            f"{DEMAND} AS raw", f"log1p({DEMAND}) AS log"
        )
    )
    return profiling.histogram(
        demand_df, demand_df.columns, HISTOGRAM_BINS
    ).withColumnRenamed("column_name", "scale")


def mean_demand_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean demand by hour of day."""
    return profiling.group_means(
        datasets.build_prepared_dataset(spark, input_dir), ["hour"], DEMAND
    )


def mean_demand_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean hourly demand by month to show seasonality and trend."""
    month_start = F.trunc(F.col(TIME).cast("date"), "month").alias("month_start")
    return profiling.group_means(
        datasets.build_prepared_dataset(spark, input_dir), [month_start], DEMAND
    )


def weekend_hour_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean demand by hour of day between weekdays and weekends."""
    prepared_df = datasets.build_prepared_dataset(spark, input_dir)
    return profiling.means_by_flag(
        prepared_df, "hour", DEMAND, "is_weekend", "weekday_mean", "weekend_mean"
    )


def holiday_hour_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean demand by hour of day between holidays and non-holidays."""
    prepared_df = datasets.build_prepared_dataset(spark, input_dir)
    return profiling.means_by_flag(
        prepared_df, "hour", DEMAND, "is_holiday", "non_holiday_mean", "holiday_mean"
    )


def condition_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the weather conditions by mean hourly demand, with counts and medians."""
    non_null_df = datasets.build_prepared_dataset(spark, input_dir).filter(
        F.col(CATEGORY_COL).isNotNull()
    )
    # The exact median buffers one entry per distinct hourly count, so memory is bounded by the number of hours.
    means = profiling.group_means(
        non_null_df, [CATEGORY_COL], DEMAND, median_count=F.median(DEMAND)
    )
    return with_rank(means, [F.desc("mean_count"), CATEGORY_COL])


def mean_demand_by_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean demand per temperature, humidity and wind bin to show nonlinear effects that correlation misses."""
    readings = unpivot_finite_values(
        datasets.build_prepared_dataset(spark, input_dir),
        BINNED_READINGS,
        keep=[DEMAND],
    )
    bin_start = (floor_double(F.col("value") / BIN_WIDTH) * BIN_WIDTH).alias(
        "band_start"
    )
    return profiling.group_means(
        readings, [F.col("column_name").alias("reading"), bin_start], DEMAND
    )


def demand_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of calendar, weather and demand columns to find useful and redundant features."""
    prepared_df = datasets.build_prepared_dataset(spark, input_dir)
    return correlation_matrix(prepared_df, _numeric_columns(prepared_df))


def approx_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of demand per location and hour, and of passengers' fares and ages, in one pass each."""
    demand_df = datasets.build_hourly_counts(spark, input_dir, [LOCATION]).select(
        F.col(DEMAND).alias("location_hour_count")
    )
    demand_percentiles = profiling.estimate_percentiles(
        demand_df, demand_df.columns, profiling.TAIL_PERCENTS
    )
    passengers_df = datasets.passengers(spark, input_dir)
    passenger_percentiles = profiling.estimate_percentiles(
        passengers_df, ["fare", "age"], profiling.TAIL_PERCENTS
    )
    return demand_percentiles.unionByName(passenger_percentiles).withColumnRenamed(
        "column_name", "measure"
    )
