"""Coverage, gap and duplicate checks for hourly series over a time span.

The operators take rows with a series key and ``datetime``. A row with a null timestamp covers no hour but acts as a
placeholder, so that empty series are still reported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywheel.functions.clock import HourSpan, hour_number, hour_start, is_on_the_hour
from tallywheel.functions.numeric import sum_or_zero
from tallywheel.operators.frames import explode_rows, union_with_label
from tallywheel.schemas import TIME

OCCURRENCES_COL = "occurrences"


def hour_spine(spark: SparkSession, span: HourSpan) -> DataFrame:
    """Generate the start timestamp of every hour in the span."""
    return spark.range(span.first, span.last + 1).select(
        hour_start(F.col("id")).alias(TIME)
    )


def find_missing_hours(df: DataFrame, span: HourSpan) -> DataFrame:
    """Return the hourly timestamps in the span that have no exact match in ``df``."""
    return hour_spine(df.sparkSession, span).join(
        df.select(TIME).distinct(), TIME, "left_anti"
    )


def count_timestamp_occurrences(
    series_col: str, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per dataset and timestamp. A zero-count null placeholder keeps empty datasets in the result."""

    def to_count_rows(df: DataFrame) -> DataFrame:
        placeholder_df = df.sparkSession.sql(
            f"SELECT CAST(NULL AS timestamp_ntz) AS {TIME}, 0L AS count"
        )
        return df.select(TIME, F.lit(1).alias("count")).unionByName(placeholder_df)

    counts_df = union_with_label(
        series_col, {name: to_count_rows(df) for name, df in datasets.items()}
    )
    return counts_df.groupBy(series_col, TIME).agg(
        F.sum("count").alias(OCCURRENCES_COL)
    )


def summarize_coverage(
    occurrences: DataFrame, series_col: str, span: HourSpan
) -> DataFrame:
    """Summarize coverage per series. Expects one row per series and timestamp, with an ``occurrences`` count."""
    timestamp = F.col(TIME)
    in_span = span.contains(timestamp)
    return occurrences.groupBy(series_col).agg(
        F.lit(span.hours).cast("long").alias("expected"),
        F.count_if(in_span).alias("actual"),
        (span.hours - F.count_if(in_span & is_on_the_hour(timestamp))).alias("missing"),
        F.count_if(in_span & (F.col(OCCURRENCES_COL) > 1)).alias("duplicates"),
        sum_or_zero(F.when(~in_span, F.col(OCCURRENCES_COL))).alias("out_of_range"),
        F.min(F.when(in_span, timestamp)).alias("first_hour"),
        F.max(F.when(in_span, timestamp)).alias("last_hour"),
    )


def find_coverage_gaps(df: DataFrame, series_col: str, span: HourSpan) -> DataFrame:
    """Return each contiguous range of missing hours. Expects one row per series and timestamp.

    Gaps are derived from adjacent covered hours, so the individual missing hours are never generated.
    """
    timestamp = F.col(TIME)
    covered_hour = F.col("covered")
    # Map timestamps that cover no hour of the span to a sentinel hour just before it.
    hour_index = F.when(
        span.contains(timestamp) & is_on_the_hour(timestamp), hour_number(timestamp)
    ).otherwise(span.first - 1)
    window = Window.partitionBy(series_col).orderBy("covered")
    lagged_df = df.select(series_col, hour_index.alias("covered")).withColumns(
        {
            "previous": F.lag(covered_hour, 1, span.first - 1).over(window),
            "is_last": F.lead(covered_hour).over(window).isNull(),
        }
    )
    preceding_gap = {"start": F.col("previous") + 1, "end": covered_hour - 1}
    trailing_gap = {
        "start": covered_hour + 1,
        "end": F.when(F.col("is_last"), F.lit(span.last).cast("long")),
    }
    start, end = F.col("start"), F.col("end")
    gaps = lagged_df.select(
        series_col, explode_rows([preceding_gap, trailing_gap])
    ).filter(start <= end)
    return gaps.select(
        series_col,
        hour_start(start).alias("gap_start"),
        hour_start(end).alias("gap_end"),
        (end - start + 1).alias("gap_hours"),
    )


def find_earliest_duplicates(
    occurrences: DataFrame, series_col: str, span: HourSpan, limit: int
) -> DataFrame:
    """Return the earliest ``limit`` duplicate timestamps within the span for each series."""
    duplicates = occurrences.filter(
        span.contains(F.col(TIME)) & (F.col(OCCURRENCES_COL) > 1)
    )
    rank = F.row_number().over(Window.partitionBy(series_col).orderBy(TIME))
    return duplicates.select(
        series_col, TIME, rank.alias("place"), OCCURRENCES_COL
    ).filter(F.col("place") <= limit)
