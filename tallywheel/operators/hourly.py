"""Aggregate trips to hourly grain.

This is the only preparation step that processes every trip. It is a single aggregation with map-side partial
aggregation, so a skewed hour or location shuffles just one row per task. Output size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.operators.frames import alias_columns
from tallywheel.schemas import DEMAND, SOURCE, TIME, TRIP_TABLES


def aggregate_hourly(
    events: DataFrame, measures: Mapping[str, Column], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events by series and wall-clock hour. Events with a null timestamp are dropped."""
    # Unlike ``date_trunc``, a window over wall-clock timestamps doesn't convert through the session time zone.
    return events.groupBy(*series_cols, F.window(TIME, "1 hour").start.alias(TIME)).agg(
        *alias_columns(measures)
    )


def filter_non_null_series_keys(
    events: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Drop events with any null series key, using filters that support predicate pushdown."""
    return reduce(
        lambda df, key: df.filter(F.col(key).isNotNull()), series_cols, events
    )


def hourly_counts(trips: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    """Count trips by series and hour, ignoring those with a null timestamp or series key. Empty hours are omitted."""
    return aggregate_hourly(
        filter_non_null_series_keys(trips, series_cols),
        {DEMAND: F.count("*")},
        series_cols,
    )


def hourly_counts_by_source(
    trips: DataFrame, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``hourly_counts``, with an additional count column for each ``trip_source``."""
    source_counts = {
        f"{source}_count": F.count_if(F.col(SOURCE) == source) for source in TRIP_TABLES
    }
    return aggregate_hourly(
        filter_non_null_series_keys(trips, series_cols),
        {**source_counts, DEMAND: F.count("*")},
        series_cols,
    )


def join_source_counts(
    counts_by_source: Mapping[str, DataFrame], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Full-outer-join the hourly counts of each source, fill missing counts with 0 and add their total."""
    join_keys = [*series_cols, TIME]
    count_cols = [f"{source}_count" for source in counts_by_source]
    source_dfs = [
        df.withColumnRenamed(DEMAND, count_col)
        for df, count_col in zip(counts_by_source.values(), count_cols)
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, join_keys, "full_outer"), source_dfs
    ).fillna(0, count_cols)
    return joined_df.withColumn(DEMAND, sum(map(F.col, count_cols)))


def add_counts(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply signed deltas to the stored counts, dropping keys whose total becomes zero."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return (
        stored.unionByName(changes)
        .groupBy(*keys)
        .agg(*sum_exprs)
        .filter(F.col(DEMAND) != 0)
    )
