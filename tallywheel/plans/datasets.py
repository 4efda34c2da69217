"""Base datasets shared by many jobs, derived from the raw tables without writing any output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywheel.operators.enrichment import (
    with_calendar,
    with_holiday_flag,
    with_weather,
)
from tallywheel.operators.features import engineer_features
from tallywheel.operators.hourly import hourly_counts
from tallywheel.operators.splits import with_chronological_split
from tallywheel.sources.raw import RawTables
from tallywheel.sources.workspace import Workspace

DEMAND_SOURCES = ("registered_trips", "direct_trips", "weather", "holidays")
TRIPS_PER_TASK = 500_000


def create_tracking_workspace(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    sources: Iterable[str] = DEMAND_SOURCES,
) -> Workspace:
    """Create a workspace that tracks the raw tables' files, so that later jobs can detect stale tables."""
    raw = RawTables(spark, input_dir)
    existing_sources = list(filter(raw.has, sources)) if output_dir else []
    return Workspace(
        spark, output_dir, raw.snapshots(existing_sources) if existing_sources else None
    )


def enrich_hourly_counts(counts: DataFrame, raw: RawTables) -> DataFrame:
    """Add calendar columns, weather and a holiday flag to hourly counts."""
    return with_holiday_flag(
        with_weather(with_calendar(counts), raw.read("weather")), raw.read("holidays")
    )


def build_hourly_counts(
    spark: SparkSession, input_dir: str, series: Sequence[str] = ()
) -> DataFrame:
    """Count trips per hour, citywide or for each series."""
    return hourly_counts(RawTables(spark, input_dir).trips(), series)


def build_prepared_dataset(
    spark: SparkSession, input_dir: str, series: Sequence[str] = ()
) -> DataFrame:
    """Build hourly demand enriched with calendar columns, weather and a holiday flag."""
    raw = RawTables(spark, input_dir)
    counts = build_hourly_counts(spark, input_dir, series)
    if series:
        # Downstream windows partition by series; repartitioning now shuffles three columns instead of sixteen.
        # Spark would size partitions for these narrow rows, so size them by trip count, an upper bound on row count.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            1 + raw.trips().count() // TRIPS_PER_TASK,
        )
        counts = counts.repartition(num_partitions, *series)
    return enrich_hourly_counts(counts, raw)


def build_split_features(
    spark: SparkSession, input_dir: str, series: Sequence[str] = ()
) -> DataFrame:
    """Build the engineered features with a chronological train/test split for each series."""
    return with_chronological_split(
        engineer_features(build_prepared_dataset(spark, input_dir, series), series),
        series,
    )


def passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw passenger table."""
    return RawTables(spark, input_dir).read("passengers")
