"""Rebuild the tables and retrain the demand model whenever a new data version is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import sum_or_zero
from tallywheel.operators.corrections import (
    VERSION_COL,
    counts_at_version,
    build_hourly_changelog,
)
from tallywheel.operators.frames import create_small_df
from tallywheel.plans.deliveries import delivered_updates
from tallywheel.plans.preparation import FEATURES, HOURLY
from tallywheel.plans.releases import Releases
from tallywheel.schemas import DEMAND
from tallywheel.session import materialize
from tallywheel.sources.raw import RawTables
from tallywheel.sources.versions import Version
from tallywheel.sources.workspace import Workspace
from tallywheel.streaming.batches import process_available_batches

SUMMARY_SCHEMA = "data_version int, trip_count bigint, hour_count bigint, feature_rows bigint, train_rows bigint, rmse_test double"


def refresh_on_new_data(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a release and candidate model for each new data version, and return one summary row per version.

    A release commits its data version atomically with its tables, so replays skip versions that are already built.
    Late rows for an already released version are retained and take effect in the next release.
    """
    raw = RawTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    releases = Releases(workspace)
    updates_table = delivered_updates(workspace)

    def build_releases(updates: DataFrame, batch_id: int) -> None:
        updates_table.append(updates, batch_id)
        # Collects only one row per data version, each of which needs its own release.
        batch_versions = {
            row[VERSION_COL] for row in updates.select(VERSION_COL).distinct().collect()
        }
        if pending_versions := sorted(
            batch_versions - _releases_by_data_version(releases).keys()
        ):
            changelog = materialize(
                build_hourly_changelog(raw.trips(), updates_table.read())
            )
            releases.build(
                raw,
                {
                    version: counts_at_version(changelog, version)
                    for version in pending_versions
                },
            )
        releases.register_latest()

    process_available_batches(
        raw.stream("trip_updates"), updates_table.path, build_releases
    )
    summaries = [
        _summarize_release(releases, release)
        for _, release in sorted(_releases_by_data_version(releases).items())
    ]
    return create_small_df(spark, summaries, SUMMARY_SCHEMA)


def _releases_by_data_version(releases: Releases) -> dict[int, Version]:
    """Map data versions to releases, skipping those built from raw tables alone, whose version is a string."""
    history = releases.versions.history()
    return {
        release.facts[VERSION_COL]: release
        for release in history
        if isinstance(release.facts[VERSION_COL], int)
    }


def _summarize_release(releases: Releases, release: Version) -> tuple:
    tables = releases.tables(release)
    trip_count, hour_count = (
        tables.read(HOURLY).agg(sum_or_zero(DEMAND), F.count("*")).first()
    )
    metrics = release.facts.get("training", {}).get("metrics", {})
    feature_rows = tables.read(FEATURES).count()
    return (
        release.facts[VERSION_COL],
        trip_count,
        hour_count,
        feature_rows,
        metrics.get("train_rows", 0),
        metrics.get("rmse_test"),
    )
