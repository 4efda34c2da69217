"""Versioned releases that atomically commit a run's stage tables and model."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import sum_or_zero
from tallywheel.models.demand import RECIPES
from tallywheel.models.encoding import NotEnoughData
from tallywheel.models.store import (
    CANDIDATE,
    PRODUCTION,
    ModelStore,
    load_model,
    save_model,
)
from tallywheel.operators.features import engineer_features
from tallywheel.operators.frames import union_with_label
from tallywheel.operators.hourly import hourly_counts
from tallywheel.operators.metrics import PREDICTED
from tallywheel.operators.splits import (
    TEST,
    TRAIN,
    filter_split,
    with_chronological_split,
)
from tallywheel.plans import datasets
from tallywheel.plans.demand_models import train_serving_model
from tallywheel.plans.guards import empty_if_untrainable
from tallywheel.plans.preparation import FEATURES, STAGE_TABLES, write_stages
from tallywheel.schemas import DEMAND, TIME
from tallywheel.session import run_concurrently
from tallywheel.sources.raw import RawTables
from tallywheel.sources.versions import Version, Versions
from tallywheel.sources.workspace import Workspace

log = logging.getLogger(__name__)


class Releases:
    """Manage releases in an output directory. Older releases stay readable, and partial ones are never committed."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.versions = Versions(self.spark, workspace.folder("releases"))
        self.models = ModelStore(self.spark, workspace.path)

    def tables(self, release: Version) -> Workspace:
        """Return the workspace containing a release's stage tables."""
        return Workspace(self.spark, release.path)

    def build(
        self, raw: RawTables, counts_by_version: Mapping[int | str, DataFrame]
    ) -> None:
        """Build a release from each data version's hourly counts, and register its model as the candidate.

        Versions are prepared concurrently but committed in input order.
        """
        self.register_latest()
        drafts = dict(
            zip(counts_by_version, self.versions.begin_many(len(counts_by_version)))
        )

        def prepare_release(data_version: int | str) -> dict[str, Any]:
            return self._prepare(
                drafts[data_version], raw, counts_by_version[data_version], data_version
            )

        for draft, metadata in zip(
            drafts.values(), run_concurrently(self.spark, prepare_release, drafts)
        ):
            self.versions.commit(draft, **metadata)
            self.register_latest()

    def _prepare(
        self,
        draft: Version,
        raw: RawTables,
        counts_df: DataFrame,
        data_version: int | str,
    ) -> dict[str, Any]:
        """Write a release's tables and model, and return its commit metadata."""
        metadata = {"run_id": uuid.uuid4().hex, "data_version": data_version}
        workspace = self.tables(draft)
        features_df = workspace.write(
            FEATURES, engineer_features(write_stages(workspace, raw, counts_df))
        )
        try:
            run = train_serving_model(with_chronological_split(features_df), **metadata)
        except NotEnoughData as exc:
            log.warning(
                "Data version %s is released without a model: %s", data_version, exc
            )
            return metadata
        save_model(self.spark, run.model, draft.path)
        return {**metadata, "training": run.record}

    def register_latest(self) -> None:
        """Idempotently register the latest release's model. This also recovers from a crash right after a commit."""
        release = self.versions.latest()
        if release is None or "training" not in release.facts:
            return
        if all(
            version.facts.get("run_id") != release.facts["run_id"]
            for version in self.models.versions.history()
        ):
            self.models.register(
                load_model(self.spark, release.path), release.facts["training"]
            )

    def describe(self, release: Version) -> DataFrame:
        """Return the row count, trip total and time range of each release table and of the model's training set."""
        stages = {name: self.tables(release).read(name) for name in STAGE_TABLES}
        stages["trained_model"] = filter_split(
            with_chronological_split(stages[FEATURES]), TRAIN
        )
        agg_exprs = (
            F.count("*").alias("row_count"),
            sum_or_zero(DEMAND).alias("trip_total"),
            F.min(TIME).alias("first_hour"),
            F.max(TIME).alias("last_hour"),
            F.lit(release.facts["run_id"]).alias("run_id"),
        )
        return union_with_label(
            "stage", {name: df.agg(*agg_exprs) for name, df in stages.items()}
        )


def rebuild_all_outputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables and the model from the raw sources as one release, and return its summary."""
    workspace = Workspace(spark, output_dir)
    raw = RawTables(spark, input_dir, quarantine=workspace)
    releases = Releases(workspace)
    releases.build(
        raw, {raw.fingerprint(datasets.DEMAND_SOURCES): hourly_counts(raw.trips())}
    )
    return releases.describe(releases.versions.latest())


def predict_with_aliases(store: ModelStore, df: DataFrame) -> DataFrame:
    """Score rows with the stored production and candidate models, for comparison before a promotion."""
    predictions = {}
    for alias in (PRODUCTION, CANDIDATE):
        stored_model = store.load(alias)
        predictions[alias] = stored_model.model.predict(df).withColumn(
            "model_version", F.lit(stored_model.version)
        )
    return union_with_label("model_alias", predictions)


@empty_if_untrainable(
    "model_alias string, row_no bigint, model_version int, predicted double"
)
def model_store_promotion(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote raw-target ridge to production, register log-target ridge as the candidate, and score with both."""
    store = ModelStore(spark, Workspace(spark, output_dir).path, "ridge_demand")
    split_df = datasets.build_split_features(spark, input_dir)
    production_recipe = RECIPES["ridge_raw"]
    candidate_recipe = RECIPES["ridge_log"]
    store.register(production_recipe.fit(split_df), production_recipe.describe())
    store.promote()
    store.register(candidate_recipe.fit(split_df), candidate_recipe.describe())
    return predict_with_aliases(store, filter_split(split_df, TEST)).select(
        "model_alias", "row_no", "model_version", PREDICTED
    )
