"""Versioned storage for the demand model, with candidate and production aliases."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tallywheel.models.demand import DemandModel
from tallywheel.models.linear import LinearModel
from tallywheel.models.trees import TreeModel
from tallywheel.sources.files import Files
from tallywheel.sources.versions import Version, Versions

MODEL_NAME = "hourly_demand"
MODEL_FILE = "model.json"
CANDIDATE = "candidate"
PRODUCTION = "production"
REGRESSORS = {regressor.__name__: regressor for regressor in (LinearModel, TreeModel)}


class ModelNotFound(LookupError):
    """Raised when a model version does not exist or an alias has not been assigned yet."""


@dataclass(frozen=True)
class StoredModel:
    """A loaded model with its name, version and training metadata."""

    name: str
    version: int
    model: DemandModel
    record: dict[str, Any]


def save_model(spark: SparkSession, model: DemandModel, model_dir: str) -> None:
    """Write a model with its encoding, scaling, target transform and input schema."""
    payload = {
        "kind": type(model.regressor).__name__,
        "log_target": model.log_target,
        "input_schema": model.input_schema,
        "regressor": model.regressor.save(model_dir),
    }
    Files(spark, model_dir).create_json(f"{model_dir}/{MODEL_FILE}", payload)


def load_model(spark: SparkSession, model_dir: str) -> DemandModel:
    """Load a model written by ``save_model``."""
    payload = Files(spark, model_dir).read_json(f"{model_dir}/{MODEL_FILE}")
    regressor = REGRESSORS[payload["kind"]].load(model_dir, payload["regressor"])
    return DemandModel(regressor, payload["log_target"], payload["input_schema"])


class ModelStore:
    """Model registry where ``candidate`` is the last registered version and ``production`` the last promoted one."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str = MODEL_NAME):
        self.spark = spark
        self.output_dir = output_dir
        self.name = name
        self.versions = Versions(spark, f"{output_dir}/models/{name}/versions")
        self._promotions = Versions(spark, f"{output_dir}/models/{name}/promotions")

    def register(self, model: DemandModel, training_metadata: dict[str, Any]) -> int:
        """Save a model and its training metadata as the next version, which becomes the candidate."""
        draft = self.versions.begin()
        save_model(self.spark, model, draft.path)
        return self.versions.commit(draft, **training_metadata).number

    def promote(self, version: int | str = CANDIDATE) -> int:
        """Promote a version to production. To roll back, promote an older version."""
        version_number = self.find(version).number
        self._promotions.commit(self._promotions.begin(), version=version_number)
        return version_number

    def load(self, version: int | str) -> StoredModel:
        """Load a model by version number or alias."""
        resolved = self.find(version)
        return StoredModel(
            self.name,
            resolved.number,
            load_model(self.spark, resolved.path),
            resolved.facts,
        )

    def aliases(self) -> dict[str, int]:
        """Return the version number of each assigned alias."""
        latest = self.versions.latest()
        promotion = self._promotions.latest()
        alias_versions = {
            CANDIDATE: latest and latest.number,
            PRODUCTION: promotion and promotion.facts["version"],
        }
        return {alias: number for alias, number in alias_versions.items() if number}

    def find(self, version: int | str) -> Version:
        """Resolve a version number or alias to its directory and training metadata."""
        version_number = (
            int(version) if str(version).isdecimal() else self.aliases().get(version)
        )
        resolved = self.versions.get(version_number) if version_number else None
        if resolved is None:
            raise ModelNotFound(
                f"Model {self.name} has no version '{version}' in {self.versions.root}"
            )
        return resolved
