import os
from dataclasses import replace
from pathlib import Path

import pytest

from tallywheel.models.demand import RECIPES
from tallywheel.models.trees import Boosting, Forest
from tallywheel.session import CHECKPOINT_SETTING, build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import FORCE_SHUFFLE_SETTINGS, settings, write_raw_tables


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="fit the demand models with all their trees (slow)",
    )


@pytest.fixture(scope="session", autouse=True)
def small_recipes(request):
    """Use 1% of the trees and adjust hyperparameters to compensate, since a full-size fit takes minutes."""
    with pytest.MonkeyPatch.context() as patch:
        for name, recipe in (
            [] if request.config.getoption("--full-size") else RECIPES.items()
        ):
            if isinstance(recipe.learner, Boosting | Forest):
                overrides = (
                    {"learning_rate": 0.4}
                    if isinstance(recipe.learner, Boosting)
                    else {"min_leaf_rows": 20}
                )
                learner = replace(
                    recipe.learner, trees=recipe.learner.trees // 100, **overrides
                )
                patch.setitem(RECIPES, name, replace(recipe, learner=learner))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
