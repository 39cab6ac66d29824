from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from delayflow import Workspace
from delayflow.models.classifier import DelayClassifier, fit_classifier
from delayflow.operators.features import flight_features
from delayflow.session import session_builder
from tests import awkward
from tests.tables import make_df, generate_flights

settings.register_profile(
    "spark", deadline=None, max_examples=12, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session whose time zone has a fractional-hour UTC offset, to expose any time zone dependence."""
    overrides = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        session_builder("tests").master("local[*]").config(map=overrides).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="session")
def model_home(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Workspace:
    """A workspace with a classifier trained on realistic synthetic flights."""
    model_workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")))
    model_workspace.classifiers.save(
        fit_classifier(
            flight_features(make_df(spark, "flights", generate_flights(1_500)))
        )
    )
    return model_workspace


@pytest.fixture(scope="session")
def classifier(model_home: Workspace) -> DelayClassifier:
    return model_home.classifiers.load()


@pytest.fixture
def serving(workspace: Workspace, model_home: Workspace) -> Workspace:
    """An empty workspace that uses the shared classifier for scoring."""
    return replace(workspace, model_path=model_home.path("models"))
