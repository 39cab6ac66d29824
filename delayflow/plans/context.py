"""Input tables and scratch workspaces for running plans."""

from __future__ import annotations

import hashlib
import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from delayflow.jobs import training
from delayflow.sources import files
from delayflow.sources.scratch import get_application_folder, new_scratch_path
from delayflow.workspace import Workspace

_training_lock = threading.Lock()


def scratch_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create an empty workspace that reads its input tables from ``data_dir``."""
    return Workspace(
        spark,
        new_scratch_path(spark, "workspace"),
        input_path=str(data_dir).rstrip("/"),
    )


def table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return scratch_workspace(spark, data_dir).table(name, spread)


def model_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace that shares models with the application's other plans on the same training data.

    As in production, the training plans save models there and the scoring plans load them.
    """
    workspace = scratch_workspace(spark, data_dir)
    path = files.require_path(spark, workspace.table_path("feature_lines"))
    fingerprint = repr(
        (
            path,
            files.size_in_bytes(spark, path),
            files.get_modification_time(spark, path),
        )
    )
    cache_key = hashlib.sha256(fingerprint.encode()).hexdigest()
    return replace(
        workspace, model_path=f"{get_application_folder(spark)}/models-{cache_key}"
    )


def workspace_with_classifier(spark: SparkSession, data_dir: str) -> Workspace:
    """Return a :func:`model_workspace` with a saved classifier, training one if none exists."""
    workspace = model_workspace(spark, data_dir)
    with _training_lock:
        if not workspace.classifiers.versions():
            training.train_classifier(workspace)
    return workspace


def workspace_with_regressor(spark: SparkSession, data_dir: str) -> Workspace:
    """Return a :func:`model_workspace` with a saved regressor, training one if none exists."""
    workspace = model_workspace(spark, data_dir)
    with _training_lock:
        if not workspace.regressors.versions():
            training.train_regressor(workspace)
    return workspace
