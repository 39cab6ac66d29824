"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from delayflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
    )


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder under the checkpoint root. It is deleted on exit."""
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            folder = f"{root}/delayflow-{uuid.uuid4().hex}"
            files.make_temporary_folder(spark, folder)
            _application_folders[key] = folder
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes any order-dependent values, and gives the planner an accurate size
    for deciding whether to use a broadcast join.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    with _lock:
        _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Call only after their last use.

    Other DataFrames are ignored, so only folders created by this application are ever deleted.
    """
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            files.remove_temporary_folder(df.sparkSession, path)
