"""Jobs that export route distances and load them into the lookup table or a document collection."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, count_if, desc, lit, max_by

from delayflow.functions.values import is_not_null
from delayflow.operators import distances
from delayflow.operators.distances import ROUTE_KEYS
from delayflow.schemas import DISTANCE_FIELDS, LINE_SCHEMA, TABLE_SCHEMAS
from delayflow.sources import lines
from delayflow.sources.keyed import KeyedTable
from delayflow.sources.scratch import materialize, release_materialized
from delayflow.sources.stores import Store
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)

EXPORT_DATASET = "distance_export"


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected lines, excluding blank lines."""

    loaded: int
    rejected: int


def export_distances(
    workspace: Workspace, descending: bool = False, single_file: bool = False
) -> None:
    """Overwrite the JSON Lines export of mean distance per origin-destination pair, sorted by distance."""
    sort_cols = [desc("distance") if descending else asc("distance"), *ROUTE_KEYS]
    routes_df = distances.mean_distances(workspace.table("flights"))
    lines.write_export(
        routes_df,
        workspace.path(EXPORT_DATASET),
        DISTANCE_FIELDS,
        sort_cols,
        single_file=single_file,
    )


def read_exported_distances(workspace: Workspace) -> DataFrame:
    return lines.read_export(
        workspace.spark, workspace.path(EXPORT_DATASET), DISTANCE_FIELDS
    )


def distance_table(workspace: Workspace) -> KeyedTable:
    """Return the lookup table. In Parquet it also has ``flight_count``, the sample size for each distance."""
    schema = f"{TABLE_SCHEMAS['stored_distances']}, flight_count bigint"
    return workspace.keyed_table("distances", schema, ROUTE_KEYS, own=["flight_count"])


def get_or_seed_distance_table(workspace: Workspace) -> KeyedTable:
    """Return the lookup table, seeding it on first use from ``stored_distances`` if that input exists."""
    table = distance_table(workspace)
    if table.is_new() and workspace.has_table("stored_distances"):
        table.upsert(_with_zero_flight_count(workspace.table("stored_distances")))
    return table


def read_current_distances(workspace: Workspace) -> DataFrame:
    """Read the distance lookup table, falling back to the input table until the lookup table is initialized."""
    table = distance_table(workspace)
    return workspace.table("stored_distances") if table.is_new() else table.read()


def rejected_revisions(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "rejected_distance_lines", f"file string, {LINE_SCHEMA}", ["file", "line_no"]
    )


def import_revisions(workspace: Workspace, path: str) -> LoadReport:
    """Upsert a file of distance revisions into the lookup table, keeping the last valid line for each route."""
    revisions_df = materialize(
        distances.decode_distance_revisions(
            lines.read_numbered_lines(workspace.spark, path)
        )
    )
    is_valid = is_not_null("distance")
    latest_df = (
        revisions_df.filter(is_valid)
        .groupBy(*ROUTE_KEYS)
        .agg(max_by("distance", "line_no").alias("distance"))
    )
    rejected_revisions(workspace).upsert(
        revisions_df.filter(~is_valid).withColumn("file", lit(path))
    )
    get_or_seed_distance_table(workspace).upsert(_with_zero_flight_count(latest_df))
    return _finalize_load(revisions_df, is_valid, path)


def distance_collection(workspace: Workspace) -> Store:
    schema = f"line_no bigint, {TABLE_SCHEMAS['stored_distances']}, document string"
    return workspace.dataset("distance_documents", schema)


def load_collection(
    workspace: Workspace, path: str, replace: bool = False
) -> LoadReport:
    """Load every JSON object in a file into the collection, which has no key and does not deduplicate."""
    documents_df = materialize(
        distances.decode_distance_documents(
            lines.read_numbered_lines(workspace.spark, path)
        )
    )
    distance_collection(workspace).write(
        documents_df.filter(is_not_null("document")), replace
    )
    return _finalize_load(documents_df, is_not_null("document"), path)


def _with_zero_flight_count(routes_df: DataFrame) -> DataFrame:
    return routes_df.withColumn("flight_count", lit(0).cast("bigint"))


def _finalize_load(df: DataFrame, is_loaded: Column, path: str) -> LoadReport:
    """Count and log the loaded and rejected rows, and release the materialized DataFrame."""
    report = LoadReport(*df.agg(count_if(is_loaded), count_if(~is_loaded)).first())
    release_materialized(df)
    log.info(
        "Loaded %d records from %s and rejected %d",
        report.loaded,
        path,
        report.rejected,
    )
    return report
