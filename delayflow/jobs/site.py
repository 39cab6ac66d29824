"""Precomputed summary tables that the site reads instead of querying the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from delayflow.operators import fleets, punctuality
from delayflow.workspace import Workspace

# Maps each summary to its input table and the operator that computes it.
SUMMARIES = {
    "monthly_totals": ("flights", punctuality.monthly_totals),
    "fleets": ("flights", fleets.fleets),
    "flight_lists": ("flights", fleets.flight_lists),
    "flight_log_pages": ("flights", fleets.flight_log_pages),
    "manufacturer_counts": ("airplanes", fleets.manufacturer_counts),
}


def publish_summary(workspace: Workspace, name: str) -> DataFrame:
    """Compute a summary, overwrite the previous version, and return the stored result."""
    table_name, summarize = SUMMARIES[name]
    summary = summarize(workspace.table(table_name))
    store = workspace.dataset(name, summary.schema.toDDL())
    store.write(summary, replace=True)
    return store.read()
