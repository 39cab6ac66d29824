"""Merge monthly deliveries into a flight history table with one row per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from delayflow.functions.values import is_false_or_null
from delayflow.operators.history import CORRECTION_ORDER, FLIGHT_KEYS, has_flight_keys
from delayflow.schemas import TABLE_SCHEMAS
from delayflow.sources.keyed import KeyedTable
from delayflow.workspace import Workspace

_SCHEMA = TABLE_SCHEMAS["flights"]


def flight_history(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table(
        "flight_history", _SCHEMA, FLIGHT_KEYS, CORRECTION_ORDER
    )


def rejected_flights(workspace: Workspace) -> KeyedTable:
    """Return the table of distinct rows rejected for missing flight keys."""
    return workspace.keyed_table(
        "rejected_flights", _SCHEMA, StructType.fromDDL(_SCHEMA).names
    )


def merge_deliveries(workspace: Workspace, flights: DataFrame | None = None) -> None:
    """Upsert incoming flights, keeping the row with the latest ``loaded_at`` per flight regardless of merge order."""
    flights = workspace.table("flights") if flights is None else flights
    rejected_flights(workspace).upsert(
        flights.filter(is_false_or_null(has_flight_keys()))
    )
    flight_history(workspace).upsert(flights.filter(has_flight_keys()))
