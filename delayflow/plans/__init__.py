"""Predefined queries. Each takes a session and a directory of input tables, and returns a DataFrame.

The input directory is never modified. A plan whose job writes output runs it in a scratch workspace and reads
the result back from there. Where a plan can be expressed in plain SQL, a constant named after the plan holds
the equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from delayflow.plans import (
    daily,
    distances,
    features,
    history,
    models,
    quality,
    requests,
    site,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            features,
            distances,
            models,
            daily,
            requests,
            streams,
            site,
            history,
            quality,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
