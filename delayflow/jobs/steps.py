"""Multi-step jobs that resume from the first incomplete step after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from delayflow.sources import files
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)


def current_run(workspace: Workspace, job: str) -> int:
    """Return the 1-based number of the run that the next call to :func:`run_steps` starts or resumes."""
    return files.next_partition_number(
        workspace.spark, workspace.path(f"runs/{job}"), "run"
    )


def run_steps(
    workspace: Workspace,
    job: str,
    steps: Mapping[str, Callable[[], object]],
    stop_after: str | None = None,
) -> dict[str, object]:
    """Run steps in order and return the results of those executed, keyed by step name.

    Each step starts only after the previous one succeeds, and writes a marker file on success. After a failure
    or ``stop_after``, the next call skips completed steps. After the last step, the next call starts a new run.
    """
    if stop_after is not None and stop_after not in steps:
        raise ValueError(f"{job} has the steps {list(steps)}, not {stop_after!r}")
    spark = workspace.spark
    run_path = workspace.path(f"runs/{job}/run={current_run(workspace, job)}")
    *_, last_step = steps
    results = {}
    for name, step in steps.items():
        marker = files.FINISHED_MARKER if name == last_step else f"{name}.done"
        if files.exists(spark, f"{run_path}/{marker}"):
            log.info("%s: %s was done by an earlier attempt", job, name)
        else:
            results[name] = step()
            files.mark(spark, run_path, marker)
        if name == stop_after:
            break
    return results
