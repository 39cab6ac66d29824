"""Maintenance jobs for the response table: outage recovery and retention."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from delayflow.functions.times import utc_date
from delayflow.functions.values import is_false_or_null, is_non_empty
from delayflow.jobs import services
from delayflow.jobs.distances import read_current_distances
from delayflow.jobs.steps import current_run, run_steps
from delayflow.operators import forms, messages
from delayflow.operators.keys import latest_per_key
from delayflow.schemas import PUBLISHED_REQUEST_FIELDS
from delayflow.sources import files
from delayflow.sources.days import DayFolders, DayRange
from delayflow.sources.keyed import ParquetKeyedTable
from delayflow.sources.scratch import materialize, release_materialized
from delayflow.sources.stores import BatchId
from delayflow.streaming import scoring
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


def recover_unanswered(workspace: Workspace) -> int:
    """Backfill missing responses from the latest form for each request ID, and return the number recovered.

    Requests are scored once into an outbox, from which the responses are published and stored, so an interrupted run
    resumes without duplicates. Recovered responses have no topic offset, so any late-arriving response supersedes them.
    """
    spark = workspace.spark
    table = services.response_table(workspace)
    batch_id = BatchId("recovery", current_run(workspace, "recovery"))
    outbox = workspace.path(f"recovered_responses/run={batch_id.number}")

    def score() -> None:
        issued = workspace.table("request_forms").filter(is_non_empty("request_uuid"))
        answered_ids = table.read().select(col("uuid").alias("request_uuid"))
        pending = latest_per_key(issued, ["request_uuid"], ["form_id"]).join(
            answered_ids, "request_uuid", "left_anti"
        )
        requests = forms.to_request_messages(
            forms.build_requests(pending, read_current_distances(workspace))
        )
        files.write_folder(
            scoring.score_requests(
                requests, workspace.classifiers.load(), PUBLISHED_REQUEST_FIELDS
            ),
            outbox,
        )

    def publish() -> None:
        services.response_batches(workspace).write_batch(
            messages.to_response_messages(spark.read.parquet(outbox)), batch_id
        )

    def store() -> int:
        responses = spark.read.parquet(outbox)
        metadata_columns = {
            "msg_offset": lit(None).cast("bigint"),
            "appended_at": current_timestamp(),
        }
        count = responses.count()
        if count:
            table.upsert(
                messages.to_response_rows(responses.withColumns(metadata_columns))
            )
        return count

    count = run_steps(
        workspace, "recovery", {"score": score, "publish": publish, "store": store}
    )["store"]
    log.info("Recovered %d unanswered ids", count)
    return count


def response_archive(workspace: Workspace) -> DayFolders:
    return workspace.day_folders(
        "response_archive",
        "archive_day",
        f"{messages.RESPONSE_TABLE_SCHEMA}, run_no int",
    )


def expire_responses(
    workspace: Workspace, now: datetime, retention: timedelta = RETENTION
) -> int:
    """Archive responses appended more than ``retention`` before ``now``, and return the number moved.

    Rows are archived with their UTC date and the run number before being deleted from the table. If the job stops
    between the two writes, the next run skips rows that are already archived. A naive ``now`` is treated as UTC.
    """
    table = services.response_table(workspace)
    archive = response_archive(workspace)
    if not isinstance(table, ParquetKeyedTable):
        raise ValueError(
            "The responses are kept in a database, which expires them by its own time to live"
        )
    is_expired = col("appended_at") < now.replace(tzinfo=now.tzinfo or UTC) - retention
    run_no = lit(current_run(workspace, "expiry"))

    def archive_expired() -> int:
        responses = materialize(table.read())
        expired = responses.filter(is_expired).withColumns(
            {"run_no": run_no, "archive_day": utc_date("appended_at")}
        )
        count, min_day, max_day = expired.agg(
            F.count("*"), F.min("archive_day"), F.max("archive_day")
        ).first()
        if count:
            archive.append(
                expired.join(
                    archive.read(DayRange(min_day, max_day)),
                    ["uuid", "appended_at"],
                    "left_anti",
                )
            )
            table.replace(responses.filter(is_false_or_null(is_expired)))
        release_materialized(responses)
        return count

    count = run_steps(workspace, "expiry", {"move": archive_expired})["move"]
    log.info("Moved %d expired responses to the archive", count)
    return count
