"""Daily batch pipeline: queue requests, fetch them into daily partitions, score them, and publish the results.

Every step processes a whole date range at once rather than looping over days. Omitting ``days``
selects all days.
"""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, when

from delayflow.functions.delays import class_counts
from delayflow.functions.values import is_blank
from delayflow.jobs.distances import read_current_distances
from delayflow.jobs.steps import run_steps
from delayflow.operators import forms, results
from delayflow.operators.keys import earliest_per_key
from delayflow.schemas import LINE_SCHEMA, TABLE_SCHEMAS
from delayflow.sources import files
from delayflow.sources.days import DayFolders, DayRange
from delayflow.sources.scratch import materialize
from delayflow.sources.stores import Store
from delayflow.workspace import Workspace

LoadMode = Literal["append", "merge", "replace"]
LOAD_MODES = get_args(LoadMode)


def task_queue(workspace: Workspace) -> Store:
    return workspace.dataset(
        "prediction_tasks", f"{TABLE_SCHEMAS['prediction_tasks']}, form_id bigint"
    )


def request_partitions(workspace: Workspace) -> DayFolders:
    return workspace.day_folders(
        "daily_requests", "request_day", "line_text string", "text"
    )


def result_partitions(workspace: Workspace) -> DayFolders:
    return workspace.day_folders(
        "daily_results", "result_day", "line_text string", "text"
    )


def result_collection(workspace: Workspace) -> DayFolders:
    return workspace.day_folders("results", "result_day", results.RESULT_SCHEMA)


def malformed_result_lines(workspace: Workspace) -> DayFolders:
    return workspace.day_folders("broken_result_lines", "result_day", LINE_SCHEMA)


def queue_requests(workspace: Workspace, forms_df: DataFrame | None = None) -> None:
    """Enqueue one task per submitted form. Defaults to all rows of ``request_forms``."""
    forms_df = workspace.table("request_forms") if forms_df is None else forms_df
    task_queue(workspace).write(
        forms.to_batch_tasks(
            forms.build_requests(forms_df, read_current_distances(workspace))
        )
    )


def fetch_requests(
    workspace: Workspace, days: DayRange | None = None, queue: DataFrame | None = None
) -> None:
    """Overwrite the request partitions for ``days`` with the tasks whose timestamps fall on those days."""
    queue = workspace.table("prediction_tasks") if queue is None else queue
    request_partitions(workspace).replace(
        results.encode_tasks(results.select_tasks_for_days(queue, days)), days
    )


def read_fetched_requests(
    workspace: Workspace, days: DayRange | None = None
) -> DataFrame:
    return results.decode_tasks(request_partitions(workspace).read(days))


def score_requests(workspace: Workspace, days: DayRange | None = None) -> None:
    """Score the requests for ``days`` with the deployed model and overwrite the matching result partitions."""
    requests = request_partitions(workspace)
    files.require_path(workspace.spark, requests.path)
    scored_df = workspace.classifiers.load().predict_requests(
        read_fetched_requests(workspace, days)
    )
    result_partitions(workspace).replace(
        results.encode_results(scored_df), days or requests.stored_days()
    )


def load_results(
    workspace: Workspace,
    days: DayRange | None = None,
    mode: LoadMode = "append",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load result lines into the results collection, reading from the result partitions by default.

    ``append`` inserts every document, ``merge`` inserts only lines not already stored for that day, and ``replace``
    overwrites the daily partitions. Malformed lines are quarantined using the same mode.
    Returns all decoded lines.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode is one of {LOAD_MODES}, not {mode!r}")
    overwrite_days = days
    if lines is None:
        partitions = result_partitions(workspace)
        files.require_path(workspace.spark, partitions.path)
        lines = partitions.read(days)
        overwrite_days = days or partitions.stored_days()
    elif days:
        lines = lines.filter(days.covers("result_day"))
    decoded_df = results.decode_results(lines)
    decoded_df = materialize(
        decoded_df.withColumn("line_text", when(~col("is_object"), col("line_text")))
    )

    malformed_df = decoded_df.filter(~is_blank("line_text")).select(
        "line_no", "line_text", "result_day"
    )
    documents_df = decoded_df.filter("is_object").drop("is_object", "line_text")
    for partitions, df, dedup_key in (
        (malformed_result_lines(workspace), malformed_df, "line_text"),
        (result_collection(workspace), documents_df, "line_digest"),
    ):
        if mode == "replace":
            partitions.replace(df, overwrite_days)
        else:
            partitions.append(
                _filter_new_rows(df, partitions, dedup_key) if mode == "merge" else df
            )
    return decoded_df


def _filter_new_rows(
    df: DataFrame, partitions: DayFolders, dedup_key: str
) -> DataFrame:
    """Deduplicate rows per day and drop those already stored. Scans only the stored keys in the input's date range."""
    first_day, last_day = df.agg(F.min("result_day"), F.max("result_day")).first()
    if first_day is None:
        return df
    keys = ["result_day", dedup_key]
    return earliest_per_key(df, keys, ["line_no"]).join(
        partitions.read(DayRange(first_day, last_day)), keys, "left_anti"
    )


def send_results(
    workspace: Workspace, store: Store, days: DayRange | None = None
) -> None:
    """Copy published results to a document store, adding an ``_id`` that the store uses as the upsert key."""
    published_df = result_collection(workspace).read(days)
    document_id = coalesce("doc_id", concat_ws("/", "result_day", F.hex("line_digest")))
    store.write(
        published_df.withColumn("_id", document_id).drop(
            "doc_id", "line_no", "line_digest"
        )
    )


def run_days(
    workspace: Workspace, days: DayRange, stop_after: str | None = None
) -> None:
    """Fetch, score and publish one day or a range. After a failure, the next call resumes at the failed step."""
    steps = {
        "fetch": lambda: fetch_requests(workspace, days),
        "score": lambda: score_requests(workspace, days),
        "publish": lambda: load_results(workspace, days, "replace"),
    }
    run_steps(workspace, f"daily_{days}", steps, stop_after)


def summarize_days(workspace: Workspace, days: DayRange) -> DataFrame:
    """Count queued tasks, published results and results per predicted class for every day in the range."""
    tasks_df = results.select_tasks_for_days(workspace.table("prediction_tasks"), days)
    task_counts = tasks_df.groupBy("request_day").agg(count("*").alias("task_count"))
    published_counts = (
        result_collection(workspace)
        .read(days)
        .groupBy(col("result_day").alias("request_day"))
        .agg(count("*").alias("published_count"), *class_counts("prediction"))
    )
    calendar_df = days.calendar(workspace.spark, "request_day")
    return (
        calendar_df.join(task_counts, "request_day", "left")
        .join(published_counts, "request_day", "left")
        .fillna(0)
    )


def summarize_loaded_lines(workspace: Workspace, decoded_df: DataFrame) -> DataFrame:
    """Count total, rejected, duplicate and currently stored lines for each loaded day."""
    line_counts = decoded_df.groupBy("result_day").agg(
        count("*").alias("line_count"),
        count_if(~col("is_object")).alias("rejected_count"),
    )
    stored_counts = (
        result_collection(workspace)
        .read()
        .groupBy("result_day")
        .agg(count("*").alias("stored_count"))
    )
    duplicate_count = col("line_count") - col("rejected_count") - col("stored_count")
    daily_counts = line_counts.join(stored_counts, "result_day", "left").fillna(0)
    return daily_counts.select(
        *line_counts.columns, duplicate_count.alias("repeated_count"), "stored_count"
    )
