"""Command-line interface with one subcommand per job: ``python -m delayflow <command> --base-path <path> ...``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from delayflow import plans
from delayflow.jobs import (
    daily,
    distances,
    features,
    history,
    responses,
    services,
    site,
    topics,
    training,
)
from delayflow.models.classifier import ForestSettings
from delayflow.operators import results
from delayflow.operators.features import TRAINING_SEED
from delayflow.operators.messages import MONITOR_UUID
from delayflow.session import session_builder
from delayflow.sources.connectors import create_store
from delayflow.sources.days import DayRange, day_of
from delayflow.sources.keyed import ParquetKeyedTable
from delayflow.sources.lines import read_lines
from delayflow.streaming.group import DEFAULT_TRIGGER_INTERVAL
from delayflow.workspace import Workspace

Handler = Callable[[Workspace, Namespace], object]
Argument = Callable[[ArgumentParser], object]

_commands: list[tuple[Handler, Sequence[Argument]]] = []


def _to_cli_name(function: Callable) -> str:
    return function.__name__.strip("_").replace("_", "-")


def _argument(name: str, **kwargs: object) -> Argument:
    return lambda parser: parser.add_argument(name, **kwargs)


def _command(*arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand, deriving the command name from its name and the help from its docstring."""

    def register(handler: Handler) -> Handler:
        _commands.append((handler, arguments))
        return handler

    return register


_SERVICES = {_to_cli_name(service): service for service in services.SERVICES}
_KEYED_TABLES = {
    _to_cli_name(table): table
    for table in (
        distances.distance_table,
        history.flight_history,
        services.response_table,
        services.rate_table,
        services.mix_table,
    )
}

_COMMON = (
    _argument(
        "--base-path",
        required=True,
        help="folder of the installation's datasets and models",
    ),
    _argument("--input-path", help="folder of the input tables, if not the base path"),
    _argument(
        "--model-path", help="folder of the saved models, if not under the base path"
    ),
    _argument(
        "--store",
        action="append",
        default=[],
        metavar="NAME=ADDRESS",
        help="keep a dataset in another system",
    ),
    _argument(
        "--output",
        help="new Parquet folder for a command's table; without it the first rows are printed",
    ),
)
_LAST_DAY_ARG = _argument(
    "last_day", nargs="?", type=day_of, help="makes it a range of days"
)
_REQUIRED_DAY_ARGS = (
    _argument("day", type=day_of, help="ISO date or instant"),
    _LAST_DAY_ARG,
)
_OPTIONAL_DAY_ARGS = (
    _argument(
        "day", nargs="?", type=day_of, help="ISO date or instant; all days if left out"
    ),
    _LAST_DAY_ARG,
)
_FILE_ARG = _argument("file", help="JSON Lines file or folder")
_FRACTION_ARG = _argument(
    "--fraction", type=float, help="use only a repeatable sample of the flights"
)
_LINES_ARG = _argument(
    "--lines", help="plain or compressed JSON Lines to read instead of feature_lines"
)
_SINGLE_FILE_ARG = _argument(
    "--single-file", action="store_true", help="write one file, in one task"
)
_FOREST_ARGS = (
    _argument("--max-depth", type=int, default=ForestSettings.max_depth),
    _argument("--trees", type=int, default=ForestSettings.tree_count),
)


def _parse_key_values(entries: Sequence[str]) -> dict[str, str]:
    return {key: value for key, _, value in (entry.partition("=") for entry in entries)}


def _get_day_range(options: Namespace) -> DayRange | None:
    return DayRange.of(options.day, options.last_day) if options.day else None


def _read_input_lines(workspace: Workspace, options: Namespace) -> DataFrame | None:
    return read_lines(workspace.spark, options.lines) if options.lines else None


def _query_name(parser: ArgumentParser) -> None:
    """Add the query name argument and list each query's description in the help epilog."""
    catalog = plans.catalog()
    parser.add_argument("name", choices=sorted(catalog), metavar="NAME")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {plan.__doc__}" for name, plan in catalog.items()
    )


@_command(_query_name)
def _query(workspace: Workspace, options: Namespace) -> object:
    """Run a predefined query on the input tables."""
    return plans.catalog()[options.name](
        workspace.spark, workspace.input_path or workspace.base_path
    )


@_command(_argument("statement"))
def _sql(workspace: Workspace, options: Namespace) -> object:
    """Run Spark SQL, using placeholders such as {flights} to reference input tables."""
    return workspace.sql(options.statement)


@_command()
def _merge_deliveries(workspace: Workspace, options: Namespace) -> object:
    """Upsert the delivered flights into the stored history."""
    return history.merge_deliveries(workspace)


@_command(
    _FRACTION_ARG,
    _argument("--seed", type=int, default=TRAINING_SEED),
    _SINGLE_FILE_ARG,
)
def _export_features(workspace: Workspace, options: Namespace) -> object:
    """Overwrite the feature export."""
    return features.export_features(
        workspace, options.fraction, options.seed, options.single_file
    )


@_command()
def _refresh_features(workspace: Workspace, options: Namespace) -> object:
    """Add new deliveries to the stored feature table."""
    return features.refresh_features(workspace)


@_command(_argument("--descending", action="store_true"), _SINGLE_FILE_ARG)
def _export_distances(workspace: Workspace, options: Namespace) -> object:
    """Overwrite the export of mean route distances."""
    return distances.export_distances(
        workspace, options.descending, options.single_file
    )


@_command(_FILE_ARG)
def _import_distances(workspace: Workspace, options: Namespace) -> object:
    """Upsert a file of distances into the lookup table."""
    return distances.import_revisions(workspace, options.file)


@_command(_FILE_ARG, _argument("--replace", action="store_true"))
def _load_collection(workspace: Workspace, options: Namespace) -> object:
    """Load a file of distances into the document collection."""
    return distances.load_collection(workspace, options.file, options.replace)


@_command(_argument("name", choices=list(site.SUMMARIES)))
def _publish_summary(workspace: Workspace, options: Namespace) -> object:
    """Overwrite one of the site's summaries."""
    return site.publish_summary(workspace, options.name)


@_command(_LINES_ARG, *_FOREST_ARGS)
def _train(workspace: Workspace, options: Namespace) -> object:
    """Train the classifier on a feature export and deploy it."""
    settings = ForestSettings(options.max_depth, options.trees)
    return training.train_classifier(
        workspace, _read_input_lines(workspace, options), settings
    )


@_command(_FRACTION_ARG, *_FOREST_ARGS)
def _retrain(workspace: Workspace, options: Namespace) -> object:
    """Export features from the flight history and train the classifier on them."""
    return training.retrain(
        workspace, options.fraction, ForestSettings(options.max_depth, options.trees)
    )


@_command()
def _tune(workspace: Workspace, options: Namespace) -> object:
    """Tune the random forest hyperparameters and deploy the best model."""
    return training.tune_classifier(workspace)


@_command(_argument("day", type=day_of, help="first flight date to hold out"))
def _holdout(workspace: Workspace, options: Namespace) -> object:
    """Evaluate the classifier on a time-based holdout set."""
    return training.evaluate_holdout(workspace, options.day)


@_command()
def _compare(workspace: Workspace, options: Namespace) -> object:
    """Evaluate past predictions and the deployed classifier against actual arrivals."""
    return training.compare_with_results(workspace)


@_command()
def _fit_vocabularies(workspace: Workspace, options: Namespace) -> object:
    """Fit and save the vocabularies of the categorical features."""
    return training.fit_vocabularies(workspace).vocabulary.sizes


@_command(_LINES_ARG)
def _train_regressor(workspace: Workspace, options: Namespace) -> object:
    """Train the regressor on a feature export and deploy it."""
    return training.train_regressor(workspace, _read_input_lines(workspace, options))


@_command()
def _queue(workspace: Workspace, options: Namespace) -> object:
    """Append the submitted forms to the daily batch queue."""
    return daily.queue_requests(workspace)


@_command(*_OPTIONAL_DAY_ARGS)
def _fetch(workspace: Workspace, options: Namespace) -> object:
    """Copy queued requests into daily partitions."""
    return daily.fetch_requests(workspace, _get_day_range(options))


@_command(*_OPTIONAL_DAY_ARGS)
def _score(workspace: Workspace, options: Namespace) -> object:
    """Score the request partitions and write the result partitions."""
    return daily.score_requests(workspace, _get_day_range(options))


@_command(
    *_OPTIONAL_DAY_ARGS,
    _argument("--mode", choices=daily.LOAD_MODES, default="append"),
    _argument(
        "--from-table",
        action="store_true",
        help="read result_lines instead of the result folders",
    ),
)
def _load_results(workspace: Workspace, options: Namespace) -> object:
    """Load result partitions into the results collection."""
    lines = workspace.table("result_lines") if options.from_table else None
    return (
        daily.load_results(workspace, _get_day_range(options), options.mode, lines)
        .groupBy("result_day", "is_object")
        .count()
    )


@_command(*_REQUIRED_DAY_ARGS)
def _run_days(workspace: Workspace, options: Namespace) -> object:
    """Fetch, score and publish a day, or backfill a date range."""
    daily.run_days(workspace, _get_day_range(options))
    return daily.summarize_days(workspace, _get_day_range(options)).orderBy(
        "request_day"
    )


@_command(*_OPTIONAL_DAY_ARGS)
def _report(workspace: Workspace, options: Namespace) -> object:
    """List published predictions with their display labels."""
    return results.build_results_report(
        daily.result_collection(workspace).read(), _get_day_range(options)
    )


@_command(
    _argument("address", help="such as mongodb://host/database/collection"),
    *_OPTIONAL_DAY_ARGS,
)
def _send_results(workspace: Workspace, options: Namespace) -> object:
    """Copy published results to a document store."""
    return daily.send_results(
        workspace,
        create_store(workspace.spark, options.address),
        _get_day_range(options),
    )


@_command()
def _replay_requests(workspace: Workspace, options: Namespace) -> object:
    """Decode the request topic from the earliest offset."""
    return topics.replay_requests(workspace)


@_command(_argument("--target", default=MONITOR_UUID, help="id to look for"))
def _audit_responses(workspace: Workspace, options: Namespace) -> object:
    """Classify response topic messages as JSON or raw text and search them for an id."""
    return topics.audit_responses(workspace, options.target)


@_command(
    _argument("service", choices=list(_SERVICES)),
    _argument(
        "--interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between micro-batches",
    ),
    _argument(
        "--catch-up", action="store_true", help="work off what has arrived, then end"
    ),
    _argument(
        "--lateness", help="forget state, and ignore rows, that are older than this"
    ),
    _argument(
        "--source-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="as maxFilesPerTrigger=50",
    ),
    _argument("--preview", action="store_true", help="also print the responses"),
)
def _serve(workspace: Workspace, options: Namespace) -> object:
    """Run a streaming service, resuming from its checkpoint."""
    service = _SERVICES[options.service]
    service_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in ("lateness", "preview") and value
    }
    if (
        unsupported := service_kwargs.keys()
        - inspect.signature(service).parameters.keys()
    ):
        raise ValueError(f"{options.service} takes no --{min(unsupported)}")
    workspace = replace(
        workspace, stream_options=_parse_key_values(options.source_option)
    )
    return services.run(
        workspace,
        service,
        None if options.catch_up else options.interval,
        **service_kwargs,
    )


@_command()
def _recover(workspace: Workspace, options: Namespace) -> object:
    """Generate a response for every issued request id that has no stored response."""
    return responses.recover_unanswered(workspace)


@_command(
    _argument(
        "now",
        type=datetime.fromisoformat,
        help="the run's time as an ISO instant, UTC if without a zone",
    ),
    _argument("--retention-days", type=float, default=responses.RETENTION.days),
)
def _expire_responses(workspace: Workspace, options: Namespace) -> object:
    """Move responses older than the retention period to the date-partitioned archive."""
    return responses.expire_responses(
        workspace, options.now, timedelta(days=options.retention_days)
    )


@_command(_argument("table", choices=list(_KEYED_TABLES)))
def _compact(workspace: Workspace, options: Namespace) -> object:
    """Compact a keyed table's changes into a snapshot and list the obsolete directories."""
    table = _KEYED_TABLES[options.table](workspace)
    if not isinstance(table, ParquetKeyedTable):
        raise ValueError(
            f"{options.table} is kept in a database, which compacts it by itself"
        )
    return table.compact()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="delayflow", description="Flight-delay analytics and prediction on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _commands:
        subparser = subparsers.add_parser(
            _to_cli_name(handler), help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_argument in (*arguments, *_COMMON):
            add_argument(subparser)
    return parser


def _open_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    stores = {
        name: create_store(spark, address)
        for name, address in _parse_key_values(options.store).items()
    }
    return Workspace(
        spark, options.base_path, options.input_path, options.model_path, stores
    )


def _output_result(result: object, output_path: str | None) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"delayflow {_to_cli_name(options.handler)}").getOrCreate()
    )
    try:
        _output_result(
            options.handler(_open_workspace(spark, options), options), options.output
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"delayflow: {error}", file=sys.stderr)
        return 1
    return 0
