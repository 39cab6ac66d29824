"""Command-line entry point: ``python -m delayflow.llm <query> <tables directory> <new output directory>``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from delayflow.llm.plans import PLANS
from delayflow.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    plans = {plan.__name__: plan for plan in PLANS}
    parser = ArgumentParser(
        prog="delayflow.llm",
        description="Run a corpus query and write its result as Parquet.",
        epilog="queries:\n"
        + "\n".join(f"  {name}\n      {plan.__doc__}" for name, plan in plans.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=list(plans), metavar="QUERY")
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new Parquet folder")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"delayflow {args.query}").getOrCreate()
    )
    plans[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
