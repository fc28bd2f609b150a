"""Migrate a legacy web shop's data to the new shop's schema and audit the migration."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartferry.jobs import JOBS, JOBS_BY_TOPIC, Job
from cartferry.migration.databases import migrate_between_databases
from cartferry.session import build_session
from cartferry.sources.database import Database
from cartferry.sources.legacy import (
    SCHEMAS,
    CatalogDatabase,
    ParquetFolder,
    AliasedReader,
    Source,
)

MAX_DISPLAY_ROWS = 40

# Command-line options for job-specific parameters.
JOB_OPTIONS = {
    "target": {"help": "location of the stored tables; without it none is kept"},
    "backup": {"help": "location of the saved tables"},
    "change_source": {
        "help": "folder that holds the change log, if the source does not"
    },
    "resume": {"action": "store_true", "help": "carry on after an interrupted run"},
    "one_user_in": {"type": int, "help": "sample one user in so many"},
    "ranges": {"type": int, "help": "number of ranges per table"},
    "second_load_from": {
        "type": datetime.fromisoformat,
        "help": "creation time at which the second load begins",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and display or write its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartferry").setLevel(
        logging.DEBUG if arguments.trace else logging.INFO
    )
    result_df = arguments.run(build_session(f"cartferry {arguments.job}"), arguments)
    if arguments.trace:
        result_df.explain("formatted")
    if arguments.report:
        result_df.write.parquet(arguments.report)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = {
        name: getattr(arguments, name) for name in JOB_OPTIONS if name in arguments
    }
    return JOBS[arguments.job](spark, _build_source(spark, arguments), **options)


def _run_between_databases(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    target = _load_database(spark, arguments.target_connection)
    return migrate_between_databases(
        spark, _build_source(spark, arguments), target, arguments.staging
    )


def _build_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    if arguments.source_connection:
        reader = _load_database(spark, arguments.source_connection)
    elif arguments.source_catalog:
        reader = CatalogDatabase(spark, arguments.source_catalog)
    else:
        reader = ParquetFolder(spark, arguments.source)
    return (
        AliasedReader(reader, dict(arguments.table_name))
        if arguments.table_name
        else reader
    )


def _table_name(text: str) -> tuple[str, str]:
    table, _, source_table = text.partition("=")
    if table not in SCHEMAS or not source_table:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME, where TABLE is one of {', '.join(SCHEMAS)}"
        )
    return table, source_table


def _load_database(spark: SparkSession, connection_file: Path) -> Database:
    return Database(spark, **json.loads(connection_file.read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "cartferry",
        description=__doc__,
        epilog=_format_job_overview(),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see 'cartferry JOB --help'"
    )

    def add_command(job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        sources = command.add_mutually_exclusive_group(required=True)
        sources.add_argument(
            "--source", help="folder with one <table>.parquet per legacy table"
        )
        sources.add_argument(
            "--source-catalog",
            help="database in Spark's catalog that holds the legacy tables",
        )
        sources.add_argument(
            "--source-connection",
            type=Path,
            help="JSON file that describes the old database",
        )
        command.add_argument(
            "--table-name",
            type=_table_name,
            action="append",
            help="the source's own name, as in legacy_users=users",
        )
        command.add_argument(
            "--report",
            help="new Parquet folder for the result, in place of showing its first rows",
        )
        command.add_argument(
            "--trace",
            action="store_true",
            help="show every plan and statement as it runs",
        )
        return command

    for job in JOBS.values():
        command, parameters = add_command(job), inspect.signature(job).parameters
        command.set_defaults(run=_run_job)
        for name in list(parameters)[2:]:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **JOB_OPTIONS[name],
            )

    command = add_command(migrate_between_databases)
    command.set_defaults(run=_run_between_databases)
    command.add_argument(
        "--target-connection",
        type=Path,
        required=True,
        help="JSON file for the new database",
    )
    command.add_argument(
        "--staging", help="location of the staged tables and the quarantine"
    )
    return parser


def _format_job_overview() -> str:
    lines = []
    for topic, jobs in (
        JOBS_BY_TOPIC | {"Live databases": [migrate_between_databases]}
    ).items():
        lines += ["", f"{topic}:"]
        lines += [
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        ]
    return "\n".join(lines)
