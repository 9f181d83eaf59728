"""The command line: list and run jobs, serve streams, and look after versioned tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from pipeworks.plans import all_jobs
from pipeworks.plans.services import SERVICES
from pipeworks.session import build_session, tune_shuffle_partitions
from pipeworks.sources.files import write_files
from pipeworks.sources.versioned import DEFAULT_RETENTION, VersionedTable
from pipeworks.storage import get_storage_usage
from pipeworks.streaming.progress import build_status_report
from pipeworks.streaming.runs import RunConfig, run_until_shutdown

DEFAULT_SHOW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {_get_docstring_summary(job)}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("pipeworks").setLevel(logging.INFO)
        options.handle(build_session(f"pipeworks {options.command}"), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pipeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    _add_run_arguments(
        subparsers.add_parser("run", help="run a job over a folder of tables")
    )
    _add_stream_arguments(
        subparsers.add_parser(
            "stream", help="run a streaming job until it is stopped or has caught up"
        )
    )
    _add_table_arguments(
        subparsers.add_parser("table", help="inspect or restore a versioned table")
    )
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument("--format", default="parquet")
    parser.set_defaults(handle=_handle_run)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    tune_shuffle_partitions(spark, get_storage_usage(spark, options.data).bytes)
    result_df = all_jobs()[options.job](spark, options.data)
    if options.output:
        write_files(result_df, options.output, options.format)
    else:
        result_df.show(DEFAULT_SHOW_ROWS)


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="service", required=True, metavar="SERVICE")
    for name, service in SERVICES.items():
        service_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(service.start),
            description=inspect.getdoc(service.start),
        )
        for parameter in _get_keyword_only_parameters(service.wire):
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is False:
                service_parser.add_argument(flag, action="store_true")
            else:
                service_parser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
        service_parser.add_argument("--output", required=True)
        service_parser.add_argument(
            "--checkpoint",
            required=True,
            help="a shared folder; give the same one to resume",
        )
        trigger_group = service_parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--interval", default=service.interval, help="default: %(default)s"
        )
        trigger_group.add_argument(
            "--drain", action="store_true", help="take what has arrived, then stop"
        )
    parser.set_defaults(handle=_handle_stream)


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    service = SERVICES[options.service]
    run_config = RunConfig(
        options.checkpoint,
        None if options.drain else options.interval,
        name=options.service,
    )
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_keyword_only_parameters(service.wire)
    }
    started = service.wire(service.start, spark, options.output, run_config, **kwargs)
    queries = started if isinstance(started, list) else [started]
    run_until_shutdown(queries)
    build_status_report(spark, queries).show(truncate=False)


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("path")
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("history", help="show the newest commits").add_argument(
        "--limit", type=int, default=DEFAULT_SHOW_ROWS
    )
    subparsers.add_parser("describe", help="show the columns and the current size")
    subparsers.add_parser(
        "restore", help="make an earlier version the newest again"
    ).add_argument("version", type=int)
    subparsers.add_parser(
        "manifest", help="write the list of live files to a new folder"
    ).add_argument("output")
    expired_parser = subparsers.add_parser(
        "expired", help="write the list of expired files to a new folder"
    )
    expired_parser.add_argument("output")
    expired_parser.add_argument(
        "--retain-hours", type=float, default=DEFAULT_RETENTION / timedelta(hours=1)
    )
    expired_parser.add_argument(
        "--close",
        action="store_true",
        help="also close the expired versions to readers",
    )
    parser.set_defaults(handle=_handle_table)


def _handle_table(spark: SparkSession, options: argparse.Namespace) -> None:
    table = VersionedTable(spark, options.path)
    match options.action:
        case "history":
            table.history(options.limit).show(options.limit, truncate=False)
        case "describe":
            table.describe().show(len(table.commit().columns), truncate=False)
        case "restore":
            print(
                f"Restored version {options.version} as version {table.restore(options.version).version}"
            )
        case "manifest":
            table.write_manifest(options.output)
        case "expired":
            retention = timedelta(hours=options.retain_hours)
            write_files(
                table.expired_files(retention).select("path"), options.output, "text"
            )
            if options.close:
                table.vacuum(retention)


def _get_keyword_only_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_docstring_summary(function: Callable) -> str:
    return " ".join(inspect.getdoc(function).split("\n\n")[0].replace("``", "").split())
