"""Table lineage and pipeline-configuration analytics on Spark."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from headwater.configs import export
from headwater.configs.crawl import ENVIRONMENTS, Crawl
from headwater.configs.responses import (
    DEFAULT_ENVIRONMENT,
    DEFAULT_ORGANISATION,
    CrawlResponses,
)
from headwater.functions.names import TEMPORARY_DATABASES
from headwater.lineage import report
from headwater.plans.catalog import PLANS
from headwater.session import build_session
from headwater.sources.csv_files import read_edge_csv
from headwater.sources.scheduler import HttpService, Routes, SchedulerClient
from headwater.sources.tables import (
    Tables,
    read_catalog_table,
    read_parquet,
    create_start_tables,
)
from headwater.streaming import fetches, runs
from headwater.streaming.job import MAX_BYTES_PER_BATCH, read_landing_stream

_DATA_HELP = "folder that holds the input tables as <name>.parquet"
_STREAMING_JOBS = {
    "edges": runs.EdgeTable,
    "hourly-writes": runs.HourlyWrites,
    "upstreams": runs.UpstreamTables,
    "latest-documents": fetches.LatestDocuments,
    "change-alerts": fetches.ChangeAlerts,
    "error-rates": fetches.FetchErrorRates,
    "overdue-fetches": fetches.OverdueFetches,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand; job failures raise and cause a non-zero exit."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="headwater", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command, add_arguments in (
        ("lineage", _run_lineage, _add_lineage_arguments),
        ("crawl", _run_crawl, _add_crawl_arguments),
        ("export", _run_export, _add_export_arguments),
        ("stream", _stream, _add_stream_arguments),
        ("run", _run, _add_run_arguments),
    ):
        subparser = subparsers.add_parser(name, **_get_help_kwargs(command))
        subparser.set_defaults(command=command)
        add_arguments(subparser)
    return parser


def _add_lineage_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--runs", help="Parquet files of run metadata")
    source_group.add_argument(
        "--runs-table", help="catalog table or view of run metadata"
    )
    source_group.add_argument(
        "--edge-csv", help="CSV files headed tgt,src; every row is an edge"
    )
    start_group = parser.add_mutually_exclusive_group(required=True)
    start_group.add_argument(
        "--start", nargs="+", metavar="TABLE", help="start tables, in lower case"
    )
    start_group.add_argument(
        "--start-tables", help="Parquet files with a column table_name"
    )
    parser.add_argument(
        "--output", required=True, help="folder to which the report is added"
    )
    parser.add_argument(
        "--depth", type=int, default=report.DEFAULT_DEPTH, help="levels to walk"
    )
    parser.add_argument(
        "--exclude",
        nargs="*",
        default=TEMPORARY_DATABASES,
        metavar="PATTERN",
        help="LIKE patterns of the databases whose tables give no edge in run metadata",
    )
    parser.add_argument(
        "--run-id", help="a run that is repeated under its id reports only once"
    )
    parser.add_argument(
        "--many-files",
        dest="single_file",
        action="store_false",
        help="leave the report in the parts that were written in parallel",
    )
    parser.add_argument(
        "--split-csv",
        action="store_true",
        help="promise that no name holds a line break, so that many tasks can read one edge file",
    )


def _run_lineage(spark: SparkSession, options: Namespace) -> None:
    """Trace upstream lineage from the start tables and append the report to a CSV directory."""
    if options.start:
        start_tables = create_start_tables(spark, options.start)
    else:
        start_tables = read_parquet(spark, options.start_tables, "start_tables")
    kwargs = {
        name: getattr(options, name) for name in ("depth", "run_id", "single_file")
    }
    if options.edge_csv:
        edges = read_edge_csv(
            spark, options.edge_csv, line_breaks_in_names=not options.split_csv
        )
        report.write_lineage_report(edges, start_tables, options.output, **kwargs)
        return
    if options.runs:
        metadata = read_parquet(spark, options.runs, "run_metadata")
    else:
        metadata = read_catalog_table(spark, options.runs_table, "run_metadata")
    report.run_lineage_job(
        metadata, start_tables, options.output, excluded=options.exclude, **kwargs
    )


def _add_crawl_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--url", required=True, help="base address of the scheduler's service"
    )
    parser.add_argument(
        "--routes",
        type=Path,
        required=True,
        help="JSON file with the request paths of projects, page, document and collection",
    )
    parser.add_argument(
        "--headers", type=Path, help="JSON file of request headers (credentials)"
    )
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--crawl", type=int, required=True, help="a new id, or one to resume"
    )
    parser.add_argument("--environments", nargs="+", default=ENVIRONMENTS)
    parser.add_argument(
        "--organisation", help="crawl only its projects; by default those of all"
    )
    parser.add_argument(
        "--parallelism",
        type=int,
        default=SchedulerClient.parallelism,
        help="requests at a time",
    )


def _run_crawl(spark: SparkSession, options: Namespace) -> None:
    """Fetch projects, pages, documents and collections, and store every response."""
    headers = json.loads(options.headers.read_text()) if options.headers else {}
    routes = Routes(**json.loads(options.routes.read_text()))
    client = SchedulerClient(
        HttpService(options.url, headers), routes, options.parallelism
    )
    tables = Tables(spark, options.data)
    Crawl(
        client, tables, options.crawl, options.environments, options.organisation
    ).run()


def _add_export_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--output", required=True, help="folder in which files are replaced"
    )
    parser.add_argument(
        "--crawl", type=int, help="the crawl to export; by default the latest"
    )
    parser.add_argument("--organisation", default=DEFAULT_ORGANISATION)
    parser.add_argument("--environment", default=DEFAULT_ENVIRONMENT)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export a crawl's documents as <project>/<pipeline>.json."""
    tables = Tables(spark, options.data)
    export.export_crawl(
        CrawlResponses.read(tables),
        (
            export.get_latest_crawl_id(tables["crawls"])
            if options.crawl is None
            else options.crawl
        ),
        options.output,
        organisation=options.organisation,
        environment=options.environment,
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=_STREAMING_JOBS)
    parser.add_argument(
        "--data", required=True, help=f"{_DATA_HELP}, each a folder of files"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table and its progress"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--batch-bytes", type=int, default=MAX_BYTES_PER_BATCH, help="input per batch"
    )
    parser.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the files that have landed since the last run."""
    tables = Tables(spark, options.data)
    job_class = _STREAMING_JOBS[options.job]
    static_inputs = [tables["start_tables"]] if job_class is runs.UpstreamTables else []
    job = job_class(spark, options.output, *static_inputs)
    max_bytes = options.batch_bytes
    streams = [
        read_landing_stream(spark, tables.path(name), name, max_bytes)
        for name in job.inputs
    ]
    job.start(
        *streams, every=options.every, partitions=options.partitions
    ).awaitTermination()


def _add_run_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="plan", dest="plan")
    converters = {datetime: _parse_timestamp, int: int}
    for name, plan in PLANS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(plan))
        subparser.add_argument("--data", required=True, help=_DATA_HELP)
        subparser.add_argument(
            "--result", help="new Parquet table for the rows; else a few are shown"
        )
        for parameter in _get_plan_parameters(plan):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converters.get(parameter.annotation, str),
                default=parameter.default,
                help="default: %(default)s",
            )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a plan on a directory of input tables; 'run --help' lists the plans."""
    plan = PLANS[options.plan]
    kwargs = {
        param.name: getattr(options, param.name) for param in _get_plan_parameters(plan)
    }
    result = plan(spark, options.data, **kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=80)


def _get_plan_parameters(plan: Callable) -> list[inspect.Parameter]:
    _session, _data_dir, *plan_params = inspect.signature(plan).parameters.values()
    return plan_params


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    description = inspect.getdoc(function).replace("``", "")
    return {"help": description.partition("\n")[0], "description": description}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
