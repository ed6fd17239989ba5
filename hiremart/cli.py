"""Build, check, publish and query a recruitment warehouse."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hiremart.errors import UnreadableSource, naming_bad_data
from hiremart.incremental.applications import ApplicationSnapshot
from hiremart.incremental.bronze import load_modified
from hiremart.incremental.finance import FeeLedger, PlacementStore
from hiremart.model import ATTRIBUTES, FUNNEL_METRICS, MEASURES, open_model
from hiremart.plans.comparison import compare_exports
from hiremart.plans.export import export_warehouse, summarise_export
from hiremart.plans.layers import build_gold, build_silver, load_bronze
from hiremart.plans.refresh import refresh
from hiremart.plans.summaries import summarise_bronze, summarise_silver, summarise_star
from hiremart.plans.totals import build_totals, summarise_totals
from hiremart.quality.gate import run_checks, violations
from hiremart.reports.requests import QueryRequest, execute_request
from hiremart.reports.serving import serve_report
from hiremart.session import SMALL_JOB_SETTINGS, build_session
from hiremart.sources.csv_exports import read_csv_export
from hiremart.sources.files import find_exports
from hiremart.sources.layout import RECORD_SOURCES
from hiremart.sources.releases import list_superseded_folders
from hiremart.streaming.applications import ApplicationStateTable
from hiremart.streaming.runner import StreamConfig, read_stream
from hiremart.streaming.totals import TeamIncomeTable, WeeklyActivityTable
from hiremart.warehouse import BRONZE, SILVER, open_tables, open_warehouse

QUERY_PACKAGES = (
    "plans",
    "cleaning",
    "star",
    "quality",
    "reports",
    "analyses",
    "prediction",
    "incremental",
)
STREAMS = {
    "application-state": ("crm_status_history", ApplicationStateTable),
    "weekly-activity": ("crm_status_history", WeeklyActivityTable),
    "income-vs-target": ("fin_transactions", TeamIncomeTable),
}
# Exit codes. 1 is reserved for crashes, so that a scheduler can retry only those.
SUCCESS, MISUSED, BLOCKED = 0, 2, 3


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query entry points by name. Each takes a session and a folder."""
    modules = [
        import_module(f"hiremart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def _output_result(
    rows: DataFrame, args: Namespace, status: int = SUCCESS, in_order: bool = False
) -> int:
    if args.output:
        rows.write.parquet(args.output)
    else:
        (rows if in_order else rows.orderBy(*rows.columns)).show(args.rows, truncate=60)
    return status


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Load, clean, build, check and publish. Rerun to resume an interrupted refresh."""
    folders = args.sources, args.warehouse, args.export
    result = refresh(
        spark, *folders, locations=dict(args.location), with_totals=args.totals
    )
    status = SUCCESS if result.published else BLOCKED
    return _output_result(result.summary(), args, status) if result.tables else status


def _load(spark: SparkSession, args: Namespace) -> int:
    """Ingest the CSV and JSON exports into the bronze layer as strings."""
    return _output_result(
        summarise_bronze(
            load_bronze(spark, args.sources, args.warehouse, dict(args.location))
        ),
        args,
    )


def _clean(spark: SparkSession, args: Namespace) -> int:
    """Cast and clean the bronze tables into the silver layer."""
    build_silver(open_warehouse(spark, args.warehouse, up_to=BRONZE), args.warehouse)
    return _output_result(
        summarise_silver(open_warehouse(spark, args.warehouse, up_to=SILVER)), args
    )


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build the star schema from the cleaned tables."""
    build_gold(open_warehouse(spark, args.warehouse, up_to=SILVER), args.warehouse)
    return _output_result(summarise_star(open_warehouse(spark, args.warehouse)), args)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run all data quality checks and list those with failures."""
    check_results = run_checks(open_warehouse(spark, args.warehouse))
    return _output_result(
        check_results.by_check(spark).where("failures > 0"),
        args,
        SUCCESS if check_results.publishable else BLOCKED,
    )


def _violations(spark: SparkSession, args: Namespace) -> int:
    """Show the rows that fail a given check."""
    return _output_result(
        violations(open_tables(spark, args.folder), args.family, args.check), args
    )


def _export(spark: SparkSession, args: Namespace) -> int:
    """Publish the star schema without running the data quality checks."""
    return _output_result(
        summarise_export(export_warehouse(spark, args.warehouse, args.export)), args
    )


def _compare(spark: SparkSession, args: Namespace) -> int:
    """Compare two exports and show whether each table contains the same rows."""
    return _output_result(compare_exports(spark, args.first, args.second), args)


def _totals(spark: SparkSession, args: Namespace) -> int:
    """Materialise monthly totals for a warehouse or export. Reports use them until the star schema is rebuilt."""
    return _output_result(summarise_totals(build_totals(spark, args.folder)), args)


def _query(spark: SparkSession, args: Namespace) -> int:
    """Run a named query: a table, check, report or analysis."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name!r}. The command `list` shows them all."
        )
    if args.viewer is None and not args.where and args.metric is None:
        return _output_result(queries[args.name](spark, args.folder), args)
    return _output_result(
        serve_report(
            open_model(spark, args.folder),
            args.name,
            args.viewer,
            _parse_choices(args),
            args.metric,
        ),
        args,
    )


def _parse_choices(args: Namespace) -> dict[str, list[str | None]]:
    filters: dict[str, list[str | None]] = {}
    for name, value in args.where:
        filters.setdefault(name, []).append(value or None)
    return filters


def _ask(spark: SparkSession, args: Namespace) -> int:
    """Run an ad hoc query of measures grouped by attributes."""
    request = QueryRequest(
        args.measures,
        args.by,
        _parse_choices(args),
        args.role,
        args.viewer,
        args.largest_first,
    )
    return _output_result(
        execute_request(open_model(spark, args.folder), request), args, in_order=True
    )


def _load_modified(spark: SparkSession, args: Namespace) -> int:
    """Append the rows of each export that were modified since the last run."""
    paths = find_exports(spark, args.sources, dict(args.location))
    exports = {
        source: read_csv_export(spark, paths[source])
        for source in RECORD_SOURCES
        if source in paths
    }
    for load_result in load_modified(
        spark,
        {name: rows for name, rows in exports.items() if rows is not None},
        args.store,
    ):
        print(load_result)
    return SUCCESS


def _upsert(spark: SparkSession, args: Namespace) -> int:
    """Upsert one CSV batch of status changes, finance documents or placements into a stored table."""
    rows = read_csv_export(spark, args.csv)
    if rows is None:
        raise ValueError(f"{args.csv} is empty.")
    if args.kind == "placements":
        print(PlacementStore(spark, args.table).upsert(rows))
        return SUCCESS
    if args.batch is None or args.lookups is None:
        raise ValueError(f"Merging {args.kind} needs --batch and --lookups.")
    lookups = open_tables(spark, args.lookups)
    if args.kind == "applications":
        snapshot = ApplicationSnapshot(spark, args.table, lookups.settings.codes)
        applied = snapshot.merge(rows, lookups.get("clean_merges"), args.batch)
    else:
        applied = FeeLedger(spark, args.table).merge(
            rows, lookups.get("fx_monthly_rates"), args.batch
        )
    print(f"Batch {args.batch} was {'merged' if applied else 'already merged'}.")
    return SUCCESS


def _stream(spark: SparkSession, args: Namespace) -> int:
    """Stream Parquet extracts from an inbox folder to keep a stored table up to date."""
    source, table_cls = STREAMS[args.job]
    stream_df = read_stream(spark, args.inbox, source, args.files_per_batch)
    table_cls(open_tables(spark, args.lookups), args.table).follow(
        stream_df, StreamConfig(args.every)
    ).awaitTermination()
    return SUCCESS


def _superseded(spark: SparkSession, args: Namespace) -> int:
    """List the release folders of a layer, export or stored table that are no longer in use."""
    for path in list_superseded_folders(spark, args.folder):
        print(path)
    return SUCCESS


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    key_value_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--small", action="store_true", help="tune Java for a short job on one machine"
    )
    common.add_argument(
        "--conf",
        help="a Spark setting, such as spark.hiremart.as_of=2026-10-31",
        **key_value_opts,
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument("--rows", type=int, default=50, help="how many rows to print")

    parser = ArgumentParser("hiremart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="Show the named queries, measures and attributes."
    ).set_defaults(run=None)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], int], *positional: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=[common]
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        if "sources" in positional:
            subparser.add_argument(
                "--location",
                help="where a source's export is, if not under its own name",
                **key_value_opts,
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "sources", "warehouse", "export")
    refresh_parser.add_argument(
        "--totals", action="store_true", help="also store the export's monthly totals"
    )
    add_command("load", _load, "sources", "warehouse")
    add_command("clean", _clean, "warehouse")
    add_command("build", _build, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("violations", _violations, "folder", "family", "check")
    add_command("export", _export, "warehouse", "export")
    add_command("compare", _compare, "first", "second")
    add_command("totals", _totals, "folder")
    add_command("superseded", _superseded, "folder")
    add_command("load-modified", _load_modified, "sources", "store")

    query_parser = add_command("query", _query, "name", "folder")
    ask_parser = add_command("ask", _ask, "folder")
    for report_parser in (query_parser, ask_parser):
        report_parser.add_argument(
            "--where",
            help="an attribute's value, empty for blank; repeat it for several",
            **key_value_opts,
        )
        report_parser.add_argument(
            "--viewer", help="show only what this email address may see"
        )
    query_parser.add_argument("--metric", choices=FUNNEL_METRICS)
    ask_parser.add_argument("measures", nargs="+")
    ask_parser.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    ask_parser.add_argument(
        "--role",
        action="append",
        default=[],
        help="a fact key to relate dates or stages by",
    )
    ask_parser.add_argument("--largest-first", metavar="MEASURE")

    upsert_parser = add_command("upsert", _upsert)
    upsert_parser.add_argument("kind", choices=("applications", "fees", "placements"))
    upsert_parser.add_argument("csv")
    upsert_parser.add_argument("table")
    upsert_parser.add_argument(
        "--batch", type=int, help="the batch's number; a finished one is skipped"
    )
    upsert_parser.add_argument(
        "--lookups",
        help="the warehouse or extracts that hold the merge list and the rates",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("table")
    stream_parser.add_argument(
        "--lookups",
        required=True,
        help="the warehouse or extracts that hold the static tables",
    )
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 2 for a usage error, and 3 if bad data blocked the job."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        print(
            f"\nMeasures: {', '.join(MEASURES)}\n\nAttributes: {', '.join(ATTRIBUTES)}"
        )
        return SUCCESS
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hiremart").setLevel(logging.INFO)
    overrides = (SMALL_JOB_SETTINGS if args.small else {}) | dict(args.conf)
    try:
        with naming_bad_data():
            return args.run(build_session(args.master, overrides), args)
    except (UnreadableSource, ValueError, LookupError, FileNotFoundError) as error:
        print(f"hiremart: {error}", file=sys.stderr)
        return BLOCKED if isinstance(error, UnreadableSource) else MISUSED
