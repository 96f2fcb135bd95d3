"""Export a retail warehouse's sales and stock, deliver the files, and report on both.

Arguments can be kept in a file, one per line, and passed as @file.
"""

from __future__ import annotations

import json
import logging
import os
import posixpath
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storefeed.delivery import catch_up as late_facts
from storefeed.delivery.daily_run import ExportRun, restart_export, run_export
from storefeed.delivery.endpoint import DEFAULT_CONNECTIONS, Endpoint
from storefeed.delivery.receipts import refusals
from storefeed.delivery.rehearsal import stand_in
from storefeed.delivery.tables import deliver_table
from storefeed.exports.chunks import ChunkStore
from storefeed.exports.conformance import ExportTypes
from storefeed.exports.drop_folder import DropFolder
from storefeed.exports.extracts import export_periods
from storefeed.exports.tables import ALL_PERIODS, export_table
from storefeed.incremental.delta import DeltaFeed
from storefeed.incremental.merges import LatestInventory, SalesTotals
from storefeed.incremental.restatement import restate_history, store_history
from storefeed.plans.datasets import DATASETS
from storefeed.reports import REPORTS
from storefeed.session import build_session
from storefeed.settings import AUTO, resolve_period
from storefeed.sources.database import DEFAULT_SLICES, Database, DatabaseReader
from storefeed.sources.landing import open_landed_warehouse, warehouse_landing
from storefeed.sources.warehouse import Warehouse
from storefeed.storage.tables import Load, VersionedTable
from storefeed.streaming.deliveries import CompletionStream
from storefeed.streaming.facts import (
    CurrentStockStream,
    IngestStream,
    SnapshotStream,
    SupplierSalesStream,
)

log = logging.getLogger("storefeed")

PASSWORD_ENV_VAR = "STOREFEED_DB_PASSWORD"

COLUMN_KINDS = {
    "uuids": "UUIDs as text",
    "offset_timestamps": "timestamps with an offset, as text",
    "times_of_day": "times of day as text",
    "untyped": "values whose type is to be inferred",
}
MERGED_TABLES = {"sales_totals": SalesTotals, "latest_inventory": LatestInventory}
STREAMS = {
    "snapshots": lambda spark, args: SnapshotStream(
        _open_warehouse(spark, args), args.root, args.chunk_size
    ),
    "supplier_sales": lambda spark, args: SupplierSalesStream(
        _open_warehouse(spark, args), args.root
    ),
    "ingest": lambda spark, args: IngestStream(spark, args.root),
    "current_stock": lambda spark, args: CurrentStockStream(spark, args.root),
    "deliveries": lambda spark, args: CompletionStream(spark, args.root),
}
# A report that has one of these parameters takes it from the command line, never from its own default.
REPORT_SETTINGS = (
    "root period supplier_groups offset size chunk_size since last_known_day".split()
)

Command = Callable[[SparkSession, Namespace], int | None]


def daily(spark: SparkSession, args: Namespace) -> int:
    """Export a month of sales and stock and post every file; exit with 1 unless all arrived."""
    root, endpoint = _resolve_destination(args)
    return _report_run_status(
        run_export(
            _open_warehouse(spark, args), args.period, args.chunk_size, root, endpoint
        )
    )


def restart(spark: SparkSession, args: Namespace) -> int:
    """Finish a daily run, posting only what has not arrived; exit with 1 unless all has."""
    root, endpoint = _resolve_destination(args)
    return _report_run_status(
        restart_export(_open_warehouse(spark, args), root, endpoint, args.run)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export or refresh some months, or every period, without posting."""
    warehouse = _open_warehouse(spark, args)
    settings = (args.periods, args.root, args.chunk_size)
    for dataset in DATASETS:
        if args.tipo in (None, dataset.tipo):
            written = export_periods(
                warehouse, dataset, *settings, per_supplier_group=args.per_supplier
            )
            _print_lines(written.folders().values())
            if args.copy_to:
                DropFolder(spark, f"{args.copy_to}/{dataset.tipo}", dataset).receive(
                    written.manifest()
                )


def catch_up(spark: SparkSession, args: Namespace) -> int:
    """Export and post the months whose facts the partner still lacks; exit with 1 unless all arrived."""
    return _report_failed_chunks(
        late_facts.catch_up(
            _open_warehouse(spark, args), args.chunk_size, *_resolve_destination(args)
        )
    )


def table(spark: SparkSession, args: Namespace) -> int:
    """Export any flat table or query result in numbered chunks, and post them if an endpoint is given."""
    period = ALL_PERIODS if args.period is None else resolve_period(args.period)
    if args.input:
        rows = spark.read.parquet(args.input)
    else:
        statement = (
            args.query.read_text() if args.query else f"SELECT * FROM {args.from_table}"
        )
        rows = _create_database_reader(spark, args).read_query(
            statement, args.period and period
        )
    types = ExportTypes(**{kind: getattr(args, kind) for kind in COLUMN_KINDS})
    settings = {
        "types": types,
        "unique_order": args.unique_order,
        "lenient": args.lenient,
        "period": period,
    }
    if not (args.endpoint or args.rehearse):
        written = export_table(
            rows, args.name, args.order_by, args.root, args.chunk_size, **settings
        )
        _print_lines(written.folders().values())
        return 0
    root, endpoint = _resolve_destination(args)
    return _report_failed_chunks(
        deliver_table(
            rows, args.name, args.order_by, root, args.chunk_size, endpoint, **settings
        ).outcomes
    )


def deltas(spark: SparkSession, args: Namespace) -> None:
    """List the folders of the deltas that are pending, after acknowledging any that the partner has."""
    (dataset,) = (dataset for dataset in DATASETS if dataset.tipo == args.tipo)
    feed = DeltaFeed(spark, args.root, dataset)
    if args.acknowledge:
        feed.acknowledge(args.acknowledge)
    for delta in map(feed.delta, feed.pending()):
        _print_folders(delta)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Tell each supplier group which exported rows the present lookups withdraw, add or change."""
    if args.baseline:
        store_history(_open_warehouse(spark, args), args.root)
    else:
        _write_report(
            restate_history(_open_warehouse(spark, args), args.root),
            f"{args.root}/reports/restatement",
        )


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse to stored tables, with facts by month and unusable ones set aside."""
    landed = warehouse_landing(spark, _open_warehouse(spark, args), args.root)
    landed.groupBy("table_name", "outcome").sum("row_count").orderBy(
        "table_name", "outcome"
    ).show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of facts into a stored table. A load name that was merged before is ignored."""
    MERGED_TABLES[args.name](spark, args.root).merge(
        spark.read.parquet(args.input), Load(args.load)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from the Parquet files that arrive in an inbox."""
    STREAMS[args.name](spark, args).start(args.inbox, args.interval).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run an extract, delta, audit, report or model, and store its result."""
    job = REPORTS[args.name]
    settings = {
        name: getattr(args, name)
        for name in REPORT_SETTINGS
        if name in signature(job).parameters
    }
    for name, value in settings.items():
        if value is None:
            raise ValueError(f"{args.name} needs --{name.replace('_', '-')}")
    _write_report(
        job(spark, _open_warehouse(spark, args), **settings),
        f"{args.root}/reports/{args.name}",
    )


def folders(spark: SparkSession, args: Namespace) -> None:
    """List the current folders of an export or stored table, or those that a retention job may remove."""
    stored = VersionedTable(spark, f"{args.root}/{args.name}")
    parent, name = posixpath.split(stored.path)
    chunks = ChunkStore(spark, parent, name, name, StructType())
    if args.obsolete:
        _print_lines([*stored.obsolete_folders(), *chunks.replaced_exports()])
    else:
        _print_folders(stored)
        _print_lines(chunks.current().folders().values())


def _write_report(rows: DataFrame, path: str) -> None:
    result = VersionedTable(rows.sparkSession, path)
    result.replace(rows)
    _print_folders(result)


def _print_lines(lines: Iterable[str]) -> None:
    for line in lines:
        print(line)


def _print_folders(stored: VersionedTable) -> None:
    _print_lines(f"{stored.path}/{name}" for name in stored.current().folders_of())


def _report_failed_chunks(outcomes: DataFrame) -> int:
    """Print why each undelivered chunk failed, and return the exit status."""
    status = 0
    for refusal in refusals(outcomes):
        print(json.dumps(refusal))
        status = 1
    return status


def _report_run_status(run: ExportRun) -> int:
    datasets = run.summary().collect()
    _print_lines(
        json.dumps({"run": run.run_id, **dataset.asDict()}) for dataset in datasets
    )
    if all(dataset.complete for dataset in datasets):
        return 0
    _report_failed_chunks(run.report())
    return 1


def _resolve_destination(args: Namespace) -> tuple[str, Endpoint]:
    """A run's root and endpoint. Rehearsals are kept apart, so their receipts never pass for real."""
    if args.rehearse:
        return f"{args.root}/rehearsal", stand_in()
    return args.root, Endpoint(args.endpoint, connections=args.connections)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.source:
        return Warehouse.open(spark, args.source)
    if args.landed:
        return open_landed_warehouse(spark, args.landed)
    if not (args.jdbc_url or args.server):
        raise ValueError(
            "name the tables with --source, --landed, --jdbc-url, or --server and --database"
        )
    return _create_database_reader(spark, args).warehouse(
        json.loads(args.tables.read_text()) if args.tables else None
    )


def _create_database_reader(spark: SparkSession, args: Namespace) -> DatabaseReader:
    login = (args.user, os.environ.get(PASSWORD_ENV_VAR))
    if args.jdbc_url:
        database = Database(args.jdbc_url, *login)
    elif args.server and args.database:
        database = Database.sql_server(
            args.server, args.database, *login, args.encrypt, args.trust
        )
    else:
        raise ValueError(
            "name the database with --jdbc-url, or --server and --database"
        )
    return DatabaseReader(spark, database, args.slices)


def _build_source_parser(warehouse: bool = True) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    where = parser.add_mutually_exclusive_group()
    if warehouse:
        where.add_argument(
            "--source", help="a folder that holds each table as <name>.parquet"
        )
        where.add_argument("--landed", help="the root of an earlier 'land'")
        parser.add_argument(
            "--tables", type=Path, help="JSON that maps table names to the database's"
        )
    where.add_argument("--jdbc-url", help="any database that Spark can reach")
    where.add_argument("--server", help="a SQL Server's host[:port]")
    parser.add_argument("--database", help="the database on that server")
    parser.add_argument(
        "--user", help=f"the login; its password is read from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--encrypt", action=BooleanOptionalAction, default=True, help="on by default"
    )
    parser.add_argument(
        "--trust", action="store_true", help="accept the server's certificate unchecked"
    )
    parser.add_argument(
        "--slices", type=int, default=DEFAULT_SLICES, help="parallel reads per table"
    )
    return parser


def _build_endpoint_parser(required: bool = True) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    where = parser.add_mutually_exclusive_group(required=required)
    where.add_argument("--endpoint", help="the URL to which chunk files are posted")
    where.add_argument(
        "--rehearse",
        action="store_true",
        help="post to a stand-in, under <root>/rehearsal",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="posts at once; 1 keeps their order",
    )
    return parser


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser("storefeed", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True)
    source = _build_source_parser()
    endpoint = _build_endpoint_parser()
    chunks = ArgumentParser(add_help=False)
    chunks.add_argument("--chunk-size", type=int, required=True, help="rows per file")

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__, parents=parents
        )
        added.add_argument(
            "--root", required=True, help="the output folder, which all executors share"
        )
        added.set_defaults(command=command)
        return added

    add(daily, source, endpoint, chunks).add_argument(
        "--period", default=AUTO, help="yyyyMM or auto"
    )
    add(restart, source, endpoint).add_argument(
        "--run", help="its time stamp; by default the latest run"
    )
    add(catch_up, source, endpoint, chunks)
    add(land, source)
    add(restate, source).add_argument(
        "--baseline", action="store_true", help="only store the present history"
    )

    pending = add(deltas)
    pending.add_argument("tipo", choices=[dataset.tipo for dataset in DATASETS])
    pending.add_argument(
        "--acknowledge",
        type=int,
        help="the number of the last delta that the partner has",
    )

    exporting = add(export, source, chunks)
    exporting.add_argument(
        "--periods", nargs="+", help="yyyyMM or auto; by default every period"
    )
    exporting.add_argument(
        "--tipo", choices=[dataset.tipo for dataset in DATASETS], help="by default both"
    )
    exporting.add_argument(
        "--per-supplier", action="store_true", help="one export per supplier group"
    )
    exporting.add_argument(
        "--copy-to", help="also put one period's files here, under their delivery names"
    )

    any_table = add(
        table,
        _build_source_parser(warehouse=False),
        _build_endpoint_parser(required=False),
        chunks,
    )
    any_table.add_argument("name", help="the export's folder and file prefix")
    rows = any_table.add_mutually_exclusive_group(required=True)
    rows.add_argument("--input", help="a Parquet table")
    rows.add_argument("--from-table", help="a table of the database")
    rows.add_argument(
        "--query", type=Path, help="a file with a statement for the database"
    )
    any_table.add_argument(
        "--period", help="yyyyMM or auto: the files' label, and the statement's :period"
    )
    any_table.add_argument(
        "--order-by", nargs="+", required=True, help="the columns that order its rows"
    )
    any_table.add_argument(
        "--unique-order", action="store_true", help="those columns are a key"
    )
    any_table.add_argument(
        "--lenient",
        action="store_true",
        help="set values aside that can't be converted",
    )
    for kind, meaning in COLUMN_KINDS.items():
        any_table.add_argument(
            f"--{kind.replace('_', '-')}",
            nargs="+",
            default=(),
            help=f"columns of {meaning}",
        )

    merging = add(merge)
    merging.add_argument("name", choices=MERGED_TABLES)
    merging.add_argument("--input", required=True, help="the load's Parquet files")
    merging.add_argument(
        "--load", required=True, help="a name that identifies the load"
    )

    streaming = add(stream, source)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--chunk-size", type=int, help="rows per file, for snapshots"
    )
    streaming.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    streaming.add_argument(
        "--interval", help="such as '5 minutes'; without one, stop when drained"
    )

    reporting = add(report, source)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument("--period", default=AUTO, help="yyyyMM or auto")
    reporting.add_argument(
        "--supplier-groups", nargs="+", type=int, help="the group ids to keep"
    )
    reporting.add_argument("--offset", type=int, help="the rows before a page")
    reporting.add_argument("--size", type=int, help="the rows of a page")
    reporting.add_argument(
        "--chunk-size", type=int, help="rows per file, for the size estimate"
    )
    reporting.add_argument(
        "--last-known-day", type=date.fromisoformat, help="where a model stops learning"
    )
    reporting.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="where a first delta starts",
    )

    listing = add(folders)
    listing.add_argument(
        "name", help="the table's folder under the root, such as ventas"
    )
    listing.add_argument(
        "--obsolete", action="store_true", help="list replaced and abandoned folders"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0, 1 for a run that needs a restart, or 2 for any other failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
    except Exception:
        log.exception("%s failed", args.command.__name__)
    return 2
