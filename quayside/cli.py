"""Command-line interface, run with ``python -m quayside <command>`` or through ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.jobs import cycle, extract, maintenance
from quayside.jobs.bootstrap import bootstrap
from quayside.jobs.checked_import import TARGETS, import_export
from quayside.jobs.load import load_warehouse
from quayside.jobs.monitor import monitor_health, audit_table_sizes
from quayside.jobs.run_log import logged_run
from quayside.policy import SITE_SEPARATOR, STAGING_RETENTION_DAYS
from quayside.queries.index import all_queries
from quayside.session import build_session
from quayside.sources.sizes import get_table_sizes
from quayside.sources.tables import read_table, stream_table, stream_writes
from quayside.streaming import boards, ingest, upserts
from quayside.warehouse import Warehouse

COMMANDS = {
    "bootstrap": "create the tables that are absent",
    "extract_rates": "stage newly landed rate documents",
    "extract_indicators": "stage newly landed indicator pages",
    "extract_users": "stage newly delivered user files",
    "extract_csv_files": "stage newly delivered CSV files",
    "load_warehouse": "load production from staging",
    "monitor_health": "check recent runs and table sizes",
    "cycle": "extract rates and indicators, load and monitor",
    "purge_staging": "expire old staged rows",
    "load_and_purge": "upsert production, expire old staged rows and report the storage taken",
    "census": "measure and check every stored table",
    "import_export": "move another store's rates or indicators into production",
    "backfill_rates": "repair production rates from all of staging",
    "refresh_metrics": "merge repeated metrics and recalculate them",
    "compact": "merge a table's small files",
    "list_unused": "print the folders that a table no longer needs",
    "stream": "run a stream into a warehouse",
    "query": "show or save a report, or try a job on a scratch copy",
    "sql": "show or save the result of a SQL query over the warehouse's tables",
}
EXTRACTIONS = {extraction.job: extraction for extraction in extract.EXTRACTIONS}
STREAMS = {
    "ingest_rates": (ingest.ingest_rates, schemas.FX_PAYLOADS),
    "ingest_indicators": (ingest.ingest_indicators, schemas.INDICATOR_PAGES),
    "follow_rates": (upserts.follow_rates, schemas.STAGED_RATES),
    "follow_indicators": (upserts.follow_indicators, schemas.STAGED_INDICATORS),
    "follow_runs": (boards.follow_runs, schemas.JOB_RUNS),
    "follow_checks": (boards.follow_checks, schemas.QUALITY_CHECKS),
}
TABLES = {spec.name: spec for spec in schemas.WAREHOUSE_TABLES}
EXPORTS = {spec.name: spec for spec in TARGETS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"quayside {args.command}")
    if args.command == "query":
        _run_query(spark, args)
        return

    warehouse = Warehouse(spark, args.warehouse)
    if args.command not in ("bootstrap", "cycle") and not warehouse.exists():
        raise SystemExit(
            f"There is no warehouse at {args.warehouse}; create it with the bootstrap command"
        )
    match args.command:
        case "bootstrap":
            # Skip run logging: recording a failure would create the run log table, so a retry would not populate it.
            bootstrap(warehouse, args.source)
        case "list_unused":
            for folder in warehouse.table(TABLES[args.table]).unused_folders():
                print(folder)
        case "stream":
            _run_stream(warehouse, args)
        case "sql":
            warehouse.create_views()
            _write_or_show(spark.sql(args.statement), args.output)
        case job_name:
            with logged_run(
                warehouse,
                f"{job_name}{SITE_SEPARATOR}{args.site}",
                args.as_of.isoformat(),
            ):
                _run_job(warehouse, args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside", description="Load and monitor the warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands = {
        name: subparsers.add_parser(name, help=text, description=text)
        for name, text in COMMANDS.items()
    }

    now = datetime.now(UTC)
    for name, command in commands.items():
        is_job = name not in ("bootstrap", "list_unused", "stream", "query", "sql")
        if name != "query":
            command.add_argument(
                "--warehouse", required=True, help="the warehouse's location"
            )
        if is_job or name == "query":
            command.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now,
                help="ISO time; by default now",
            )
        if is_job:
            command.add_argument(
                "--site", default="main", help="the job is logged as <command>__<site>"
            )
        if name in (*EXTRACTIONS, "cycle"):
            command.add_argument(
                "--landing", required=True, help="the location of the landed input"
            )
        if name in ("compact", "list_unused"):
            command.add_argument("table", choices=TABLES)
        if name in ("purge_staging", "load_and_purge"):
            command.add_argument(
                "--days", type=int, default=STAGING_RETENTION_DAYS, help="the retention"
            )
        if name in ("query", "sql"):
            command.add_argument(
                "--output",
                help="a new folder for the whole result; by default it is previewed",
            )

    commands["bootstrap"].add_argument(
        "--source", help="an export or warehouse to take existing rows from"
    )
    commands["monitor_health"].add_argument(
        "--catalog", help="an export with table_files; by default the own files"
    )
    commands["cycle"].add_argument(
        "--stop-after", choices=cycle.STEPS, help="pause here; the same --as-of resumes"
    )
    commands["import_export"].add_argument("table", choices=EXPORTS)
    commands["import_export"].add_argument(
        "--source", required=True, help="the folder with the exported table"
    )
    commands["sql"].add_argument(
        "statement", help='such as "SELECT count(*) FROM prod_rates"'
    )

    stream = commands["stream"]
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source",
        help="the export in which new files appear; by default the warehouse's staging",
    )
    stream.add_argument(
        "--interval",
        help='such as "5 minutes"; by default the stream ends when it has caught up',
    )

    query = commands["query"]
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="an export or a warehouse")
    return parser


def _run_job(warehouse: Warehouse, args: Namespace) -> None:
    spark, as_of = warehouse.spark, args.as_of
    match args.command:
        case "load_warehouse":
            load_warehouse(warehouse, as_of)
        case "monitor_health":
            monitor_health(
                warehouse,
                as_of,
                get_table_sizes(spark, args.catalog) if args.catalog else None,
            )
        case "cycle":
            cycle.run_cycle(warehouse, args.landing, as_of, args.stop_after)
        case "purge_staging":
            maintenance.purge_staging(warehouse, as_of, args.days)
        case "load_and_purge":
            maintenance.load_and_purge(warehouse, as_of, args.days).show()
        case "census":
            audit_table_sizes(warehouse, as_of).show(1_000, truncate=False)
        case "import_export":
            spec = EXPORTS[args.table]
            outcomes_df = import_export(
                warehouse, read_table(spark, args.source, spec), TARGETS[spec], as_of
            )
            outcomes_df.groupBy("outcome").count().show()
        case "backfill_rates":
            maintenance.backfill_rates(warehouse, as_of)
        case "refresh_metrics":
            maintenance.refresh_metrics(warehouse, as_of)
        case "compact":
            maintenance.compact(warehouse, TABLES[args.table])
        case job_name:
            extract.run_extraction(
                warehouse, EXTRACTIONS[job_name], args.landing, as_of
            )


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    start, spec = STREAMS[args.name]
    if args.source is None and spec.layer != schemas.STAGING:
        raise SystemExit(f"{args.name} needs a --source")
    stream_df = (
        stream_table(warehouse.spark, args.source, spec)
        if args.source
        else stream_writes(warehouse, spec)
    )
    start(warehouse, stream_df, interval=args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    query = all_queries()[args.name]
    kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(spark, args.data, **kwargs), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
