"""Command-line interface with one subcommand per job. Results are printed as JSON lines."""

import argparse
import json
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from meteomart.jobs import build, check, load, locate
from meteomart.jobs.collect import Collector, summarize_run
from meteomart.operators.backlog import FIRST_DATE
from meteomart.operators.export_listing import FORMATS
from meteomart.plans.catalogue import discover_queries
from meteomart.schema import GAZETTEER_SCHEMA, PLACE_NAME_SCHEMA
from meteomart.session import create_session
from meteomart.sinks import exports, mart_store, uploads
from meteomart.sinks.jdbc import JdbcTable
from meteomart.sources.archive import (
    ARCHIVE_URL,
    TIME_ZONE,
    ArchiveClient,
    HttpTransport,
)
from meteomart.sources.places import default_place_names
from meteomart.storage import latest_version, next_version, qualify_path

# Maps JDBC connection properties to environment variables, to keep credentials off the command line.
_JDBC_CREDENTIAL_ENV_VARS = {
    "user": "METEOMART_JDBC_USER",
    "password": "METEOMART_JDBC_PASSWORD",
}

EXIT_INCOMPLETE = 3


def _print_json(result: Mapping[str, Any]) -> None:
    print(json.dumps(result, default=str, ensure_ascii=False))


def _require_saved_locations(spark: SparkSession, path: str) -> DataFrame:
    locations = locate.read_saved_locations(spark, path)
    if locations is None:
        raise FileNotFoundError(f"No locations at {path}; run the locate command first")
    return locations


def _resolve_csv_path(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return the latest complete ``publish-csv`` version under ``--csv``, falling back to the path itself."""
    return latest_version(spark, args.csv) or args.csv


def _locate(spark: SparkSession, args: argparse.Namespace) -> int:
    gazetteer = spark.read.schema(GAZETTEER_SCHEMA).parquet(args.gazetteer)
    names = (
        spark.read.schema(PLACE_NAME_SCHEMA).text(args.names)
        if args.names
        else default_place_names(spark)
    )
    if args.extend:
        locate.extend_locations(
            _require_saved_locations(spark, args.extend),
            names,
            gazetteer,
            args.locations,
        )
    _print_json(
        {"locations": locate.ensure_locations(names, gazetteer, args.locations).count()}
    )
    return 0


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    collector = Collector(spark, args.store)
    collector.import_csv(_resolve_csv_path(spark, args))
    _print_json({"history_rows": collector.history().count()})
    return 0


def _restore(spark: SparkSession, args: argparse.Namespace) -> int:
    collector = Collector(spark, args.store)
    collector.restore(args.bucket)
    _print_json({"history_rows": collector.history().count()})
    return 0


def _collect(spark: SparkSession, args: argparse.Namespace) -> int:
    client = ArchiveClient(
        HttpTransport(args.url), workers=args.workers, requests_per_minute=args.rate
    )
    collector = Collector(spark, args.store, client)
    locations = _require_saved_locations(spark, args.locations)
    if locations.isEmpty():
        raise ValueError(
            f"No place was found for {args.locations}; add some with locate --extend"
        )
    fetch = collector.repair if args.repair else collector.collect
    summary = summarize_run(fetch(locations, args.as_of, args.first_date), args.as_of)
    _print_json(summary)
    return 0 if summary["is_complete"] else EXIT_INCOMPLETE


def _monitor(spark: SparkSession, args: argparse.Namespace) -> int:
    periods = Collector(spark, args.store).call_periods()
    for period in periods.orderBy("period_start", ascending=False).take(args.last):
        _print_json(period.asDict())
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    collector = Collector(spark, args.store)
    folder = next_version(spark, args.findings)
    locations = _require_saved_locations(spark, args.locations)
    counts = check.check_history(
        collector.history(), collector.attempts(), locations, folder
    )
    _print_json({"folder": folder, **counts})
    return 0


def _publish_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    _print_json({"folder": Collector(spark, args.store).publish_csv(args.csv)})
    return 0


def _upload(spark: SparkSession, args: argparse.Namespace) -> int:
    history = Collector(spark, args.store).history()
    now = datetime.now(ZoneInfo(TIME_ZONE))
    _print_json(
        {
            "manifest": uploads.upload_chunks(
                history, args.bucket, now, args.rows_per_chunk
            )
        }
    )
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    credentials = {
        key: os.environ[var]
        for key, var in _JDBC_CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    table = JdbcTable(args.url, args.table, credentials, args.connections)
    _print_json(
        asdict(
            load.load_history(
                spark, _resolve_csv_path(spark, args), table, args.only_new
            )
        )
    )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.store and args.bucket:
        raise ValueError("--bucket goes with --csv, not with --store")
    if args.store:
        history_path = qualify_path(spark, Collector(spark, args.store).history_path)
        config = mart_store.MartConfig(history_path, args.missing, args.float32)
        folder = mart_store.refresh_mart(spark, config, args.mart)
    else:
        history = build.read_history_with_fallback(
            spark, args.bucket, _resolve_csv_path(spark, args), args.allow_partial
        )
        folder = build.build_mart(history, args.mart, args.missing, args.float32)
    _print_json(
        {
            "folder": folder,
            **mart_store.stored_statistics(spark, folder).first().asDict(),
        }
    )
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    mart_path = qualify_path(spark, mart_store.current_mart(spark, args.mart))
    star = mart_store.open_star(spark, mart_path)
    target = exports.ExportTarget(args.exports, args.name, args.date, mart_path)
    export = exports.export_facts if args.facts_only else exports.export_mart
    results = [
        result
        for file_format in args.formats
        for result in export(star, target, file_format)
    ]
    for result in results:
        _print_json(asdict(result))
    return (
        EXIT_INCOMPLETE if any(result.status == "failed" for result in results) else 0
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    discover_queries()[args.name](spark, args.tables).write.parquet(args.output)
    _print_json({"folder": args.output})
    return 0


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(ZoneInfo(TIME_ZONE)).date()
    parser = argparse.ArgumentParser(
        prog="meteomart",
        description="Hourly readings by province, and their data mart.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, summary):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    store_help = "folder of the collector's history and log"

    sub = add_command(
        "locate",
        _locate,
        "look place names up and save their coordinates, unless already saved",
    )
    sub.add_argument(
        "--locations", required=True, help="folder of the saved coordinates"
    )
    sub.add_argument(
        "--gazetteer", required=True, help="Parquet table of query_text, lat and lon"
    )
    sub.add_argument(
        "--names",
        help="text file with one name per line (default: Vietnam's provinces)",
    )
    sub.add_argument(
        "--extend",
        metavar="SAVED",
        help="keep these coordinates and add only the new names",
    )

    sub = add_command("import-csv", _import_csv, "take over an existing history file")
    sub.add_argument("--csv", required=True)
    sub.add_argument("--store", required=True, help=store_help)

    sub = add_command(
        "restore", _restore, "take over the history that was last uploaded to a bucket"
    )
    sub.add_argument("--bucket", required=True)
    sub.add_argument("--store", required=True, help=store_help)

    sub = add_command("collect", _collect, "fetch the days that each location lacks")
    sub.add_argument("--store", required=True, help=store_help)
    sub.add_argument(
        "--locations", required=True, help="saved coordinates: a folder or one CSV file"
    )
    sub.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="collect up to the day before",
    )
    sub.add_argument(
        "--first-date",
        type=date.fromisoformat,
        default=FIRST_DATE,
        help="where every history starts",
    )
    sub.add_argument(
        "--repair",
        action="store_true",
        help="fetch holes in the history instead of new days",
    )
    sub.add_argument("--url", default=ARCHIVE_URL)
    sub.add_argument(
        "--workers",
        type=int,
        default=ArchiveClient.workers,
        help="calls under way at once",
    )
    sub.add_argument(
        "--rate",
        type=float,
        default=ArchiveClient.requests_per_minute,
        help="requests per minute",
    )

    sub = add_command(
        "monitor",
        _monitor,
        "update the counts of calls per quarter hour and show the latest",
    )
    sub.add_argument("--store", required=True, help=store_help)
    sub.add_argument("--last", type=int, default=8, help="how many periods to show")

    sub = add_command(
        "check",
        _check,
        "look for holes and dirt in the history, and count the findings",
    )
    sub.add_argument("--store", required=True, help=store_help)
    sub.add_argument(
        "--locations", required=True, help="saved coordinates: a folder or one CSV file"
    )
    sub.add_argument(
        "--findings",
        required=True,
        help="folder that gets a new version, with one table per check",
    )

    sub = add_command(
        "publish-csv", _publish_csv, "write the history as sorted, labelled CSV"
    )
    sub.add_argument("--store", required=True, help=store_help)
    sub.add_argument("--csv", required=True, help="folder that gets a new version")

    sub = add_command(
        "upload", _upload, "write the history to a bucket as CSV chunks with a manifest"
    )
    sub.add_argument("--store", required=True, help=store_help)
    sub.add_argument("--bucket", required=True)
    sub.add_argument("--rows-per-chunk", type=int, default=uploads.ROWS_PER_CHUNK)

    sub = add_command("load", _load, "append a history CSV to a database table")
    sub.add_argument("--csv", required=True)
    sub.add_argument(
        "--url",
        required=True,
        help=f"JDBC URL; log in with {' and '.join(_JDBC_CREDENTIAL_ENV_VARS.values())}",
    )
    sub.add_argument("--table", default=JdbcTable.name)
    sub.add_argument("--connections", type=int, default=JdbcTable.connections)
    sub.add_argument(
        "--only-new",
        action="store_true",
        help="leave out hours that the table already has",
    )

    sub = add_command("build", _build, "build a new version of the mart")
    sub.add_argument("--mart", required=True)
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--store", help=f"{store_help}; only changed years are read"
    )
    source_group.add_argument("--csv", help="history file")
    sub.add_argument(
        "--bucket", help="with --csv: prefer the chunks uploaded to this bucket"
    )
    sub.add_argument(
        "--allow-partial",
        action="store_true",
        help="accept chunks that differ from their manifest",
    )
    sub.add_argument(
        "--missing",
        choices=("zero", "skip"),
        default="zero",
        help="how absent readings count",
    )
    sub.add_argument(
        "--float32", action="store_true", help="aggregate at 32-bit precision"
    )

    sub = add_command("export", _export, "export the mart for dashboards")
    sub.add_argument("--mart", required=True)
    sub.add_argument("--exports", required=True, help="root folder of all exports")
    sub.add_argument("--name", default="mart", help="this mart's folder under the root")
    sub.add_argument("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    sub.add_argument("--date", type=date.fromisoformat, default=today)
    sub.add_argument("--facts-only", action="store_true")

    sub = add_command(
        "query", _query, "run a ready-made query and write its result as Parquet"
    )
    sub.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    sub.add_argument("--tables", required=True, help="folder of the input tables")
    sub.add_argument("--output", required=True, help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success or ``EXIT_INCOMPLETE`` if the job should be rerun."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meteomart").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or create_session(), args)
