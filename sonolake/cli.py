"""Command-line interface: ``python -m sonolake <command>``, or ``spark-submit`` with ``sonolake/__main__.py``."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sonolake import schemas
from sonolake.jobs import load, publish, repairs, stations, upserts
from sonolake.jobs.sql import run_sql
from sonolake.operators import integrity, peaks
from sonolake.operators.sheets import SheetProfile
from sonolake.scratch import ScratchDir
from sonolake.session import get_session
from sonolake.sinks.output import write_output
from sonolake.sources.store import Store
from sonolake.streaming.feed import read_feed, upsert_feed
from sonolake.streaming.workbooks import watch_folder

# Maps each input kind accepted by ``merge`` to its schema and job.
_MERGES = {
    "readings": (schemas.STAGED_READINGS, upserts.upsert_readings),
    "hourly": (schemas.STAGED_HOUR_LEVELS, upserts.upsert_hourly_levels),
    "daily": (schemas.STAGED_DAY_NIGHT, upserts.upsert_day_night),
    "coordinates": (schemas.COORDINATES, stations.update_coordinates),
}


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if not result.columns:
        return
    if arguments.output:
        write_output(result, arguments.output, arguments.command)
    else:
        result.show(arguments.show, truncate=False)


def _build_load_options(spark: SparkSession, arguments: Namespace) -> load.LoadOptions:
    positions = arguments.positions and _read_input(
        spark, arguments.positions, schemas.POSITIONS
    )
    return load.LoadOptions(
        positions=positions,
        profile=SheetProfile(**arguments.profile),
        ledger=arguments.ledger,
    )


def _run_load(store: Store, arguments: Namespace) -> None:
    """Load a folder of workbooks, creating the store if it does not exist."""
    options = replace(
        _build_load_options(store.spark, arguments), refresh_all=arguments.refresh_all
    )
    load.load_folder(store.spark, arguments.folder, store.location, options)
    _write_or_show(
        store.latest_log(
            load.LEDGER_LOG if arguments.ledger else load.FILES_LOG
        ).orderBy("path"),
        arguments,
    )


def _run_watch(store: Store, arguments: Namespace) -> None:
    """Load the workbooks that have arrived or changed in a folder since the last run."""
    options = _build_load_options(store.spark, arguments)
    watch_folder(
        store.create(), arguments.folder, arguments.checkpoint, arguments.every, options
    )


def _run_feed(store: Store, arguments: Namespace) -> None:
    """Upsert the live messages that have arrived in a folder of Parquet files since the last run."""
    messages = read_feed(store.spark, arguments.folder)
    upsert_feed(
        store, messages, arguments.checkpoint, arguments.every
    ).awaitTermination()


def _run_merge(store: Store, arguments: Namespace) -> None:
    """Merge staged readings, hourly levels, daily levels or coordinates from a Parquet or CSV table."""
    schema, job = _MERGES[arguments.kind]
    with ScratchDir(store.spark) as scratch:
        job(store, _read_input(store.spark, arguments.table, schema), scratch)


def _run_refresh(store: Store, arguments: Namespace) -> None:
    """Recompute the hourly levels from the readings."""
    upserts.refresh_hourly(store, arguments.start, arguments.end)


def _run_request(store: Store, arguments: Namespace) -> None:
    """Apply retire or rekey requests from a Parquet or CSV table and report the outcome of each."""
    job = (
        stations.retire_stations
        if arguments.kind == "retire"
        else stations.rekey_stations
    )
    with ScratchDir(store.spark) as scratch:
        _write_or_show(
            job(
                store,
                _read_input(store.spark, arguments.table, schemas.REQUESTS),
                scratch,
            ),
            arguments,
        )


def _run_compact(store: Store, arguments: Namespace) -> None:
    """Compact pending streaming changes and re-sort the readings and levels by station and time."""
    store.compact(arguments.month)


def _run_repair(store: Store, arguments: Namespace) -> None:
    """Merge duplicate stations, or quarantine implausible and stuck readings."""
    job = (
        repairs.merge_duplicate_stations
        if arguments.kind == "stations"
        else repairs.quarantine_bad_readings
    )
    with ScratchDir(store.spark) as scratch:
        _write_or_show(job(store, scratch), arguments)


def _run_audit(store: Store, arguments: Namespace) -> None:
    """Count violations of the store's integrity constraints."""
    _write_or_show(integrity.constraint_audit(store.snapshot().by_name()), arguments)


def _run_peaks(store: Store, arguments: Namespace) -> None:
    """Find the loudest hour of each day and overall."""
    _write_or_show(
        peaks.peak_report(
            store.hourly.read(), arguments.station, arguments.start, arguments.end
        ),
        arguments,
    )


def _run_sql(store: Store, arguments: Namespace) -> None:
    """Run Spark SQL over the four tables."""
    _write_or_show(
        run_sql(store.snapshot(), arguments.statement, arguments.parameters), arguments
    )


def _run_reports(store: Store, arguments: Namespace) -> None:
    """Write the readings, hourly, daily and peaks reports for every station."""
    publish.export_reports(store.snapshot(), arguments.folder, arguments.format)


def _run_map(store: Store, arguments: Namespace) -> None:
    """Write the markers, heatmap points and centre for a map client."""
    publish.export_map_layers(store.snapshot(), arguments.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sonolake", description="Load, keep and report sound levels with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Store, Namespace], None], has_result: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("store", help="location of the store")
        if has_result:
            subparser.add_argument(
                "--output", help="folder to write the whole result to, as Parquet"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                help="rows to print when there is no --output",
            )
        return subparser

    load_parser = add_command("load", _run_load, has_result=True)
    load_parser.add_argument("folder", help="folder of .xlsx files")
    load_parser.add_argument(
        "--refresh-all",
        action="store_true",
        help="recompute all hours, not only those loaded",
    )

    watch_parser = add_command("watch", _run_watch)
    feed_parser = add_command("feed", _run_feed)
    for subparser in (load_parser, watch_parser):
        subparser.add_argument(
            "--positions", help="Parquet or CSV table of survey_id, name, lon and lat"
        )
        subparser.add_argument(
            "--profile",
            type=json.loads,
            default={},
            help="fields of a SheetProfile, as a JSON object",
        )
        subparser.add_argument(
            "--ledger", action="store_true", help="also log how many rows each file won"
        )
    for subparser in (watch_parser, feed_parser):
        subparser.add_argument("folder", help="folder in which files arrive")
        subparser.add_argument(
            "checkpoint", help="folder in which the stream keeps its progress"
        )
        subparser.add_argument(
            "--every",
            help="keep running and look again at this interval, such as '5 minutes'",
        )

    subparser = add_command("merge", _run_merge)
    subparser.add_argument("kind", choices=_MERGES)
    subparser.add_argument("table")

    subparser = add_command("refresh", _run_refresh)
    subparser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first instant, in UTC unless it has a zone",
    )
    subparser.add_argument(
        "--end", type=datetime.fromisoformat, help="first instant after the range"
    )

    subparser = add_command("request", _run_request, has_result=True)
    subparser.add_argument("kind", choices=("retire", "rekey"))
    subparser.add_argument("table")

    subparser = add_command("compact", _run_compact)
    subparser.add_argument(
        "--month",
        action="append",
        type=_parse_month,
        help="only this month, as yyyy-MM; may be repeated",
    )

    add_command("repair", _run_repair, has_result=True).add_argument(
        "kind", choices=("stations", "readings")
    )
    add_command("audit", _run_audit, has_result=True)

    subparser = add_command("peaks", _run_peaks, has_result=True)
    subparser.add_argument("--station", type=int, help="id of a single station")
    subparser.add_argument("--start", type=date.fromisoformat, help="first local date")
    subparser.add_argument(
        "--end", type=date.fromisoformat, help="first local date after the range"
    )

    subparser = add_command("sql", _run_sql, has_result=True)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--parameters",
        type=json.loads,
        help="values for :name markers, as a JSON object",
    )

    subparser = add_command("reports", _run_reports)
    subparser.add_argument("folder", help="output folder")
    subparser.add_argument("--format", choices=("xlsx", "csv"), default="xlsx")

    add_command("map", _run_map).add_argument("folder", help="output folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    store = Store(get_session(f"sonolake {arguments.command}"), arguments.store)
    if arguments.run not in (_run_load, _run_watch) and not store.exists():
        parser.error(f"there is no store at {store.location}")
    arguments.run(store, arguments)
