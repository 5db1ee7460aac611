"""The command line: ``python -m tunemill <command> --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfoNotFoundError

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tunemill import schemas
from tunemill.catalogue.deliveries import PLAYS_HEADER
from tunemill.catalogue.publishing import Destination
from tunemill.catalogue.roster import Roster
from tunemill.catalogue.selection import TRACKED_GENRES, Selection
from tunemill.directory import QUERY_DOMAINS, get_all_queries, get_domain_queries
from tunemill.functions.dates import Days
from tunemill.plans import warehouse_run
from tunemill.plans.catalogue_run import CatalogueReport, run_catalogue
from tunemill.session import get_or_create_session
from tunemill.sources.database import Database, ExportError
from tunemill.sources.folders import exists
from tunemill.sources.scratch import release_scratch
from tunemill.sources.stored import empty_dataframe
from tunemill.sources.tables import InputTables
from tunemill.streaming.listeners import ActiveListeners, LiveSessions
from tunemill.streaming.plays import FactLoad, PlayDedup
from tunemill.streaming.registers import ArtistVersions, CatalogueFiles
from tunemill.streaming.subscribers import SubscriptionState, TrialListening
from tunemill.streaming.tracks import TrackTotals, TrendingTracks
from tunemill.warehouse import artists, dimensions, facts, landing
from tunemill.warehouse.audits import IntegrityError
from tunemill.warehouse.calendar import CALENDAR
from tunemill.warehouse.ingest import ingest_plays
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.recovery import recover_plays
from tunemill.warehouse.registers import RegisterReport, ingest_register
from tunemill.warehouse.store import RawData, Warehouse

# Failures whose message says all that a user needs, without a traceback.
USER_FACING_ERRORS = (
    AnalysisException,
    ExportError,
    FileNotFoundError,
    IntegrityError,
    ValueError,
    ZoneInfoNotFoundError,
)

STREAM_JOBS = {
    "facts": FactLoad,
    "distinct-plays": PlayDedup,
    "active-listeners": ActiveListeners,
    "track-totals": TrackTotals,
    "trending": TrendingTracks,
    "sessions": LiveSessions,
    "subscribers": SubscriptionState,
    "trials": TrialListening,
    "artist-versions": ArtistVersions,
    "catalogue-files": CatalogueFiles,
}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.catalog_prefix)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _warehouse(spark, args)
    if not warehouse.table("dim_date").exists():
        raise FileNotFoundError(
            f"There is no warehouse in {args.root}; run bootstrap first"
        )
    return warehouse


def _read_raw_data(spark: SparkSession, args: Namespace) -> RawData:
    return (
        RawData.of(InputTables(spark, args.data))
        if args.data
        else _open_existing_warehouse(spark, args).raw()
    )


def _read_incremental_data(spark: SparkSession, data_dir: str) -> RawData:
    """Whichever of the four raw tables a folder of new data has."""
    sources = {
        "streams": "raw_streams",
        "artists": "raw_artists",
        "tracks": "raw_tracks",
        "user_subscriptions": "raw_subscriptions",
    }
    paths = {name: f"{data_dir}/{table}.parquet" for name, table in sources.items()}
    present = {
        name: spark.read.parquet(p) for name, p in paths.items() if exists(spark, p)
    }
    if not present:
        raise FileNotFoundError(f"{data_dir} has none of {', '.join(sources.values())}")
    return RawData(
        *(present.get(n) or empty_dataframe(spark, TABLES[n].schema) for n in sources)
    )


def _days(args: Namespace) -> Days:
    first = args.first_day or args.as_of - timedelta(days=1)
    return Days(first, args.last_day or first, args.zone)


def catalogue(spark: SparkSession, args: Namespace) -> CatalogueReport:
    """Merge delivered track and chart files, and publish the result and its marts."""
    names = (
        spark.read.text(args.roster)
        .toDF("roster_name")
        .filter("trim(roster_name) != ''")
    )
    return run_catalogue(
        args.tracks,
        args.chart,
        Selection(Roster(names), args.genres),
        Destination.under(spark, args.out, args.database),
        Database(args.jdbc_url) if args.jdbc_url else None,
        args.plays_header,
    )


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse's tables, land the raw data and fill the calendar."""
    raw = RawData.of(InputTables(spark, args.data)) if args.data else None
    warehouse_run.bootstrap(_warehouse(spark, args), raw, Days(*args.calendar))


def full_load(spark: SparkSession, args: Namespace) -> warehouse_run.RunReport:
    """Load all dimensions and facts, check them, and publish the marts."""
    warehouse = _warehouse(spark, args)
    calendar = Days(*args.calendar)
    return warehouse_run.full_load(
        warehouse, _read_raw_data(spark, args), args.as_of, calendar
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Bring new register rows, plays and subscription events into the raw layer."""
    landing.land(
        _open_existing_warehouse(spark, args), _read_incremental_data(spark, args.data)
    )


def advance(spark: SparkSession, args: Namespace) -> warehouse_run.RunReport:
    """The daily run: load all that was landed or ingested since the last, and refresh the marts."""
    if args.data is None:
        return warehouse_run.arrival_run(
            _open_existing_warehouse(spark, args), args.as_of
        )
    arrived = _read_incremental_data(spark, args.data)
    return warehouse_run.arrival_run(_warehouse(spark, args), args.as_of, arrived)


def load_days(spark: SparkSession, args: Namespace) -> warehouse_run.RunReport:
    """Apply the registers, append some days of the logs, and refresh the marts."""
    warehouse = _warehouse(spark, args)
    return warehouse_run.incremental_run(
        warehouse, _read_raw_data(spark, args), args.as_of, _days(args)
    )


def load_artists(spark: SparkSession, args: Namespace) -> None:
    """Merge the artist register into the versioned artist dimension."""
    artists.load_artists(
        _warehouse(spark, args), _read_raw_data(spark, args).artists, args.as_of
    )


def load_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Bring the calendar and the artist, track and listener dimensions up to date."""
    dimensions.load_dimensions(
        _warehouse(spark, args), _read_raw_data(spark, args), args.as_of
    )


def _prepare_warehouse_with_listeners(
    spark: SparkSession, args: Namespace, days: Days
) -> tuple[Warehouse, DataFrame]:
    """Late and early plays may come from listeners whom no load has seen yet."""
    warehouse = _open_existing_warehouse(spark, args)
    plays = _read_raw_data(spark, args).plays
    dimensions.load_users(warehouse, plays.filter(days.hold("listened_at")))
    return warehouse, plays


def load_plays(spark: SparkSession, args: Namespace) -> facts.LoadReport:
    """Append the plays of some days that are not stored yet, also to pick up late ones."""
    return facts.load_plays(
        *_prepare_warehouse_with_listeners(spark, args, _days(args)), _days(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> facts.LoadReport:
    """Load a long range of UTC days, resuming where an earlier attempt stopped."""
    days = Days(args.first_day, args.last_day)
    return facts.backfill_plays(
        *_prepare_warehouse_with_listeners(spark, args, days), days.first, days.last
    )


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four engagement marts from the stored facts."""
    warehouse_run.rebuild_marts(_open_existing_warehouse(spark, args))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Check a delivery of play records and append the valid ones to the raw layer."""
    records = spark.read.schema(schemas.INBOX_SCHEMA).parquet(args.records)
    ingest_plays(_open_existing_warehouse(spark, args), records, args.delivery)


def ingest_registers(
    spark: SparkSession, args: Namespace
) -> dict[str, dict[str, RegisterReport]]:
    """Check deliveries of artists or tracks and upsert the valid rows into the raw layer."""
    paths = {
        name: path for name in ("artists", "tracks") if (path := getattr(args, name))
    }
    if not paths:
        raise ValueError("Name a delivery with --artists or --tracks")
    warehouse = _open_existing_warehouse(spark, args)
    return {
        n: ingest_register(warehouse, n, spark.read.parquet(path))
        for n, path in paths.items()
    }


def recover(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Load the quarantined plays whose track and artist are now known, and refresh the marts."""
    warehouse = _open_existing_warehouse(spark, args)
    outcomes = dict(
        recover_plays(warehouse, args.attempt).groupBy("outcome").count().collect()
    )
    warehouse_run.update_marts(warehouse)
    return outcomes


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that arrive in a data folder."""
    tables = InputTables(spark, args.data)
    job = STREAM_JOBS[args.job].over(tables, args.out)
    job.start(job.source(tables.arriving()), args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data folder, and show its first rows or write all of them."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _format_query_list() -> str:
    lines = []
    for area in QUERY_DOMAINS:
        lines.append(f"{area}:")
        for name, function in get_domain_queries(area).items():
            lines.append(f"  {name:<32}{inspect.getdoc(function).splitlines()[0]}")
    return "\n".join(lines)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tunemill", description="Music analytics on Spark.")
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)
    commands.add_parser("list", help="List the queries.")
    day = date.fromisoformat

    def command(job: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        purpose = inspect.getdoc(job)
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        sub.set_defaults(run=job)
        return sub

    store, raw, as_of, days, calendar = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--root", required=True, help="the warehouse's folder")
    store.add_argument(
        "--catalog-prefix", default="", help="put before the names raw, dw and mart"
    )
    raw.add_argument(
        "--data", help="a folder of input tables to read instead of the raw layer"
    )
    as_of.add_argument(
        "--as-of", type=day, default=datetime.now(UTC).date(), help="default: today"
    )
    days.add_argument("--first-day", type=day, help="default: the day before --as-of")
    days.add_argument("--last-day", type=day, help="default: the first day")
    days.add_argument(
        "--zone", default="UTC", help="the time zone that the days are meant in"
    )
    calendar.add_argument("--calendar", type=day, nargs=2, metavar=("FIRST", "LAST"))
    calendar.set_defaults(calendar=[CALENDAR.first, CALENDAR.last])

    sub = command(catalogue)
    sub.add_argument(
        "--tracks", required=True, help="a folder of UTF-8 CSV and ZIP files"
    )
    sub.add_argument(
        "--chart", required=True, help="a folder of Latin-1 CSV and ZIP files"
    )
    sub.add_argument(
        "--roster", required=True, help="a text file with one artist name per line"
    )
    sub.add_argument("--out", required=True, help="the folder for all outputs")
    sub.add_argument("--genres", nargs="*", default=TRACKED_GENRES)
    sub.add_argument(
        "--plays-header", default=PLAYS_HEADER, help="part of the play counter's header"
    )
    sub.add_argument(
        "--database", default="catalogue", help="the catalog database for the tables"
    )
    sub.add_argument("--jdbc-url", help="also export the merged table to this database")

    command(bootstrap, store, calendar).add_argument(
        "--data", help="the input tables to land"
    )
    command(full_load, store, raw, as_of, calendar)
    new_data = "a folder with new rows of any of the four raw tables"
    command(land, store).add_argument("--data", required=True, help=new_data)
    command(advance, store, as_of).add_argument(
        "--data", help=f"{new_data}, to land first"
    )
    command(load_days, store, raw, as_of, days)
    command(load_artists, store, raw, as_of)
    command(load_dimensions, store, raw, as_of)
    command(load_plays, store, raw, as_of, days)
    sub = command(backfill, store, raw)
    sub.add_argument("--first-day", type=day, required=True)
    sub.add_argument("--last-day", type=day, required=True)
    command(refresh_marts, store)
    sub = command(ingest, store)
    sub.add_argument(
        "--records", required=True, help="the delivery, as Parquet with text columns"
    )
    sub.add_argument(
        "--delivery", required=True, help="its name; a name is ingested only once"
    )
    sub = command(ingest_registers, store)
    sub.add_argument(
        "--artists", help="artist deliveries, as Parquet shaped like artist_inbox"
    )
    sub.add_argument(
        "--tracks", help="track deliveries, as Parquet shaped like track_inbox"
    )
    sub = command(recover, store)
    sub.add_argument(
        "--attempt", required=True, help="its name; a repeat only finishes that one"
    )

    sub = command(stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--data", required=True, help="the folder of input tables to watch"
    )
    sub.add_argument(
        "--out", required=True, help="the folder for the job's tables and checkpoint"
    )
    sub.add_argument("--every", help="such as '5 minutes'; default: catch up and stop")

    sub = command(query)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    sub.add_argument("--data", required=True, help="a folder of input tables")
    sub.add_argument("--out", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, print its report as JSON, and remove the run's scratch files."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        print(_format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    try:
        report = args.run(spark, args)
    except USER_FACING_ERRORS as error:
        raise SystemExit(f"tunemill {args.command}: {error}") from error
    finally:
        release_scratch(spark)
    if report is not None:
        print(json.dumps(report, default=asdict))
