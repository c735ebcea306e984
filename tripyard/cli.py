"""CLI with one subcommand per job. Exits with code 1 if a check or data test fails."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard import plans, schemas
from tripyard.jobs import daily, etl, exports, loads, marts, weather_cache
from tripyard.session import build_session
from tripyard.sources import file_tree, tables
from tripyard.sources.raw_folder import RawFiles
from tripyard.sources.warehouse import PERIODS, Warehouse
from tripyard.sources.weather_service import WeatherService
from tripyard.streaming import delays, gps, passengers, runner, weather

API_KEY_VARIABLE = "TRIPYARD_WEATHER_API_KEY"

CORE_TABLES = {
    table.name: table for table in (tables.TRIPS, tables.ROUTES, tables.SUMMARY)
}

# Streaming jobs that read a single Parquet folder, each paired with its input schema.
PARQUET_STREAMS = {
    "passengers": (passengers.ingest, schemas.PASSENGER_COUNTS),
    "latest-counts": (passengers.keep_latest_counts, schemas.PASSENGER_COUNTS),
    "hourly-summary": (passengers.summarize_hourly, schemas.PASSENGER_COUNTS),
    "delay-windows": (delays.track_windows, schemas.TRIPS),
    "delay-episodes": (delays.track_episodes, schemas.TRIPS),
}

ARGUMENTS = {
    "raw": {"help": "folder tree with GPS CSV files and the passenger Parquet feed"},
    "warehouse": {"help": "warehouse folder"},
    "source": {"help": "warehouse folder, or a folder of <table>.parquet files"},
    "out": {"help": "folder to write to"},
    "cache": {"help": "weather cache folder"},
    "parquet": {"help": "Parquet file or folder"},
    "inbox": {"help": "folder in which Parquet files land"},
    "responses": {"help": "folder in which Parquet files of weather responses land"},
    "name": {"help": "query name, as the list command shows it"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "job": {"choices": PARQUET_STREAMS},
    "--table": {"choices": CORE_TABLES, "default": tables.TRIPS.name},
    "--partition-by": {
        "choices": PERIODS,
        "help": "partition trips by this; a day by default",
    },
    "--cache": {"help": "look weather up, and keep it in this folder"},
    "--cache-seed": {"help": "Parquet or JSON entries to start a new cache with"},
    "--responses": {
        "help": "Parquet log of weather responses to resolve new buckets from"
    },
    "--weather-url": {
        "help": f"weather service to ask, with the key in ${API_KEY_VARIABLE}"
    },
    "--budget": {"type": int, "help": "most buckets to ask for; all by default"},
    "--connections": {
        "type": int,
        "default": WeatherService.connections,
        "help": "calls at once",
    },
    "--no-history": {
        "action": "store_true",
        "help": "the service knows only the present weather",
    },
    "--run-id": {
        "help": "name of the run to start or resume; today's UTC date by default"
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SEC,
        "help": "in seconds",
    },
    **{
        f"--{stage}-limit": {
            "type": float,
            "default": seconds,
            "help": "seconds for each attempt",
        }
        for stage, seconds in daily.TIME_LIMITS_SEC.items()
    },
    "--trips-limit": {
        "type": int,
        "default": exports.DASHBOARD_TRIPS,
        "help": "trips to export",
    },
    "--all-trips": {"dest": "trips_limit", "action": "store_const", "const": None},
    "--marts": {"help": "folder of the marts"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "rows to show"},
    "--period": {"choices": PERIODS, "default": runner.DEFAULT_PERIOD},
    "--every": {
        "help": 'keep running, with a batch every such interval, e.g. "1 minute"'
    },
}
RUN_OPTIONS = (
    "--run-id",
    "--retry-delay",
    "--load-limit",
    "--verify-limit",
    "--export-limit",
)
EXPORT_OPTIONS = ("--trips-limit", "--all-trips")
SERVICE_OPTIONS = ("--weather-url", "--budget", "--connections", "--no-history")
WEATHER_OPTIONS = ("--cache", "--cache-seed", "--responses", *SERVICE_OPTIONS)

Handler = Callable[[SparkSession, Namespace], bool | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. Its docstring is the help text; it returns False to fail."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command("init", "warehouse", "--partition-by")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the three core warehouse tables if missing, or repartition the trips table."""
    etl.create_tables(Warehouse(spark, args.warehouse), args.partition_by)


@command("load", "raw", "warehouse", *WEATHER_OPTIONS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild trips, routes and the hourly summary from a raw folder."""
    etl.full_refresh(
        spark, args.raw, args.warehouse, _build_weather_lookups(spark, args)
    )


@command(
    "daily", "raw", "warehouse", "out", *RUN_OPTIONS, *EXPORT_OPTIONS, *WEATHER_OPTIONS
)
def _daily(spark: SparkSession, args: Namespace) -> bool:
    """Load, validate row counts and export as a resumable run with timeouts and retries."""
    result = daily.run_daily(
        spark,
        args.raw,
        args.warehouse,
        args.out,
        run_id=args.run_id,
        lookups=_build_weather_lookups(spark, args),
        trips_limit=args.trips_limit,
        time_limits_sec={
            stage: getattr(args, f"{stage}_limit") for stage in daily.TIME_LIMITS_SEC
        },
        retry_delay_sec=args.retry_delay,
    )
    result.report.show(truncate=False)
    return result.succeeded


@command("append", "parquet", "warehouse", "--table")
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet dataset to a warehouse table."""
    loads.append_parquet(
        Warehouse(spark, args.warehouse), CORE_TABLES[args.table], args.parquet
    )


@command("upsert", "raw", "warehouse", *WEATHER_OPTIONS)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert trips from a raw folder into the trips table by ID."""
    merged_df = etl.merge_raw_folder(
        spark, args.raw, args.warehouse, _build_weather_lookups(spark, args)
    )
    merged_df.groupBy("merge_action").count().show()


@command("summarize", "warehouse")
def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Refresh the routes and hourly summary tables after appends or upserts."""
    etl.update_derived_tables(Warehouse(spark, args.warehouse))


@command("backfill", "warehouse", "cache")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing trip weather from the cache."""
    backfill_df = loads.backfill_weather(
        Warehouse(spark, args.warehouse), _read_cache_entries(spark, args.cache)
    )
    backfill_df.groupBy("backfilled").count().show()


@command("deliver", "parquet", "warehouse")
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of passenger counts into the counted trips and their summary."""
    counts_df = spark.read.parquet(args.parquet)
    loads.apply_passenger_delivery(Warehouse(spark, args.warehouse), counts_df)


@command("marts", "source", "out")
def _marts(spark: SparkSession, args: Namespace) -> None:
    """Build the fact, route and metrics marts; out may be the warehouse itself."""
    marts.build_marts(spark, args.source, args.out)


@command("test", "source", "--marts")
def _test(spark: SparkSession, args: Namespace) -> bool:
    """Run the not-null and uniqueness tests."""
    result = marts.run_data_tests(spark, args.source, args.marts)
    result.verdicts.show(truncate=False)
    return result.passed


@command("export", "source", "out", *EXPORT_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write routes, summary and trips as CSV for a dashboard."""
    exports.export_for_dashboard(spark, args.source, args.out, args.trips_limit)


@command("bundle", "source", "out")
def _bundle(spark: SparkSession, args: Namespace) -> None:
    """Save the standard reports and extracts in a new timestamped folder."""
    bundle = exports.save_report_bundle(spark, args.source, args.out)
    print(bundle.folder)
    bundle.contents.show(truncate=False)


@command("audit", "raw", "--out", "--rows")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report what a load ingests from each raw file, or why the file is skipped."""
    _write_or_show_result(RawFiles.under(spark, args.raw).audit(), args)


@command("quarantine", "raw", "out")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed lines from the CSV files in a raw folder."""
    malformed_df = exports.quarantine_lines(
        RawFiles.under(spark, args.raw).numbered_lines(), args.out
    )
    print(f"{malformed_df.count()} malformed lines")


@command("compact", "warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse tables, then list unreferenced data folders."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.change() as txn:
        for table_name in txn.table_names:
            txn.compact(table_name)
    print(*warehouse.unused_folders(), sep="\n")


@command("query", "name", "source", "--out", "--rows")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = plans.catalog().get(args.name)
    if query is None:
        raise SystemExit(
            f"No query is named {args.name}; the list command shows them all"
        )
    _write_or_show_result(query.run(spark, args.source), args)


@command("sql", "warehouse", "statement", "--out", "--rows")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show_result(spark.sql(args.statement), args)


@command("stream", "job", "inbox", "warehouse", "--period", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a stream of passenger counts or trips."""
    job, schema = PARQUET_STREAMS[args.job]
    stream_df = runner.read_parquet_stream(spark, args.inbox, schema)
    job(
        stream_df, Warehouse(spark, args.warehouse), args.period, args.every
    ).awaitTermination()


@command("stream-files", "raw", "warehouse", "--every")
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Normalise GPS CSV files as they land."""
    listings_df = file_tree.watch_files(spark, args.raw)
    gps.ingest_files(
        listings_df, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


@command("stream-weather", "inbox", "cache", "warehouse", "--every")
def _stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Enrich a stream of dated GPS rows with cached weather."""
    gps_df = runner.read_parquet_stream(spark, args.inbox, schemas.GPS_DATED)
    warehouse = Warehouse(spark, args.warehouse)
    gps.enrich_trips(
        gps_df, _read_cache_entries(spark, args.cache), warehouse, args.every
    ).awaitTermination()


@command("stream-cache", "responses", "cache", "--cache-seed", "--every")
def _stream_cache(spark: SparkSession, args: Namespace) -> None:
    """Populate the cache from a stream of weather responses."""
    responses_df = runner.read_parquet_stream(
        spark, args.responses, schemas.WEATHER_RESPONSES
    )
    cache = weather_cache.open_cache(spark, args.cache, args.cache_seed)
    weather.fill_cache(responses_df, cache, args.every).awaitTermination()


@command("stream-matches", "inbox", "responses", "warehouse", "--period", "--every")
def _stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Join each incoming dated GPS row to the weather response fetched nearest its start time."""
    gps_df = runner.read_parquet_stream(spark, args.inbox, schemas.GPS_DATED)
    responses_df = runner.read_parquet_stream(
        spark, args.responses, schemas.WEATHER_RESPONSES
    )
    warehouse = Warehouse(spark, args.warehouse)
    weather.match_trips(
        gps_df, responses_df, warehouse, args.period, args.every
    ).awaitTermination()


def _build_weather_lookups(
    spark: SparkSession, args: Namespace
) -> weather_cache.WeatherLookups | None:
    if not args.cache:
        if args.cache_seed or args.responses or args.weather_url:
            raise SystemExit("Looking weather up needs --cache")
        return None
    api_key = os.environ.get(API_KEY_VARIABLE)
    if args.weather_url and not api_key:
        raise SystemExit(f"--weather-url needs the service's key in {API_KEY_VARIABLE}")
    options = {"connections": args.connections, "has_history": not args.no_history}
    return weather_cache.WeatherLookups(
        args.cache,
        seed=args.cache_seed,
        responses=spark.read.parquet(args.responses) if args.responses else None,
        service=(
            WeatherService(args.weather_url, api_key, **options)
            if args.weather_url
            else None
        ),
        budget=args.budget,
    )


def _read_cache_entries(spark: SparkSession, cache_dir: str) -> DataFrame:
    return tables.read_table(spark, cache_dir, weather_cache.CACHE.name)


def _write_or_show_result(result_df: DataFrame, args: Namespace) -> None:
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="tripyard", description="Transit trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, in the given session or a new one, and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(plans.catalog().items()):
            print(f"{name:28}{query.purpose}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(spark or build_session(f"tripyard {args.command}"), args)
    return 1 if result is False else 0
