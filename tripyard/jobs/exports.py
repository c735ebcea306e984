"""File exports for downstream consumers: dashboard data, report bundles and quarantined lines."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import files
from tripyard.functions.measures import row_count
from tripyard.operators import reports, sampling
from tripyard.operators.landing import GpsFiles
from tripyard.operators.relational import ascending, union_all
from tripyard.scratch import scratch_scope
from tripyard.sources.csv_files import read_csv, write_csv
from tripyard.sources.tables import CoreTables, read_core_tables
from tripyard.sources.text_tables import read_text_table, write_text_table

DASHBOARD_TRIPS = 1_000_000
BUNDLE_TRIPS = 500


class Bundle(NamedTuple):
    """A bundle's output folder and a manifest of the row count read back from each item."""

    folder: str
    contents: DataFrame


def export_for_dashboard(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trips_limit: int | None = DASHBOARD_TRIPS,
) -> CoreTables:
    """Export routes, the summary and up to `trips_limit` trips as CSV, then read them back.

    The trips with the lowest IDs are selected, so reruns are deterministic. With no limit, all are
    exported. Output is staged and published only after all three datasets are written.
    """
    with scratch_scope(), files.drafting(spark, out_dir) as staging_dir:
        datasets = _build_dashboard_datasets(
            read_core_tables(spark, source), trips_limit
        )
        _save_all(write_csv, datasets, staging_dir)
    return CoreTables(
        *(
            read_csv(spark, f"{out_dir}/{name}", dict(df.dtypes))
            for name, df in datasets.items()
        )
    )


def export_and_count(
    tables: CoreTables, out_dir: str, trips_limit: int | None, expected_trips: int = 0
) -> dict[str, int]:
    """Export like `export_for_dashboard`, returning row counts read back before publishing.

    `expected_trips` is a previous trip count. It is a performance hint and never affects output.
    """
    with (
        scratch_scope(),
        files.drafting(tables.trips.sparkSession, out_dir) as staging_dir,
    ):
        datasets = _build_dashboard_datasets(tables, trips_limit, expected_trips)
        written_dfs = _save_all(_save_csv, datasets, staging_dir).values()
        return {name: df.count() for name, df in zip(CoreTables._fields, written_dfs)}


def save_report_bundle(
    spark: SparkSession, source: str, output_root: str, now: datetime | None = None
) -> Bundle:
    """Save six text reports and three CSV extracts to a new folder named by UTC timestamp."""
    trips, routes, summary = read_core_tables(spark, source)
    by_source = reports.trips_by_source(trips)
    by_weather = reports.weather_delay_impact(trips)
    report_tables = {
        "warehouse_overview": reports.overview(trips, routes),
        "trips_by_source": by_source.orderBy(*ascending(["source"])),
        "top_routes": reports.top_routes(trips),
        "peak_vs_offpeak": reports.peak_vs_offpeak(trips).orderBy(
            *ascending(["is_peak_hour"])
        ),
        "weather_delay_impact": by_weather.orderBy(
            *ascending(["weather_main", "delay_reason"])
        ),
        "earliest_trips": reports.earliest_trips(trips),
    }
    extracts = {
        "sample_trips": trips.limit(BUNDLE_TRIPS),
        "analytics_summary": summary,
        "routes": routes,
    }
    folder = _create_bundle_folder(
        spark, output_root, now or datetime.now(timezone.utc)
    )
    outputs_by_kind = {
        "report": _save_all(_save_text, report_tables, folder),
        "extract": _save_all(_save_csv, extracts, folder),
    }
    manifest = union_all(
        df.agg(
            F.lit(name).alias("item"), F.lit(kind).alias("kind"), row_count("row_count")
        )
        for kind, outputs in outputs_by_kind.items()
        for name, df in outputs.items()
    )
    return Bundle(folder, manifest)


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the malformed records in the numbered `lines` to Parquet, then read them back."""
    spark = lines.sparkSession
    with scratch_scope():
        malformed_df = GpsFiles.among(lines).malformed_lines()
        files.replace_folder(spark, folder, malformed_df.write.parquet)
    return spark.read.schema(malformed_df.schema).parquet(folder)


def _build_dashboard_datasets(
    tables: CoreTables, trips_limit: int | None, expected_trips: int = 0
) -> dict[str, DataFrame]:
    if trips_limit is None:
        return tables._asdict()
    if trips_limit < 0:
        raise ValueError("The trip limit cannot be negative")
    sample = sampling.take_first_trips(tables.trips, trips_limit, expected_trips)
    return {
        f"trips_sample_limit_{trips_limit}": sample,
        "routes": tables.routes,
        "analytics_summary": tables.analytics_summary,
    }


def _save_csv(rows: DataFrame, folder: str) -> DataFrame:
    write_csv(rows, folder)
    return read_csv(rows.sparkSession, folder, dict(rows.dtypes))


def _save_text(rows: DataFrame, folder: str) -> DataFrame:
    write_text_table(rows, folder)
    return read_text_table(rows.sparkSession, folder)


def _save_all[T](
    save_fn: Callable[[DataFrame, str], T],
    datasets: Mapping[str, DataFrame],
    folder: str,
) -> dict[str, T]:
    """Save the datasets concurrently, since most are too small to saturate a cluster alone."""
    futures = {}
    with ThreadPoolExecutor(len(datasets)) as pool:
        for name, df in datasets.items():
            save_in_job_group = inheritable_thread_target(df.sparkSession)(save_fn)
            futures[name] = pool.submit(save_in_job_group, df, f"{folder}/{name}")
    return {name: future.result() for name, future in futures.items()}


def _create_bundle_folder(
    spark: SparkSession, output_root: str, moment: datetime
) -> str:
    while files.exists(spark, folder := f"{output_root}/{moment:%Y%m%d_%H%M%S}"):
        moment += timedelta(seconds=1)
    files.make_folder(spark, folder)
    return folder
