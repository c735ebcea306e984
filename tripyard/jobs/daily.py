"""Daily pipeline: load the raw files, validate row counts, then export for the dashboard."""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripyard import files
from tripyard.jobs import etl, exports
from tripyard.jobs.weather_cache import WeatherLookups
from tripyard.operators import quality
from tripyard.operators.relational import literal_table
from tripyard.scratch import scratch_scope
from tripyard.sources.tables import CoreTables, read_core_tables
from tripyard.sources.warehouse import Warehouse
from tripyard.time_limit import TimeLimitExceeded, run_with_timeout

logger = logging.getLogger(__name__)

# A load with row counts below these thresholds is treated as failed and is not exported.
MIN_ROWS = {"trips": 1_000, "routes": 1, "analytics_summary": 1}

TIME_LIMITS_SEC = {"load": 2 * 3600.0, "verify": 10 * 60.0, "export": 30 * 60.0}
MAX_ATTEMPTS = 3
RETRY_DELAY_SEC = 300.0

REPORT_SCHEMA = {
    "table_name": "string",
    "row_count": "bigint",
    "min_rows": "bigint",
    "passed": "boolean",
    "exported_rows": "bigint",
}


class DailyRun(NamedTuple):
    """A report of stored and exported row counts per table, and whether the run succeeded."""

    report: DataFrame
    succeeded: bool


class Attempt(NamedTuple):
    """A single attempt at a stage, numbered from 1."""

    stage: str
    number: int


class Observer:
    """Hooks called for every attempt. Subclass to collect metrics or raise alerts."""

    def trips(self, attempt: Attempt, trips: DataFrame) -> DataFrame:
        """Return the trips for the attempt to process, for example with `observe` attached."""
        return trips

    def ended(self, attempt: Attempt, outcome: str) -> None:
        """Handle an attempt's outcome: "done", "too_small", "timed_out" or "broken"."""
        logger.info("Attempt %d at %s: %s", attempt.number, attempt.stage, outcome)


@dataclass(frozen=True)
class CheckpointStore:
    """A directory of JSON checkpoints holding the result of each completed stage of a run."""

    spark: SparkSession
    folder: str
    time_limits_sec: Mapping[str, float | Sequence[float] | None]
    retry_delay_sec: float
    observer: Observer

    def stage(self, name: str, stage_fn: Callable[[Attempt], dict]) -> dict:
        """Return a stage's checkpointed result, running it with retries if there is none."""
        return self.note(name, lambda: self._with_retries(name, stage_fn))

    def note(self, name: str, compute_result: Callable[[], dict]) -> dict:
        """Read the named checkpoint, first creating it from `compute_result` if it is missing."""
        path = f"{self.folder}/{name}.json"
        if not files.exists(self.spark, path):
            files.create_text(self.spark, path, json.dumps(compute_result()))
        return json.loads(files.read_text(self.spark, path))

    def _with_retries(self, name: str, stage_fn: Callable[[Attempt], dict]) -> dict:
        for attempt_number in range(1, MAX_ATTEMPTS):
            try:
                return self._try(Attempt(name, attempt_number), stage_fn)
            except Exception:
                logger.exception(
                    "Stage %s failed; next try in %g s", name, self.retry_delay_sec
                )
                time.sleep(self.retry_delay_sec)
        return self._try(Attempt(name, MAX_ATTEMPTS), stage_fn)

    def _try(self, attempt: Attempt, stage_fn: Callable[[Attempt], dict]) -> dict:
        timeout = self.time_limits_sec[attempt.stage]
        if isinstance(timeout, Sequence):
            timeout = timeout[: attempt.number][-1]
        try:
            result = run_with_timeout(
                self.spark, timeout, attempt.stage, lambda: stage_fn(attempt)
            )
        except Exception as error:
            is_timeout = isinstance(error, TimeLimitExceeded)
            self.observer.ended(attempt, "timed_out" if is_timeout else "broken")
            raise
        self.observer.ended(attempt, "too_small" if result.get("too_small") else "done")
        return result


def run_daily(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    export_dir: str,
    *,
    run_id: str | None = None,
    lookups: WeatherLookups | None = None,
    min_rows: Mapping[str, int] = MIN_ROWS,
    trips_limit: int | None = exports.DASHBOARD_TRIPS,
    time_limits_sec: Mapping[str, float | Sequence[float] | None] = TIME_LIMITS_SEC,
    retry_delay_sec: float = RETRY_DELAY_SEC,
    observer: Observer = Observer(),
) -> DailyRun:
    """Run the load, verify and export stages, resuming from any checkpoints for this `run_id`.

    A stage's timeout is either one value applied to each attempt or a list of per-attempt values.
    An attempt that times out is cancelled and publishes nothing. If the third attempt also fails
    or times out, its error is raised and later stages are skipped.

    The ID defaults to today's UTC date; pass a new one to reload after a successful run. A table
    below its minimum row count blocks the export and marks the run as failed in
    `_runs/<id>/outcome.json`. The next run then starts from scratch, as `<id>-2` and so on.
    """
    run_id = run_id or datetime.now(timezone.utc).date().isoformat()
    checkpoint_dir = _find_checkpoint_folder(spark, f"{warehouse_dir}/_runs/{run_id}")
    timeouts = {**TIME_LIMITS_SEC, **time_limits_sec}
    checkpoints = CheckpointStore(
        spark, checkpoint_dir, timeouts, retry_delay_sec, observer
    )
    warehouse = Warehouse(spark, warehouse_dir)

    def read_tables(attempt: Attempt) -> CoreTables:
        tables = read_core_tables(spark, warehouse_dir)
        return tables._replace(trips=observer.trips(attempt, tables.trips))

    def load(attempt: Attempt) -> dict:
        with scratch_scope():
            trips = observer.trips(attempt, etl.read_trips(spark, raw_dir, lookups))
            etl.publish(warehouse, trips, by_day=lookups is None)
        return {"version": warehouse.version()}

    def verify(attempt: Attempt) -> dict:
        checks = quality.check_row_counts(
            read_tables(attempt)._asdict(), min_rows
        ).collect()
        return {
            "sizes": checks,
            "too_small": [row.table_name for row in checks if not row.passed],
        }

    def export(attempt: Attempt) -> dict:
        trip_count = {
            name: row_count for name, row_count, *_ in validation["sizes"]
        }.get("trips", 0)
        return exports.export_and_count(
            read_tables(attempt), export_dir, trips_limit, trip_count
        )

    checkpoints.stage("load", load)
    validation = checkpoints.stage("verify", verify)
    if failed_tables := validation["too_small"]:
        logger.error(
            "Run %s failed and exports nothing: too few rows in %s",
            run_id,
            failed_tables,
        )
    export_counts = {} if failed_tables else checkpoints.stage("export", export)
    checkpoints.note(
        "outcome", lambda: {"succeeded": not failed_tables, "too_small": failed_tables}
    )
    report = [
        (name, *check, export_counts.get(name, 0))
        for name, *check in validation["sizes"]
    ]
    return DailyRun(
        literal_table(spark, report, REPORT_SCHEMA), succeeded=not failed_tables
    )


def _find_checkpoint_folder(spark: SparkSession, base_path: str) -> str:
    """Return the run's first checkpoint folder with no recorded validation failure."""
    for run_number in count(1):
        folder = base_path if run_number == 1 else f"{base_path}-{run_number}"
        path = f"{folder}/verify.json"
        validation = (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
        if not validation.get("too_small"):
            return folder
