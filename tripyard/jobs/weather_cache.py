"""Persistent weather cache. Buckets are resolved once; entries are immutable and never expire."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import files, schemas
from tripyard.functions.values import all_not_null
from tripyard.functions.weather import BUCKET_COLUMNS
from tripyard.operators import weather
from tripyard.operators.relational import literal_table
from tripyard.scratch import materialize, scratch_scope
from tripyard.sources.warehouse import Transaction, Snapshot, Table, Warehouse
from tripyard.sources.weather_service import WeatherService

logger = logging.getLogger(__name__)

HOURS_PER_PARTITION = 28 * 24

# Backoff delays between read retries. A file is treated as corrupt only if every retry fails.
REREAD_PAUSES_SEC = (0.5, 2.0)

CACHE = Table(
    "weather_cache",
    {**schemas.WEATHER, "origin": "string", "response_id": "bigint"},
    f"floor(w_epoch_hour / {HOURS_PER_PARTITION})",
)
RESPONSE_LOG = Table("weather_responses", schemas.WEATHER_RESPONSES)


@dataclass(frozen=True)
class WeatherLookups:
    """Weather source for a load: a cache populated from logged `responses` or a `service`.

    Every bucket is resolved unless `budget` limits how many are requested from the service.
    Buckets over the budget stay uncached and are deferred to a later run.
    """

    cache_dir: str
    seed: str | None = None
    responses: DataFrame | None = None
    service: WeatherService | None = None
    budget: int | None = None
    allow_stand_in: bool = True

    def __post_init__(self):
        if self.responses is not None and self.service is not None:
            raise ValueError(
                "Give either logged responses or a service to ask, not both"
            )

    def weather_for(self, buckets: DataFrame) -> DataFrame:
        """Resolve and store cache misses, then read the cache partitions covering `buckets`."""
        buckets = materialize(buckets)
        cache = open_cache(
            buckets.sparkSession, self.cache_dir, self.seed, needed=buckets
        )
        buckets_to_resolve = buckets
        if self.service is not None:
            fetch_missing(cache, buckets, self.service, self.budget)
            if self.budget is not None:
                buckets_to_resolve = buckets.join(
                    cache.read(RESPONSE_LOG.name), list(BUCKET_COLUMNS), "left_semi"
                )
        extend(cache, buckets_to_resolve, self.responses, self.allow_stand_in)
        return _read_cache_partitions(cache.snapshot(), buckets)


def open_cache(
    spark: SparkSession,
    cache_dir: str,
    seed: str | None = None,
    needed: DataFrame | None = None,
) -> Warehouse:
    """Open the cache in `cache_dir`, creating it if it is missing.

    A new cache is initialized from `seed`, which is never modified. The seed is either Parquet
    with the five weather columns or a JSON file that maps "lat|lon|hour" to the two condition
    fields. A missing or unreadable seed is treated as empty.

    Corrupt files are dropped from an existing cache, so their buckets are resolved again. Only the
    partitions covering the `needed` buckets are checked, or all partitions if `needed` is None.
    """
    cache = Warehouse(spark, cache_dir)
    with cache.change() as txn:
        cache_existed = CACHE.name in txn.table_names
        txn.create(CACHE, RESPONSE_LOG)
        if cache_existed and needed is None:
            _drop_corrupt_files(txn, txn.partitions(CACHE.name))
        elif cache_existed:
            _drop_corrupt_files(txn, txn.partitions_of(CACHE.name, needed))
        elif (
            seed
            and files.exists(spark, seed)
            and _is_readable_with_retry(partial(_read_seed, spark, seed))
        ):
            entries = _read_seed(spark, seed).filter(all_not_null(*schemas.WEATHER))
            txn.append(CACHE.name, entries.withColumn("origin", F.lit("cache")))
        elif seed:
            logger.warning(
                "The weather seed %s is missing or unreadable; taken as empty", seed
            )
    return cache


def extend(
    cache: Warehouse,
    buckets: DataFrame,
    responses: DataFrame | None = None,
    allow_stand_in: bool = True,
) -> None:
    """Resolve uncached `buckets` and append them to the cache.

    Uses `responses` if given, and otherwise the cache's response log. Buckets without a usable
    response get fallback weather; if that is disabled, raises `LookupError` and commits nothing.
    """
    with scratch_scope(), cache.change() as txn:
        misses = materialize(
            weather.find_cache_misses(buckets, _read_cache_partitions(txn, buckets))
        )
        if misses.isEmpty():
            return
        responses_df = _read_logged_responses(txn) if responses is None else responses
        new_entries = txn.append(
            CACHE.name, weather.build_cache_entries(misses, responses_df)
        )
        if (
            not allow_stand_in
            and not new_entries.filter(F.isnull("response_id")).isEmpty()
        ):
            raise LookupError("Some buckets have no usable weather response")


def fetch_missing(
    cache: Warehouse,
    buckets: DataFrame,
    service: WeatherService,
    budget: int | None = None,
) -> DataFrame:
    """Call the service for uncached `buckets`, log every attempt and return the new log rows.

    Buckets with a usable logged response are skipped. If `budget` is set, at most that many
    buckets are requested, prioritized by trip count.
    """
    with cache.change() as txn:
        misses = weather.find_cache_misses(
            buckets, _read_cache_partitions(txn, buckets)
        )
        misses = weather.find_cache_misses(
            misses, weather.usable_responses(_read_logged_responses(txn))
        )
        buckets_to_fetch = (
            misses if budget is None else weather.top_buckets(misses, budget)
        )
        last_id = txn.read(RESPONSE_LOG.name).agg(F.max("response_id")).first()[0] or 0
        response_id = last_id + 1 + F.monotonically_increasing_id()
        attempts = service.fetch(buckets_to_fetch).withColumn(
            "response_id", response_id
        )
        return txn.append(RESPONSE_LOG.name, attempts)


def _read_seed(spark: SparkSession, path: str) -> DataFrame:
    if not path.endswith(".json"):
        return spark.read.schema(schemas.to_ddl(schemas.WEATHER)).parquet(path)
    schema = "map<string, struct<weather_main: string, weather_description: string>>"
    entries = spark.read.text(path, wholetext=True).select(
        F.explode(F.from_json("value", schema))
    )
    bucket_cols = (
        F.get(F.split("key", r"\|"), index).try_cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(schemas.WEATHER_BUCKET.items())
    )
    return entries.select(*bucket_cols, "value.*")


def _read_cache_partitions(snapshot: Snapshot, buckets: DataFrame) -> DataFrame:
    return snapshot.read(CACHE.name, snapshot.partitions_of(CACHE.name, buckets))


def _read_logged_responses(snapshot: Snapshot) -> DataFrame:
    return weather.drop_mismatched_hours(snapshot.read(RESPONSE_LOG.name))


def _drop_corrupt_files(txn: Transaction, partitions: Collection[str]) -> None:
    """Rewrite each unreadable partition using only its readable files."""
    if _is_readable(partial(txn.read, CACHE.name, partitions)):
        return
    spark = txn.spark
    read_parquet = (
        spark.read.schema(schemas.to_ddl(CACHE.schema))
        .option("recursiveFileLookup", True)
        .parquet
    )
    for partition in partitions:
        if _is_readable_with_retry(partial(txn.read, CACHE.name, [partition])):
            continue
        folders = [
            f"{txn.root}/{folder}" for folder in txn.folders(CACHE.name, [partition])
        ]
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_folder(spark, folder)
        ]
        paths = [path for path in paths if path.endswith(".parquet")]
        readable_paths = [
            path for path in paths if _is_readable(partial(read_parquet, path))
        ]
        unreadable_paths = sorted(set(paths) - set(readable_paths)) or folders
        logger.warning(
            "The weather cache gives up what it cannot read of %s",
            ", ".join(unreadable_paths),
        )
        entries = (
            read_parquet(*readable_paths)
            if readable_paths
            else literal_table(spark, [], CACHE.schema)
        )
        txn.replace(CACHE.name, entries, [partition])


def _is_readable_with_retry(read_fn: Callable[[], DataFrame]) -> bool:
    """Check whether the data is readable, retrying to allow for transient storage failures."""
    for delay_sec in (0, *REREAD_PAUSES_SEC):
        time.sleep(delay_sec)
        if _is_readable(read_fn):
            return True
    return False


def _is_readable(read_fn: Callable[[], DataFrame]) -> bool:
    """Scan all rows and return False if a file is missing or corrupt. Other errors propagate."""
    try:
        read_fn().write.format("noop").mode("append").save()
    except Exception as error:
        if not files.is_read_failure(error):
            raise
        return False
    return True
