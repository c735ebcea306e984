"""Incremental warehouse loads. Each job commits its changes atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.measures import avg_delay, row_count, total_passengers
from tripyard.functions.travel import pack_trip_id, unpack_trip_id
from tripyard.operators import feeds, trips, weather
from tripyard.operators.relational import join_lookup
from tripyard.scratch import materialize, scratch_scope
from tripyard.sources.tables import TRIPS
from tripyard.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    build_partition_expr,
)

COUNTED_TRIPS = Table(
    "counted_trips", schemas.FEED_TRIPS, build_partition_expr("operating_day", "day")
)
COUNTED_SUMMARY = Table(
    "counted_summary",
    schemas.drop_fields(schemas.HOURLY_AGGREGATES, "source", "peak_hour_trip_count"),
    build_partition_expr("operating_day", "day"),
)

# Maximum day partitions a task writes concurrently. Beyond this, Spark sorts its remaining rows.
OPEN_FILES_PER_TASK = 16


def append_parquet(
    warehouse: Warehouse, table: Table, parquet_path: str, by_day: bool = False
) -> None:
    """Append a Parquet dataset to a table as is, creating the table if it is missing.

    Set `by_day` to skip the shuffle for data written grouped by day, as trips are after cleaning.
    """
    spark = warehouse.spark
    batch = (
        _read_one_file_per_task(spark, parquet_path)
        if by_day
        else spark.read.parquet(parquet_path)
    )
    if missing_columns := [name for name in table.schema if name not in batch.columns]:
        raise ValueError(
            f"{parquet_path} lacks these columns of {table.name}: {missing_columns}"
        )
    with warehouse.change() as txn:
        txn.create(table)
        txn.append(table.name, batch, by_day=by_day)


def upsert_trips(
    warehouse: Warehouse, batch: DataFrame, by_day: bool = False
) -> DataFrame:
    """Upsert a batch with one row per trip ID, replacing all existing rows with matching IDs.

    The batch is written once, directly to the table, and without a shuffle if already grouped
    `by_day`. Existing rows are rewritten only in partitions with a matching ID. Returns the
    published table with each row's `merge_action`: "updated", "inserted" or "kept".
    """
    table_name = TRIPS.name
    action_col = "merge_action"
    with scratch_scope(), warehouse.change() as txn:
        txn.create(TRIPS)
        snapshot = txn.so_far()
        appended_df = txn.append(table_name, batch, by_day=by_day)
        overlap_df = materialize(
            _find_overlapping_ids(snapshot.read(table_name), appended_df)
        )
        affected_partitions = txn.partitions_of(
            table_name, overlap_df.filter("is_stored_day")
        )
        new_days = overlap_df.filter("is_new_day").selectExpr(
            "new_day AS operating_day"
        )
        update_partitions = txn.partitions_of(table_name, new_days)
        replaced_ids = overlap_df.select(
            "trip_id", F.lit(True).alias("replaced")
        ).dropna()
        existing_df = snapshot.read(table_name, affected_partitions)
        txn.withdraw(table_name, snapshot.folders(table_name, affected_partitions))
        unchanged_df = snapshot.read(
            table_name, snapshot.partitions(table_name) - affected_partitions
        )
        if affected_partitions:
            unmatched_df = join_lookup(existing_df, replaced_ids, ["trip_id"]).filter(
                F.isnull("replaced")
            )
            unchanged_df = unchanged_df.unionByName(
                txn.append(table_name, unmatched_df)
            )

    existing_ids = existing_df.select(
        "trip_id", F.lit("updated").alias(action_col)
    ).distinct()
    upserted_df = txn.rows_within(table_name, appended_df, update_partitions).join(
        existing_ids.hint("merge"), "trip_id", "left"
    )
    inserted_df = txn.rows_within(
        table_name, appended_df, txn.partitions(table_name) - update_partitions
    )
    return (
        unchanged_df.withColumn(action_col, F.lit("kept"))
        .unionByName(inserted_df.withColumn(action_col, F.lit("inserted")))
        .unionByName(upserted_df.fillna({action_col: "inserted"}))
    )


def backfill_weather(warehouse: Warehouse, cache: DataFrame) -> DataFrame:
    """Backfill missing weather on stored trips from the cache and recompute their delay reason.

    Only trips missing weather are joined, and only partitions with a backfilled row are rewritten.
    Returns the published table with a `backfilled` flag marking the rows changed by this run.
    """
    is_candidate = F.isnull("weather_main") & weather.has_bucket()
    with scratch_scope(), warehouse.change() as txn:
        candidates_df = materialize(
            weather.backfill(txn.read(TRIPS.name).filter(is_candidate), cache)
        )
        partitions = txn.partitions_of(TRIPS.name, candidates_df.filter("backfilled"))
        if not partitions:
            return txn.read(TRIPS.name).withColumn("backfilled", F.lit(False))
        unchanged_df = txn.read(TRIPS.name, partitions).filter(
            ~is_candidate.eqNullSafe(True)
        )
        merged_df = unchanged_df.withColumn("backfilled", F.lit(False)).unionByName(
            txn.rows_within(TRIPS.name, candidates_df, partitions)
        )
        return _overwrite_partitions(
            txn, TRIPS.name, partitions, merged_df, "backfilled", elsewhere=False
        )


def apply_passenger_delivery(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Merge new and late-arriving passenger counts into the cleaned trips and hourly summary.

    A trip's day is part of its ID, so only the days in the delivery are read and rewritten, and
    the result matches cleaning all deliveries at once. Returns the published summary with a
    `refreshed` flag marking the rows for those days.
    """
    incoming_df = feeds.normalize_passengers(counts)
    with warehouse.change() as txn:
        txn.create(COUNTED_TRIPS, COUNTED_SUMMARY)
        partitions = txn.partitions_of(COUNTED_TRIPS.name, incoming_df)
        cleaned_df = trips.clean(
            txn.read(COUNTED_TRIPS.name, partitions), incoming_df, one_day_per_id=True
        )
        summary = (
            txn.replace(COUNTED_TRIPS.name, cleaned_df, partitions, by_day=True)
            .groupBy("operating_day", "hour")
            .agg(row_count("trip_count"), total_passengers(), avg_delay())
            .withColumn("refreshed", F.lit(True))
        )
        return _overwrite_partitions(
            txn, COUNTED_SUMMARY.name, partitions, summary, "refreshed", elsewhere=False
        )


def _read_one_file_per_task(spark: SparkSession, parquet_path: str) -> DataFrame:
    """Read about one file per task, so each can write its few day partitions without a sort.

    These settings are session-scoped, so a cloned session isolates them from other jobs.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    df = cloned_session.read.parquet(parquet_path)
    cloned_session.conf.set("spark.sql.files.minPartitionNum", len(df.inputFiles()))
    cloned_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    )
    return df


def _find_overlapping_ids(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct trip IDs present in both inputs and the distinct days they occur on.

    Each row holds one of `trip_id`, an existing `operating_day` (`is_stored_day`) or the batch's
    `new_day` (`is_new_day`). The flags distinguish a null day from a grouping-set null.
    """
    # Pack IDs before the join; its sort would otherwise recompute the key on every comparison.
    join_keys = pack_trip_id(F.col("trip_id"))
    old_df, new_df = (
        df.dropna(subset="trip_id").withColumns(join_keys)
        for df in (existing_df, batch)
    )
    old_df = old_df.select(*join_keys, "operating_day").alias("old")
    new_df = new_df.select(*join_keys, F.col("operating_day").alias("new_day")).alias(
        "new"
    )
    join_condition = [
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in join_keys
    ]
    grouping_cols = "trip_id", "operating_day", "new_day"
    return (
        old_df.join(new_df.hint("merge"), join_condition)
        .select("old.*", "new_day")
        .withColumn("trip_id", unpack_trip_id())
        .groupingSets([[name] for name in grouping_cols], *grouping_cols)
        .agg(
            (F.grouping("operating_day") == 0).alias("is_stored_day"),
            (F.grouping("new_day") == 0).alias("is_new_day"),
        )
    )


def _overwrite_partitions(
    txn: Transaction,
    table_name: str,
    partitions: set[str],
    df: DataFrame,
    flag_col: str,
    elsewhere: object,
) -> DataFrame:
    """Overwrite partitions and return the table, with `flag_col` set to `elsewhere` in the rest."""
    unchanged_df = txn.read(table_name, txn.partitions(table_name) - partitions)
    written_df = txn.replace(table_name, df, partitions, audit=[flag_col])
    return written_df.unionByName(unchanged_df.withColumn(flag_col, F.lit(elsewhere)))
