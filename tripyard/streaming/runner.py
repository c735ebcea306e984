"""Read file streams and apply each micro-batch to a warehouse exactly once.

Rows can arrive weeks late and must still be processed, so these jobs use neither watermarks nor
executor state stores. State is kept in time-partitioned warehouse tables, and each batch reads
only the partitions it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripyard import files
from tripyard.schemas import Schema, to_ddl
from tripyard.scratch import materialize, scratch_scope
from tripyard.sources.warehouse import COMPRESSION, Transaction, Table, Warehouse

DEFAULT_PERIOD = "day"
FILES_PER_BATCH = 10_000
ROWS_PER_FILE = 250_000

# By default Spark skips files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(folder)
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    repeatable: bool = False,
) -> StreamingQuery:
    """Start a streaming job that maintains `tables`, resuming from its checkpoint.

    The job is named after the first table. If `every` is a trigger interval such as "1 minute",
    the job runs until stopped; otherwise it processes the available data and exits. Each batch ID
    is committed with the batch's changes, so a batch replayed after a crash is skipped. A
    `repeatable` job is idempotent on its own and receives every batch, including replays.
    """
    name = tables[0].name
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    with warehouse.change() as setup_txn:
        if name in setup_txn.marks and not files.exists(
            warehouse.spark, checkpoint_dir
        ):
            raise FileNotFoundError(
                f"Without {checkpoint_dir}, it is unknown which files {name} has had"
            )
        setup_txn.create(*tables)
        for table in tables:
            if table.view:
                setup_txn.redefine(table)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.change() as txn:
            if batch_id <= txn.marks.get(name, -1):
                return
            # Files are splittable and allow column pruning; a cached partition is read in full.
            materialized = materialize(
                batch, compression=COMPRESSION, maxRecordsPerFile=ROWS_PER_FILE
            )
            apply_batch(txn, materialized)
            # Later batches reread the partitioned tables, so compact them to limit small files.
            for table in tables:
                if table.partition_by:
                    txn.compact(table.name)
            if not repeatable:
                txn.marks[name] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
