"""Typed Parquet tables with atomic multi-table commits.

Every write goes to a new folder under `data/`. A commit then adds a numbered manifest under
`_versions/` listing the folders of each table, and readers use the latest manifest. Until the
commit, they see the previous version of every table, so a job can safely fail at any point.

Only one job should write to a warehouse at a time; a conflicting writer fails on commit.
Superseded folders are never deleted here: `Warehouse.unused_folders` lists them so that callers
can apply their own retention policy.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import files
from tripyard.functions.travel import pack_trip_id, unpack_trip_id
from tripyard.operators.relational import literal_table
from tripyard.schemas import Schema, conform, to_ddl, select_fields
from tripyard.time_limit import publishing

PERIODS = ("day", "week", "month")
UNPARTITIONED_KEY = "all"
NULL_PARTITION = "none"
MAX_FOLDERS = 32

# Hex IDs dominate the size of a trip table. Zstandard halves them; Snappy does not compress them.
COMPRESSION = "zstd"

# Spark's folder name placeholder for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(NamedTuple):
    """A table's name, schema and optional SQL partition expression (date or integer valued).

    `view` is a query over `{rows}` that is applied to the stored rows on read. It enables
    merge-on-read: a job appends changes, which are merged only on read or during compaction.
    """

    name: str
    schema: Schema
    partition_by: str | None = None
    view: str | None = None

    def definition(self) -> dict:
        """Return the table's initial manifest entry, with no partitions."""
        date_columns = (name for name, dtype in self.schema.items() if dtype == "date")
        column_by_expr = {
            build_partition_expr(name, "day"): name for name in date_columns
        }
        return {
            "schema": dict(self.schema),
            "partition_by": self.partition_by,
            "partition_column": column_by_expr.get(self.partition_by),
            "view": self.view,
            "partitions": {},
        }


def build_partition_expr(column: str, period: str) -> str:
    """Build a `partition_by` expression that truncates a date or timestamp to a day, week or month.

    A date column partitioned by day becomes a native Spark partition column, so filters on it
    benefit from partition pruning.
    """
    if period not in PERIODS:
        raise ValueError(f"Unknown period {period!r}; choose from {PERIODS}")
    date_expr = f"CAST({column} AS DATE)"
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def _rebalance_partitions(df: DataFrame, column: str) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split across tasks.

    Trip IDs are packed to reduce shuffle size.
    """
    if dict(df.dtypes).get("trip_id") != "string":
        return df.hint("rebalance", column)
    packed = (
        df.withColumns(pack_trip_id(F.col("trip_id")))
        .drop("trip_id")
        .hint("rebalance", column)
    )
    return packed.withColumn("trip_id", unpack_trip_id()).select(*df.columns)


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(self, spark: SparkSession, root: str, contents: dict):
        self.spark = spark
        self.root = root
        self.contents = contents

    @property
    def table_names(self) -> list[str]:
        """The names of the tables in this snapshot."""
        return list(self.contents["tables"])

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers committed with the data, such as a stream's last batch ID."""
        return self.contents["marks"]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        table = self._table(name)
        df = self._read_folders(name, self.folders(name, partitions), table["schema"])
        return self.spark.sql(table["view"], rows=df) if table.get("view") else df

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the data folders of a table or the given partitions, relative to the root."""
        partition_folders = self._table(name)["partitions"]
        selected = partition_folders if partitions is None else sorted(partitions)
        return [
            folder
            for partition in selected
            for folder in partition_folders.get(partition, [])
        ]

    def partitions(self, name: str) -> set[str]:
        """Return a table's existing partition values."""
        return set(self._table(name)["partitions"])

    def partitions_of(self, name: str, df: DataFrame) -> set[str]:
        """Return the table partitions that `df` maps to, at most one per calendar period."""
        if self._table(name)["partition_by"] is None:
            return set() if df.isEmpty() else {UNPARTITIONED_KEY}
        return {row[0] for row in df.select(self._label(name)).distinct().collect()}

    def rows_within(
        self, name: str, df: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Filter `df` to the rows that belong to the given partitions of a table."""
        return df.filter(self._label(name).isin(*partitions))

    def _table(self, name: str) -> dict:
        if name not in self.contents["tables"]:
            raise FileNotFoundError(f"No table {name} in the warehouse at {self.root}")
        return self.contents["tables"][name]

    def _label(self, name: str) -> Column:
        value = F.expr(self._table(name)["partition_by"] or repr(UNPARTITIONED_KEY))
        return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))

    def _read_folders(
        self, name: str, folders: Collection[str], schema: Schema
    ) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema))
        if self._table(name).get("partition_column"):
            reader = reader.option("basePath", f"{self.root}/data/{name}")
        else:
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            *schema
        )


class Transaction(Snapshot):
    """Uncommitted changes for the next version. Reads include the transaction's own writes."""

    def __init__(self, spark: SparkSession, root: str, contents: dict):
        super().__init__(spark, root, deepcopy(contents))
        self._written: list[files.RunScopedFolder] = []

    def create(self, *tables: Table) -> None:
        """Create any missing tables. Existing tables keep their data and definition."""
        for table in tables:
            self.contents["tables"].setdefault(table.name, table.definition())

    def redefine(self, table: Table) -> None:
        """Create a table, or rewrite it if its schema, partitioning or view has changed."""
        self.create(table)
        current = self._table(table.name)
        desired = table.definition()
        if any(
            current.get(key) != desired[key] for key in desired if key != "partitions"
        ):
            df = self.read(table.name)
            self.contents["tables"][table.name] = desired
            self.append(table.name, df)

    def append(
        self, name: str, df: DataFrame, audit: Sequence[str] = (), by_day: bool = False
    ) -> DataFrame:
        """Append `df`, matching columns by name, and return the rows as written.

        The `audit` columns are written and returned, but are not part of the table schema.
        Set `by_day` to skip the shuffle when the input is already partitioned by day, for example
        by `DayBucketPartitioner`.
        """
        table = self._table(name)
        schema = {**table["schema"], **select_fields(dict(df.dtypes), *audit)}
        target = files.RunScopedFolder(
            self.spark, f"{self.root}/data/{name}", "write=w"
        )
        self._written.append(target)
        typed = conform(df, schema)
        folder = f"data/{name}/{target.name}"
        if table["partition_by"] is None:
            typed.write.parquet(target.path, compression=COMPRESSION)
            new_folders = {UNPARTITIONED_KEY: folder}
        else:
            column = table.get("partition_column")
            if column is None:
                column, typed = "part", typed.withColumn("part", self._label(name))
            writer = (
                typed if by_day else _rebalance_partitions(typed, column)
            ).write.partitionBy(column)
            writer.parquet(target.path, compression=COMPRESSION)
            new_folders = {
                entry.partition("=")[2].replace(
                    _HIVE_DEFAULT_PARTITION, NULL_PARTITION
                ): f"{folder}/{entry}"
                for entry in files.list_folder(self.spark, target.path)
                if entry.startswith(f"{column}=")
            }
        for partition, new_folder in new_folders.items():
            table["partitions"].setdefault(partition, []).append(new_folder)
        return self._read_folders(name, new_folders.values(), schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        audit: Sequence[str] = (),
        by_day: bool = False,
    ) -> DataFrame:
        """Truncate a table, or only the given partitions, and then append `df`."""
        partition_folders = self._table(name)["partitions"]
        for partition in self.partitions(name) if partitions is None else partitions:
            partition_folders.pop(partition, None)
        return self.append(name, df, audit, by_day)

    def withdraw(self, name: str, folders: Collection[str]) -> None:
        """Remove `folders` from a table's manifest entry. Earlier versions can still read them."""
        partition_folders = self._table(name)["partitions"]
        removed = set(folders)
        for partition in list(partition_folders):
            partition_folders[partition] = [
                f for f in partition_folders[partition] if f not in removed
            ]
            if not partition_folders[partition]:
                del partition_folders[partition]

    def so_far(self) -> Snapshot:
        """Return a snapshot of the transaction's current state, unaffected by later writes."""
        return Snapshot(self.spark, self.root, deepcopy(self.contents))

    def merge(
        self, name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by `df`, applying `merge_fn` to existing and new rows."""
        affected_partitions = self.partitions_of(name, df)
        if affected_partitions:
            existing = self.read(name, affected_partitions).select(*df.columns)
            self.replace(name, merge_fn(existing.unionByName(df)), affected_partitions)

    def compact(self, name: str, max_folders: int = MAX_FOLDERS) -> None:
        """Compact the partitions that are fragmented across more than `max_folders` folders."""
        partition_folders = self._table(name)["partitions"]
        if fragmented := [
            p for p, folders in partition_folders.items() if len(folders) > max_folders
        ]:
            self.replace(name, self.read(name, fragmented), fragmented)

    def discard(self) -> None:
        """Delete the folders written by this transaction when it is rolled back."""
        for folder in self._written:
            folder.remove()


class Warehouse:
    """A folder of versioned tables on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        if not self._last_seen:
            names = files.list_folder(self.spark, f"{self.root}/_versions")
            versions = (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            self._last_seen = max(versions, default=0)
        while self._last_seen and files.exists(
            self.spark, self._file(self._last_seen + 1)
        ):
            self._last_seen += 1
        return self._last_seen

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._contents(self.version()))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        version = self.version()
        base_manifest = self._contents(version)
        txn = Transaction(self.spark, self.root, base_manifest)
        with ExitStack() as stack:
            try:
                yield txn
                stack.enter_context(publishing())
            except Exception:
                txn.discard()
                raise
            if txn.contents != base_manifest:
                files.create_text(
                    self.spark, self._file(version + 1), json.dumps(txn.contents)
                )

    def register_views(self) -> None:
        """Register each committed table as a temporary view of the same name."""
        snapshot = self.snapshot()
        for name in snapshot.table_names:
            snapshot.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference.

        These may be superseded, orphaned or part of a write that is still in progress.
        """
        snapshot = self.snapshot()
        referenced = {
            folder for name in snapshot.table_names for folder in snapshot.folders(name)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def list_children(folder: str) -> list[str]:
            names = files.list_folder(self.spark, f"{self.root}/{folder}")
            return [f"{folder}/{name}" for name in names if not name.startswith("_")]

        write_paths = [
            path for table in list_children("data") for path in list_children(table)
        ]
        folders = (
            folder
            for path in write_paths
            for folder in (
                list_children(path) if path in referenced_parents else [path]
            )
        )
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in referenced
        ]

    def _file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _contents(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._file(version)))
