"""Materialize intermediate tables on shared cluster storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripyard.files import RunScopedFolder

_active_scope: ContextVar[list[RunScopedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory, removed when the enclosing `scratch_scope` or application ends."""
    folder = RunScopedFolder(spark, get_checkpoint_dir(spark), f"tripyard-{label}-")
    folder.create_until_exit()
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created inside the block on exit.

    Intended for jobs that persist their results elsewhere. Prevents long-running streams from
    accumulating intermediate tables.
    """
    folders: list[RunScopedFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, **options: object) -> DataFrame:
    """Compute `df` once, write it to a scratch directory and read it back.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for join planning. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a table that grows with the input and hint a sort-merge join to avoid broadcast.

    Spark chooses broadcast joins by file size, but a few megabytes of Parquet can expand to
    hundreds in memory when the broadcast is built. The hint applies to the table's next join.
    """
    return materialize(df).hint("merge")
