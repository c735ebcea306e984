"""File utilities built on the Hadoop FileSystem that Spark resolves for each path."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tripyard.time_limit import publishing

# Spark error classes for missing and corrupt files.
_READ_FAILURES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


def is_read_failure(error: Exception) -> bool:
    """Return whether a Spark error was caused by a missing, corrupt or inaccessible file."""
    return any(error_class in str(error) for error_class in _READ_FAILURES)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host and no trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path) or not fs.rename(
        _resolve(spark, source)[1], destination_path
    ):
        raise FileExistsError(destination)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Never overwrites an existing file."""
    staging_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


@contextmanager
def drafting(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder and move its contents into `parent` if the block succeeds.

    Replaced entries are backed up under `_replaced`, since the library may not own them. If the
    block raises, the staging folder is deleted and `parent` is left unchanged.
    """
    staging_dir = RunScopedFolder(spark, parent, "_draft-")
    backup_dir = f"{parent}/_replaced/{uuid4().hex}"
    try:
        yield staging_dir.path
        with publishing():
            for name in list_folder(spark, staging_dir.path):
                if exists(spark, f"{parent}/{name}"):
                    make_folder(spark, backup_dir)
                    rename(spark, f"{parent}/{name}", f"{backup_dir}/{name}")
                rename(spark, f"{staging_dir.path}/{name}", f"{parent}/{name}")
    finally:
        staging_dir.remove()


def replace_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Populate `folder` using `write`, replacing existing contents only after it succeeds."""
    if not exists(spark, folder):
        write(folder)
        return
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    with drafting(spark, parent) as staging_dir:
        write(f"{staging_dir}/{name}")


class RunScopedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _resolve(spark, self.path)

    def create_until_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)
