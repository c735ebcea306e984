"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import Schema, to_ddl
from tripyard.sources.tables import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def write_parquet(path: Path, schema: Schema, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet; tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    for name, content in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data folder and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            # Parquet statistics omit NaN, so without can_have_nan DuckDB assumes there are no NaNs.
            table = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {table}")
        result = connection.sql(statement)
        dtypes = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows match in any order. Floats use a tolerance because sums are order-dependent."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def for_each_folder(check: Callable[[str], None], data_dirs: Sequence[str]) -> None:
    """Run a check on each data folder concurrently, since small Spark jobs are latency-bound."""
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        futures = {folder: pool.submit(check, folder) for folder in data_dirs}
    for folder, future in futures.items():
        if error := future.exception():
            error.add_note(f"with the tables in {folder}")
            raise error


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (2, 0)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.10g}"))
        return (0, value)

    return tuple(map(value_sort_key, row))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
