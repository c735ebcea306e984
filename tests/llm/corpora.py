"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import executed_plan, make_df

DOCS = {"doc_id": "bigint", "text": "string"}
DOCUMENTS = {**DOCS, "lang": "string", "source": "string", "n_chars": "bigint"}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK = {"item_id": "bigint", "text": "string"}

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "lot",
    "rest",
    "node",
    "label",
    "group",
    "found",
    "earlier",
    "scores",
    "chances",
    "labels",
    "labelled_id",
    "identity",
    "winner",
    "copy",
    "bytes",
    "_input0",
    "a.b",
    "odd `name`",
)


def table(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def random_text(seed: int | str, n_words: int) -> str:
    """Generate random six-letter words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bdfgklmnaeiou", k=6)) for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", executed_plan(df))


def sql_result(statement: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))
