"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class AliasedInput:
    """An input DataFrame whose columns are aliased to avoid collisions with temporary columns."""

    def __init__(self, table: DataFrame):
        self.names = table.columns
        self.aliases = [f"_input{index}" for index in range(len(self.names))]
        self.rows = table.toDF(*self.aliases)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias(name))

    def alias(self, name: str) -> str:
        """Return an input column's alias in `rows`, matching its name case-insensitively."""
        for original_name, alias in zip(self.names, self.aliases):
            if original_name.lower() == name.lower():
                return alias
        raise KeyError(f"There is no column {name!r} among {self.names}")

    def restore(self, rows: DataFrame, /, *names: str, **values: Column) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns.

        A result column with the same name as an input column replaces it at the same position.
        """
        results = {name: F.col(name) for name in names} | values
        remaining_results = {
            name.lower(): value.alias(name) for name, value in results.items()
        }
        columns = [
            remaining_results.pop(name.lower(), F.col(alias).alias(name))
            for name, alias in zip(self.names, self.aliases)
        ]
        return rows.select(*columns, *remaining_results.values())


def row_key(row_id: Column, content: Column) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return F.struct(row_id.alias("id"), F.xxhash64(content).alias("content"))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def byte_count(text: Column) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def spread(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the given columns to a deterministic bucket in `[0, n_buckets)`."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
