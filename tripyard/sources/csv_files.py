"""Read and write CSV that is compatible with other tools and round-trips losslessly.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as a pair of quotes.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import files
from tripyard.schemas import Schema, conform, to_ddl

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers to `folder`, overwriting any existing contents.

    Values are cast to strings, so a timestamp is `2024-03-04 07:05:00` plus any fractional seconds.
    """
    string_df = rows.select(*(F.col(name).cast("string") for name in rows.columns))
    files.replace_folder(
        rows.sparkSession, folder, string_df.write.options(**CSV_OPTIONS).csv
    )


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read CSV files written by `write_csv` and cast the columns to `schema`."""
    # Spark reads an empty field as `nullValue`. The default would also match empty strings, so
    # use a random sentinel.
    string_df = spark.read.options(**CSV_OPTIONS).csv(
        folder,
        to_ddl(dict.fromkeys(schema, "string")),
        multiLine=True,
        nullValue=uuid4().hex,
    )
    return conform(string_df, schema)
