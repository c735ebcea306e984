"""Read and write tables as aligned, human-readable text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum widths, looked up by column name and then by type. Longer values are never truncated.
COLUMN_WIDTHS = {"trip_id": 64, "string": 20, "double": 22}
DEFAULT_WIDTH = 12

# Each line is written as a single-field CSV record so that every part file gets a header.
_TEXT_WRITE_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "extension": "txt",
}


def write_text_table(df: DataFrame, folder: str) -> None:
    """Write text files with a header and one line per row to a new folder, preserving row order."""
    widths = (
        max(
            len(name),
            COLUMN_WIDTHS.get(name) or COLUMN_WIDTHS.get(dtype, DEFAULT_WIDTH),
        )
        for name, dtype in df.dtypes
    )
    row_format = "".join(f"| %-{width}s " for width in widths) + "|"
    line = F.format_string(row_format, *map(_format_cell, df.columns))
    df.select(line.alias(row_format % tuple(df.columns))).write.options(
        **_TEXT_WRITE_OPTIONS
    ).csv(folder)


def read_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by `write_text_table`, skipping the headers."""
    return spark.read.options(**_TEXT_WRITE_OPTIONS).csv(folder, "line string")


def _format_cell(name: str) -> Column:
    """Format a value as text, replacing line breaks and other control characters with spaces."""
    text = F.regexp_replace(F.col(name).cast("string"), r"\p{Cntrl}", " ")
    return F.coalesce(text, F.lit("NULL"))
