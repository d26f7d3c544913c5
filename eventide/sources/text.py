"""Plain-text and delimited-file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Only an empty unquoted field is NULL: the reader's null marker is a character
# that does not occur in text, so a quoted empty field stays the empty string.
NULL_MARKER = "\u0000"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole lines of text files as one ``line`` column; no field splitting, commas and quotes kept."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
                   line_breaks: bool = True) -> DataFrame:
    """Headerless delimited files read with a declared schema (no inference).

    Fields may be double-quoted, a doubled quote standing for one; an empty
    unquoted field is NULL and ``""`` is the empty string; spaces are kept.
    Quoted fields may hold line breaks, so each file is read by one task; with ``line_breaks``
    False they may not, and large files are split among tasks.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
