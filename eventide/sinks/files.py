"""File writers that read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Delimited text, replacing earlier output.

    Fields holding the separator, a quote or a line break are double-quoted
    with quotes doubled; NULL is an empty unquoted field and the empty string
    is ``""``; leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(df: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write the ``line`` column as text files, one line per row ending in '\\n'.

    With ``order_col`` the files hold the lines in that order (range-partitioned,
    then sorted within each file), so reading the files in name order gives
    the lines in order.
    """
    out = df
    if order_col is not None:
        out = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    out.select(F.col("line")).write.mode("overwrite").option("lineSep", "\n").text(path)


def append_new(rows: DataFrame, path: str, key: str, day: str) -> None:
    """Append to the Parquet table at ``path``, partitioned by ``day``, the rows whose ``key`` it lacks.

    Loading the same rows again adds nothing.  Of the stored table only the keys of the days that
    ``rows`` spans are read.
    """
    spark = rows.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        span = rows.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
        stored = spark.read.schema(rows.schema).parquet(path)
        stored = stored.where(F.col(day).isNull() | F.col(day).between(F.lit(span["first"]), F.lit(span["last"])))
        known = stored.select(F.struct(key).alias("_key"))
        rows = rows.withColumn("_key", F.struct(key)).join(known, "_key", "left_anti").drop("_key")
    rows.write.mode("append").partitionBy(day).parquet(path)
