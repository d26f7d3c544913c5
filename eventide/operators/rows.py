"""Row selection after expensive per-row derivations, and spreading narrow inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    A plain ``filter`` on columns derived from an expensive expression (a
    parsed JSON document, a large regular expression) is pushed by the
    optimizer below the projection that derives them, and the shared
    expression is then evaluated once per reference in the predicate.  Emitting
    each row as a zero-or-one element array keeps the predicate above the
    projection, so the derivation runs once per row.  Columns pass beside the
    generator untouched, so unused ones are still pruned down to the scan.
    """
    marker = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast(ArrayType(BooleanType())))
    return df.select("*", F.explode(marker).alias("_keep")).drop("_keep")


def refuse(df: DataFrame, what: str) -> DataFrame:
    """``df`` without its ``reason``; the query fails on a row that has one, naming its ``msg_offset``.

    The failure happens inside the tasks, so a writer that consumes this DataFrame aborts its job
    and commits no output.
    """
    message = F.concat(F.lit(f"malformed {what} at msg_offset "), F.coalesce(F.col("msg_offset").cast("string"), F.lit("null")),
                       F.lit(": "), F.col("reason"))
    return keep(df, F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))).drop("reason")


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a batch input that has fewer partitions than the cluster has cores.

    Large inputs arrive in many splits and are returned unchanged; a small
    table stored as one row group would otherwise be parsed by a single task.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
