"""What changed in a keyed table, as rows that subscribers can apply to their copy.

Each change has an ``op``: ``+I`` puts a new row in, ``-U`` takes the old version of a row out and ``+U``
puts the new one in, ``-D`` takes a row out for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps(old: Column, new: Column) -> Column:
    """The changes from one version of a row to the next, as ``array<struct<op, row>>``; null stands for no row."""
    def change(op: str, row: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(op).alias("op"), row.alias("row")))

    differ = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)
    return F.array_compact(F.array(
        change("+I", new, old.isNull() & new.isNotNull()), change("-D", old, new.isNull() & old.isNotNull()),
        change("-U", old, differ), change("+U", new, differ)))


def between(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Changes from ``before`` to ``after``, two versions of a table with one row per key: ``op`` and its columns.

    Null keys are equal to each other.  Rows that stayed as they were give none.
    """
    columns = after.columns

    def version(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys).alias("_key"), F.struct(*columns).alias(name))

    both = version(before, "_old").join(version(after, "_new"), "_key", "full")
    return both.select(F.explode(steps(F.col("_old"), F.col("_new"))).alias("_change")).select("_change.op", "_change.row.*")


def apply(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` after ``changes`` that lead on from it, in any order and of any number of steps.

    Versions that came and went again cancel out.
    """
    columns = table.columns
    signed = changes.select(*columns, F.when(F.col("op").startswith("+"), 1).otherwise(-1).alias("_n"))
    rows = table.withColumn("_n", F.lit(1)).unionByName(signed)
    return rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0").drop("_n")
