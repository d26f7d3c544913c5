"""Per-group top-k.

``row_number() <= k`` over a window is planned by Spark as a WindowGroupLimit
that keeps only k rows per group on each partition before the shuffle, so a
group holding a third of the table costs k rows of shuffle per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_values(df: DataFrame, keys: Sequence[str], value: str, k: int = 2, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest non-null values per group, ties kept as separate rows.

    A group whose values are all NULL yields one row with a NULL value.
    """
    ranked = top_k(df.select(*keys, value), keys, [F.col(value).desc_nulls_last()], k, rank_col)
    return ranked.filter((F.col(rank_col) == 1) | F.col(value).isNotNull())


def top_values_padded(df: DataFrame, keys: Sequence[str], value: str, k: int = 2, rank_col: str = "rank") -> DataFrame:
    """Always ``k`` rows per group, ranks 1..k, the missing ones holding NULL."""
    ranked = top_k(df.select(*keys, value), keys, [F.col(value).desc_nulls_last()], k, rank_col)
    slots = ranked.groupBy(*keys).agg(
        F.array(*[F.max(F.when(F.col(rank_col) == i + 1, F.col(value))) for i in range(k)]).alias("_slots")
    )
    return slots.select(
        *keys, F.posexplode("_slots").alias("_pos", value)
    ).select(*keys, (F.col("_pos") + 1).cast("int").alias(rank_col), value)
