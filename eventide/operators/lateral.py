"""Lateral joins: pair each row with the rows a table-valued expression yields for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lateral(df: DataFrame, rows: Column, outer: bool = False) -> DataFrame:
    """Each input row joined to each struct of the array ``rows``.

    With ``outer`` a row whose array is empty or NULL is kept once, padded with NULLs.
    """
    return df.select("*", (F.inline_outer if outer else F.inline)(rows))
