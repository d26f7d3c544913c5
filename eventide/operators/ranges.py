"""Lookup of a point in non-overlapping [lo, hi] ranges (IP ranges to regions).

A pure range condition makes Spark fall back to a nested-loop join.  Each
range is listed under every fixed-width bucket of the key space it touches
(``key >> bucket_bits``), so the lookup becomes an equi-join on the bucket plus
a BETWEEN check.  The bucketed range table is broadcast only when its size,
measured up front (rows times the fixed width plus the payload text), is under
``broadcast_max_bytes``; otherwise both sides shuffle on the bucket and
adaptive execution splits hot buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20


def bucketed(ranges: DataFrame, lo: str, hi: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it overlaps); inverted ranges (lo > hi) cover nothing."""
    first = F.shiftright(F.col(lo), bucket_bits)
    last = F.shiftright(F.col(hi), bucket_bits)
    return ranges.filter(F.col(lo) <= F.col(hi)).withColumn("_bucket", F.explode(F.sequence(first, last)))


def table_bytes(df: DataFrame, text_cols: Sequence[str], fixed_width: int = 32) -> int:
    """Approximate in-memory size: per row a fixed width plus the UTF-8 length of the text columns."""
    width = F.lit(fixed_width)
    for c in text_cols:
        width = width + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
    return int(df.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0])


def fits_broadcast(
    ranges: DataFrame,
    lo: str,
    hi: str,
    payload: Sequence[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> bool:
    """Whether the bucketed range table is small enough to broadcast (measured, not estimated)."""
    right = bucketed(ranges.select(lo, hi, *payload), lo, hi, bucket_bits)
    return table_bytes(right, payload) <= broadcast_max_bytes


def lookup(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    payload: Sequence[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join each point to the range containing it, adding the ``payload`` columns (NULL if none).

    ``broadcast`` passes a decision already taken with :func:`fits_broadcast`.
    """
    right = bucketed(ranges.select(lo, hi, *payload), lo, hi, bucket_bits)
    right = right.select(
        F.col("_bucket").alias("_r_bucket"), F.col(lo).alias("_r_lo"), F.col(hi).alias("_r_hi"), *payload
    )
    if broadcast is None:
        broadcast = table_bytes(right, payload) <= broadcast_max_bytes
    if broadcast:
        right = F.broadcast(right)
    left = points.withColumn("_bucket", F.shiftright(F.col(point_col), bucket_bits))
    cond = (
        (left["_bucket"] == right["_r_bucket"])
        & (left[point_col] >= right["_r_lo"])
        & (left[point_col] <= right["_r_hi"])
    )
    return left.join(right, cond, "left").drop("_bucket", "_r_bucket", "_r_lo", "_r_hi")
