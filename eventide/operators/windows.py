"""Sliding event-time windows with a per-message watermark, in batch.

The watermark a message sees is the largest event time among messages that
arrived before it (lower offset), minus an allowed delay.  A message joins each
of its windows whose end is still after that watermark; windows that closed
before it arrived drop it.  This is the result a continuous job with that
watermark gives when it handles one message at a time, computed over a whole
table with an ordered scan instead of one long-lived task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

MICROS = 1_000_000


def with_watermark(
    df: DataFrame,
    order_col: str,
    time_col: str,
    delay_seconds: int = 0,
    out: str = "watermark",
    rows_per_block: int = 1 << 16,
    earlier: int | None = None,
) -> DataFrame:
    """Add ``out``: max(time_col) over rows with a lower ``order_col``, minus the delay (NULL for none).

    ``earlier`` is the latest time, in microseconds, of rows that came before all of these.
    """
    scanned = ordered.running(
        df, [], [order_col], ordered.offset_block(order_col, rows_per_block),
        F.col(time_col), "max", "_wm_max", inclusive=False,
    )
    if earlier is not None:
        scanned = scanned.withColumn("_wm_max", F.greatest("_wm_max", F.timestamp_micros(F.lit(earlier))))
    if delay_seconds:
        scanned = scanned.withColumn("_wm_max", F.col("_wm_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
    return scanned.withColumnRenamed("_wm_max", out)


def sliding_windows(
    df: DataFrame,
    time_col: str,
    size_seconds: int = 900,
    slide_seconds: int = 300,
    watermark_col: str | None = None,
) -> DataFrame:
    """One row per (row, window containing its time): adds window_start, window_end.

    Windows are [s, s + size) with s a multiple of the slide (epoch-aligned).  When
    ``watermark_col`` is given, windows whose end is at or before the row's
    watermark are left out.
    """
    n = -(-size_seconds // slide_seconds)
    t = F.unix_micros(F.col(time_col))
    first = F.floor(t / F.lit(slide_seconds * MICROS)) * F.lit(slide_seconds * MICROS)
    exploded = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    start_us = first - F.col("_k") * F.lit(slide_seconds * MICROS)
    exploded = exploded.withColumn("window_start", F.timestamp_micros(start_us)).withColumn(
        "window_end", F.timestamp_micros(start_us + F.lit(size_seconds * MICROS))
    )
    exploded = exploded.filter(F.col("window_end") > F.col(time_col))
    if watermark_col is not None:
        exploded = exploded.filter(F.col(watermark_col).isNull() | (F.col("window_end") > F.col(watermark_col)))
    return exploded.drop("_k")


def windows_closed(time_col: Column, watermark: Column, size_seconds: int = 900, slide_seconds: int = 300) -> Column:
    """How many of a row's sliding windows had already closed (end <= watermark)."""
    n = -(-size_seconds // slide_seconds)
    t = F.unix_micros(time_col)
    first = F.floor(t / F.lit(slide_seconds * MICROS)) * F.lit(slide_seconds * MICROS)
    w = F.unix_micros(watermark)
    total = None
    for k in range(n):
        end = first - F.lit(k * slide_seconds * MICROS) + F.lit(size_seconds * MICROS)
        contains = end > t
        closed = F.when(contains & w.isNotNull() & (end <= w), 1).otherwise(0)
        total = closed if total is None else total + closed
    return total.cast("int")


def with_panes(df: DataFrame, time_col: str, size_seconds: int = 900, slide_seconds: int = 300, watermark_col: str | None = None) -> DataFrame:
    """Add ``pane``, the slide-long span that holds a row's time, and ``missed``, how many of its windows had closed.

    Rows of one pane that missed equally many windows share all the others.  So they can be summed up once, and
    :func:`windows_of_panes` puts the sums into windows.  The size has to be a multiple of the slide.
    """
    if size_seconds % slide_seconds:
        raise ValueError("windows are made of whole panes only")
    slide = slide_seconds * MICROS
    pane = F.timestamp_micros(F.floor(F.unix_micros(time_col) / slide) * slide)
    missed = F.lit(0) if watermark_col is None else windows_closed(F.col(time_col), F.col(watermark_col), size_seconds, slide_seconds)
    return df.select("*", pane.alias("pane"), missed.alias("missed")).where(F.col("missed") < size_seconds // slide_seconds)


def windows_of_panes(sums: DataFrame, size_seconds: int = 900, slide_seconds: int = 300) -> DataFrame:
    """One row per sum and window that it counts for: window_start and window_end in place of pane and missed."""
    last = F.lit(size_seconds // slide_seconds - 1) - F.col("missed")  # the earliest windows close first
    placed = sums.withColumn("_k", F.explode(F.sequence(F.lit(0), last)))
    start = F.unix_micros("pane") - F.col("_k") * F.lit(slide_seconds * MICROS)
    return placed.withColumns({"window_start": F.timestamp_micros(start),
                               "window_end": F.timestamp_micros(start + F.lit(size_seconds * MICROS))}).drop("_k", "pane", "missed")
