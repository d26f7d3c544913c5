"""Ordered scans (running totals, counts, maxima, next/previous values) that scale.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one
task, and a window with no key puts the whole table in one task.  Here each key
is cut into *blocks* of the ordering (for example ``msg_offset div 65536`` or
the hour of an event time) and the scan runs in two levels:

1. inside each (key, block): an ordinary window function, in parallel;
2. across blocks of a key: the same aggregate over the per-block summaries,
   which hold one row per (key, block) and are tiny next to the input;

then each row combines its block's prefix with its own in-block value.  A hot
key spread over many blocks is spread over many tasks.  The block expression
must be non-decreasing in the ordering within each key.

Like any parallel prefix scan this takes two passes over the input (block
summaries, then propagation), so an input that is expensive to derive is
computed twice unless the caller materializes it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 1 << 16

_AGG = {"sum": F.sum, "count": F.count, "max": F.max}
# How per-block results combine across blocks.
_COMBINE = {"sum": "sum", "count": "sum", "max": "max"}


def offset_block(order_col: str, rows_per_block: int = 1 << 16) -> Column:
    """Block of a unique, increasing integer ordering column (at most ``rows_per_block`` rows)."""
    return F.floor(F.col(order_col) / F.lit(rows_per_block)).cast("long")


def time_block(ts_col: str, seconds: int = 3600) -> Column:
    """Block of an event-time ordering: fixed spans of ``seconds``."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


def _names(level: int) -> dict[str, str]:
    return {n: f"_{n}{level}" for n in ("key", "blk", "val", "in", "tot", "before")}


def _keyed(df: DataFrame, keys: Sequence[str], name: str) -> tuple[DataFrame, list[str]]:
    """Wrap the key columns in one struct column: structs compare NULL members as equal,
    so a plain equi-join matches NULL keys and keeps the window's partitioning."""
    if not keys:
        return df, []
    return df.withColumn(name, F.struct(*[F.col(k) for k in keys])), [name]


def _attach(df: DataFrame, blocks: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join per-block values back to the rows of each (key, block)."""
    return df.join(blocks, list(cols), "left")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
    levels: int = 2,
) -> DataFrame:
    """Add ``out``: the ``how`` ('sum', 'count' or 'max') of ``value`` over the rows of the
    same key at or before this one (before it when ``inclusive`` is False).

    'sum' and 'max' are NULL while no non-null value has been seen; 'count' counts
    non-null values and starts at 0.  ``levels`` = 2 scans the per-block
    summaries in blocks of their own, so no task holds more than about
    ``FANOUT`` block summaries whatever the table size.
    """
    return running_all(df, keys, order, block, {out: (value, how)}, inclusive, levels)


def running_all(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: dict[str, tuple[Column, str]],
    inclusive: bool = True,
    levels: int = 2,
    _level: int = 0,
) -> DataFrame:
    """As :func:`running`, for several columns ``{out: (value, how)}`` in one scan."""
    for _, how in values.values():
        if how not in _AGG:
            raise ValueError(f"unknown running aggregate {how!r}")
    n = _names(_level)
    names = {out: {k: f"{n[k]}_{i}" for k in ("val", "in", "tot", "before")} for i, out in enumerate(values)}
    staged, keys = _keyed(df, list(keys), n["key"])
    staged = staged.select("*", block.alias(n["blk"]), *[value.alias(names[out]["val"]) for out, (value, _) in values.items()])
    end = Window.currentRow if inclusive else -1
    part = Window.partitionBy(*keys, n["blk"]).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = staged.select("*", *[_AGG[how](names[out]["val"]).over(part).alias(names[out]["in"]) for out, (_, how) in values.items()])
    # summed up before the shuffle, so only one row per block moves
    per_block = staged.groupBy(*keys, n["blk"]).agg(*[_AGG[how](names[out]["val"]).alias(names[out]["tot"]) for out, (_, how) in values.items()])
    if levels > 1:
        prefix = running_all(
            per_block, keys, [n["blk"]], F.floor(F.col(n["blk"]) / F.lit(FANOUT)).cast("long"),
            {names[out]["before"]: (F.col(names[out]["tot"]), _COMBINE[how]) for out, (_, how) in values.items()},
            inclusive=False, levels=levels - 1, _level=_level + 1)
    else:
        w_blk = Window.partitionBy(*keys).orderBy(n["blk"]).rowsBetween(Window.unboundedPreceding, -1)
        prefix = per_block.select("*", *[
            _AGG[_COMBINE[how]](names[out]["tot"]).over(w_blk).alias(names[out]["before"]) for out, (_, how) in values.items()])
    joined = _attach(scanned, prefix.select(*keys, n["blk"], *[names[out]["before"] for out in values]), [*keys, n["blk"]])
    results = {}
    for out, (_, how) in values.items():
        before, inside = F.col(names[out]["before"]), F.col(names[out]["in"])
        if how == "max":
            results[out] = F.greatest(before, inside)
        else:
            total = F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
            results[out] = total if how == "count" else F.when(before.isNotNull() | inside.isNotNull(), total)
    helpers = [names[out][k] for out in values for k in ("val", "in", "before")]
    return joined.withColumns(results).drop(*keys, n["blk"], *helpers)


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    direction: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the next ('next') or previous ('previous') row of the same key.

    ``order`` must be a total order within each key (break ties with a unique id).
    """
    if direction not in ("next", "previous"):
        raise ValueError(f"unknown direction {direction!r}")
    n = _names(9)
    staged, keys = _keyed(df, list(keys), n["key"])
    staged = staged.withColumn(n["blk"], block).withColumn(n["val"], value)
    part = Window.partitionBy(*keys, n["blk"]).orderBy(*order)
    full = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if direction == "next":
        in_block, is_edge = F.lead(n["val"]).over(part), F.lead(F.lit(1)).over(part).isNull()
        edge_val = F.first(n["val"]).over(full)
    else:
        in_block, is_edge = F.lag(n["val"]).over(part), F.lag(F.lit(1)).over(part).isNull()
        edge_val = F.last(n["val"]).over(full)
    scanned = staged.select("*", in_block.alias(n["in"]), is_edge.alias("_edge_row"), edge_val.alias(n["tot"]))
    per_block = scanned.groupBy(*keys, n["blk"]).agg(F.first(n["tot"]).alias(n["tot"]))
    w_blk = Window.partitionBy(*keys).orderBy(n["blk"])
    across = (F.lead if direction == "next" else F.lag)(n["tot"]).over(w_blk)
    links = per_block.select(*keys, n["blk"], across.alias(n["before"]))
    joined = _attach(scanned, links, [*keys, n["blk"]])
    result = F.when(F.col("_edge_row"), F.col(n["before"])).otherwise(F.col(n["in"]))
    return joined.withColumn(out, result).drop(*keys, n["blk"], n["val"], n["in"], n["tot"], n["before"], "_edge_row")


def least_within(df: DataFrame, keys: Sequence[str], time: str, span: int, value: str, out: str, spans_per_block: int = 64) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same key that are later by at most ``span``.

    ``time`` is a whole number.  A key's rows are cut into blocks of time; those near the beginning of a block
    are copied to the one before, which then has all it needs.
    """
    length = F.lit(span * spans_per_block)
    block = F.floor(F.col(time) / length).cast("long")
    near = F.col(time) - block * length <= span
    own = F.array(F.struct(block.alias("blk"), F.lit(True).alias("own")))
    copied = F.array(F.struct((block - 1).alias("blk"), F.lit(False).alias("own")))
    placed = df.select("*", F.explode(F.when(near, F.concat(own, copied)).otherwise(own)).alias("_at"))
    later = Window.partitionBy(*keys, "_at.blk").orderBy(time).rangeBetween(1, span)
    return placed.withColumn(out, F.min(value).over(later)).where("_at.own").drop("_at")
