"""String column expressions: Python-style slices and literal-separator splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bound(b: Column, length: Column) -> Column:
    """A Python slice bound resolved against ``length``: negatives count from the end, then clamp."""
    resolved = F.when(b < 0, b + length).otherwise(b)
    return F.least(F.greatest(resolved, F.lit(0)), length)


def py_slice(s: Column, begin, end) -> Column:
    """``s[begin:end]`` with Python semantics over code points; NULL stays NULL."""
    begin = begin if isinstance(begin, Column) else F.lit(begin)
    end = end if isinstance(end, Column) else F.lit(end)
    n = F.char_length(s)
    b = _bound(begin, n)
    e = _bound(end, n)
    return F.when(s.isNotNull(), F.substring(s, b + 1, F.greatest(e - b, F.lit(0))))


def py_slice_value(s, begin=0, end=None):
    """The same slice for plain Python values (user-function examples and tests)."""
    if s is None:
        return None
    return s[begin:end]


def split_literal(s: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty tokens (including trailing ones)."""
    return F.split(s, r"\Q" + sep + r"\E", -1)


def first_two(s: Column, sep: str) -> Column:
    """Array holding one struct (c1, c2) of the first two tokens, or empty when fewer than two."""
    parts = split_literal(s, sep)
    pair = F.struct(F.get(parts, 0).alias("c1"), F.get(parts, 1).alias("c2"))
    return F.when(s.isNotNull() & (F.size(parts) >= 2), F.array(pair)).otherwise(
        F.array().cast("array<struct<c1:string,c2:string>>")
    )
