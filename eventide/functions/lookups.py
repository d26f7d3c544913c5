"""Small fixed lookups expressed as array indexing, so no join or Python is needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province names for province ids 0 to 6, in id order.
PROVINCES = ["Beijing", "Shanghai", "Hangzhou", "Shenzhen", "Jiangxi", "Chongqing", "Xizang"]


def province_name(province_id: Column) -> Column:
    """Name of a zero-based province id; NULL for NULL or any id outside 0-6."""
    names = F.array(*[F.lit(n) for n in PROVINCES])
    return F.when(province_id.between(0, len(PROVINCES) - 1), F.get(names, province_id.cast("int")))


def province_name_py(province_id):
    """The same mapping for plain Python values, for user functions and tests."""
    if province_id is None:
        return None
    i = int(province_id)
    return PROVINCES[i] if 0 <= i < len(PROVINCES) else None
