"""Sums of whole numbers that neither fail nor wrap around."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(value: Column | str) -> Column:
    """A BIGINT in a type whose sums have room for any number of rows."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def bigint(total: Column) -> Column:
    """A total as BIGINT; NULL when it is out of range."""
    return total.try_cast("bigint")


def as_double(exact_total: Column, approximate: Column) -> Column:
    """An exact total as DOUBLE, or the approximate one where the exact one outgrew 38 digits (NULL)."""
    return F.coalesce(exact_total.cast("double"), approximate)
