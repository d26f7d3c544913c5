import pytest
from helpers import rows
from pyspark.sql import functions as F

from eventide.functions.ip import ipv4_to_long
from eventide.operators import ranges as R


def test_address_rules(spark):
    df = spark.createDataFrame([(s,) for s in ["010.001.002.003", "300.1.1.1", " 10.1.1.1", "10.1.1", "::1", "255.255.255.255"]], "s string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("s"))).collect()]
    assert got == [(10 << 24) + (1 << 16) + (2 << 8) + 3, None, None, None, None, (1 << 32) - 1]


def test_range_lookup_without_broadcast(spark):
    pts = spark.createDataFrame([(5,), (70000,), (200000,), (None,)], "p long")
    rng = spark.createDataFrame([(0, 10, "a"), (65536, 131071, "b"), (131072, 140000, "c")], "lo long, hi long, region string")
    got = rows(R.lookup(pts, "p", rng, "lo", "hi", ["region"], broadcast_max_bytes=0).select("p", "region"))
    assert got == [(5, "a"), (70000, "b"), (200000, None), (None, None)]


def _dotted(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))
