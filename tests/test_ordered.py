"""Ordered scans against a brute-force computation, with block and fan-out sizes small
enough that every level of the block hierarchy holds many entries."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import ordered


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        key = rnd.choice(["a", "b", None, "c"])
        val = rnd.choice([None, rnd.randint(-50, 50)])
        rows.append((i * 3 + rnd.randint(0, 2), key, val))
    return rows, spark.createDataFrame(rows, "o long, k string, v long")


def brute(rows, how, inclusive):
    out = {}
    for o, k, v in rows:
        prior = [r[2] for r in rows if r[1] == k and (r[0] < o or (inclusive and r[0] == o)) and r[2] is not None]
        if how == "sum":
            out[o] = sum(prior) if prior else None
        elif how == "count":
            out[o] = len(prior)
        else:
            out[o] = max(prior) if prior else None
    return out


@pytest.mark.parametrize("how", ["sum", "count", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("levels", [1, 2])
def test_running_matches_brute_force(spark, data, monkeypatch, how, inclusive, levels):
    rows, df = data
    monkeypatch.setattr(ordered, "FANOUT", 3)
    out = ordered.running(df, ["k"], ["o"], F.floor(F.col("o") / 10).cast("long"), F.col("v"), how, "r",
                          inclusive=inclusive, levels=levels)
    got = {r["o"]: r["r"] for r in out.collect()}
    assert got == brute(rows, how, inclusive)


def test_running_without_keys(spark, data, monkeypatch):
    rows, df = data
    monkeypatch.setattr(ordered, "FANOUT", 2)
    out = ordered.running(df, [], ["o"], F.floor(F.col("o") / 7).cast("long"), F.col("v"), "max", "r", inclusive=False)
    want = {}
    for o, _, _ in rows:
        prior = [r[2] for r in rows if r[0] < o and r[2] is not None]
        want[o] = max(prior) if prior else None
    assert {r["o"]: r["r"] for r in out.collect()} == want


@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbour_matches_brute_force(spark, data, direction):
    rows, df = data
    out = ordered.neighbour(df, ["k"], ["o"], F.floor(F.col("o") / 10).cast("long"), F.col("o"), direction, "n")
    got = {r["o"]: r["n"] for r in out.collect()}
    want = {}
    for o, k, _ in rows:
        same = sorted(r[0] for r in rows if r[1] == k)
        i = same.index(o)
        j = i + 1 if direction == "next" else i - 1
        want[o] = same[j] if 0 <= j < len(same) else None
    assert got == want
