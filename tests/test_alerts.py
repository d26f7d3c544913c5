"""Idle alerts with withdrawals."""

import datetime as dt
import random

import pytest
from helpers import assert_same, rows
from pyspark.sql import functions as F

from eventide.plans import alerts, users
from eventide.streaming.state import output
from test_streams import forget_last_commit

START = dt.datetime(2024, 3, 4, 9)
SCHEMA = "action_id long, ts string, name string, is_delete int"


def table(spark, actions):
    return spark.createDataFrame([(i, str(START + dt.timedelta(seconds=s)), name, 0) for i, name, s in actions], SCHEMA)


def expected(actions, gap=60):
    """One arrival after the other, looking at all alerts each time: (name, second, change, cause)."""
    out, seen, announced, refuted = [], [], set(), set()
    for i, name, s in actions:
        seen.append((name, s))
        for who, t in sorted(set(seen)):
            if (who, t) in refuted:
                continue
            if any(n == who and t < other <= t + gap for n, other in seen):
                refuted.add((who, t))
                if (who, t) in announced:
                    out.append((who, t + gap, -1, i))
            elif (who, t) not in announced and any(other > t + gap for _, other in seen):
                announced.add((who, t))
                out.append((who, t + gap, 1, i))
    out += [(who, t + gap, 1, None) for who, t in set(seen) - announced - refuted]
    return sorted(out, key=str)


def seconds(found):
    return sorted(((r.name, int((r.fire_time - START).total_seconds()), r.change, r.cause) for r in found.collect()), key=str)


def streamed(spark, folder, parts, repeat=False):
    source, out, state, check = (f"{folder}/{n}" for n in ("in", "out", "state", "check"))
    for part in parts:
        table(spark, part).coalesce(1).write.mode("append").parquet(source)
        alerts.run_idle_alerts(spark, source, out, state, check, max_files_per_trigger=1)
    if repeat:
        forget_last_commit(check)
        alerts.run_idle_alerts(spark, source, out, state, check)
    return output(spark, out).unionByName(alerts.pending_alerts(spark, state))


def made_up(seed, count=60):
    random.seed(seed)
    return [(i, random.choice("abc"), max(0, 4 * i + random.choice([0, 0, 30, 90, -50, -70, -200]))) for i in range(count)]


def test_example_and_random_arrivals_at_once(spark):
    actions = [(1, "a", 0), (2, "a", 100), (3, "a", 30)]
    assert expected(actions) == sorted([("a", 60, 1, 2), ("a", 60, -1, 3), ("a", 90, 1, 3), ("a", 160, 1, None)], key=str)
    for seed in range(4):
        actions = made_up(seed, 120)
        rows_ = table(spark, actions).select("name", F.unix_micros(F.col("ts").cast("timestamp")).alias("t"), F.col("action_id").alias("first"))
        got = alerts.alert_changes(rows_.groupBy("name", "t").agg(F.min("first").alias("first")))
        assert seconds(got) == [r for r in expected(actions) if r[3] is not None]


@pytest.mark.parametrize("cuts", [[], [7, 20, 21, 50]])
def test_stream_of_late_actions(spark, tmp_path, cuts):
    actions = made_up(11)
    parts = [actions[a:b] for a, b in zip([0, *cuts], [*cuts, len(actions)])]
    assert seconds(streamed(spark, tmp_path, parts, repeat=bool(cuts))) == expected(actions)


def test_alerts_add_up_to_idle_counts(spark, sf001):
    left = alerts.user_idle_alerts_query(spark, sf001).groupBy("name", "fire_time").agg(F.sum("change").alias("n"))
    assert {r.n for r in left.select("n").distinct().collect()} <= {0, 1}
    assert rows(left.where("n = 1").select("name", "fire_time")) == rows(users.user_idle_counts_query(spark, sf001).select("name", "fire_time"))


def test_retention(spark, sf001):
    assert_same(users.user_retention_query(spark, sf001), sf001, users.USER_RETENTION_SQL)
