import datetime as dt

import pytest
from helpers import assert_same, rows

from eventide.plans import users as U

SQL_CHECKED = ["user_daily_activity", "user_action_running_count", "user_idle_counts", "user_sessions", "user_action_sliding_counts"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(U, f"{name}_query")(spark, sf001), sf001, getattr(U, f"{name.upper()}_SQL"))


def actions(spark, items):
    return spark.createDataFrame(
        [(i, ts, name, "m", act, dele) for i, (ts, name, act, dele) in enumerate(items, 1)],
        "action_id long, ts string, name string, sex string, action string, is_delete int")


def at(seconds):
    return (dt.datetime(2024, 3, 4) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_idle_counts_literal(spark):
    df = actions(spark, [(at(s), "u", "click", 0) for s in (0, 30, 90, 200)])
    got = [(r["count"], (r["fire_time"].replace(tzinfo=None) - dt.datetime(2024, 3, 4)).seconds)
           for r in U.user_idle_counts(df).orderBy("count").collect()]
    assert got == [(3, 150), (4, 260)]


def test_idle_counts_across_time_blocks(spark, sf001):
    small = U.user_idle_counts(U.load(spark, sf001), block_seconds=7)
    assert_same(small, sf001, U.USER_IDLE_COUNTS_SQL)
    assert_same(U.user_sessions(U.load(spark, sf001), block_seconds=7), sf001, U.USER_SESSIONS_SQL)
    big = U.user_idle_counts(U.load(spark, sf001), block_seconds=86400)
    assert_same(big, sf001, U.USER_IDLE_COUNTS_SQL)


def test_sessions_literal(spark):
    df = actions(spark, [(at(0), "u", "Click", 0), (at(60), "u", "scroll", 1), (at(121), "u", "click", None),
                         (at(121), "u", "click", 0), (at(10), None, "click", 0), ("2024-03-04T00:00:05", "v", "click", 0)])
    got = [(r["name"], r["actions"], r["clicks"], r["deletes"]) for r in U.user_sessions(df).orderBy("name", "session_start").collect()]
    assert got == [("u", 2, 1, 1), ("u", 2, 2, 0), ("v", 1, 1, 0)]


def test_running_count_literal(spark):
    df = actions(spark, [(at(0), "a", "click", 0), (at(1), "b", "click", 0), (at(2), "a", "click", 1), (at(3), None, "x", 0),
                         (at(4), "a ", "click", 0)])
    assert rows(U.user_action_running_count(df)) == [(1, "a", 1), (2, "b", 1), (3, "a", 2), (5, "a ", 1)]


def test_keyed_running_count_of_a_sequence(spark):
    from pyspark.sql import functions as F

    from eventide.sources import generated

    numbers = generated.sequence(spark, 1, 100)
    out = U.running_count_by_key(numbers, F.pmod(F.col("n"), F.lit(4)).cast("int"), "n", rows_per_block=7)
    got = {r["n"]: (r["key"], r["count"]) for r in out.collect()}
    assert len(got) == 100
    assert all(got[n] == (n % 4, (n - 1) // 4 + 1) for n in range(1, 101))
