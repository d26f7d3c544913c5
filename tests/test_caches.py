import random

import pytest
from helpers import assert_same, rows

from eventide.operators.expiry import fetches
from eventide.plans import caches
from eventide.session import run_dir


def one_by_one(times, span):
    found, until = set(), {}
    for key, at in sorted(times, key=lambda r: r[1]):
        if at >= until.get(key, at):
            found.add((key, at))
            until[key] = at + span
    return found


@pytest.mark.parametrize("reach", [40, 400, 4000])
def test_fetches_equal_reading_one_by_one(spark, reach):
    draw = random.Random(reach)
    times = {(draw.choice("aaaaaabc"), draw.randrange(-reach, reach)) for _ in range(400)} | {("alone", 7)}
    df = spark.createDataFrame(sorted(times), "key string, at long")
    got = [tuple(r) for r in fetches(df, 10, run_dir(spark, "fetches")).collect()]
    assert len(got) == len(set(got)) and set(got) == one_by_one(times, 10)


def test_no_times(spark):
    assert fetches(spark.createDataFrame([], "key string, at long"), 10, run_dir(spark, "fetches")).collect() == []


def test_only_times_of_chains_are_looked_at_singly(spark):
    # "far" has times too far apart to matter to each other, "near" has two within one block, "chain" goes on for long
    far, near, chain = [("far", 25 * i) for i in range(50)], [("near", 3), ("near", 5)], [("chain", 4 * i) for i in range(20)]
    work = run_dir(spark, "fetches")
    found = fetches(spark.createDataFrame(far + near + chain, "key string, at long"), 10, work)
    assert {tuple(r) for r in found.collect()} == one_by_one(far + near + chain, 10)
    assert {r.at for r in spark.read.parquet(f"{work}/chained").collect()} == {at for _, at in chain}


def test_odd_requests_in_the_cache(spark):
    # Made-up requests: one without a message, one without an arrival time, one that comes twice, one of unknown size.
    log = spark.createDataFrame([(1, 0, None), (2, None, "u,10.0.0.1,1,5,/a"), (3, 0, "u,10.0.0.1,1,5,/a"), (3, 0, "u,10.0.0.1,1,5,/a"),
                                 (4, 60, "u,,1,x,/a"), (5, 60, "u,10.0.0.1,1,7,/a")],
                                "msg_offset long, s long, value string").selectExpr("msg_offset", "timestamp_seconds(s) arrival_ts", "value")
    ranges = spark.createDataFrame([(1, 10 << 24, (11 << 24) - 1, "north")], "range_id long, ip_from_num long, ip_to_num long, region string")
    assert [(r[0], *map(int, r[1:])) for r in rows(caches.cache_savings(log, ranges))] == [("UnKnow", 1, 0, 0, 0), ("north", 3, 2, 17, 12)]
    assert rows(caches.cache_savings(log.limit(0), ranges)) == []


def test_cache_keeps_a_uri_for_an_hour(spark):
    # Made-up requests: minute of arrival, address, size and URI.
    requests = [(0, "10.0.0.1", 5, "/a"), (40, "10.0.0.2", 6, "/a"), (70, "10.0.0.1", 7, "/a"), (90, "10.0.0.1", 8, "/a"),
                (130, "10.0.0.1", "", "/a"), (130, "10.0.0.1", 9, "/a"), (40, "10.0.0.1", 1, "/a?b"), (0, "99.0.0.1", 2, "/a"),
                (5, "10.0.0.1", 3, "")]
    log = spark.createDataFrame([(i, m * 60, f"u,{ip},1,{size},{uri}") for i, (m, ip, size, uri) in enumerate(requests)],
                                "msg_offset long, s long, value string").selectExpr("msg_offset", "timestamp_seconds(s) arrival_ts", "value")
    ranges = spark.createDataFrame([(1, 10 << 24, (11 << 24) - 1, "north")], "range_id long, ip_from_num long, ip_to_num long, region string")
    got = [(r[0], *map(int, r[1:])) for r in rows(caches.cache_savings(log, ranges))]
    assert got == [("UnKnow", 1, 0, 2, 0), ("north", 7, 3, 36, 23)]


def test_savings_match_sql(spark, sf001):
    assert_same(caches.cdn_cache_savings_query(spark, sf001), sf001, caches.CDN_CACHE_SAVINGS_SQL)
