import json

import pytest
from helpers import assert_equal, assert_same, rows
from pyspark.sql import functions as F

from eventide.plans import payments as pp
from eventide.sinks import keyed
from eventide.sources import payments as P

SQL_CHECKED = ["payment_hourly_totals", "payment_totals", "payment_parse_lenient", "payment_quarantine", "payment_dedup_totals",
           "payment_platform_share", "payment_late_messages", "payment_redeliveries", "payment_running_totals",
           "payment_sliding_totals", "top2_payments_per_province", "top2_padded_per_province"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(pp, f"{name}_query")(spark, sf001), sf001, getattr(pp, f"{name.upper()}_SQL"))


def msgs(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "msg_offset long, value string")


# Made-up messages covering each rejection reason and each field rule.
MIXED = [
    '{"createTime": "2024-03-04 00:00:00", "orderId": 1, "payAmount": 10.5, "payPlatform": 0, "provinceId": 0}',
    '{"orderId": 2, "payAmount": 4.5, "provinceId": 0, "extra": true}',
    '{"orderId": 3, "payAmount": "7", "provinceId": 1}',
    '{"orderId": 4, "payAmount": 1.0, "provinceId": 9}',
    '{"orderId": 5, "payAmount": 2.0',
    "[]",
    None,
    '{"orderId": 8, "provinceId": 2}',
    "",
    '{"provinceId": 3000000000}',
    '{"provinceId": 1.5}',
    "{}",
]


def test_totals_literal(spark):
    assert rows(pp.payment_totals(msgs(spark, MIXED))) == [("Beijing", 15.0), ("Hangzhou", None), (None, 1.0)]


def test_quarantine_reasons(spark):
    got = sorted(tuple(r) for r in P.quarantine(msgs(spark, MIXED)).select("msg_offset", "reason").collect())
    assert got == [(3, "bad_type"), (5, "not_json"), (6, "not_object"), (7, "null"), (9, "not_json"),
                   (10, "bad_type"), (11, "bad_type")]


def test_lenient_nulls_bad_fields_and_drops_empty_objects(spark):
    got = {r["msg_offset"]: r for r in P.lenient(msgs(spark, MIXED)).collect()}
    assert set(got) == {1, 2, 3, 4, 8}
    assert got[3]["payAmount"] is None and got[3]["provinceId"] == 1
    assert got[1]["payAmount"] == 10.5 and got[1]["createTime"] == "2024-03-04 00:00:00"


def test_strict_fails_naming_offset_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="msg_offset 3"):
        P.strict(msgs(spark, MIXED[:3])).collect()
    out = tmp_path / "strict"
    source = tmp_path / "src"
    msgs(spark, MIXED).write.parquet(str(source))
    with pytest.raises(Exception):
        pp.run_payment_parse_strict(spark, str(source), str(out))
    assert not (out / "_SUCCESS").exists()
    assert not list(out.glob("*.parquet")) if out.exists() else True


def test_strict_passes_clean_messages(spark):
    assert len(rows(P.strict(msgs(spark, MIXED[:2])))) == 2


def test_top2_edge_cases(spark):
    def top(values):
        df = spark.createDataFrame([(1, "k", v) for v in values], "msg_offset long, province string, payAmount double")
        from eventide.operators import topk

        return sorted((r["payAmount"] is None, r["payAmount"]) for r in topk.top_values(df, ["province"], "payAmount").collect())

    assert top([7.0, 7.0, 3.0]) == [(False, 7.0), (False, 7.0)]
    assert top([5.0, None]) == [(False, 5.0)]
    assert top([None, None]) == [(True, None)]


def test_top2_padded(spark):
    from eventide.operators import topk

    df = spark.createDataFrame([("a", 5.0), ("a", None), ("b", 1.0), ("b", 9.0), ("b", 4.0)], "province string, v double")
    assert rows(topk.top_values_padded(df, ["province"], "v")) == [("a", 1, 5.0), ("a", 2, None), ("b", 1, 9.0), ("b", 2, 4.0)]


def test_approx_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in pp.payment_dedup_totals_query(spark, sf001).select("province", "orders").collect()}
    v = pp.with_province(P.valid(pp.load(spark, sf001)))
    distinct = {r[0]: r[1] for r in v.groupBy("province").agg(F.count_distinct("orderId")).collect()}
    for r in pp.payment_distinct_orders_approx_query(spark, sf001).collect():
        want = distinct[r["province"]]
        assert abs(r["distinct_orders"] - want) <= 0.05 * want
    assert exact
    amounts = {}
    for r in v.filter(F.col("payAmount").isNotNull()).select("province", "payAmount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in pp.payment_amount_quantiles_approx_query(spark, sf001).collect():
        xs = amounts[r["province"]]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            frac = sum(1 for x in xs if x <= r[col]) / len(xs)
            assert abs(frac - q) <= 0.01 + 1.0 / len(xs)


def test_feed_publish_round_trip(spark, sf001):
    out = pp.payment_feed_publish_query(spark, sf001)
    valid = {r["msg_offset"]: r for r in P.valid(pp.load(spark, sf001)).collect()}
    got = out.collect()
    assert len(got) == len(valid)
    for r in got[:2000]:
        assert r["key"] is None
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        src = valid[r["msg_offset"]]
        for f in P.FIELDS:
            assert body.get(f) == src[f]


def test_sliding_window_membership(spark):
    # One made-up reading at 08:20:00 belongs to the windows starting 08:10, 08:15 and 08:20.
    from eventide.operators import windows

    df = spark.createDataFrame([(1, "2024-03-04 08:20:00")], "o long, s string").selectExpr(
        "o", "to_timestamp(s) AS t")
    starts = sorted(r["window_start"].strftime("%H:%M") for r in windows.sliding_windows(df, "t").collect())
    assert starts == ["08:10", "08:15", "08:20"]


def test_lateness_of_odd_messages(spark):
    # Made-up messages: one that comes twice, then those without a creation time, an arrival time or any content, and one on time.
    late, undated, prompt = '{"createTime":"2024-03-04 00:00:00","orderId":7}', '{"createTime":"soon"}', '{"createTime":"2024-03-04 00:01:00"}'
    sent = [(1, 1, late), (1, 1, late), (2, 1, undated), (3, 1, "{}"), (4, None, late), (5, 1, None), (6, 1, prompt)]
    df = spark.createDataFrame(sent, "msg_offset long, minute long, value string").selectExpr(
        "msg_offset", "timestamp '2024-03-04 00:00:01Z' + make_interval(0, 0, 0, 0, 0, minute) arrival_ts", "value")
    assert rows(pp.payment_late_messages(df)) == [(1, 7, 61), (1, 7, 61)]


def test_sliding_totals_of_odd_messages(spark):
    # Made-up messages: one that comes twice, one without amount or province, then some that no window can hold.
    paid, bare = '{"createTime":"2024-03-04 08:20:00","payAmount":2,"provinceId":0}', '{"createTime":"2024-03-04 08:20:00"}'
    df = msgs(spark, [paid, bare, '{"createTime":"soon"}', "{}", "[]", None]).union(msgs(spark, [paid]))
    got = [(r.province, r.window_start.strftime("%H:%M"), r.payments, r.pay_amount) for r in pp.payment_sliding_totals(df).collect()]
    starts = ["08:10", "08:15", "08:20"]
    assert sorted(got, key=str) == sorted([("Beijing", s, 2, 4.0) for s in starts] + [(None, s, 1, None) for s in starts], key=str)
    assert pp.payment_sliding_totals(df.limit(0)).collect() == []


def test_keyed_merge_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    rule = keyed.replace_by_key(["k"])
    b0 = spark.createDataFrame([("a", 1.0), (None, 2.0)], "k string, v double")
    b1 = spark.createDataFrame([("a", 5.0), ("b", 3.0)], "k string, v double")
    keyed.merge(spark, b0, path, 0, rule)
    keyed.merge(spark, b1, path, 1, rule)
    first = rows(keyed.read(spark, path))
    keyed.merge(spark, b1, path, 1, rule)
    assert rows(keyed.read(spark, path)) == first == [("a", 5.0), ("b", 3.0), (None, 2.0)]


def test_udf_in_sql_rolls_up_to_totals(spark, sf001):
    from eventide.plans import udfs

    df = udfs.udf_in_sql_query(spark, sf001).join(P.valid(pp.load(spark, sf001)).select("msg_offset", "payAmount"), "msg_offset")
    summed = df.groupBy("province").agg(pp.money_sum().alias("pay_amount"))
    assert_equal(rows(summed), rows(pp.payment_totals_query(spark, sf001)))


def test_kafka_records_map_to_messages(spark):
    from eventide.sources import kafka

    # Made-up records shaped like the Kafka source's rows.
    records = spark.createDataFrame(
        [(b"k", b'{"orderId": 1, "payAmount": 2.5, "provinceId": 3}', "t", 0, 41, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    msgs = kafka.messages(records)
    assert msgs.columns == ["msg_offset", "arrival_ts", "value"]
    assert rows(payments_of(msgs)) == [("Shenzhen", 2.5)]


def payments_of(msgs):
    return pp.payment_totals(msgs)


def test_publish_to_folder_round_trip(spark, sf001, tmp_path):
    pp.run_payment_feed_publish(spark, f"{sf001}/payment_msg.parquet", folder=str(tmp_path / "topic"))
    back = spark.read.parquet(str(tmp_path / "topic"))
    assert back.columns == ["key", "value"]
    assert back.count() == P.valid(pp.load(spark, sf001)).count()


def test_a_huge_amount_counts_in_the_roll_up(spark):
    # Made-up messages: one amount beyond what a decimal holds.
    got = rows(pp.payment_totals(msgs(spark, ['{"payAmount": 1e30, "provinceId": 0}', '{"payAmount": 2.5, "provinceId": 0}'])))
    assert got == [("Beijing", 1e30)]


def test_keyed_table_keeps_a_bounded_number_of_its_own_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    rule = keyed.replace_by_key(["k"])
    for v in range(5):
        keyed.merge(spark, spark.createDataFrame([("a", float(v))], "k string, v double"), path, v, rule)
    assert keyed.versions(spark, path) == [3, 4]
    assert rows(keyed.read(spark, path)) == [("a", 4.0)]


def test_jobs_over_the_decoded_table_equal_jobs_over_messages(spark, sf001, tmp_path):
    valid_path, quarantine_path = str(tmp_path / "valid"), str(tmp_path / "quarantine")
    pp.run_payment_decode(spark, f"{sf001}/payment_msg.parquet", valid_path, quarantine_path)
    decoded = spark.read.parquet(valid_path)
    raw = pp.load(spark, sf001)
    for job in (pp.payment_totals, pp.payment_dedup_totals, pp.payment_running_totals, pp.payment_late_messages,
                pp.payment_sliding_totals, pp.top2_payments_per_province):
        assert_equal(rows(job(decoded)), rows(job(raw)))
    assert spark.read.parquet(quarantine_path).count() == P.quarantine(raw).count()
