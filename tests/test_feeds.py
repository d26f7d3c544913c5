"""Reports over several feeds and jobs that store or replay them, on rows made up for each test."""

import pytest
from helpers import rows
from pyspark.sql import functions as F

from eventide.plans import devices, feeds, generators, trees


def messages(spark, values, day="2024-03-04"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    return df.select("msg_offset", F.to_timestamp(F.lit(f"{day} 10:00:00")).alias("arrival_ts"), "value")


def reading(ts, key="k", kind='"1"'):
    return f'{{"ps_key": "{key}", "device_type": {kind}, "result_data": {{"a": "1"}}, "time_stamp": "2024-03-04 {ts}"}}'


def test_repeats_count_from_the_first_delivery_on_any_day(spark):
    first = messages(spark, ["a", "a", None, "b"])
    second = messages(spark, ["a", "c", "c"], "2024-03-05").withColumn("msg_offset", F.col("msg_offset") + 10)
    feed = first.union(second)
    report = feeds.feed_quality(feed, feed.select("arrival_ts", F.col("value").isNull().alias("bad")))
    got = [(str(r["day"]), r["messages"], r["rejected"], r["repeats"]) for r in report.orderBy("day").collect()]
    assert got == [("2024-03-04", 4, 1, 1), ("2024-03-05", 3, 0, 2)]


def test_device_ingest_accounts_for_every_message_once(spark, tmp_path):
    source, sink, rejected = (str(tmp_path / n) for n in ("source", "decoded", "rejected"))
    values = [None, "", "{", "[1]", "{}", '{"other": 1}', reading("10:00:00"), reading("10:00:00", kind="1")]
    messages(spark, values).write.parquet(source)
    for _ in range(2):
        devices.run_device_ingest(spark, source, sink, rejected)
    bad = {r["msg_offset"]: (r["outcome"], r["value"]) for r in spark.read.parquet(rejected).collect()}
    assert bad == {0: ("null", None), 1: ("not_json", ""), 2: ("not_json", "{"), 3: ("not_object", "[1]"), 4: ("no_field", "{}"), 5: ("no_field", values[5])}
    stored, raw = spark.read.parquet(sink), spark.read.parquet(source)
    assert stored.count() == 2 and spark.read.parquet(rejected).count() == 6
    # jobs give the same from the stored table; the reading whose type is a number is no inverter's
    assert rows(devices.device_window_payloads(stored)) == rows(devices.device_window_payloads(raw))
    assert devices.device_window_payloads(stored).count() == 3
    assert rows(devices.device_readings_long(stored)) == rows(devices.device_readings_long(raw))


def test_later_loads_add_only_new_messages(spark, tmp_path):
    sink, rejected = str(tmp_path / "decoded"), str(tmp_path / "rejected")
    everything = messages(spark, [reading("10:00:00"), reading("10:05:00"), "x", reading("10:10:00")])
    for n in (2, 4):
        everything.where(F.col("msg_offset") < n).write.parquet(str(tmp_path / f"s{n}"))
        devices.run_device_ingest(spark, str(tmp_path / f"s{n}"), sink, rejected)
    assert sorted(r[0] for r in spark.read.parquet(sink).select("msg_offset").collect()) == [0, 1, 3]


def test_outages(spark):
    m = messages(spark, [reading("08:03:00"), reading("08:21:00"), reading("08:04:00"), reading("08:31:00", "other"), "x"])
    found = devices.device_outages(m).select("ps_key", F.date_format("silent_from", "HH:mm"), F.date_format("back_at", "HH:mm"), "missed")
    assert sorted(map(tuple, found.collect())) == [("k", "08:05", "08:20", 3), ("k", "08:25", None, 2)]


def test_holdout_predictions_ignore_their_own_fold(spark):
    samples = spark.createDataFrame([(i, float(i % 41), int(i % 41 >= 20)) for i in range(400)], "sample_id long, x float, label int")
    flipped = samples.withColumn("label", F.when(F.col("sample_id") % 5 == 2, 7).otherwise(F.col("label")))
    first, second = trees.tree_holdout(samples), trees.tree_holdout(flipped)
    assert first.where("label = prediction").count() == 400
    assert rows(first.where("fold = 2").select("sample_id", "prediction")) == rows(second.where("fold = 2").select("sample_id", "prediction"))
    alone = trees.tree_holdout(samples.where("sample_id % 5 = 1"))
    assert alone.where("prediction is null").count() == alone.count() == 80


def test_load_test_counts_each_payment_in_the_second_it_was_due(spark, tmp_path):
    feed = messages(spark, ['{"orderId": 100, "createTime": "2024-03-04 10:00:00"}'])
    generators.run_load_test(feed, 25, str(tmp_path / "seconds"), str(tmp_path / "chk"), seconds=3)
    from eventide.sinks import keyed

    got = keyed.read(spark, str(tmp_path / "seconds")).orderBy("second").collect()
    assert [(r["second"], r["payments"], r["first_order"], r["last_order"]) for r in got] == [(0, 9, 101, 109), (1, 8, 110, 117), (2, 8, 118, 125)]
    assert all(r["max_delay_ms"] >= 0 for r in got)
    total = generators.generate_payments(feed, 25).agg(F.sum("payAmount")).first()[0]
    assert abs(float(sum(r["pay_amount"] for r in got)) - total) < 1e-6
