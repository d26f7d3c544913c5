import pytest
from helpers import assert_same, rows
from pyspark.sql import functions as F

from eventide.plans import devices as Dv
from eventide.sources import devices as D

SQL_CHECKED = ["device_window_payloads", "device_window_stats", "device_late_readings"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(Dv, f"{name}_query")(spark, sf001), sf001, getattr(Dv, f"{name.upper()}_SQL"))


def test_latest_state_matches_sql(spark, sf001):
    got = Dv.device_latest_state_query(spark, sf001).withColumn("result_data", D.sorted_json(F.col("result_data")))
    assert_same(got, sf001, Dv.DEVICE_LATEST_STATE_SQL)


def msgs(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "msg_offset long, value string")


def test_decode_rules(spark):
    # Made-up device messages.
    values = [
        '{"ps_key": "k1", "device_type": 1, "result_data": {"b": "2", "a": "1"}, "time_stamp": "2021-07-28 08:20:00.1239"}',
        '{"ps_key": "k2", "device_type": " 1", "result_data": {"a": 5}, "time_stamp": "2021-07-28T08:20:00"}',
        '{"ps_key": "k3", "result_data": {}, "time_stamp": 7}',
        "null", "{bad json", "", None, "{}", '{"device_name": true}',
    ]
    got = {r["msg_offset"]: r for r in D.decode(msgs(spark, values)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["device_type"] == "1" and got[1]["result_data"] == {"a": "1", "b": "2"}
    assert got[1]["time_stamp"].microsecond == 123000
    assert got[2]["device_type"] == " 1" and got[2]["result_data"] is None and got[2]["time_stamp"] is None
    assert got[3]["result_data"] == {} and got[3]["time_stamp"] is None


def test_windows_of_one_reading(spark):
    v = '{"ps_key": "k", "device_type": "1", "result_data": {"w": "1", "a": "2"}, "time_stamp": "2021-07-28 08:20:00"}'
    got = rows(Dv.device_window_payloads(msgs(spark, [v])).select(
        F.date_format("start_time", "HH:mm"), F.date_format("end_time", "HH:mm"), "example_data"))
    assert got == [("08:10", "08:25", '{"a":"2","w":"1"}'), ("08:15", "08:30", '{"a":"2","w":"1"}'),
                   ("08:20", "08:35", '{"a":"2","w":"1"}')]


def test_late_reading_dropped_per_window(spark):
    def reading(ts, a):
        return '{"ps_key": "k", "device_type": "1", "result_data": {"a": "%s"}, "time_stamp": "%s"}' % (a, ts)

    values = [reading("2024-03-04 09:00:00", 1), reading("2024-03-04 08:50:00", 2), reading("2024-03-04 08:30:00", 3)]
    stats = {r["start_time"].strftime("%H:%M"): (r["readings"], r["mean_a"])
             for r in Dv.device_window_stats(msgs(spark, values)).collect()}
    # 08:50 arrives after 09:00: its windows ending at 08:55 and 09:00 are closed, 08:50-09:05 is open.
    assert stats["08:50"] == (2, 1.5) and stats["08:55"] == (1, 1.0)
    assert "08:40" not in stats and "08:45" not in stats
    late = {r["msg_offset"]: r["windows_dropped"] for r in Dv.device_late_readings(msgs(spark, values)).collect()}
    assert late == {2: 2, 3: 3}


def test_readings_long(spark):
    v = ['{"ps_key": "k", "result_data": {"a": "1.5", "b": "n/a", "c": ""}, "time_stamp": "2024-03-04 09:00:00"}']
    got = rows(Dv.device_readings_long(msgs(spark, v)).select("field", "raw", "reading"))
    assert got == [("a", "1.5", 1.5), ("b", "n/a", None), ("c", "", None)]


def test_windows_need_string_fields(spark):
    # Made-up readings: a numeric device_type does not mark an inverter in the window jobs.
    v = ['{"ps_key": "k", "device_type": 1, "result_data": {"a": "1"}, "time_stamp": "2024-03-04 08:20:00"}',
         '{"ps_key": 7, "device_type": "1", "result_data": {"a": "1"}, "time_stamp": "2024-03-04 08:20:00"}']
    assert Dv.device_window_payloads(msgs(spark, v)).count() == 0
    assert {r["ps_key"] for r in D.decode(msgs(spark, v)).collect()} == {"k", "7"}


def _expected_decode(value):
    """Brute-force reading of one message by the lenient rules, with Python's json module."""
    import datetime as dt
    import json
    import re

    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, int):
            return str(v)
        return None

    rd = obj.get("result_data")
    rd = rd if isinstance(rd, dict) and all(isinstance(x, str) for x in rd.values()) else None
    ts = obj.get("time_stamp")
    stamp = None
    if isinstance(ts, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", ts):
        base, _, frac = ts.partition(".")
        try:
            stamp = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S").replace(
                microsecond=int((frac + "000")[:3]) * 1000 if frac else 0)
        except ValueError:
            stamp = None
    fields = {n: text(obj.get(n)) for n in ["device_name", "ps_key", "ps_id", "device_type", "result_code"]}
    fields["result_data"], fields["time_stamp"] = rd, stamp
    return fields if any(v is not None for v in fields.values()) else None


def test_decode_matches_python_json_on_every_message(spark, sf001):
    raw = Dv.load(spark, sf001).select("msg_offset", "value").collect()
    got = {r["msg_offset"]: r for r in D.decode(Dv.load(spark, sf001)).collect()}
    for r in raw:
        want = _expected_decode(r["value"])
        if want is None:
            assert r["msg_offset"] not in got
            continue
        g = got[r["msg_offset"]]
        for name, v in want.items():
            have = g[name]
            if name == "time_stamp" and have is not None:
                have = have.replace(tzinfo=None)
            assert have == v, (r["value"], name, have, v)
