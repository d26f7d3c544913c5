"""Device reports beyond windows: numbers as text, peers, and readings carried forward."""

import re

import pytest

from eventide.plans import devices as Dv
from eventide.sources import devices as D

# All messages here are made up for the tests.


def messages(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")


def test_numbers_keep_their_text(spark):
    texts = ["1.50", "-1e5", "1.0", "0", "12345678901234567890123", "1E+2"]
    values = [f'{{"x": [1, {{"y": -2}}], "note": "7 \\"8\\" 9", "ps_key": {t}, "ps_id":{t},"result_data":{{"a":"1.50"}}}}' for t in texts]
    got = D.decode(messages(spark, values)).orderBy("msg_offset").collect()
    assert [(r.ps_key, r.ps_id, r.result_data) for r in got] == [(t, t, {"a": "1.50"}) for t in texts]
    strict = D.decode(messages(spark, values), numbers_as_text=False).collect()
    assert {r.ps_key for r in strict} == {None}
    assert D.decode(messages(spark, ['{"ps_key": 01}', '{"ps_key": 1.}', '{"ps_key": -}'])).count() == 0


def readings(spark, root):
    """Decoded messages with their text, by offset."""
    text = {r.msg_offset: r.value for r in Dv.load(spark, root).collect()}
    return [(r, text[r.msg_offset]) for r in D.decode(Dv.load(spark, root)).orderBy("msg_offset").collect()]


def number(text):
    return float(text) if text is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def test_last_known_readings(spark, sf0001):
    known, want = {}, {}
    usable = [r for r, _ in readings(spark, sf0001) if r.ps_key is not None and r.time_stamp is not None]
    for r in sorted(usable, key=lambda r: (r.time_stamp, r.msg_offset)):
        state = known.setdefault(r.ps_key, {})
        state.update({k: number(v) for k, v in (r.result_data or {}).items() if number(v) is not None})
        want[r.ps_key, r.time_stamp] = tuple(map(state.get, "abcd"))
    found = Dv.device_readings_filled_query(spark, sf0001)
    assert found.columns == ["ps_key", "time_stamp", "a", "b", "c", "d"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want
    assert Dv.device_readings_filled(Dv.load(spark, sf0001), ["b"]).columns == ["ps_key", "time_stamp", "b"]


def test_inverters_beside_their_peers(spark, sf0001):
    days, texts = {}, set()
    for r, text in readings(spark, sf0001):
        a = number((r.result_data or {}).get("a"))
        if r.device_type == "1" and None not in (r.ps_id, r.ps_key, r.time_stamp, a) and text not in texts:
            texts.add(text)
            days.setdefault((r.ps_id, r.time_stamp.date()), {}).setdefault(r.ps_key, []).append(a)
    found = {(r.ps_id, r.ps_key, r.day): r for r in Dv.inverter_peer_comparison_query(spark, sf0001).collect()}
    assert len(found) == sum(map(len, days.values()))
    for (station, day), inverters in days.items():
        means = {k: sum(v) / len(v) for k, v in inverters.items()}
        for key, values in inverters.items():
            r, others = found[station, key, day], [m for k, m in means.items() if k != key]
            assert (r.readings, r.peers) == (len(values), len(others)) and r.mean_a == pytest.approx(means[key])
            assert r.peer_mean_a == (pytest.approx(sum(others) / len(others)) if others else None)
