import gzip
import hashlib
import io
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import warc
from eventide.llm.queries import archived_pages

PLAIN = b"".join(
    b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <r%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, i, len(body), body)
    for i, (kind, body) in enumerate([(b"warcinfo", b""), (b"response", b"WARC/1.0\r\n\r\n" * 20_000), (b"request", b"GET /\r\n\r\n")]))


def opened(data):
    return pa.PythonFile(io.BytesIO(data), mode="r")


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(packed):
    parts = PLAIN.split(b"\r\n\r\nWARC/1.0\r\nWARC-Type")
    records = [(b"" if i == 0 else b"WARC/1.0\r\nWARC-Type") + p + (b"\r\n\r\n" if i < len(parts) - 1 else b"") for i, p in enumerate(parts)]
    data = b"".join(map(gzip.compress, records)) if packed else PLAIN
    rows = list(warc.read_records(opened(data)))
    assert [(r["record_id"], r["record_type"], len(r["payload"])) for r in rows] == [("<r0>", "warcinfo", 0), ("<r1>", "response", 240_000), ("<r2>", "request", 9)]
    only = list(warc.read_records(opened(data), lambda v: v["record_type"] == "request", payload=False))
    assert [(r["record_id"], r["payload"]) for r in only] == [("<r2>", None)]


@pytest.mark.parametrize("data", [
    gzip.compress(PLAIN), gzip.compress(b"") + gzip.compress(PLAIN), gzip.compress(PLAIN) + gzip.compress(b"\r\n") + b"\0" * 9,
    PLAIN[:PLAIN.index(b"WARC/", 9)] + gzip.compress(b"") + gzip.compress(PLAIN[PLAIN.index(b"WARC/", 9):]),
])
def test_members_hold_any_number_of_records(data):
    rows = list(warc.read_records(opened(data)))
    assert [(r["record_id"], len(r["payload"])) for r in rows] == [("<r0>", 0), ("<r1>", 240_000), ("<r2>", 9)]
    only = list(warc.read_records(opened(data), lambda v: v["record_type"] != "response", payload=False))
    assert [(r["record_id"], r["payload"]) for r in only] == [("<r0>", None), ("<r2>", None)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("payload", [True, False])
def test_broken_archives_are_errors(pack, payload):
    # Archives damaged on purpose for the test.
    for data in (PLAIN + b"WARC/1.0\r\nWARC-Type: request\r\n", PLAIN + b"stray text", PLAIN[:-12], PLAIN.replace(b"Content-Length: 9", b"Content-Length: x")):
        with pytest.raises(ValueError):
            list(warc.read_records(opened(pack(data)), payload=payload))
    with pytest.raises(ValueError):
        list(warc.read_records(opened(gzip.compress(PLAIN)[:-20]), payload=payload))


def test_unwanted_payloads_are_jumped_over():
    big = warc.encode_record({"record_type": "response"}, bytes(range(256)) * 40_000)
    data, read = big * 3 + warc.encode_record({"record_type": "request"}, b"x"), []

    class Counted(io.BytesIO):
        def read(self, n=-1):
            out = super().read(n)
            read.append(len(out))
            return out

    rows = list(warc.read_records(pa.PythonFile(Counted(data), mode="r"), lambda v: v["record_type"] == "request"))
    assert rows[0]["payload"] == b"x" and sum(read) < 6 * 70_000 < len(data) * 5


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    long = "é<p>text</p>" * 200
    rows = [(1, "http://a/1", long, "x"), (2, None, long, None), (9, "http://b/2", long, None), (3, "http://a/3", "short", None), (4, "http://a/4", "short", None),
            (5, "http://c\r\nX: y", None, None), (6, "http://a/6", "", None), (7, "http://a/7", "<b>" * 300_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.register(spark)
    path = str(tmp_path_factory.mktemp("warc") / "out")
    warc.capture(pages, "page_id", "url", "html").write.format("warc").mode("append").save(path)
    return {r[0]: (r[2] or "").encode() for r in rows}, path


def test_round_trip_with_revisits(spark, archive):
    bodies, path = archive
    rows = {int(r.record_id.strip("<>").removeprefix("urn:page:")): r for r in spark.read.format("warc").load(path).collect()}
    assert set(rows) == set(bodies)
    for i, r in rows.items():
        again = i in (1, 2)
        assert (r.record_type, r.refers_to, r.profile) == (("revisit", "<urn:page:9>", warc.IDENTICAL) if again else ("response", None, None))
        assert re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", r.date)
        assert r.payload_length == str(len(bodies[i])) and (again or bytes(r.payload) == bodies[i])


def test_conditions_reach_the_reader(spark, archive):
    _, path = archive
    records = spark.read.format("warc").load(path)
    assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {"<urn:page:1>", "<urn:page:2>"}
    assert {r.record_id for r in records.where(F.col("target_uri").startswith("http://a/") & F.col("record_id").isin(*[f"<urn:page:{i}>" for i in (1, 3, 9)])).collect()} == {"<urn:page:1>", "<urn:page:3>"}
    assert spark.read.format("warc").option("payload", "false").load(path).where("payload is not null").count() == 0
    reader = warc.WarcReader({"path": path})
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload",), b"")])) == [warc.EqualTo(("payload",), b"")]


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.capture(pages, "page_id", "url", "html").write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0


def test_later_writes_add_or_replace(spark, tmp_path):
    warc.register(spark)
    path = str(tmp_path / "archive")

    def write(i, mode):
        pages = spark.createDataFrame([(i, f"http://a/{i}", "text")], "page_id long, url string, html string")
        warc.capture(pages, "page_id", "url", "html").write.format("warc").mode(mode).save(path)

    def ids():
        return sorted(r.page_id for r in warc.read_back(spark.read.format("warc").load(path)).collect())

    write(1, "append")
    write(2, "append")
    assert ids() == ["1", "2"]
    (tmp_path / "archive" / "other.warc").write_bytes(PLAIN)
    (tmp_path / "archive" / f"part-{'0' * 32}.warc.gz").write_bytes(b"an unfinished write")
    write(3, "append")
    assert ids() == ["", "", "", "1", "2", "3"]
    write(4, "overwrite")
    assert ids() == ["4"]
    write(5, "append")
    assert ids() == ["4", "5"]


def test_all_pages_are_archived(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    last = {}
    for i, b in pages.items():
        last[b] = max(i, last.get(b, i))
    want = {}
    for i, b in pages.items():
        again = len(b) >= 1000 and last[b] != i
        want[i] = (len(b), hashlib.sha1(b).hexdigest(), "revisit" if again else "response", last[b] if again else None)
    assert {r.page_id: tuple(r)[1:] for r in archived_pages(spark, sf001).collect()} == want
