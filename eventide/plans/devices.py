"""Solar-device feed jobs: decoding, flattened readings, sliding-window payloads and
statistics with late-data handling, late-reading side output, and latest state per device.

Input: ``device_msg`` (msg_offset, arrival_ts, value: one JSON reading).  The
window jobs follow inverters (device_type exactly '1'); each reading belongs
to three 15-minute windows sliding every 5 minutes and is dropped from those
that closed before it arrived (watermark: the largest earlier time_stamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.udtf import AnalyzeResult

from eventide.functions import user
from eventide.operators import windows
from eventide.operators.rows import keep, spread
from eventide.session import read_table, run_dir, table_path, use_utc
from eventide.sinks import files, keyed
from eventide.sources import devices as D

SIZE, SLIDE = 900, 300


def load(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, "device_msg"))


def device_parse_lenient_query(spark: SparkSession, root: str) -> DataFrame:
    return D.decode(load(spark, root)).select("msg_offset", *D.FIELDS)


def device_readings_long(messages: DataFrame) -> DataFrame:
    """One row per (message, reading) with the raw text and its numeric value."""
    d = D.decode(messages).filter(F.col("ps_key").isNotNull() & F.col("result_data").isNotNull())
    e = d.select("msg_offset", "ps_key", "time_stamp", F.explode("result_data").alias("field", "raw"))
    return e.withColumn("reading", D.reading(F.col("raw")))


def device_readings_long_query(spark: SparkSession, root: str) -> DataFrame:
    return device_readings_long(load(spark, root))


def timed_readings(messages: DataFrame) -> DataFrame:
    """Decoded messages with an event time, of all device types.

    Text fields count only when they are JSON strings: a numeric device_type or
    ps_key is NULL here, so such a message never contributes.
    """
    d = D.decode(messages, numbers_as_text=False)
    return d.filter(F.col("time_stamp").isNotNull()).select("msg_offset", "ps_key", "device_type", "result_data", "time_stamp")


def contributions(timed: DataFrame, earlier: int | None = None) -> DataFrame:
    """Inverter readings with the watermark each one saw on arrival."""
    marked = windows.with_watermark(timed, "msg_offset", "time_stamp", out="watermark", earlier=earlier)
    return marked.filter((F.col("device_type") == "1") & F.col("ps_key").isNotNull())


def windowed(readings: DataFrame) -> DataFrame:
    return windows.sliding_windows(readings, "time_stamp", SIZE, SLIDE, "watermark")


def payload_parts(timed: DataFrame, earlier: int | None = None) -> DataFrame:
    """Each inverter reading as JSON in each of its windows."""
    c = contributions(timed, earlier)
    text = F.coalesce(D.sorted_json(F.col("result_data")), F.lit("")).alias("j")
    # rendered before a row is repeated for its windows
    rendered = c.select("ps_key", "time_stamp", "watermark", F.struct("time_stamp", "msg_offset", text).alias("part"))
    return windowed(rendered).select("ps_key", "window_start", "window_end", "part")


def joined_payloads(parts: DataFrame) -> DataFrame:
    """Per (ps_key, window): the readings' JSON objects concatenated in time order."""
    in_order = F.transform(F.array_sort(F.collect_list("part")), lambda x: x["j"])
    return parts.groupBy("ps_key", F.col("window_start").alias("start_time"), F.col("window_end").alias("end_time")).agg(
        F.array_join(in_order, "").alias("example_data"))


def device_window_payloads(messages: DataFrame) -> DataFrame:
    return joined_payloads(payload_parts(timed_readings(messages)))


def device_window_payloads_query(spark: SparkSession, root: str) -> DataFrame:
    return device_window_payloads(load(spark, root))


def device_window_stats(messages: DataFrame) -> DataFrame:
    """Per (ps_key, window): readings counted and the mean of reading 'a'."""
    c = contributions(timed_readings(messages))
    read = c.select("ps_key", "time_stamp", "watermark", D.reading(F.col("result_data")["a"]).alias("_a"))
    panes = windows.with_panes(read, "time_stamp", SIZE, SLIDE, "watermark").groupBy("ps_key", "pane", "missed").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_a").alias("_sum"), F.count("_a").alias("_n"))
    return windows.windows_of_panes(panes, SIZE, SLIDE).groupBy("ps_key", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"), F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_a"),
    ).select("ps_key", F.col("window_start").alias("start_time"), F.col("window_end").alias("end_time"),
             "readings", "mean_a")


def device_window_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return device_window_stats(load(spark, root))


def device_late_readings(messages: DataFrame) -> DataFrame:
    """Inverter readings that missed at least one window, with the watermark they met."""
    c = contributions(timed_readings(messages))
    dropped = windows.windows_closed(F.col("time_stamp"), F.col("watermark"), SIZE, SLIDE)
    return c.select("msg_offset", "ps_key", "time_stamp", "watermark", dropped.alias("windows_dropped")).filter(
        F.col("windows_dropped") >= 1
    )


def device_late_readings_query(spark: SparkSession, root: str) -> DataFrame:
    return device_late_readings(load(spark, root))


def run_device_ingest(spark: SparkSession, source: str, sink: str, rejected_sink: str) -> None:
    """Decode the feed once: usable messages to ``sink``, which every device job accepts in place of
    raw messages, and the others with their outcome and text to ``rejected_sink``.

    Both tables are partitioned by UTC arrival day; loading messages again adds nothing.
    """
    use_utc(spark)
    decoded = D.outcomes(spark.read.parquet(source)).withColumn("day", F.to_date("arrival_ts")).persist()
    try:
        good = keep(decoded, F.col("outcome") == "decoded").drop("outcome", "value")
        files.append_new(good, sink, "msg_offset", "day")
        bad = keep(decoded, F.col("outcome") != "decoded").select("msg_offset", "outcome", "value", "day")
        files.append_new(bad, rejected_sink, "msg_offset", "day")
    finally:
        decoded.unpersist()


def device_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """What became of every message, read back from the two tables of a first load."""
    work = run_dir(spark, "device-ingest")
    run_device_ingest(spark, table_path(root, "device_msg"), f"{work}/decoded", f"{work}/rejected")
    columns = ["msg_offset", "day", "outcome", *D.FIELDS]
    good = spark.read.parquet(f"{work}/decoded").withColumn("outcome", F.lit("decoded")).select(*columns)
    return good.unionByName(spark.read.parquet(f"{work}/rejected").select(*columns[:3]), allowMissingColumns=True)


def device_outages(messages: DataFrame, period_seconds: int = SLIDE) -> DataFrame:
    """Runs of periods in which a device sent nothing: (ps_key, silent_from, back_at, missed).

    A run ends at the next period with a reading.  A device that is silent up to the latest period of
    any device has a last run with ``back_at`` null.  Readings are first summed up as one row per device
    and period, so a device's history is as long as its time, however often it reports.
    """
    d = D.decode(messages).filter(F.col("ps_key").isNotNull() & F.col("time_stamp").isNotNull())
    periods = d.select("ps_key", F.floor(F.unix_micros("time_stamp") / F.lit(period_seconds * 1_000_000)).alias("p")).distinct()
    latest = periods.agg(F.max("p") + 1).scalar()
    following = F.lead("p").over(Window.partitionBy("ps_key").orderBy("p"))
    missed = F.coalesce("_next", latest) - F.col("p") - 1
    return periods.withColumn("_next", following).select(
        "ps_key", F.timestamp_seconds((F.col("p") + 1) * period_seconds).alias("silent_from"),
        F.timestamp_seconds(F.col("_next") * period_seconds).alias("back_at"), missed.alias("missed"),
    ).filter("missed > 0")


def device_outages_query(spark: SparkSession, root: str) -> DataFrame:
    return device_outages(load(spark, root))


def inverter_peer_comparison(messages: DataFrame) -> DataFrame:
    """Each inverter's mean reading 'a' per day beside that of the other inverters at its station.

    Messages with the same text count once.  Readings are summed up per inverter and day first; what is
    compared are those means, each other inverter weighing the same.
    """
    text = F.unhex(F.sha2("value", 256)) if "value" in messages.columns else F.col("msg_offset")
    d = D.decode(messages.withColumn("_text", text)).where("device_type = '1' and ps_id is not null and ps_key is not null and time_stamp is not null")
    readings = d.select("_text", "ps_id", "ps_key", F.to_date("time_stamp").alias("day"), D.reading(F.col("result_data")["a"]).alias("a"))
    once = readings.where("a is not null").dropDuplicates(["_text"])
    means = once.groupBy("ps_id", "ps_key", "day").agg(F.count("*").alias("readings"), F.avg("a").alias("mean_a"))
    station = Window.partitionBy("ps_id", "day").orderBy("ps_key")
    # the sum of all before and all after, so that an inverter's own mean never has to be subtracted
    sides = [F.sum("mean_a").over(station.rowsBetween(*ends)) for ends in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))]
    peers = F.count("*").over(Window.partitionBy("ps_id", "day")) - 1
    others = sum((F.coalesce(s, F.lit(0.0)) for s in sides), F.lit(0.0))
    return means.select("*", peers.alias("peers"), F.when(peers > 0, others / peers).alias("peer_mean_a"))


def inverter_peer_comparison_query(spark: SparkSession, root: str) -> DataFrame:
    return inverter_peer_comparison(load(spark, root))


class LastKnown:
    """A user table function: at each moment of a device, the last known number of each field.

    Takes rows with ps_key, time_stamp and ``numbers`` (field to number), by time, and the names of the fields,
    which become columns.  Of several rows of one moment only the state after the last is given out.
    """

    @staticmethod
    def analyze(table, *fields):
        key = [f for f in table.dataType.fields if f.name in ("ps_key", "time_stamp")]
        return AnalyzeResult(StructType([*key, *[StructField(f.value, DoubleType()) for f in fields]]))

    def __init__(self):
        self.at, self.known = None, {}

    def eval(self, row, *fields):
        at = row["ps_key"], row["time_stamp"]
        if self.at not in (None, at):
            yield (*self.at, *map(self.known.get, self.fields))
        self.at, self.fields = at, fields
        self.known.update(row["numbers"])

    def terminate(self):
        if self.at:
            yield (*self.at, *map(self.known.get, self.fields))


def device_readings_filled(messages: DataFrame, fields: Sequence[str] = ("a", "b", "c", "d")) -> DataFrame:
    """Complete rows per device and moment: each field with its last known number, by a user table function."""
    d = D.decode(messages).where("ps_key is not null and time_stamp is not null")
    numbers = F.map_filter(F.transform_values("result_data", lambda k, v: F.when(k.isin(*fields), D.reading(v))), lambda k, v: v.isNotNull())
    rows = d.select("ps_key", "time_stamp", "msg_offset", F.coalesce(numbers, F.create_map().cast("map<string,double>")).alias("numbers"))
    return user.over_table(LastKnown, rows, ["ps_key"], ["time_stamp", "msg_offset"], *fields)


def device_readings_filled_query(spark: SparkSession, root: str) -> DataFrame:
    return device_readings_filled(load(spark, root))


def run_device_windows(spark: SparkSession, source: str, sink: str, late_sink: str) -> None:
    """Batch job: window payloads to ``sink`` and late readings to the side table ``late_sink``."""
    use_utc(spark)
    messages = spark.read.parquet(source)
    device_window_payloads(messages).write.mode("overwrite").parquet(sink)
    device_late_readings(messages).write.mode("overwrite").parquet(late_sink)


LATEST_COLUMNS = ["ps_key", "time_stamp", "device_type", "result_data", "msg_offset"]


def latest_per_device(rows: DataFrame) -> DataFrame:
    """The newest row per ps_key by (time_stamp, msg_offset); order-independent and idempotent."""
    newest = F.max_by(F.struct(*LATEST_COLUMNS[1:]), F.struct("time_stamp", "msg_offset"))
    return rows.groupBy("ps_key").agg(newest.alias("r")).select("ps_key", "r.*")


def device_latest_state(messages: DataFrame) -> DataFrame:
    d = D.decode(messages).filter(F.col("ps_key").isNotNull() & F.col("time_stamp").isNotNull())
    return latest_per_device(d.select(*LATEST_COLUMNS))


def device_latest_state_query(spark: SparkSession, root: str) -> DataFrame:
    return device_latest_state(load(spark, root))


def newest_wins(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rule for a latest-state table: keep the newer row per key."""
    return latest_per_device(current.unionByName(incoming))


def merge_latest_state(spark: SparkSession, batch: DataFrame, path: str, version: int) -> None:
    """Merge one batch of messages into the latest-state table at ``path``."""
    keyed.merge(spark, device_latest_state(batch), path, version, newest_wins)


# ---------------------------------------------------------------- SQL over the same tables

# Decoded device messages in DuckDB SQL (result_data as a key-sorted JSON text, reading 'a').
DEVICE_DECODED_SQL = r"""
WITH m AS (SELECT *, json_valid(value) AS ok FROM device_msg),
o AS (SELECT * FROM m WHERE ok AND json_type(value) = 'OBJECT'),
f AS (
  SELECT msg_offset, arrival_ts, value,
    CASE WHEN json_type(value, '$.ps_key') IN ('VARCHAR') THEN json_extract_string(value, '$.ps_key')
         WHEN json_type(value, '$.ps_key') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.ps_key')::VARCHAR END AS ps_key,
    CASE WHEN json_type(value, '$.device_type') IN ('VARCHAR') THEN json_extract_string(value, '$.device_type')
         WHEN json_type(value, '$.device_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.device_type')::VARCHAR END AS device_type,
    CASE WHEN json_type(value, '$.time_stamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(value, '$.time_stamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN make_timestamp(epoch_ms(TRY_CAST(json_extract_string(value, '$.time_stamp') AS TIMESTAMP)) * 1000)::TIMESTAMPTZ END AS time_stamp,
    CASE WHEN json_type(value, '$.result_data') = 'OBJECT'
          AND list_bool_and(list_transform(json_keys(value, '$.result_data'),
                lambda k: json_type(json_extract(value, '$.result_data'), '$."' || k || '"') = 'VARCHAR'))
         THEN json_extract(value, '$.result_data') END AS rd
  FROM o
)
SELECT *,
  CASE WHEN rd IS NOT NULL THEN '{' || COALESCE(array_to_string(list_transform(list_sort(json_keys(rd)),
       lambda k: '"' || k || '":"' || json_extract_string(rd, '$."' || k || '"') || '"'), ','), '') || '}' END AS rd_json,
  CASE WHEN regexp_full_match(json_extract_string(rd, '$.a'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(json_extract_string(rd, '$.a') AS DOUBLE) END AS a
FROM f
"""

_CONTRIB_SQL = f"""
WITH d AS ({DEVICE_DECODED_SQL}), t AS (
  SELECT *, MAX(time_stamp) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM d WHERE time_stamp IS NOT NULL
)
SELECT * FROM t WHERE device_type = '1' AND ps_key IS NOT NULL
  AND json_type(value, '$.device_type') = 'VARCHAR' AND json_type(value, '$.ps_key') = 'VARCHAR'
"""

_WINDOWED_SQL = f"""
WITH c AS ({_CONTRIB_SQL}), x AS (
  SELECT c.*, make_timestamp((FLOOR(epoch_us(time_stamp) / 300000000) * 300000000 - k * 300000000)::BIGINT)::TIMESTAMPTZ AS ws
  FROM c, range(0, 3) r(k)
)
SELECT * FROM x WHERE wm IS NULL OR ws + INTERVAL 15 MINUTE > wm
"""

DEVICE_WINDOW_STATS_SQL = f"""
SELECT ps_key, ws::TIMESTAMP AS start_time, (ws + INTERVAL 15 MINUTE)::TIMESTAMP AS end_time, COUNT(*) AS readings,
  AVG(a) AS mean_a
FROM ({_WINDOWED_SQL}) GROUP BY ps_key, ws
"""

DEVICE_WINDOW_PAYLOADS_SQL = f"""
SELECT ps_key, ws::TIMESTAMP AS start_time, (ws + INTERVAL 15 MINUTE)::TIMESTAMP AS end_time,
  string_agg(COALESCE(rd_json, ''), '' ORDER BY time_stamp, msg_offset) AS example_data
FROM ({_WINDOWED_SQL}) GROUP BY ps_key, ws
"""

DEVICE_LATE_READINGS_SQL = f"""
WITH c AS ({_CONTRIB_SQL}), x AS (
  SELECT c.*, (
    SELECT COUNT(*) FROM range(0, 3) r(k)
    WHERE wm IS NOT NULL AND make_timestamp((FLOOR(epoch_us(time_stamp) / 300000000) * 300000000 - k * 300000000)::BIGINT)::TIMESTAMPTZ
          + INTERVAL 15 MINUTE <= wm) AS dropped
  FROM c
)
SELECT msg_offset, ps_key, time_stamp::TIMESTAMP AS time_stamp, wm::TIMESTAMP AS watermark, dropped::INTEGER AS windows_dropped FROM x WHERE dropped >= 1
"""

DEVICE_LATEST_STATE_SQL = f"""
WITH d AS ({DEVICE_DECODED_SQL}), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ps_key ORDER BY time_stamp DESC, msg_offset DESC) AS rn
  FROM d WHERE ps_key IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT ps_key, time_stamp::TIMESTAMP AS time_stamp, device_type, rd_json AS result_data, msg_offset FROM r WHERE rn = 1
"""


def run_latest_state_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously merge device readings into the latest-state table keyed by ps_key.

    The merge keeps the newer row per key, so the final table does not depend
    on batch boundaries and a replayed batch changes nothing.
    """
    from eventide.streaming import replay, sinks

    use_utc(spark)
    stream = D.decode(replay.table_stream(spark, source, max_files_per_trigger))
    rows = stream.filter(F.col("ps_key").isNotNull() & F.col("time_stamp").isNotNull()).select(*LATEST_COLUMNS)
    q = sinks.upsert(rows, sink, ["ps_key"], checkpoint, output_mode="append",
                     rule=lambda cur, inc: newest_wins(cur, inc), trigger=trigger)
    sinks.run_to_end(q)


def run_windows_stream(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append closed inverter windows read from ``source`` to ``sink``; see :func:`open_payloads`."""
    from eventide.streaming import replay
    from eventide.streaming import state as S

    use_utc(spark)
    step = S.closing_windows("time_stamp", payload_parts, joined_payloads)
    S.run_steps(timed_readings(replay.table_stream(spark, source, max_files_per_trigger)), step, sink, state, checkpoint, trigger)


def open_payloads(spark: SparkSession, state: str) -> DataFrame:
    """Windows that the continuous job has not closed yet, as they stand."""
    from eventide.streaming import state as S

    return joined_payloads(S.held(spark, state)[0])


def device_window_payloads_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """Closed and open windows of the continuous job after reading the whole table once."""
    from eventide.streaming import state as S

    work = run_dir(spark, "device-windows-stream")
    run_windows_stream(spark, table_path(root, "device_msg"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out").unionByName(open_payloads(spark, f"{work}/state"))
