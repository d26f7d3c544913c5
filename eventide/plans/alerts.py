"""Alerts for users who go idle, taken back when a late action proves them wrong.

An alert for a user fires once the gap after one of the user's actions has passed.  It is announced as soon as
some action from after that moment has arrived, unless an action of the user within the gap is known by then;
should such an action arrive later, the alert is taken back.

What an arrival announces or takes back depends only on the earliest arrival at each moment, so the job keeps one
row per user and moment and gives the same alerts wherever its micro-batches end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.plans.users import GAP_SECONDS, timed
from eventide.session import run_dir, table_path, use_utc
from eventide.sinks import keyed
from eventide.streaming import replay
from eventide.streaming import state as S

_HOUR = 3_600_000_000


def _moments(rows: DataFrame) -> DataFrame:
    """The earliest arrival per user and moment: (name, t, first), ``t`` in microseconds."""
    return rows.groupBy("name", "t").agg(F.min("first").alias("first"))


def _first_after(moments: DataFrame, arrivals: DataFrame, gap: int) -> DataFrame:
    """For each moment ``t``: the first of ``arrivals``, of any user, that is later than ``t + gap``, as (t, passed)."""
    back = -F.col("t")  # from the latest moment to the earliest
    probes = moments.select((back - gap).alias("back"), F.lit(0).alias("arrival"), F.lit(None).cast("long").alias("first")).distinct()
    seen = arrivals.groupBy(back.alias("back")).agg((-F.min("first")).alias("first")).select("back", F.lit(1).alias("arrival"), "first")
    block = F.floor(F.col("back") / _HOUR).cast("long")
    earliest = ordered.running(probes.unionByName(seen), [], ["back", "arrival"], block, F.col("first"), "max", "earliest")
    return earliest.where("arrival = 0").select((-F.col("back") - gap).alias("t"), (-F.col("earliest")).alias("passed"))


def alerts(moments: DataFrame, gap_seconds: int) -> DataFrame:
    """Every alert and the first arrival that refutes it: (name, t, first, refuted, fire)."""
    gap = gap_seconds * 1_000_000
    return ordered.least_within(moments, ["name"], "t", gap, "first", "refuted").withColumn("fire", F.col("t") + gap)


def alert_changes(new: DataFrame, past: DataFrame | None = None, latest: int | None = None, since: int | None = None,
                  gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Alerts that new arrivals announce (change 1) or take back (-1): (name, fire_time, change, cause).

    ``new`` and ``past`` have a row per user and moment.  ``past`` holds earlier arrivals, the last of which was
    ``since``; the latest moment among them was ``latest``.
    """
    moments = new if past is None else _moments(new.unionByName(past))
    passed = F.col("passed")
    if latest is not None:  # an alert from before then waits for its own action only
        passed = F.when(F.col("fire") < latest, F.col("first")).otherwise(passed)
    every = alerts(moments, gap_seconds).join(_first_after(moments, new, gap_seconds * 1_000_000), "t", "left")
    announced = every.withColumn("announced", F.when(passed.isNotNull(), F.greatest("first", passed))).where(
        "announced is not null and (refuted is null or refuted > announced)")
    both = F.array(F.struct(F.lit(1).alias("change"), F.col("announced").alias("cause")),
                   F.struct(F.lit(-1).alias("change"), F.col("refuted").alias("cause")))
    each = announced.select("name", F.timestamp_micros("fire").alias("fire_time"), F.explode(both).alias("c")).select("name", "fire_time", "c.*")
    return each.where(F.col("cause").isNotNull() if since is None else F.col("cause") > since)


def _history(spark: SparkSession, state: str, earliest: int, before: int | None = None) -> DataFrame:
    """Moments from ``earliest`` on that micro-batches below ``before`` have kept."""
    kept = spark.read.parquet(f"{state}/moments").where(F.col("t") >= earliest)
    return (kept if before is None else kept.where(F.col("batch") < before)).drop("batch")


def run_idle_alerts(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append alerts and withdrawals for actions read from ``source``, action_id rising from batch to batch.

    Actions may be late by any time.  A micro-batch reads as much of the history as its actions reach
    back, and adds its own moments.  One that is repeated after a failure writes the same again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session, batch = batch.sparkSession, batch.persist()
        try:
            marks = keyed.read(session, f"{state}/marks", before=batch_id)
            latest, since = marks.first() if marks is not None else (None, None)
            first, last, arrival = batch.agg(F.min("t"), F.max("t"), F.max("first")).first()
            new, past = _moments(batch), None
            if latest is not None:
                reach = min(latest, latest if first is None else first) - gap_seconds * 1_000_000
                past = _history(session, state, reach, batch_id)
            alert_changes(new, past, latest, since, gap_seconds).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
            new.write.mode("overwrite").parquet(f"{state}/moments/batch={batch_id}")
            if last is not None:
                mark = session.range(1).select(F.lit(max(last, last if latest is None else latest)).cast("long").alias("latest"),
                                               F.lit(arrival).cast("long").alias("since"))
                keyed.merge(session, mark, f"{state}/marks", batch_id, lambda old, new: new)
        finally:
            batch.unpersist()

    use_utc(spark)
    actions = timed(replay.table_stream(spark, source, max_files_per_trigger))
    stream = actions.select("name", F.unix_micros("t").alias("t"), F.col("action_id").alias("first"))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def pending_alerts(spark: SparkSession, state: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Alerts that would still be announced if no more actions came; they have no cause."""
    marks = keyed.read(spark, f"{state}/marks")
    latest = marks.first()["latest"] if marks is not None else 0
    open_alerts = alerts(_moments(_history(spark, state, latest - gap_seconds * 1_000_000)), gap_seconds).where("refuted is null")
    return open_alerts.select("name", F.timestamp_micros("fire").alias("fire_time"), F.lit(1).alias("change"), F.lit(None).cast("long").alias("cause"))


def user_idle_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    """All alerts and withdrawals of the continuous job over the whole table, and those pending at its end."""
    work = run_dir(spark, "idle-alerts")
    run_idle_alerts(spark, table_path(root, "user_actions"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out").unionByName(pending_alerts(spark, f"{work}/state"))
