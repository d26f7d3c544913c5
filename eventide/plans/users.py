"""User-action jobs: running counts per user, idle detection, sessions and sliding
window counts.

Input: ``user_actions`` (action_id in arrival order, ts text, name, sex, action,
is_delete).  Event time is ts read as UTC ('T' accepted between date and
time); names compare exactly.  Every ordered computation runs as a
block-decomposed scan, so a user holding a large share of all actions is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import utc_seconds_or_t
from eventide.operators import ordered, windows
from eventide.session import read_table, use_utc

GAP_SECONDS = 60
IDLE_DELAY = 900


def load(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_actions")


def timed(actions: DataFrame) -> DataFrame:
    """Actions with a name and a readable time, with event time ``t``."""
    return actions.withColumn("t", utc_seconds_or_t(F.col("ts"))).filter(
        F.col("name").isNotNull() & F.col("t").isNotNull()
    )


def running_count_by_key(df: DataFrame, key: Column, order_col: str, rows_per_block: int = 1 << 16) -> DataFrame:
    """Add ``key`` and ``count``: rows with the same key at or before this one in ``order_col`` order."""
    keyed_rows = df.withColumn("key", key)
    return ordered.running(
        keyed_rows, ["key"], [order_col], ordered.offset_block(order_col, rows_per_block), F.lit(1), "count", "count"
    )


def user_action_running_count(actions: DataFrame) -> DataFrame:
    """For every action with a name: how many actions that name has made so far."""
    named = actions.filter(F.col("name").isNotNull()).select("action_id", "name")
    out = ordered.running(named, ["name"], ["action_id"], ordered.offset_block("action_id"), F.lit(1), "count", "count")
    return out.select("action_id", "name", F.col("count").cast("long"))


def user_action_running_count_query(spark: SparkSession, root: str) -> DataFrame:
    return user_action_running_count(load(spark, root))


def after_gap(seconds: int, t: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(t) + F.lit(seconds * 1_000_000))


def gap_ends(t: DataFrame, gap_seconds: int, block_seconds: int, sums: dict[str, Column]) -> DataFrame:
    """Rows that follow their user's previous one by more than the gap, and one row per user after the last.

    Each has ``before``, the time of the previous row, and the ``sums`` over all earlier rows.  A single ordered
    scan finds them; each user's actions are scanned in ``block_seconds`` spans, which bounds what one
    task holds even for a user with a large share of all actions.
    """
    seen = {"before": (F.col("t"), "max"), **{name: (value, "sum") for name, value in sums.items()}}
    scanned = ordered.running_all(t, ["name"], ["t", "action_id"], ordered.time_block("t", block_seconds), seen, inclusive=False)
    later = scanned.where(F.col("t") > after_gap(gap_seconds, F.col("before"))).select("name", "t", *seen)
    last = t.groupBy("name").agg(F.max("t").alias("before"), *[F.sum(value).alias(name) for name, value in sums.items()])
    return later.unionByName(last, allowMissingColumns=True)


def user_idle_counts(actions: DataFrame, gap_seconds: int = GAP_SECONDS, block_seconds: int = 60) -> DataFrame:
    """A user's cumulative action count each time the user then stays idle for more than the gap.

    Emits (name, count, fire_time) for every action whose next action by the
    same name is more than ``gap_seconds`` later, or that has none; fire_time
    is the action's time plus the gap.  Counts never reset.
    """
    t = timed(actions).select("action_id", "name", "t")
    idle = gap_ends(t, gap_seconds, block_seconds, {"count": F.lit(1).cast("long")})
    return idle.select("name", "count", after_gap(gap_seconds, F.col("before")).alias("fire_time"))


def user_idle_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return user_idle_counts(load(spark, root))


def user_sessions(actions: DataFrame, gap_seconds: int = GAP_SECONDS, block_seconds: int = 60) -> DataFrame:
    """Sessions per user: a new one starts at an action more than the gap after the previous one.

    What a session holds is the difference between the sums up to its end and those up to its beginning.
    """
    t = timed(actions).select("action_id", "name", "t", (F.lower("action") == "click").alias("click"), (F.col("is_delete") == 1).alias("delete"))
    counts = {"actions": F.lit(1).cast("long"), "clicks": F.coalesce(F.col("click"), F.lit(False)).cast("long"),
              "deletes": F.coalesce(F.col("delete"), F.lit(False)).cast("long")}
    ends = gap_ends(t, gap_seconds, block_seconds, counts)
    first = t.groupBy("name").agg(F.min("t").alias("first"))
    order = Window.partitionBy("name").orderBy("before")
    started = F.lag("t").over(order)
    held = [(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c) for c in counts]
    sessions = ends.select("name", started.alias("started"), "before", *held)
    return sessions.join(first, "name").select(
        "name", F.coalesce("started", "first").alias("session_start"), after_gap(gap_seconds, F.col("before")).alias("session_end"), *counts)


def user_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    return user_sessions(load(spark, root))


def user_action_sliding_counts(
    actions: DataFrame, size_seconds: int = 900, slide_seconds: int = 300, delay_seconds: int = 300
) -> DataFrame:
    """Clicks, scrolls and all actions per user in sliding windows, flagged rows left out.

    The watermark comes from every usable row, flagged ones included; a row is
    left out of windows that closed before it arrived.
    """
    t = timed(actions).select("action_id", "name", "t", "action", "is_delete")
    marked = windows.with_watermark(t, "action_id", "t", delay_seconds, "_wm")
    kept = marked.filter(F.col("is_delete").isNull() | (F.col("is_delete") != 1))
    w = windows.sliding_windows(kept, "t", size_seconds, slide_seconds, "_wm")
    action = F.lower(F.col("action"))
    return w.groupBy("name", "window_start", "window_end").agg(
        F.count_if(action == "click").alias("clicks"),
        F.count_if(action == "scroll").alias("scrolls"),
        F.count(F.lit(1)).alias("total"),
    )


def user_action_sliding_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return user_action_sliding_counts(load(spark, root))


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per UTC day: distinct active users, actions, clicks and rows flagged for deletion."""
    t = timed(actions).withColumn("day", F.to_date("t"))
    per_user = t.groupBy("day", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.lower(F.col("action")) == "click").alias("_clicks"),
        F.count_if(F.col("is_delete") == 1).alias("_deletes"),
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_n").alias("actions"),
        F.sum("_clicks").alias("clicks"), F.sum("_deletes").alias("deletes"),
    )


def user_daily_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return user_daily_activity(load(spark, root))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many were active again so many days later.

    Rows flagged for deletion don't count.  Actions are reduced to one row per user and day at first.
    """
    t = timed(actions).where("is_delete is null or is_delete != 1")
    days = t.select("name", F.to_date("t").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("name"))
    cohorts = days.select(first.alias("first_day"), "day").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("users"))
    # everyone is active on the first day
    return cohorts.withColumn("cohort", F.max("users").over(Window.partitionBy("first_day")))


def user_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return user_retention(load(spark, root))


# ---------------------------------------------------------------- SQL over the same tables

_TIMED_SQL = """
SELECT *, TRY_STRPTIME(replace(ts, 'T', ' '), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS t
FROM user_actions
WHERE name IS NOT NULL AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_STRPTIME(replace(ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

USER_ACTION_RUNNING_COUNT_SQL = """
SELECT action_id, name, COUNT(*) OVER (PARTITION BY name ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS count
FROM user_actions WHERE name IS NOT NULL
"""

USER_IDLE_COUNTS_SQL = f"""
WITH t AS ({_TIMED_SQL}), r AS (
  SELECT name, t,
    ROW_NUMBER() OVER (PARTITION BY name ORDER BY t, action_id) AS count,
    LEAD(t) OVER (PARTITION BY name ORDER BY t, action_id) AS next_t
  FROM t
)
SELECT name, count, (t + INTERVAL 60 SECOND)::TIMESTAMP AS fire_time FROM r
WHERE next_t IS NULL OR epoch_us(next_t) - epoch_us(t) > 60000000
"""

USER_SESSIONS_SQL = f"""
WITH t AS ({_TIMED_SQL}), p AS (
  SELECT *, LAG(t) OVER (PARTITION BY name ORDER BY t, action_id) AS prev_t FROM t
), s AS (
  SELECT *, SUM(CASE WHEN prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) > 60000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY name ORDER BY t, action_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT name, MIN(t)::TIMESTAMP AS session_start, (MAX(t) + INTERVAL 60 SECOND)::TIMESTAMP AS session_end, COUNT(*) AS actions,
  COUNT(*) FILTER (WHERE lower(action) = 'click') AS clicks, COUNT(*) FILTER (WHERE is_delete = 1) AS deletes
FROM s GROUP BY name, sid
"""

USER_ACTION_SLIDING_COUNTS_SQL = f"""
WITH t AS ({_TIMED_SQL}), w AS (
  SELECT *, MAX(t) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS wm
  FROM t
), x AS (
  SELECT w.*, to_timestamp((FLOOR(epoch(t) / 300) * 300 - k * 300)::DOUBLE) AS ws
  FROM w, range(0, 3) r(k) WHERE is_delete IS NULL OR is_delete <> 1
)
SELECT name, ws::TIMESTAMP AS window_start, (ws + INTERVAL 15 MINUTE)::TIMESTAMP AS window_end,
  COUNT(*) FILTER (WHERE lower(action) = 'click') AS clicks, COUNT(*) FILTER (WHERE lower(action) = 'scroll') AS scrolls,
  COUNT(*) AS total
FROM x WHERE wm IS NULL OR ws + INTERVAL 15 MINUTE > wm GROUP BY name, ws
"""


# ---------------------------------------------------------------- continuous job


def run_running_count_stream(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append (action_id, name, count) for every action read from ``source`` in action_id order."""
    from eventide.streaming import replay
    from eventide.streaming import state as S

    use_utc(spark)
    named = replay.table_stream(spark, source, max_files_per_trigger).filter("name is not null").select("action_id", "name")
    S.run_steps(named, S.running_sum("name", ["action_id"], F.lit(1).cast("long"), "count"), sink, state, checkpoint, trigger)


def user_action_running_count_stream_query(spark: SparkSession, root: str) -> DataFrame:
    from eventide.session import run_dir, table_path
    from eventide.streaming import state as S

    work = run_dir(spark, "running-count-stream")
    run_running_count_stream(spark, table_path(root, "user_actions"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out")


def idle_events(rows: DataFrame, before: int | None, until: int | None, gap_seconds: int) -> DataFrame:
    """Gaps after ``rows (name, t, action_id, n, old)`` that became certain between two watermarks (in microseconds).

    ``n`` is how many actions a row stands for: 1, or for an ``old`` row all up to a user's last counted
    action.  Without ``until`` no more actions follow.  An action that came after the watermark had passed
    it counts, but no gap starts there.
    """
    block = ordered.time_block("t", 60)
    counted = ordered.running(rows, ["name"], ["t", "action_id"], block, F.col("n"), "sum", "count")
    linked = ordered.neighbour(counted, ["name"], ["t", "action_id"], ordered.time_block("t", 60), F.col("t"), "next", "_next")
    fire = F.unix_micros("t") + gap_seconds * 1_000_000
    idle = F.when(F.col("_next").isNotNull(), F.unix_micros("_next") > fire).otherwise(F.lit(True) if until is None else fire <= until)
    if before is not None:  # what fired by then was emitted by then
        idle = idle & (fire > before) & (F.col("old") | (F.unix_micros("t") > before))
    return linked.where(idle).select("name", F.col("count").cast("long").alias("count"), F.timestamp_micros(fire).alias("fire_time"))


def idle_step(gap_seconds: int, delay_seconds: int):
    """Emit each gap once, when the watermark shows that no action falls into it."""
    from eventide.streaming import state as S

    def step(batch: DataFrame, held: DataFrame | None, latest: int | None) -> tuple:
        new = batch.select("name", "t", "action_id", F.lit(1).cast("long").alias("n"), F.lit(False).alias("old"))
        rows = new if held is None else held.unionByName(new)
        before, latest = watermark(latest, delay_seconds), S.later(latest, new, "t")
        until = watermark(latest, delay_seconds)
        ready = F.lit(False) if until is None else F.unix_micros("t") <= until
        last = rows.where(ready).groupBy("name").agg(F.max(F.struct("t", "action_id")).alias("last"), F.sum("n").alias("n"))
        carried = last.select("name", "last.t", "last.action_id", "n", F.lit(True).alias("old"))
        return idle_events(rows.where(ready), before, until, gap_seconds), carried.unionByName(rows.where(~ready)), latest

    return step


def watermark(latest: int | None, delay_seconds: int) -> int | None:
    return None if latest is None else latest - delay_seconds * 1_000_000


def run_idle_counts_stream(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                           delay_seconds: int = IDLE_DELAY, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append (name, count, fire_time) idle events for actions read from ``source``.

    ``delay_seconds`` is how far out of order actions of different micro-batches may come.
    """
    from eventide.streaming import replay
    from eventide.streaming import state as S

    use_utc(spark)
    stream = timed(replay.table_stream(spark, source, max_files_per_trigger))
    S.run_steps(stream, idle_step(gap_seconds, delay_seconds), sink, state, checkpoint, trigger)


def pending_idle_counts(spark: SparkSession, state: str, gap_seconds: int = GAP_SECONDS, delay_seconds: int = IDLE_DELAY) -> DataFrame:
    """Idle events that the continuous job would still emit if no more actions came."""
    from eventide.streaming import state as S

    rows, latest = S.held(spark, state)
    return idle_events(rows, watermark(latest, delay_seconds), None, gap_seconds)


def user_idle_counts_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """Idle events of the continuous job after reading the whole table once, pending ones included."""
    from eventide.session import run_dir, table_path
    from eventide.streaming import state as S

    work = run_dir(spark, "idle-stream")
    run_idle_counts_stream(spark, table_path(root, "user_actions"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out").unionByName(pending_idle_counts(spark, f"{work}/state"))


USER_DAILY_ACTIVITY_SQL = f"""
WITH t AS ({_TIMED_SQL})
SELECT CAST(t AS DATE) AS day, COUNT(DISTINCT name) AS active_users, COUNT(*) AS actions,
  COUNT(*) FILTER (WHERE lower(action) = 'click') AS clicks, COUNT(*) FILTER (WHERE is_delete = 1) AS deletes
FROM t GROUP BY CAST(t AS DATE)
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT name, CAST(t AS DATE) AS day FROM ({_TIMED_SQL}) WHERE is_delete IS DISTINCT FROM 1),
f AS (SELECT name, MIN(day) AS first_day FROM d GROUP BY name)
SELECT first_day, (day - first_day)::INTEGER AS days_later, COUNT(*) AS users,
  (SELECT COUNT(*) FROM f g WHERE g.first_day = f.first_day) AS cohort
FROM d JOIN f USING (name) GROUP BY first_day, day - first_day
"""
