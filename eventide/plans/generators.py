"""Stand-in data for load tests and replays, shaped like (and continuing) the feeds.

All values are functions of (seed, row id, column), repeatable for any cluster layout.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import utc_seconds_or_t
from eventide.plans import payments, words
from eventide.session import read_table, run_dir, use_utc
from eventide.sinks import keyed
from eventide.sources import generated as G
from eventide.sources import payments as P

DEFAULT_SEED = 42
_TS = "yyyy-MM-dd HH:mm:ss"
EPOCH = "1970-01-01 00:00:00"
# Exact sums, so that the order in which batches are added makes no difference.
MONEY = "decimal(38,14)"


def generated_rows(spark: SparkSession, token_rows: DataFrame, n: int, seed: int = DEFAULT_SEED,
                   lo: int | None = None, hi: int | None = None, length: int = 8,
                   alphabet: str = G.DEFAULT_ALPHABET) -> DataFrame:
    """``n`` rows shaped like token_rows; lo and hi default to the range of its non-null a."""
    if lo is None or hi is None:
        r = token_rows.agg(F.min("a").alias("lo"), F.max("a").alias("hi")).first()
        lo = (r["lo"] if r["lo"] is not None else 0) if lo is None else lo
        hi = (r["hi"] if r["hi"] is not None else lo) if hi is None else hi
    return G.rows(spark, n, seed, int(lo), int(hi), length, alphabet)


def generated_rows_query(spark: SparkSession, root: str) -> DataFrame:
    t = words.load_tokens(spark, root)
    return generated_rows(spark, t, t.count())


def generated_stream(spark: SparkSession, rows_per_batch: int, seed: int, lo: int, hi: int, length: int = 8) -> DataFrame:
    """An endless stream of generated rows, each a function of (seed, row number)."""
    return G.shape_rows(G.rate_stream(spark, rows_per_batch), seed, lo, hi, length)


def generated_stream_rows_query(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Run the generated stream for a few micro-batches into a folder and read what it wrote.

    Each start with an available-now trigger emits one more micro-batch and
    resumes from the checkpoint, so the folder holds rows 0..n-1 exactly once.
    """
    from eventide.streaming import sinks

    t = words.load_tokens(spark, root)
    r = t.agg(F.min("a").alias("lo"), F.max("a").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    per_batch = max(1, -(-int(r["n"]) // batches))
    out, chk = run_dir(spark, "generated-stream"), run_dir(spark, "generated-stream-chk")
    for _ in range(batches):
        stream = generated_stream(spark, per_batch, DEFAULT_SEED, int(r["lo"]), int(r["hi"]))
        sinks.run_to_end(sinks.append_files(stream, out, chk))
    return spark.read.parquet(out)


def generate_payments(messages: DataFrame, n: int, seed: int = DEFAULT_SEED, start_order_id: int | None = None,
                      start_time: str | None = None, per_second: int = 2) -> DataFrame:
    """``n`` payment messages continuing the feed: rising orderIds, amounts uniform in
    [0, 100000), platform 0 for 90%, provinces 0-6 uniform, createTime non-decreasing."""
    start_order_id, start_time = continuation(messages, start_order_id, start_time)
    return shape_payments(messages.sparkSession.range(n), seed, start_order_id, start_time, per_second)


def continuation(messages: DataFrame, start_order_id: int | None = None, start_time: str | None = None) -> tuple[int, str]:
    """The largest orderId and creation time of the feed, unless they are given."""
    if start_order_id is None or start_time is None:
        v = P.valid(messages)
        created = utc_seconds_or_t(F.regexp_replace(F.col("createTime"), "Z$", ""))
        r = v.agg(F.max("orderId").alias("o"), F.date_format(F.max(created), _TS).alias("t")).first()
        # With no accepted message to continue, ids start at 1 and times at the epoch.
        start_order_id = (r["o"] if r["o"] is not None else 0) if start_order_id is None else start_order_id
        start_time = (r["t"] if r["t"] is not None else EPOCH) if start_time is None else start_time
    return start_order_id, start_time


def shape_payments(ids: DataFrame, seed: int, start_order_id: int, start_time: str, per_second: int = 2) -> DataFrame:
    """The generated payments for an ``id`` column; other columns pass through."""
    i = F.col("id")
    start = F.unix_seconds(utc_seconds_or_t(F.lit(start_time)))
    created = F.date_format(F.timestamp_seconds(start + F.floor(i / F.lit(per_second))), _TS)
    rows = ids.select(
        *[c for c in ids.columns if c != "id"],
        (F.lit(start_order_id) + 1 + i).cast("long").alias("orderId"),
        created.alias("createTime"),
        (G.uniform(seed, i, "payAmount") * F.lit(100000.0)).alias("payAmount"),
        F.when(G.uniform(seed, i, "payPlatform") < 0.9, F.lit(0)).otherwise(F.lit(1)).alias("payPlatform"),
        G.uniform_int(seed, i, "provinceId", 0, 6).cast("int").alias("provinceId"),
    )
    return rows.withColumn("value", F.to_json(F.struct(*[F.col(c) for c in P.FIELDS])))


def generate_payments_query(spark: SparkSession, root: str) -> DataFrame:
    m = payments.load(spark, root)
    return generate_payments(m, m.count())


#: Ticks a second of the load test's clock; each releases the payments that fell due since the last.
TICKS = 20


def run_load_test(messages: DataFrame, n: int, sink: str, checkpoint: str, seconds: int = 10, seed: int = DEFAULT_SEED) -> None:
    """Stream ``n`` generated payments evenly over ``seconds`` of real time into a roll-up by second.

    Payment i falls due i * seconds / n after the start.  The keyed table ``sink`` holds, for each second,
    what fell due in it and the longest time from falling due to being counted.
    """
    spark = messages.sparkSession
    start = continuation(messages)
    finished = threading.Event()
    clock = spark.readStream.format("rate").option("rowsPerSecond", TICKS).load()
    # payment i is released by the first tick at or after it is due
    first, end = [F.least(F.lit(n), F.greatest(F.lit(0), F.floor((F.col("value") + k) * n / (TICKS * seconds)) + 1)) for k in (-1, 0)]
    ids = F.when(end > first, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))
    zero = F.unix_millis("timestamp") - F.col("value") * 1000 / TICKS
    due = clock.select("value", zero.alias("zero"), F.explode_outer(F.when(F.col("value") == 0, F.array(F.lit(0).cast("long"))).otherwise(ids)).alias("id"))

    def add(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy("second").agg(
            F.sum("payments").alias("payments"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
            F.sum("pay_amount").cast(MONEY).alias("pay_amount"), F.max("max_delay_ms").alias("max_delay_ms"))

    def count(batch: DataFrame, batch_id: int) -> None:
        released = batch.persist()
        paid = shape_payments(released.where("id is not null"), seed, *start)
        at = (F.col("orderId") - start[0] - 1) * seconds
        sums = paid.groupBy(F.floor(at / n).cast("int").alias("second")).agg(
            F.count("*").alias("payments"), F.min("orderId").alias("first_order"), F.max("orderId").alias("last_order"),
            F.sum(F.col("payAmount").cast(MONEY)).cast(MONEY).alias("pay_amount"), F.min(F.col("zero") + at * 1000 / n).alias("due")).persist()
        last = released.agg(F.max("value")).first()[0]
        sums.count()
        delay = F.greatest(F.lit(0), F.ceil(F.lit(time.time() * 1000) - F.col("due"))).cast("long")
        keyed.merge(spark, sums.withColumn("max_delay_ms", delay).drop("due"), sink, batch_id, add)
        sums.unpersist()
        released.unpersist()
        if last is not None and last >= TICKS * seconds:
            finished.set()

    query = due.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count).start()
    while query.isActive and not finished.wait(0.2):
        pass
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def payment_load_test_query(spark: SparkSession, root: str) -> DataFrame:
    """As many generated payments as the feed holds, streamed within ten seconds."""
    m = payments.load(spark, root)
    work = run_dir(spark, "load-test")
    run_load_test(m, m.count(), f"{work}/seconds", f"{work}/checkpoint")
    return keyed.read(spark, f"{work}/seconds").withColumn("pay_amount", F.col("pay_amount").cast("double"))


# Syllables the generated user names are built from.
SYLLABLES = ["an", "bo", "chi", "da", "el", "fa", "gu", "hi", "jo", "ka", "li", "mo", "nu", "or", "pa", "qi",
             "ra", "su", "ta", "ul", "vi", "wa", "xe", "yo", "zu"]


def generate_user_actions(actions: DataFrame, n: int, seed: int = DEFAULT_SEED, users: int = 50,
                          per_second: int = 20) -> DataFrame:
    """``n`` actions continuing user_actions by weighted sampling of ``users`` generated users."""
    spark = actions.sparkSession
    uid = F.col("id")
    syl = F.array(*[F.lit(s) for s in SYLLABLES])

    def pick(col: str, k: int):
        h = F.xxhash64(F.lit(seed), uid, F.lit(col), F.lit(k))
        return F.get(syl, F.pmod(h, F.lit(len(SYLLABLES))).cast("int"))

    people = spark.range(users).select(
        uid,
        F.initcap(F.concat(pick("first", 0), pick("first", 1), F.lit(" "), pick("last", 0), pick("last", 1))).alias("name"),
        F.when(G.uniform(seed, uid, "sex") < 0.6, F.lit("m")).otherwise(F.lit("f")).alias("sex"),
        (F.lit(1.0) + G.uniform(seed, uid, "weight") * F.lit(99.0)).alias("weight"),
    ).orderBy("id").collect()
    # The user table is fixed-size (``users`` rows), so it travels as literal arrays.
    names = F.array(*[F.lit(p["name"]) for p in people])
    sexes = F.array(*[F.lit(p["sex"]) for p in people])
    weights = F.array(*[F.lit(float(p["weight"])) for p in people])
    bounds, acc = [], 0.0
    for p in people:
        acc += float(p["weight"])
        bounds.append(acc)
    cum = F.array(*[F.lit(b) for b in bounds])
    r = actions.agg(F.max("action_id").alias("m"), F.max(F.unix_seconds(utc_seconds_or_t(F.col("ts")))).alias("t")).first()
    i = F.col("id")
    x = G.uniform(seed, i, "user") * F.lit(acc)
    who = F.least(F.size(F.filter(cum, lambda c: c <= x)), F.lit(users - 1))
    start = F.lit(int(r["t"]) if r["t"] is not None else 0)
    last_id = int(r["m"]) if r["m"] is not None else 0
    return spark.range(n).select(
        (F.lit(last_id) + 1 + i).cast("long").alias("action_id"),
        F.date_format(F.timestamp_seconds(start + F.floor(i / F.lit(per_second))), _TS).alias("ts"),
        F.get(names, who).alias("name"),
        F.get(sexes, who).alias("sex"),
        F.when(G.uniform(seed, i, "action") < 0.9, F.lit("click")).otherwise(F.lit("scroll")).alias("action"),
        F.when(G.uniform(seed, i, "is_delete") < 0.1, F.lit(1)).otherwise(F.lit(0)).alias("is_delete"),
        F.get(weights, who).alias("user_weight"),
    )


def generate_user_actions_query(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    a = read_table(spark, root, "user_actions")
    return generate_user_actions(a, a.count())
