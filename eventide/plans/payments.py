"""Payment feed jobs: province roll-ups, quality reports, lateness, windows, top-k.

Input: ``payment_msg`` (msg_offset, arrival_ts, value) where value is one JSON
payment.  "Valid" means well-formed under the declared schema (see
:mod:`eventide.sources.payments`); province is the name of provinceId 0-6, NULL
otherwise.  Repeated deliveries count each time unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.lookups import province_name
from eventide.functions.times import utc_seconds
from eventide.operators import ordered, topk, windows
from eventide.operators.rows import keep, spread
from eventide.session import read_table, run_dir, table_path, use_utc
from eventide.sinks import keyed
from eventide.sources import payments as P


# Seconds that a message may lag behind the latest creation time and still count in every window.
WINDOW_DELAY = 600


def load(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, "payment_msg"))


def with_province(valid: DataFrame) -> DataFrame:
    return valid.withColumn("province", province_name(F.col("provinceId")))


def approx_distinct(col: str, lg_k: int = 14):
    """Distinct count from a DataSketches HLL sketch with 2**lg_k buckets.

    Small groups are counted from exact hash lists, large ones within about
    0.8% relative error at lg_k = 14; sketches merge, so partial results combine
    before the shuffle and across partitions at any scale.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def money_sum(col: str = "payAmount"):
    """Sum of amounts of any size as DOUBLE (NULL when all are NULL)."""
    return F.sum(F.col(col).cast("double"))


# ---------------------------------------------------------------- roll-ups


def payment_totals(messages: DataFrame) -> DataFrame:
    """Total paid per province (NULL province included) over all valid messages."""
    return (
        with_province(P.valid(messages))
        .groupBy("province")
        .agg(money_sum().alias("pay_amount"))
    )


def payment_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_totals(load(spark, root))


def run_payment_totals(spark: SparkSession, source: str, sink: str, quarantine_sink: str, version: int | None = None) -> None:
    """Batch job: read messages from ``source`` (Parquet), write malformed ones to
    ``quarantine_sink`` and upsert the totals into the keyed table at ``sink``."""
    use_utc(spark)
    messages = spark.read.parquet(source)
    P.quarantine(messages).write.mode("overwrite").parquet(quarantine_sink)
    keyed.merge(spark, payment_totals(messages), sink, version, keyed.replace_by_key(["province"]))


# ---------------------------------------------------------------- decoding


def run_payment_decode(spark: SparkSession, source: str, valid_sink: str, quarantine_sink: str) -> None:
    """Parse the message feed once: validated, typed payments to ``valid_sink``
    (partitioned by UTC arrival date) and malformed messages to ``quarantine_sink``.

    Every payment job accepts the valid table in place of raw messages (except
    those that need the message text: quarantine, redeliveries and publishing),
    so many reports over the same feed share one parse.
    """
    use_utc(spark)
    decoded = P.decode(spark.read.parquet(source)).withColumn("arrival_date", F.to_date("arrival_ts"))
    decoded = decoded.persist()
    try:
        keep(decoded, F.col("reason").isNotNull()).select("msg_offset", "reason", "value").write.mode(
            "overwrite").parquet(quarantine_sink)
        good = keep(decoded, F.col("reason").isNull()).drop("reason", "value")
        good.write.mode("overwrite").partitionBy("arrival_date").parquet(valid_sink)
    finally:
        decoded.unpersist()


def payment_parse_lenient_query(spark: SparkSession, root: str) -> DataFrame:
    return P.lenient(load(spark, root))


def payment_parse_strict_query(spark: SparkSession, root: str) -> DataFrame:
    return P.strict(load(spark, root))


def run_payment_parse_strict(spark: SparkSession, source: str, sink: str) -> None:
    """Write typed rows to ``sink``; the job fails on any malformed message and leaves earlier output as it was."""
    use_utc(spark)
    checked = run_dir(spark, "payments-strict")
    P.strict(spark.read.parquet(source)).write.parquet(checked)
    spark.read.parquet(checked).write.mode("overwrite").parquet(sink)


def payment_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    return P.quarantine(load(spark, root))


def run_payment_quarantine(spark: SparkSession, source: str, sink: str) -> None:
    """Write every malformed message, with its reason, to its own table."""
    use_utc(spark)
    P.quarantine(spark.read.parquet(source)).write.mode("overwrite").parquet(sink)


# ---------------------------------------------------------------- quality and audit


def payment_dedup_totals(messages: DataFrame) -> DataFrame:
    """Totals counting each orderId once: its valid message with the smallest offset.

    One aggregation per orderId replaces a window over all deliveries of an
    order; it keeps fixed-width buffers (``min_by`` per field, province resolved
    afterwards) so Spark hash-aggregates and combines partially before the shuffle.
    """
    v = P.valid(messages).select("msg_offset", "orderId", "payAmount", "provinceId")
    # A message without an orderId is its own group: its offset joins the key.
    solo = F.when(F.col("orderId").isNull(), F.col("msg_offset")).alias("_solo")
    firsts = v.groupBy("orderId", solo).agg(
        F.min_by("provinceId", "msg_offset").alias("provinceId"),
        F.min_by("payAmount", "msg_offset").alias("payAmount"),
    )
    kept = with_province(firsts)
    return kept.groupBy("province").agg(F.count(F.lit(1)).alias("orders"), money_sum().alias("pay_amount"))


def payment_dedup_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_dedup_totals(load(spark, root))


def payment_platform_share(messages: DataFrame) -> DataFrame:
    """Per province: messages, platform-1 messages, their share and amount."""
    v = with_province(P.valid(messages))
    p1 = F.col("payPlatform") == 1
    agg = v.groupBy("province").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(p1).alias("platform1"),
        F.count("payPlatform").alias("_known"),
        F.sum(F.when(p1, F.col("payAmount"))).alias("platform1_amount"),
    )
    share = F.try_divide(F.col("platform1").cast("double"), F.col("_known").cast("double"))
    return agg.select("province", "payments", "platform1", share.alias("platform1_share"), "platform1_amount")


def payment_platform_share_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_platform_share(load(spark, root))


def payment_distinct_orders_approx(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct orderIds per province (see :func:`approx_distinct`)."""
    v = with_province(P.valid(messages))
    return v.groupBy("province").agg(
        approx_distinct("orderId", lg_k).alias("distinct_orders"),
        F.count(F.lit(1)).alias("payments"),
    )


def payment_distinct_orders_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_distinct_orders_approx(load(spark, root))


def payment_amount_quantiles_approx(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of payAmount per province (rank error about 1/accuracy)."""
    v = with_province(P.valid(messages)).filter(F.col("payAmount").isNotNull())
    q = F.percentile_approx("payAmount", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("province").agg(q.alias("q")).select(
        "province", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def payment_amount_quantiles_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_amount_quantiles_approx(load(spark, root))


def payment_late_messages(messages: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Valid messages created more than ``threshold_seconds`` before they arrived."""
    v = P.valid(messages).withColumn("_created", utc_seconds(F.col("createTime")))
    late = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("_created")) / F.lit(1_000_000)).cast("long")
    # NULL, and so left out, where a time is missing
    return keep(v.select("msg_offset", "orderId", late.alias("lateness_seconds")), F.col("lateness_seconds") > threshold_seconds)


def payment_late_messages_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_late_messages(load(spark, root))


def payment_redeliveries(messages: DataFrame) -> DataFrame:
    """Orders delivered in two or more valid messages; ``identical`` when all texts match."""
    v = P.valid(messages).filter(F.col("orderId").isNotNull())
    # Per (order, exact text) first, then per order: both steps hash-aggregate, and
    # the texts are identical exactly when an order has one distinct text.
    per_text = v.groupBy("orderId", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last")
    )
    return (
        per_text.groupBy("orderId")
        .agg(
            F.sum("_n").alias("deliveries"),
            F.min("_first").alias("first_offset"),
            F.max("_last").alias("last_offset"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def payment_redeliveries_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_redeliveries(load(spark, root))


# ---------------------------------------------------------------- ordered and windowed


def payment_running_totals(messages: DataFrame, rows_per_block: int = 1 << 16) -> DataFrame:
    """After each valid message, the total paid so far in its province, in offset order."""
    v = with_province(P.valid(messages)).select("msg_offset", "province", "payAmount")
    out = ordered.running(
        v, ["province"], ["msg_offset"], ordered.offset_block("msg_offset", rows_per_block),
        F.col("payAmount"), "sum", "running_total",
    )
    return out.select("msg_offset", "province", F.col("running_total").cast("double").alias("running_total"))


def payment_running_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_running_totals(load(spark, root))


def usable_payments(messages: DataFrame) -> DataFrame:
    """Valid messages with province and a readable creation time ``_et``."""
    v = with_province(P.valid(messages)).withColumn("_et", utc_seconds(F.col("createTime")))
    return keep(v.select("msg_offset", "province", "payAmount", "_et"), F.col("_et").isNotNull())


def sliding_parts(usable: DataFrame, earlier: int | None = None, size_seconds: int = 900, slide_seconds: int = 300,
                  delay_seconds: int = WINDOW_DELAY) -> DataFrame:
    """Payments and amount per province and window of these messages.

    A message is left out of windows that closed before it arrived: those ending
    at or before the largest earlier creation time minus ``delay_seconds``.
    """
    marked = windows.with_watermark(usable, "msg_offset", "_et", delay_seconds, "_wm", earlier=earlier)
    panes = windows.with_panes(marked, "_et", size_seconds, slide_seconds, "_wm").groupBy("province", "pane", "missed").agg(
        F.count(F.lit(1)).alias("payments"), money_sum().alias("pay_amount"))
    return merged_windows(windows.windows_of_panes(panes, size_seconds, slide_seconds))


def payment_sliding_totals(messages: DataFrame) -> DataFrame:
    """Payments and amount per province in 15-minute windows of creation time, sliding every 5.

    The watermark takes two passes, so payments are written out once instead of parsing their messages twice.
    """
    usable = usable_payments(messages)
    if not P.is_decoded(messages):
        parsed = f"{run_dir(messages.sparkSession, 'sliding-totals')}/usable"
        usable.write.parquet(parsed)
        usable = messages.sparkSession.read.parquet(parsed)
    return sliding_parts(usable)


def payment_sliding_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_sliding_totals(load(spark, root))


def top2_payments_per_province(messages: DataFrame) -> DataFrame:
    """The two largest payAmounts per province as rows; ties kept, all-NULL group gives one NULL row."""
    v = with_province(P.valid(messages))
    return topk.top_values(v, ["province"], "payAmount", 2).select("province", F.col("payAmount").alias("pay_amount"))


def top2_payments_per_province_query(spark: SparkSession, root: str) -> DataFrame:
    return top2_payments_per_province(load(spark, root))


def top2_padded_per_province(messages: DataFrame) -> DataFrame:
    """Exactly two rows per province, rank 1 and 2, NULL where no value exists."""
    v = with_province(P.valid(messages))
    return topk.top_values_padded(v, ["province"], "payAmount", 2).select(
        "province", "rank", F.col("payAmount").alias("pay_amount")
    )


def top2_padded_per_province_query(spark: SparkSession, root: str) -> DataFrame:
    return top2_padded_per_province(load(spark, root))


def payment_hourly_totals(messages: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per province and UTC hour of creation time: payments, amount, and how many arrived late.

    Messages whose createTime is not 'YYYY-MM-DD HH:MM:SS' are left out; late means
    created more than ``late_seconds`` before arrival.
    """
    v = with_province(P.valid(messages)).withColumn("_created", utc_seconds(F.col("createTime")))
    v = v.filter(F.col("_created").isNotNull())
    late = F.unix_micros("arrival_ts") - F.unix_micros("_created") > F.lit(late_seconds * 1_000_000)
    return v.groupBy("province", F.date_trunc("hour", F.col("_created")).alias("hour")).agg(
        F.count(F.lit(1)).alias("payments"), money_sum().alias("pay_amount"), F.count_if(late).alias("late_payments")
    )


def payment_hourly_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_hourly_totals(load(spark, root))


# ---------------------------------------------------------------- publishing


def feed_messages(messages: DataFrame) -> DataFrame:
    """Valid payments as keyless UTF-8 JSON messages (msg_offset, key, value)."""
    v = P.valid(messages)
    body = F.to_json(F.struct(*[F.col(c) for c in P.FIELDS]))
    return v.select("msg_offset", F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def run_payment_feed_publish(spark: SparkSession, source: str, servers: str | None = None, topic: str | None = None,
                             folder: str | None = None) -> None:
    """Publish valid payments read from ``source`` to a Kafka topic, or to ``folder`` as a stand-in."""
    from eventide.sinks import kafka

    use_utc(spark)
    out = feed_messages(spark.read.parquet(source)).select("key", "value")
    if topic is not None:
        kafka.publish(out, servers, topic)
    else:
        kafka.publish_to_folder(out, folder)


def payment_feed_publish_query(spark: SparkSession, root: str) -> DataFrame:
    return feed_messages(load(spark, root))


# ---------------------------------------------------------------- SQL over the same tables

# Valid payment messages with typed fields and province, in DuckDB SQL.
VALID_PAYMENTS_SQL = """
WITH m AS (
  SELECT *, json_valid(value) AS ok FROM payment_msg
), t AS (
  SELECT *,
    CASE WHEN ok THEN json_type(value) END AS jt,
    CASE WHEN ok THEN json_type(value, '$.createTime') END AS t_ct,
    CASE WHEN ok THEN json_type(value, '$.orderId') END AS t_oid,
    CASE WHEN ok THEN json_type(value, '$.payAmount') END AS t_amt,
    CASE WHEN ok THEN json_type(value, '$.payPlatform') END AS t_pp,
    CASE WHEN ok THEN json_type(value, '$.provinceId') END AS t_pid
  FROM m
), f AS (
  SELECT msg_offset, arrival_ts, value, jt, ok,
    CASE WHEN t_ct = 'VARCHAR' THEN json_extract_string(value, '$.createTime') END AS createTime,
    CASE WHEN t_oid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.orderId') AS BIGINT) END AS orderId,
    CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.payAmount') AS DOUBLE) END AS payAmount,
    CASE WHEN t_pp IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.payPlatform') AS INTEGER) END AS payPlatform,
    CASE WHEN t_pid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.provinceId') AS INTEGER) END AS provinceId,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN NOT ok THEN 'not_json'
      WHEN jt <> 'OBJECT' THEN 'not_object'
      WHEN NOT ((t_ct IS NULL OR t_ct IN ('NULL', 'VARCHAR'))
        AND (t_oid IS NULL OR t_oid = 'NULL' OR (t_oid IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(value, '$.orderId') AS BIGINT) IS NOT NULL))
        AND (t_amt IS NULL OR t_amt IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
        AND (t_pp IS NULL OR t_pp = 'NULL' OR (t_pp IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(value, '$.payPlatform') AS INTEGER) IS NOT NULL))
        AND (t_pid IS NULL OR t_pid = 'NULL' OR (t_pid IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(value, '$.provinceId') AS INTEGER) IS NOT NULL)))
      THEN 'bad_type'
    END AS reason
  FROM t
)
SELECT *,
  CASE provinceId WHEN 0 THEN 'Beijing' WHEN 1 THEN 'Shanghai' WHEN 2 THEN 'Hangzhou'
    WHEN 3 THEN 'Shenzhen' WHEN 4 THEN 'Jiangxi' WHEN 5 THEN 'Chongqing' WHEN 6 THEN 'Xizang' END AS province
FROM f
"""

PAYMENT_TOTALS_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL)
SELECT province, CAST(SUM(payAmount) AS DOUBLE) AS pay_amount
FROM v GROUP BY province
"""

PAYMENT_PARSE_LENIENT_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL})
SELECT msg_offset, createTime, orderId, payAmount, payPlatform, provinceId FROM d
WHERE (reason IS NULL OR reason = 'bad_type')
  AND (createTime IS NOT NULL OR orderId IS NOT NULL OR payAmount IS NOT NULL
       OR payPlatform IS NOT NULL OR provinceId IS NOT NULL)
"""

PAYMENT_QUARANTINE_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL})
SELECT msg_offset, reason, value FROM d WHERE reason IS NOT NULL
"""

PAYMENT_DEDUP_TOTALS_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL),
k AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY orderId ORDER BY msg_offset) AS rn FROM v WHERE orderId IS NOT NULL
  ) WHERE rn = 1
  UNION ALL SELECT *, 1 AS rn FROM v WHERE orderId IS NULL
)
SELECT province, COUNT(*) AS orders, CAST(SUM(payAmount) AS DOUBLE) AS pay_amount
FROM k GROUP BY province
"""

PAYMENT_PLATFORM_SHARE_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL)
SELECT province, COUNT(*) AS payments,
  COUNT(*) FILTER (WHERE payPlatform = 1) AS platform1,
  CASE WHEN COUNT(payPlatform) = 0 THEN NULL
       ELSE (COUNT(*) FILTER (WHERE payPlatform = 1))::DOUBLE / COUNT(payPlatform) END AS platform1_share,
  CAST(SUM(payAmount) FILTER (WHERE payPlatform = 1) AS DOUBLE) AS platform1_amount
FROM v GROUP BY province
"""

PAYMENT_LATE_MESSAGES_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (
  SELECT *, TRY_CAST(TRY_STRPTIME(createTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS created
  FROM d WHERE reason IS NULL AND regexp_full_match(createTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
SELECT msg_offset, orderId, CAST(FLOOR((epoch_us(arrival_ts) - epoch_us(created)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM v WHERE created IS NOT NULL AND FLOOR((epoch_us(arrival_ts) - epoch_us(created)) / 1000000.0) > 60
"""

PAYMENT_REDELIVERIES_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL AND orderId IS NOT NULL)
SELECT orderId, COUNT(*) AS deliveries, MIN(msg_offset) AS first_offset, MAX(msg_offset) AS last_offset,
  COUNT(DISTINCT value) = 1 AS identical
FROM v GROUP BY orderId HAVING COUNT(*) >= 2
"""

PAYMENT_RUNNING_TOTALS_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL)
SELECT msg_offset, province,
  CAST(SUM(payAmount) OVER (PARTITION BY province ORDER BY msg_offset
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM v
"""

PAYMENT_SLIDING_TOTALS_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), u AS (
  SELECT *, TRY_CAST(TRY_STRPTIME(createTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS et
  FROM d WHERE reason IS NULL AND regexp_full_match(createTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), w AS (
  SELECT *, MAX(et) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm
  FROM u WHERE et IS NOT NULL
), x AS (
  SELECT w.*, to_timestamp((FLOOR(epoch(et) / 300) * 300 - k * 300)::DOUBLE) AS window_start
  FROM w, range(0, 3) r(k)
)
SELECT province, window_start::TIMESTAMP AS window_start, (window_start + INTERVAL 15 MINUTE)::TIMESTAMP AS window_end, COUNT(*) AS payments,
  CAST(SUM(payAmount) AS DOUBLE) AS pay_amount
FROM x WHERE wm IS NULL OR window_start + INTERVAL 15 MINUTE > wm
GROUP BY province, window_start
"""

TOP2_PAYMENTS_PER_PROVINCE_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL), r AS (
  SELECT province, payAmount, ROW_NUMBER() OVER (PARTITION BY province ORDER BY payAmount DESC NULLS LAST) AS rn FROM v
)
SELECT province, payAmount AS pay_amount FROM r WHERE rn <= 2 AND (rn = 1 OR payAmount IS NOT NULL)
"""

TOP2_PADDED_PER_PROVINCE_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL), r AS (
  SELECT province, payAmount, ROW_NUMBER() OVER (PARTITION BY province ORDER BY payAmount DESC NULLS LAST) AS rn FROM v
), g AS (SELECT DISTINCT province FROM v)
SELECT g.province, s.rank::INTEGER AS rank, r.payAmount AS pay_amount
FROM g CROSS JOIN (VALUES (1), (2)) s(rank)
LEFT JOIN r ON r.province IS NOT DISTINCT FROM g.province AND r.rn = s.rank
"""


# ---------------------------------------------------------------- continuous jobs


def documents(totals: DataFrame, keys: Sequence[str] = ("province",), figures: Sequence[str] = ("pay_amount",)) -> DataFrame:
    """Totals as index documents: doc_id (keys joined by '$', NULL as 'n/a') and a JSON body of keys and figures.

    Other columns (running sums kept with the document) pass through.
    """
    doc_id = F.concat_ws("$", *[F.coalesce(F.col(k).cast("string"), F.lit("n/a")) for k in keys])
    body = F.to_json(F.struct(*keys, *figures), {"ignoreNullFields": "false"})
    return totals.select(doc_id.alias("doc_id"), *keys, *figures, body.alias("body"), *[c for c in totals.columns if c not in (*keys, *figures)])


def _summed(parts: DataFrame, keys: Sequence[str], figures: Sequence[str]) -> DataFrame:
    """Documents from partial totals: amounts, how many there are, and payments."""
    totals = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("_sum", "_amounts", "payments")])
    return documents(totals.withColumn("pay_amount", F.when(F.col("_amounts") > 0, F.col("_sum"))), keys, figures)


def run_payment_totals_stream(
    spark: SparkSession, source: str, sink: str, quarantine_sink: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, keys: Sequence[str] = ("province",), figures: Sequence[str] = ("pay_amount",),
) -> None:
    """Continuous roll-up: messages from ``source`` (Parquet files, read as a stream)
    update the documents in the keyed table ``sink``, one per combination of ``keys``
    (province, platform) with ``figures`` (payments, pay_amount); malformed messages
    go to ``quarantine_sink``.  Restarting from ``checkpoint`` resumes without
    losing or double-counting a message.

    Each micro-batch is decoded once: its malformed messages are written to
    ``quarantine_sink/batch=<id>`` and its partial totals are
    added to the previous version of the document table.  The table is the
    state: version ``id`` is computed from version ``id - 1`` and batch ``id``, so a
    replayed batch rewrites the same files.
    """
    from eventide.streaming import replay

    use_utc(spark)
    stream = replay.table_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = P.decode(batch).persist()
        try:
            bad = keep(decoded, F.col("reason").isNotNull()).select("msg_offset", "reason", "value")
            bad.write.mode("overwrite").parquet(f"{quarantine_sink.rstrip('/')}/batch={batch_id}")
            valid = with_province(keep(decoded, F.col("reason").isNull())).withColumnRenamed("payPlatform", "platform")
            partial = valid.groupBy(*keys).agg(
                F.sum("payAmount").alias("_sum"), F.count("payAmount").alias("_amounts"), F.count("*").alias("payments"))
            keyed.merge(spark, _summed(partial, keys, figures), sink, batch_id,
                        lambda current, incoming: _summed(current.unionByName(incoming), keys, figures))
        finally:
            decoded.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def payment_totals_stream_query(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "payment-totals-stream")
    run_payment_totals_stream(spark, table_path(root, "payment_msg"), f"{work}/docs", f"{work}/quarantine",
                              f"{work}/checkpoint")
    return keyed.read(spark, f"{work}/docs").select("doc_id", "province", "pay_amount")


def platform_pay_amount_index_query(spark: SparkSession, root: str) -> DataFrame:
    """The index of payments and amount per province and platform after reading the whole feed as a stream."""
    work = run_dir(spark, "platform-index")
    run_payment_totals_stream(spark, table_path(root, "payment_msg"), f"{work}/docs", f"{work}/quarantine", f"{work}/checkpoint",
                              keys=("province", "platform"), figures=("payments", "pay_amount"))
    return keyed.read(spark, f"{work}/docs").select("doc_id", "province", "platform", "payments", "pay_amount")


def merged_windows(parts: DataFrame) -> DataFrame:
    """Window totals from partial ones."""
    return parts.groupBy("province", "window_start", "window_end").agg(
        F.sum("payments").alias("payments"), F.sum("pay_amount").alias("pay_amount"))


def run_sliding_totals_stream(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append closed payment windows read from ``source`` to ``sink``; see :func:`open_windows`."""
    from eventide.streaming import replay
    from eventide.streaming import state as S

    use_utc(spark)
    step = S.closing_windows("_et", sliding_parts, merged_windows, WINDOW_DELAY)
    S.run_steps(usable_payments(replay.table_stream(spark, source, max_files_per_trigger)), step, sink, state, checkpoint, trigger)


def open_windows(spark: SparkSession, state: str) -> DataFrame:
    """Windows that the continuous job has not closed yet, as they stand."""
    from eventide.streaming import state as S

    return merged_windows(S.held(spark, state)[0])


def payment_sliding_totals_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """Closed and open windows of the continuous job after reading the whole table once."""
    from eventide.streaming import state as S

    work = run_dir(spark, "payment-sliding-stream")
    run_sliding_totals_stream(spark, table_path(root, "payment_msg"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out").unionByName(open_windows(spark, f"{work}/state"))


def run_top2_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Continuously maintained top-2 amounts per province in the keyed table ``sink`` (province, rank, pay_amount).

    Each micro-batch is cut down to two values per province before it meets the stored ones.
    """
    from eventide.streaming import replay, sinks

    def best(current: DataFrame, incoming: DataFrame) -> DataFrame:
        return topk.top_values(current.unionByName(incoming), ["province"], "pay_amount", 2).select("province", "rank", "pay_amount")

    use_utc(spark)
    paid = with_province(P.valid(replay.table_stream(spark, source, max_files_per_trigger)))
    rows = paid.select("province", F.lit(1).alias("rank"), F.col("payAmount").alias("pay_amount"))
    sinks.run_to_end(sinks.upsert(rows, sink, ["province", "rank"], checkpoint, output_mode="append", rule=best, trigger=trigger))


def top2_payments_stream_query(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "top2-stream")
    run_top2_stream(spark, table_path(root, "payment_msg"), f"{work}/top2", f"{work}/checkpoint")
    return keyed.read(spark, f"{work}/top2")


TOP2_PAYMENTS_STREAM_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (SELECT * FROM d WHERE reason IS NULL), r AS (
  SELECT province, payAmount, ROW_NUMBER() OVER (PARTITION BY province ORDER BY payAmount DESC NULLS LAST) AS rn FROM v
)
SELECT province, rn::INTEGER AS rank, payAmount AS pay_amount FROM r WHERE rn <= 2 AND (rn = 1 OR payAmount IS NOT NULL)
"""

PAYMENT_TOTALS_STREAM_SQL = f"""
SELECT COALESCE(province, 'n/a') AS doc_id, province, pay_amount FROM ({PAYMENT_TOTALS_SQL})
"""

PAYMENT_HOURLY_TOTALS_SQL = f"""
WITH d AS ({VALID_PAYMENTS_SQL}), v AS (
  SELECT *, TRY_CAST(TRY_STRPTIME(createTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS created
  FROM d WHERE reason IS NULL AND regexp_full_match(createTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
SELECT province, date_trunc('hour', created)::TIMESTAMP AS hour, COUNT(*) AS payments,
  CAST(SUM(payAmount) AS DOUBLE) AS pay_amount,
  COUNT(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(created) > 60000000) AS late_payments
FROM v WHERE created IS NOT NULL GROUP BY province, date_trunc('hour', created)
"""
