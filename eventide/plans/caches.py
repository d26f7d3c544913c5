"""What an edge cache in each region would save, by replaying the access log against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.sums import exact
from eventide.operators.expiry import fetches
from eventide.plans.cdn import CDN_ENRICHED_SQL, enrich, load
from eventide.session import run_dir
from eventide.sources import cdn as C

KEEP_SECONDS = 3600


def cache_savings(log: DataFrame, ip_ranges: DataFrame, keep_seconds: int = KEEP_SECONDS) -> DataFrame:
    """Requests, hits, bytes and bytes saved per province, with a cache there that keeps each URI for a while.

    Requests are replayed by arrival, then offset.  One for a URI that isn't in the cache is a miss and puts it
    there for ``keep_seconds``; hits don't prolong that.  Requests without a URI or an arrival time are left out.
    """
    spark = log.sparkSession
    work = run_dir(spark, "cache-savings")
    requests = enrich(C.lenient(log, plus=True).where("uri is not null and arrival_ts is not null"), ip_ranges)
    # of requests at the same moment only the first can be a miss
    requests.groupBy(F.struct("province", "uri").alias("key"), F.unix_micros("arrival_ts").alias("at")).agg(
        F.count("*").alias("requests"), F.sum(exact("response_size")).alias("bytes"),
        F.min_by("response_size", "msg_offset").alias("first_bytes"),
    ).write.parquet(f"{work}/moments")
    moments = spark.read.parquet(f"{work}/moments")
    missed = fetches(moments, keep_seconds * 1_000_000, work).withColumn("missed", F.lit(1))
    replayed = moments.join(missed, ["key", "at"], "left")

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)")

    sums = replayed.groupBy("key.province").agg(
        F.sum("requests").alias("requests"), F.count("missed").alias("misses"), total("bytes").alias("bytes"),
        total(F.when(F.col("missed") == 1, exact("first_bytes"))).alias("missed_bytes"))
    return sums.select("province", "requests", (F.col("requests") - F.col("misses")).alias("hits"), "bytes",
                       (F.col("bytes") - F.col("missed_bytes")).cast("decimal(38,0)").alias("saved_bytes"))


def cdn_cache_savings_query(spark: SparkSession, root: str) -> DataFrame:
    return cache_savings(*load(spark, root))


CDN_CACHE_SAVINGS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED ({CDN_ENRICHED_SQL}), q AS MATERIALIZED (
  SELECT province, uri, epoch_us(arrival_ts) AS t, response_size,
    ROW_NUMBER() OVER (PARTITION BY province, uri ORDER BY arrival_ts, msg_offset) AS nth
  FROM e WHERE uri IS NOT NULL
), firsts AS MATERIALIZED (SELECT province, uri, t, MIN(nth) AS next FROM q GROUP BY ALL),
onward AS MATERIALIZED (
  SELECT q.province, q.uri, q.nth, f.next
  FROM q ASOF JOIN firsts f ON q.province = f.province AND q.uri = f.uri AND q.t + 3600000000 <= f.t
), missed AS (
  SELECT province, uri, nth FROM q WHERE nth = 1
  UNION ALL
  SELECT o.province, o.uri, o.next FROM missed m JOIN onward o ON m.province = o.province AND m.uri = o.uri AND m.nth = o.nth
)
SELECT q.province, COUNT(*) AS requests, COUNT(*) FILTER (WHERE m.nth IS NULL) AS hits,
  COALESCE(SUM(response_size), 0)::DECIMAL(38, 0) AS bytes,
  COALESCE(SUM(response_size) FILTER (WHERE m.nth IS NULL), 0)::DECIMAL(38, 0) AS saved_bytes
FROM q LEFT JOIN missed m ON q.province = m.province AND q.uri = m.uri AND q.nth = m.nth
GROUP BY q.province
"""
