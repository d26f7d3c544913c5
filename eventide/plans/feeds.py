"""Daily health of the message feeds: what arrived, what was unusable, what came twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import cdn, devices, payments
from eventide.sources import cdn as C
from eventide.sources import devices as D
from eventide.sources import payments as P


def feed_quality(messages: DataFrame, checked: DataFrame) -> DataFrame:
    """Per UTC arrival day: ``messages``, ``rejected`` and ``repeats``.

    ``checked`` has a row (arrival_ts, bad) for each message.  A repeat is a text that an earlier message
    had, on whatever day: all texts but the first delivery of each, so one aggregation by text that keeps
    its first day is enough.
    """
    day = F.to_date("arrival_ts").alias("day")
    arrived = messages.groupBy(day).agg(F.count("*").alias("messages"), F.count("value").alias("repeats"))
    rejected = checked.groupBy(day).agg(F.count_if("bad").alias("rejected"))
    texts = messages.where("value is not null").groupBy("value").agg(F.min_by(F.struct(day), "msg_offset").alias("first"))
    firsts = texts.groupBy("first.day").agg((-F.count("*")).alias("repeats"))
    parts = arrived.unionByName(rejected, allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True)
    return parts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("messages", "rejected", "repeats")])


def feed_quality_daily_query(spark: SparkSession, root: str) -> DataFrame:
    """The report for payments, CDN log and device readings together."""
    paid, logged, read = payments.load(spark, root), cdn.load(spark, root)[0], devices.load(spark, root)
    feeds = {
        "payment_msg": (paid, P.decode(paid).select("arrival_ts", F.col("reason").isNotNull().alias("bad"))),
        "cdn_access_log": (logged, C.decode(logged).select("arrival_ts", F.col("reason").isNotNull().alias("bad"))),
        "device_msg": (read, D.outcomes(read).select("arrival_ts", (F.col("outcome") != "decoded").alias("bad"))),
    }
    reports = [feed_quality(*tables).select(F.lit(feed).alias("feed"), "*") for feed, tables in feeds.items()]
    return reduce(DataFrame.unionByName, reports)
