"""Weighted averages over a change log of (name, value, weight, kind) observations.

Input: ``weighted_changes`` (change_id, name, value, weight, kind 'add' or
'withdraw').  A withdraw takes an earlier add back out, so the average over
the log equals the average over the adds that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.sums import as_double, exact
from eventide.operators import topk
from eventide.session import read_table, use_utc


def load(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "weighted_changes")


def weighted_avg(value: Column, weight: Column, sign: Column | None = None) -> Column:
    """sum(sign * value * weight) / sum(sign * weight) as DOUBLE, 0.0 when the weights sum to 0.

    A row with a NULL value or weight is left out of both sums.  Values and weights of any size count exactly.
    """
    sign = sign if sign is not None else F.lit(1)
    usable = value.isNotNull() & weight.isNotNull()
    signed = F.when(usable, exact(sign * exact(weight)))
    num = as_double(F.try_sum(exact(value) * signed), F.sum(value.cast("double") * signed.cast("double")))
    return F.coalesce(F.try_divide(num, F.sum(signed).cast("double")), F.lit(0.0))


def weighted_avg_by_name(changes: DataFrame) -> DataFrame:
    """Weighted average per name over the 'add' rows."""
    adds = changes.filter(F.col("kind") == "add")
    return adds.groupBy("name").agg(weighted_avg(F.col("value"), F.col("weight")).alias("weighted_avg"))


def weighted_avg_by_name_query(spark: SparkSession, root: str) -> DataFrame:
    return weighted_avg_by_name(load(spark, root))


def weighted_avg_with_withdrawals(changes: DataFrame) -> DataFrame:
    """Weighted average per name where 'withdraw' rows count with sign -1."""
    sign = F.when(F.col("kind") == "withdraw", F.lit(-1)).otherwise(F.lit(1))
    return changes.groupBy("name").agg(weighted_avg(F.col("value"), F.col("weight"), sign).alias("weighted_avg"))


def weighted_avg_with_withdrawals_query(spark: SparkSession, root: str) -> DataFrame:
    return weighted_avg_with_withdrawals(load(spark, root))


def signed_values(changes: DataFrame) -> DataFrame:
    """(name, value, copies) per change: 1 for an addition, -1 for a withdrawal."""
    sign = F.when(F.col("kind") == "add", 1).otherwise(-1).cast("long")
    return changes.where("kind in ('add', 'withdraw')").select("name", "value", sign.alias("copies"))


def value_counts(signed: DataFrame) -> DataFrame:
    """How often each value of a name remains."""
    return signed.groupBy("name", "value").agg(F.sum("copies").alias("copies"))


def top_remaining(counts: DataFrame, k: int = 2) -> DataFrame:
    """Each name's ``k`` largest values that remain, copies one by one; a single null if none does."""
    left = F.when(F.col("value").isNotNull() & (F.col("copies") > 0), F.least("copies", F.lit(k)).cast("int"))
    each = F.coalesce(F.array_repeat("value", left), F.array(F.lit(None).cast("long")))
    return topk.top_values(counts.select("name", F.explode(each).alias("value")), ["name"], "value", k).select("name", "rank", "value")


def top2_values_with_withdrawals(changes: DataFrame) -> DataFrame:
    """The two largest values of each name; a withdrawn one gives way to the next."""
    return top_remaining(value_counts(signed_values(changes)))


def top2_values_with_withdrawals_query(spark: SparkSession, root: str) -> DataFrame:
    return top2_values_with_withdrawals(load(spark, root))


def run_value_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> None:
    """Continuously add changes read from ``source`` to the counts in the keyed table ``sink``.

    :func:`top_remaining` of that table is each name's current top.
    """
    from eventide.streaming import replay, sinks

    use_utc(spark)
    changes = signed_values(replay.table_stream(spark, source, max_files_per_trigger))
    sinks.run_to_end(sinks.upsert(changes, sink, ["name", "value"], checkpoint, output_mode="append", trigger=trigger,
                                  rule=lambda current, incoming: value_counts(current.unionByName(incoming))))


TOP2_VALUES_WITH_WITHDRAWALS_SQL = """
WITH c AS (
  SELECT name, value, SUM(CASE kind WHEN 'add' THEN 1 ELSE -1 END) AS copies
  FROM weighted_changes WHERE kind IN ('add', 'withdraw') GROUP BY name, value
), r AS (
  SELECT name, value, ROW_NUMBER() OVER (PARTITION BY name ORDER BY value DESC) AS rank
  FROM c, range(0, 2) n(i) WHERE value IS NOT NULL AND i < copies
)
SELECT name, COALESCE(rank, 1)::INTEGER AS rank, value
FROM (SELECT DISTINCT name FROM c) LEFT JOIN (SELECT * FROM r WHERE rank <= 2) USING (name)
"""

WEIGHTED_AVG_BY_NAME_SQL = """
SELECT name, COALESCE(
  SUM(CASE WHEN value IS NOT NULL AND weight IS NOT NULL THEN value * weight END)::DOUBLE
  / NULLIF(SUM(CASE WHEN value IS NOT NULL AND weight IS NOT NULL THEN weight END), 0)::DOUBLE, 0.0) AS weighted_avg
FROM weighted_changes WHERE kind = 'add' GROUP BY name
"""

WEIGHTED_AVG_WITH_WITHDRAWALS_SQL = """
SELECT name, COALESCE(
  SUM(CASE WHEN value IS NOT NULL AND weight IS NOT NULL THEN (CASE WHEN kind = 'withdraw' THEN -1 ELSE 1 END) * value * weight END)::DOUBLE
  / NULLIF(SUM(CASE WHEN value IS NOT NULL AND weight IS NOT NULL THEN (CASE WHEN kind = 'withdraw' THEN -1 ELSE 1 END) * weight END), 0)::DOUBLE,
  0.0) AS weighted_avg
FROM weighted_changes GROUP BY name
"""
