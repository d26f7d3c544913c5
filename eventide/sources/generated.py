"""Generated rows for load tests and replays.

Every value is a function of (seed, row id, column) through ``xxhash64``, so a
generated table is the same on every run and for any partitioning or
parallelism; ``spark.range`` spreads the ids over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1
DEFAULT_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def uniform(seed: int, row_id: Column, column: str, *extra: Column) -> Column:
    """A number in [0, 1) determined by (seed, row id, column name, extra...)."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(column), *extra)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, row_id: Column, column: str, lo: int, hi: int) -> Column:
    """An integer uniform in [lo, hi] (both included)."""
    return (F.lit(lo) + F.floor(uniform(seed, row_id, column) * F.lit(hi - lo + 1))).cast("long")


def random_string(seed: int, row_id: Column, column: str, length: int, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """A string of exactly ``length`` characters drawn from ``alphabet``."""
    if length <= 0:
        return F.lit("")
    chars = F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda p: F.substring(
            F.lit(alphabet),
            (F.pmod(F.xxhash64(F.lit(seed), row_id, F.lit(column), p), F.lit(len(alphabet))) + 1).cast("int"),
            1,
        ),
    )
    return F.array_join(chars, "")


def sequence(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Longs lo..hi, both included, as column ``n``."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", "n")


def rows(spark: SparkSession, n: int, seed: int, lo: int, hi: int, length: int,
         alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """``n`` rows (id, a INT uniform in [lo, hi], b STRING of ``length`` characters)."""
    ids = spark.range(n)
    return shape_rows(ids, seed, lo, hi, length, alphabet)


def shape_rows(ids: DataFrame, seed: int, lo: int, hi: int, length: int, alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """The generated columns for an ``id`` column (batch or streaming)."""
    rid = F.col("id")
    return ids.select(
        rid.cast("long").alias("id"),
        uniform_int(seed, rid, "a", lo, hi).cast("int").alias("a"),
        random_string(seed, rid, "b", length, alphabet).alias("b"),
    )


def rate_stream(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """An endless stream of row numbers (``id``), ``rows_per_batch`` per micro-batch."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
        .select(F.col("value").alias("id"))
    )
