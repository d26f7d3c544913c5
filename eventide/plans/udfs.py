"""Jobs that run user-supplied functions: per-row, vectorized, with setup and counters,
table functions, accumulators, group reducers, table aggregates and functions
called by name from SQL text.  Each gives the same rows as the native job it
mirrors, which is how the user-function paths are checked.
"""

from __future__ import annotations

import functools
import heapq
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import user
from eventide.functions.lookups import province_name_py
from eventide.functions.strings import py_slice_value
from eventide.plans import payments, weights, words
from eventide.session import run_dir
from eventide.sources import payments as P

# ---------------------------------------------------------------- per-row and vectorized


def slice_word(word, begin, end=None):
    """A user function of (word, begin, end): the Python slice word[begin:end]."""
    return py_slice_value(word, begin, end)


class SliceObject:
    """The same function as a callable object."""

    def __call__(self, word, begin, end=None):
        return py_slice_value(word, begin, end)


def udf_scalar_slice(words_df: DataFrame, form: str = "partial", deterministic: bool = True) -> DataFrame:
    """Apply the user slice (begin 1, end 3 passed by name) to every word."""
    forms = {
        "function": lambda: (user.scalar(slice_word, "string", deterministic), True),
        "lambda": lambda: (user.scalar(lambda w, b, e: py_slice_value(w, b, e), "string", deterministic), True),
        "object": lambda: (user.scalar(SliceObject(), "string", deterministic), True),
        "partial": lambda: (user.scalar(functools.partial(slice_word, end=3), "string", deterministic), False),
    }
    fn, takes_end = forms[form]()
    args = [F.col("word"), F.lit(1)] + ([F.lit(3)] if takes_end else [])
    return words_df.select("word_id", fn(*args).alias("slice"))


def udf_scalar_slice_query(spark: SparkSession, root: str) -> DataFrame:
    return udf_scalar_slice(words.load_words(spark, root))


def slice_series(s: pd.Series) -> pd.Series:
    """A user function over a whole column of words: each word sliced [1:3]."""
    return s.str.slice(1, 3).where(s.notna(), None)


def udf_vectorized_slice(words_df: DataFrame) -> DataFrame:
    fn = user.vectorized(slice_series, "string")
    return words_df.select("word_id", fn(F.col("word")).alias("slice"))


def udf_vectorized_slice_query(spark: SparkSession, root: str) -> DataFrame:
    return udf_vectorized_slice(words.load_words(spark, root))


class CountingSlice(user.RowFunction):
    """Slices each word and counts the rows it has seen in ``rows_seen``."""

    def __init__(self, begin: int = 1, end: int = 3) -> None:
        self.begin, self.end = begin, end
        self.rows_seen = None

    def open(self, context: user.Context) -> None:
        self.rows_seen = context.counter("rows_seen")

    def eval(self, word):
        self.rows_seen.inc()
        return py_slice_value(word, self.begin, self.end)

    def close(self) -> None:
        self.rows_seen = None


def udf_with_setup(words_df: DataFrame):
    """Rows (word_id, slice) and an Observation whose ``rows_seen`` is read after an action."""
    out, obs = user.with_setup(
        words_df.select("word_id", "word"), CountingSlice(), ["word"], "slice", "string", ["rows_seen"], "slice_rows"
    )
    return out.select("word_id", "slice"), obs


def udf_with_setup_query(spark: SparkSession, root: str) -> DataFrame:
    return udf_with_setup(words.load_words(spark, root))[0]


# ---------------------------------------------------------------- table functions


class SplitTokens:
    """A user table function: one (pos, token) row per pipe-separated token of b."""

    def eval(self, b):
        if b is None:
            return
        for i, token in enumerate(b.split("|")):
            yield i, token


def udtf_token_rows(rows: DataFrame) -> DataFrame:
    fn = user.table_function(SplitTokens, "pos: int, token: string")
    src = rows.select("row_id", "a", "b")
    return src.lateralJoin(fn(F.col("b").outer())).select("row_id", "a", "pos", "token")


def udtf_token_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return udtf_token_rows(words.load_tokens(spark, root))


# ---------------------------------------------------------------- accumulators


class WeightedAvg(user.Accumulator):
    """(sum of value*weight, sum of weight); withdrawals subtract; 0.0 for a zero weight sum."""

    def create(self):
        return [0, 0]

    def accumulate(self, acc, value, weight):
        if value is not None and weight is not None:
            acc[0] += value * weight
            acc[1] += weight
        return acc

    def retract(self, acc, value, weight):
        if value is not None and weight is not None:
            acc[0] -= value * weight
            acc[1] -= weight
        return acc

    def merge(self, acc, other):
        return [acc[0] + other[0], acc[1] + other[1]]

    def result(self, acc):
        return float(acc[0]) / float(acc[1]) if acc[1] != 0 else 0.0


def udaf_weighted_avg(changes: DataFrame) -> DataFrame:
    staged = changes.withColumn("_withdraw", F.col("kind") == "withdraw")
    return user.aggregate(staged, ["name"], WeightedAvg(), ["value", "weight"], "weighted_avg", "double", "_withdraw")


def udaf_weighted_avg_query(spark: SparkSession, root: str) -> DataFrame:
    return udaf_weighted_avg(weights.load(spark, root))


def udaf_in_sql(spark: SparkSession, changes: DataFrame, shards: int = 32) -> DataFrame:
    """Weighted average per name over 'add' rows, by a user aggregate that the query text calls by name.

    A name's rows are dealt to ``shards`` groups first, so that a frequent name is spread over tasks.
    """
    user.register_aggregate(spark, "weighted_mean", WeightedAvg(), "double")
    parts = """
        SELECT name, weighted_mean_part(value, weight) AS part
        FROM {changes} WHERE kind = 'add' GROUP BY name, pmod(hash(value, weight, monotonically_increasing_id()), {shards})"""
    return spark.sql(f"SELECT name, weighted_mean_merge(part) AS weighted_avg FROM ({parts}) GROUP BY name", changes=changes, shards=shards)


def udaf_in_sql_query(spark: SparkSession, root: str) -> DataFrame:
    return udaf_in_sql(spark, weights.load(spark, root))


def mean_of_values(batches: Iterator[pa.Array]) -> float | None:
    """A user reducer over one group's whole column, batch by batch: the mean, ignoring nulls."""
    total = n = 0
    for values in batches:
        known = values.drop_null().to_pylist()
        total += sum(known)
        n += len(known)
    return total / n if n else None


def udaf_column_mean(changes: DataFrame) -> DataFrame:
    adds = changes.filter(F.col("kind") == "add")
    return user.reduce_batches(adds, ["name"], mean_of_values, "value", "mean_value", "double")


def udaf_column_mean_query(spark: SparkSession, root: str) -> DataFrame:
    return udaf_column_mean(weights.load(spark, root))


class Top2(user.Accumulator):
    """Keeps the two largest non-null values; emits them as rows (one NULL row if none)."""

    def create(self):
        return []

    def accumulate(self, acc, value):
        if value is not None:
            acc = sorted(acc + [value], reverse=True)[:2]
        return acc

    def merge(self, acc, other):
        return sorted(acc + other, reverse=True)[:2]

    def result(self, acc):
        return [(v,) for v in acc] if acc else [(None,)]


class TopRemaining(user.Accumulator):
    """The two largest values that were added more often than withdrawn, as (rank, value) rows.

    How often each value remains is kept, so the next one takes the place of a withdrawn maximum.
    """

    def create(self):
        return {}

    def accumulate(self, acc, value, copies: int = 1):
        if value is not None:
            acc[value] = acc.get(value, 0) + copies
            if not acc[value]:
                del acc[value]
        return acc

    def retract(self, acc, value):
        return self.accumulate(acc, value, -1)

    def merge(self, acc, other):
        for value, copies in other.items():
            self.accumulate(acc, value, copies)
        return acc

    def result(self, acc):
        left = heapq.nlargest(2, (v for v, copies in acc.items() if copies > 0))
        return list(enumerate([v for v in left for _ in range(min(2, acc[v]))][:2] or [None], 1))


def udtaf_top2_with_withdrawals(changes: DataFrame) -> DataFrame:
    """(name, rank, value) by a user table aggregate that takes withdrawals."""
    staged = changes.where("kind in ('add', 'withdraw')").withColumn("_withdraw", F.col("kind") == "withdraw")
    return user.table_aggregate(staged, ["name"], TopRemaining(), ["value"], "rank int, value long", "_withdraw")


def udtaf_top2(valid_payments: DataFrame) -> DataFrame:
    """(province, value) rows: the two largest payAmounts per province by a user table aggregate."""
    staged = payments.with_province(valid_payments)
    return user.table_aggregate(staged, ["province"], Top2(), ["payAmount"], "value double")


def insert_by_position(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Insert ``df`` into the declared table ``table``, binding columns by position."""
    df.write.insertInto(table)
    return spark.table(table)


def udtaf_top2_query(spark: SparkSession, root: str) -> DataFrame:
    folder = run_dir(spark, "top2-table")
    table = f"top2_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (province STRING, pay_amount DOUBLE) USING parquet LOCATION '{folder}'")
    emitted = udtaf_top2(P.valid(payments.load(spark, root)))
    return insert_by_position(spark, emitted.select("province", "value"), table)


# ---------------------------------------------------------------- functions called from SQL text


def province_name_series(ids: pd.Series) -> pd.Series:
    """A user function over a column of province ids: their names, None outside 0-6."""
    return ids.map(lambda i: None if pd.isna(i) else province_name_py(i))


def register_province_name(spark: SparkSession, name: str = "province_name") -> None:
    spark.udf.register(name, F.pandas_udf(province_name_series, "string"))


def udf_in_sql(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Valid payments with province from a user function registered by name and called in SQL."""
    register_province_name(spark)
    view = f"valid_payments_{uuid.uuid4().hex[:8]}"
    P.valid(messages).createOrReplaceTempView(view)
    return spark.sql(f"SELECT msg_offset, provinceId, province_name(provinceId) AS province FROM {view}")


def udf_in_sql_query(spark: SparkSession, root: str) -> DataFrame:
    return udf_in_sql(spark, payments.load(spark, root))


UDAF_COLUMN_MEAN_SQL = "SELECT name, AVG(value)::DOUBLE AS mean_value FROM weighted_changes WHERE kind = 'add' GROUP BY name"

UDTF_TOKEN_ROWS_SQL = f"SELECT row_id, a, pos, token FROM ({words._TOKENS})"

UDF_IN_SQL_SQL = f"""
WITH d AS ({payments.VALID_PAYMENTS_SQL}) SELECT msg_offset, provinceId, province FROM d WHERE reason IS NULL
"""
