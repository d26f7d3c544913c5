"""Running user-supplied Python logic over DataFrames with Spark's function APIs.

* :func:`scalar` - a per-row function (plain function, lambda, callable object or
  ``functools.partial``), Arrow-batched, optionally non-deterministic.
* :func:`vectorized` - a function from a pandas Series to a Series of equal length.
* :func:`with_setup` - a :class:`RowFunction` with ``open``/``eval``/``close``
  run once per task, and named counters reported exactly once per row even when
  tasks are retried (they are gathered with ``DataFrame.observe``).
* :func:`table_function` - a Python UDTF yielding zero or more rows per input row.
* :func:`aggregate` / :func:`table_aggregate` - an :class:`Accumulator` with
  create/accumulate/retract/merge.  Each input partition folds its rows into one
  partial accumulator per key (``mapInPandas``); only those partials are shuffled
  and merged per key (``applyInPandas``), so a hot key costs one partial per
  partition, not all of its rows in one task.
* :func:`register_aggregate` - an :class:`Accumulator` that query text calls by name.
* :func:`over_table` - a table function that sees a key's rows one by one, in order, and
  whose output columns follow from its arguments.
* :func:`reduce_batches` - a function that receives a group's values batch by batch.
* :func:`group_reduce` - a pandas function over a whole group's column (grouped
  aggregate pandas UDF).  It brings a group to one task: use it for bounded
  groups, and an :class:`Accumulator` or a native aggregate otherwise.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType


def scalar(fn: Callable, return_type: str, deterministic: bool = True) -> Callable[..., Column]:
    """Wrap a per-row Python callable as a column function (Arrow-batched transfer)."""
    u = F.udf(fn, return_type, useArrow=True)
    return u if deterministic else u.asNondeterministic()


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a column function."""
    return F.pandas_udf(fn, return_type)


class Counter:
    def __init__(self) -> None:
        self.value = 0

    def inc(self, n: int = 1) -> None:
        self.value += n


class Context:
    """What a :class:`RowFunction` sees in ``open``: named counters."""

    def __init__(self, names: Sequence[str]) -> None:
        self._counters = {n: Counter() for n in names}

    def counter(self, name: str) -> Counter:
        return self._counters[name]

    def snapshot(self) -> dict[str, int]:
        return {n: c.value for n, c in self._counters.items()}


class RowFunction:
    """A per-row function with setup and teardown around the rows of each task."""

    def open(self, context: Context) -> None:
        pass

    def eval(self, *args):
        raise NotImplementedError

    def close(self) -> None:
        pass


def with_setup(
    df: DataFrame,
    fn: RowFunction,
    inputs: Sequence[str],
    output: str,
    output_type: str,
    counters: Sequence[str] = (),
    metrics_name: str = "user_function",
) -> tuple[DataFrame, Observation]:
    """Add column ``output`` = fn.eval(*inputs) per row; return the DataFrame and an
    Observation holding the counters (read it after an action on the DataFrame)."""
    counter_cols = [f"_counter_{n}" for n in counters]
    schema = StructType(
        df.schema.fields
        + [StructField(output, _parse_type(output_type), True)]
        + [StructField(c, _parse_type("long"), False) for c in counter_cols]
    )
    counters = list(counters)
    inputs = list(inputs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = Context(counters)
        fn.open(ctx)
        try:
            for pdf in batches:
                results, deltas = [], {n: [] for n in counters}
                for args in zip(*[pdf[c] for c in inputs]):
                    before = ctx.snapshot()
                    results.append(fn.eval(*[None if _isnull(a) else a for a in args]))
                    after = ctx.snapshot()
                    for n in counters:
                        deltas[n].append(after[n] - before[n])
                out = pdf.copy()
                out[output] = results
                for n, c in zip(counters, counter_cols):
                    out[c] = pd.Series(deltas[n], dtype="int64")
                yield out
        finally:
            fn.close()

    mapped = df.mapInPandas(run, schema)
    obs = Observation(metrics_name)
    aggs = [F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in zip(counters, counter_cols)] or [
        F.count(F.lit(1)).alias("rows")
    ]
    return mapped.observe(obs, *aggs).drop(*counter_cols), obs


def table_function(cls: type, return_type: str):
    """Wrap a class with ``eval(self, *args)`` yielding tuples as an Arrow-batched Python UDTF."""
    return F.udtf(cls, returnType=return_type, useArrow=True)


def over_table(cls: type, df: DataFrame, keys: Sequence[str], order: Sequence[str], *args) -> DataFrame:
    """Feed the rows of ``df`` to the table function ``cls``, each key's in ``order``.

    ``cls.analyze(table, *args)`` states the output columns.  For each key, an instance's
    ``eval(row, *args)`` is called with every row and then ``terminate()``; both may yield rows.  Rows
    stream by, so a key may have any number of them.
    """
    fn = F.udtf(cls)
    return fn(df.asTable().partitionBy(*keys).orderBy(*order), *[F.lit(a) for a in args])


class Accumulator:
    """A user aggregate: fold rows into an accumulator, merge partial accumulators, finish.

    ``accumulate`` and ``retract`` return the updated accumulator; ``result``
    returns one value (:func:`aggregate`) or a list of row tuples
    (:func:`table_aggregate`).
    """

    def create(self):
        raise NotImplementedError

    def accumulate(self, acc, *values):
        raise NotImplementedError

    def retract(self, acc, *values):
        raise NotImplementedError(f"{type(self).__name__} does not accept withdrawals")

    def merge(self, acc, other):
        raise NotImplementedError

    def result(self, acc):
        raise NotImplementedError


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA or v is pd.NaT


def _py(v):
    if _isnull(v):
        return None
    return v.item() if hasattr(v, "item") else v


MAX_KEYS_IN_MEMORY = 100_000


def _partials(df: DataFrame, keys: Sequence[str], acc: Accumulator, inputs: Sequence[str], retract_col: str | None,
              max_keys: int = MAX_KEYS_IN_MEMORY):
    keys, inputs = list(keys), list(inputs)
    key_fields = [df.schema[k] for k in keys]
    schema = StructType(key_fields + [StructField("_acc", BinaryType(), False)])
    cols = keys + inputs + ([retract_col] if retract_col else [])

    arrow_schema = to_arrow_schema(schema)

    def emit(states: dict) -> pa.RecordBatch:
        columns = [[key[i] for key in states] for i in range(len(keys))] + [[pickle.dumps(s) for s in states.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow keeps whole numbers exact beside nulls, and NaN apart from null.
        # Partial accumulators are flushed whenever a partition holds too many keys;
        # the merge step combines any number of partials per key.
        states: dict = {}
        for batch in batches:
            for row in zip(*[batch.column(i).to_pylist() for i in range(len(cols))]):
                key = row[: len(keys)]
                values = row[len(keys): len(keys) + len(inputs)]
                state = states.get(key)
                if state is None:
                    state = acc.create()
                if retract_col and bool(row[-1]):
                    state = acc.retract(state, *values)
                else:
                    state = acc.accumulate(state, *values)
                states[key] = state
            if len(states) > max_keys:
                yield emit(states)
                states = {}
        if states:
            yield emit(states)

    return df.select(*cols).mapInArrow(fold, schema)


def _merged(partials: DataFrame, keys: Sequence[str], acc: Accumulator, finish, schema: StructType) -> DataFrame:
    keys = list(keys)

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        state = None
        for blob in pdf["_acc"]:
            s = pickle.loads(blob)
            state = s if state is None else acc.merge(state, s)
        key = [_py(pdf[k].iloc[0]) for k in keys]
        rows = finish(state)
        return pd.DataFrame([key + list(r) for r in rows], columns=[f.name for f in schema.fields], dtype=object)

    return partials.groupBy(*keys).applyInPandas(combine, schema)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    acc: Accumulator,
    inputs: Sequence[str],
    output: str,
    output_type: str,
    retract_col: str | None = None,
) -> DataFrame:
    """One row per key: ``acc.result`` over the key's rows (rows with ``retract_col`` true are withdrawn)."""
    schema = StructType([df.schema[k] for k in keys] + [StructField(output, _parse_type(output_type), True)])
    return _merged(_partials(df, keys, acc, inputs, retract_col), keys, acc, lambda s: [(acc.result(s),)], schema)


def table_aggregate(
    df: DataFrame, keys: Sequence[str], acc: Accumulator, inputs: Sequence[str], output_schema: str, retract_col: str | None = None,
) -> DataFrame:
    """Several rows per key: the tuples ``acc.result`` emits, after the key columns.

    Rows with ``retract_col`` true are withdrawn; a withdrawal may meet the accumulator before its addition does.
    """
    out = _parse_type(output_schema)
    schema = StructType([df.schema[k] for k in keys] + list(out.fields))
    return _merged(_partials(df, keys, acc, inputs, retract_col), keys, acc, acc.result, schema)


def register_aggregate(spark: SparkSession, name: str, acc: Accumulator, return_type: str) -> None:
    """Let query text call ``acc`` by name, in one step or in two.

    ``name(value, ...)`` brings the values of a group to one task.  Where a group may be large, aggregate
    parts of it with ``name_part(value, ...)``, which gives a BINARY, and those with ``name_merge(part)``::

        SELECT k, name_merge(part) FROM (SELECT k, name_part(v) AS part FROM t GROUP BY k, shard) GROUP BY k
    """
    def fold(columns: tuple[pa.Array, ...]):
        state = acc.create()
        for row in zip(*[c.to_pylist() for c in columns]):
            state = acc.accumulate(state, *row)
        return state

    def whole(*values: pa.Array) -> object:
        return acc.result(fold(values))

    def part(*values: pa.Array) -> bytes:
        return pickle.dumps(fold(values))

    def merge(parts: pa.Array) -> object:
        state = acc.create()
        for blob in parts.to_pylist():
            state = acc.merge(state, pickle.loads(blob))
        return acc.result(state)

    for suffix, fn, kind in (("", whole, return_type), ("_part", part, "binary"), ("_merge", merge, return_type)):
        spark.udf.register(name + suffix, F.arrow_udf(fn, kind))


def reduce_batches(df: DataFrame, keys: Sequence[str], fn: Callable[[Iterator[pa.Array]], object], value: str, output: str,
                   output_type: str) -> DataFrame:
    """One row per key: ``fn`` of the key's values, which it receives in batches.

    Only a batch is in memory at a time, so a group may be larger than a task's memory.
    """
    schema = StructType([df.schema[k] for k in keys] + [StructField(output, _parse_type(output_type), True)])
    arrow_schema = to_arrow_schema(schema)
    keys = list(keys)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        result = fn(batch.column(value) for batch in chain([first], batches))
        row = [[first.column(k)[0].as_py()] for k in keys] + [[result]]
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, arrow_schema)], schema=arrow_schema)

    return df.select(*keys, value).groupBy(*keys).applyInArrow(reduced, schema)


def group_reduce(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """Wrap a function of a whole group's Series as an aggregate column function."""
    return F.pandas_udf(fn, return_type)


def _parse_type(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)
