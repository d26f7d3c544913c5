"""Jobs that carry state from micro-batch to micro-batch.

Each micro-batch is an ordinary DataFrame, so a step works on it with the same native operators as the
batch jobs; what it has to remember is a table.  Output goes to ``batch=<id>`` folders and state to
versions numbered alike, so a micro-batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.sinks import keyed

#: A step takes a micro-batch, what was held (None at first) and the latest event time so far in
#: microseconds, and returns its output, what to hold from now on and the latest event time.
Step = Callable[[DataFrame, DataFrame | None, int | None], tuple[DataFrame, DataFrame, int | None]]

# Order value of a carried total: before any row's own.
_FIRST = -(1 << 62)


def held(spark: SparkSession, state: str, before: int | None = None) -> tuple[DataFrame | None, int | None]:
    """What the job at ``state`` holds, and the latest event time it has seen."""
    latest = keyed.read(spark, f"{state}/latest", before=before)
    return keyed.read(spark, f"{state}/rows", before=before), latest.first()["latest"] if latest is not None else None


def run_steps(stream: DataFrame, step: Step, sink: str, state: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Run ``step`` on each micro-batch of ``stream``; by default until all present input is read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            out, rows, latest = step(batch, *held(spark, state, batch_id))
            out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
            mark = spark.range(1).select(F.lit(latest).cast("long").alias("latest"))
            for name, table in (("rows", rows), ("latest", mark)):
                keyed.merge(spark, table, f"{state}/{name}", batch_id, lambda old, new: new)
        finally:
            batch.unpersist()

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def output(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that the job has written to ``sink``."""
    return spark.read.parquet(sink).drop("batch")


def later(latest: int | None, rows: DataFrame, time: str) -> int | None:
    """The latest event time of ``rows`` and earlier ones."""
    return max((t for t in (latest, rows.agg(F.max(F.unix_micros(time))).first()[0]) if t is not None), default=None)


def running_sum(key: str, order: list[str], value: Column, out: str) -> Step:
    """Step that adds ``out``: the sum of ``value`` over this and all earlier rows of the same ``key``.

    The first of ``order`` is a whole number that rises from batch to batch.  Totals so far join the
    ordered scan as rows that come first, so a frequent key is spread over many tasks here as well.
    """
    def step(batch: DataFrame, totals: DataFrame | None, latest: int | None) -> tuple:
        rows = batch.withColumn("_value", value).withColumn("_new", F.lit(True))
        if totals is not None:
            carried = totals.withColumns({"_new": F.lit(False), order[0]: F.lit(_FIRST)})
            rows = rows.unionByName(carried, allowMissingColumns=True)
        summed = ordered.running(rows, [key], order, ordered.offset_block(order[0]), F.col("_value"), "sum", out)
        return summed.where("_new").drop("_new", "_value"), rows.groupBy(key).agg(F.sum("_value").alias("_value")), latest

    return step


def closing_windows(time: str, place: Callable[[DataFrame, int | None], DataFrame],
                    finish: Callable[[DataFrame], DataFrame], delay_seconds: int = 0) -> Step:
    """Step that emits each window once, when the watermark passes its end.

    ``place`` puts rows into windows, given the latest earlier event time, and ``finish`` sums up windows.  Rows of open windows are held.  Each row meets the watermark
    of the rows before it, as in the batch jobs, so the result doesn't depend on where batches end.
    """
    def step(batch: DataFrame, open_rows: DataFrame | None, latest: int | None) -> tuple:
        placed = place(batch, latest)
        if open_rows is not None:
            placed = open_rows.unionByName(placed)
        latest = later(latest, batch, time)
        closed = F.lit(False) if latest is None else F.unix_micros("window_end") <= latest - delay_seconds * 1_000_000
        return finish(placed.where(closed)), placed.where(~closed), latest

    return step
