"""Streaming writers whose effects survive replays and restarts.

Each micro-batch is merged into a keyed table (see :mod:`eventide.sinks.keyed`)
as version ``batch_id``; a replayed batch rewrites the same version from the
same inputs, so the target never counts a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks import keyed


def upsert(
    stream: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    output_mode: str = "update",
    rule: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query merging each micro-batch into the keyed table at ``path``."""
    merge_rule = rule or keyed.replace_by_key(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(batch.sparkSession, batch, path, batch_id, merge_rule)

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def append_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query appending rows to Parquet files at ``path`` (exactly once through the file sink log)."""
    return (
        stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**(trigger or {"availableNow": True})).start()
    )


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
