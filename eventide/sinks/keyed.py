"""A keyed table on plain Parquet files that batches are merged into.

Each merge writes a complete new version ``version=<n>`` computed from the
newest version below ``n`` and the incoming rows, and readers take the newest
version that finished (has ``_SUCCESS``).  Writing version ``n`` again from the
same inputs gives the same files, so replaying a streaming micro-batch with the
same batch id is harmless, and a half-written version is never read.

This keeps upsert semantics on any Hadoop-compatible store without a table
format.  Every merge rewrites the whole table, which suits keyed aggregates (one
row per province, region, device...); a table format with MERGE is the tool
for very large targets.  A merge removes versions that the same process wrote
earlier once ``keep`` newer ones have finished, so a long-running stream keeps a
bounded number of versions; versions written by other runs are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="
# Versions this process has written, per table path, oldest first.
_WRITTEN: dict[str, list[int]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def read(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """The newest finished version (below ``before`` when given), or None for an empty table."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    if not vs:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_version_path(path, vs[-1]))


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: an incoming row replaces the stored row with the same key (NULL keys match)."""

    def merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(incoming[k])
            cond = c if cond is None else (cond & c)
        kept = current.join(incoming, cond, "left_anti")
        return kept.unionByName(incoming)

    return merge


def merge(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    version: int | None,
    rule: Callable[[DataFrame, DataFrame], DataFrame],
    partitions: int | None = None,
    keep: int = 2,
) -> None:
    """Write version ``version`` = rule(newest version below it, incoming).

    Without a version, the one after the newest finished one is written, so each run adds to the table.
    """
    if version is None:
        version = max(versions(spark, path), default=-1) + 1
    current = read(spark, path, before=version)
    if current is None:
        current = spark.createDataFrame([], incoming.schema)
    merged = rule(current, incoming.select(*current.columns) if current.columns else incoming)
    if partitions:
        merged = merged.repartition(partitions)
    merged.write.mode("overwrite").parquet(_version_path(path, version))
    _retire(spark, path, version, keep)


def _retire(spark: SparkSession, path: str, version: int, keep: int) -> None:
    """Delete versions this process wrote that are older than the ``keep`` newest finished ones."""
    written = _WRITTEN.setdefault(path, [])
    if version not in written:
        written.append(version)
    finished = [v for v in versions(spark, path) if v <= version]
    if len(finished) <= keep:
        return
    cutoff = finished[-keep]
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, path)
    for v in [v for v in written if v < cutoff]:
        fs.delete(jvm.org.apache.hadoop.fs.Path(_version_path(path, v)), True)
        written.remove(v)
