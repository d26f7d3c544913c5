"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir, shared_dir

#: White space that separates words: blank and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def keep_rows(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the folder that every executor shares.

    For narrow tables (ids, counts, fingerprints) that later steps read more than once; a lost
    executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def keep_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Unlike :func:`keep_rows`, the planner then knows the real size, so Spark itself decides
    whether the table is small enough to broadcast.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text):
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
