"""Token totals that are kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a change only adds to them: a new
document its count, a deleted one the negative, a revised one the difference.  Each batch of changes is
summed up and committed under its id; committing an id again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def deltas(changes: DataFrame) -> DataFrame:
    """What ``changes (source, lang, tokenizer, tokens_before, tokens_after)`` add to each total.

    ``tokens_before`` is null for a new document and ``tokens_after`` for a deleted one; a row with
    neither adds nothing.  Null sources, languages and versions are groups of their own.
    """
    there = F.col("tokens_after").isNotNull().cast("long") - F.col("tokens_before").isNotNull().cast("long")
    more = F.coalesce("tokens_after", F.lit(0)) - F.coalesce("tokens_before", F.lit(0))
    return changes.groupBy(*GROUP).agg(F.sum(there).alias("documents"), F.sum(more).cast("long").alias("tokens"))


class TokenTotals:
    """Totals in a folder that the whole cluster reaches; one small table per committed batch.

    A batch is written under a new name each time it is tried and counts once its write is complete.
    Should two tries of a batch both complete, the first by name counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _list(self, pattern: str) -> list[str]:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        place = hadoop.Path(f"{self.path}/{pattern}")
        found = place.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(place)
        return sorted(f.getPath().getParent().toString() for f in found or [])

    def batches(self) -> dict[str, str]:
        """Committed batch ids and where each one's sums are."""
        tries = self._list("batch-*/try-*/_SUCCESS")
        return {t.split("/")[-2].removeprefix("batch-"): t for t in reversed(tries)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was there already."""
        if not str(batch_id).replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"batch ids have letters, digits, - and _ only: {batch_id!r}")
        if str(batch_id) in self.batches():
            return False
        deltas(changes).write.parquet(f"{self.path}/batch-{batch_id}/try-{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Current totals; groups without documents or tokens left are not listed."""
        places = sorted(self.batches().values())
        parts = self.spark.read.schema(_TOTALS).parquet(*places) if places else self.spark.createDataFrame([], _TOTALS)
        sums = parts.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
