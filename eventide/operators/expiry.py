"""When something that is kept for a while has to be fetched anew.

Each fetch depends on the one before, so a key's times seem to need reading one by one.  But after a gap as
long as the time kept, the next time is a fetch whatever came before.  Gaps show in the first and last time of
each span-long block, so most keys are settled without looking at single times.  Where a block follows on from
the one before, every time points to the fetch that would follow if it were one itself, and the pointers are
followed in strides of 1, 2, 4, ...  So n fetches in a row take about log2(n) joins, whose keys are single
moments: a key that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

# Blocks of a key that are scanned together.
BLOCKS_PER_GROUP = 64


def fetches(times: DataFrame, span: int, work: str) -> DataFrame:
    """The rows of ``times (key, at)`` at which the key isn't kept, as it was last fetched ``span`` ago or earlier.

    Rows are distinct and ``at`` is a whole number.  Tables between the steps are written to the folder ``work``.
    """
    spark = times.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    timed = times.select("key", "at", F.floor(F.col("at") / F.lit(span)).cast("long").alias("block"))
    blocks = saved(timed.groupBy("key", "block").agg(F.min("at").alias("at"), F.max("at").alias("last")), "blocks")
    # a block is no longer than the span, so only its first time can come after a gap
    group = F.floor(F.col("block") / F.lit(BLOCKS_PER_GROUP)).cast("long")
    seen = ordered.running(blocks, ["key"], ["block"], group, F.col("last"), "max", "before", inclusive=False, levels=1)
    after_gap = F.col("before").isNull() | (F.col("at") - F.col("before") >= span)
    firsts = saved(seen.select("key", "block", "at", after_gap.alias("after_gap")), "firsts")
    fresh, following = firsts.where("after_gap"), firsts.where("not after_gap").select("key", "block")

    # a chain of fetches may begin where a block comes after a gap and the next one follows on from it
    begins = saved(fresh.join(following.withColumn("block", F.col("block") - 1), ["key", "block"], "left_semi").withColumn(
        "chain", F.monotonically_increasing_id()).select("chain", "key", "block", "at"), "begins")
    linked = begins.select("key", "block", F.col("block").alias("own")).unionByName(following.withColumn("own", F.lit(None).cast("long")))
    since = ordered.running(linked, ["key"], ["block"], group, F.col("own"), "max", "begun", levels=1).select("key", "block", "begun")
    members = since.join(begins.select("key", F.col("block").alias("begun"), "chain"), ["key", "begun"]).select("key", "block", "chain")
    chained = saved(timed.join(members, ["key", "block"]).select("chain", "at"), "chained")

    reached = begins.select("chain", "at")
    strides = [saved(_pointers(chained, span), "strides-0")]
    while not strides[-1].isEmpty():
        last = strides[-1]
        # longer strides are taken only from where a chain begins or a stride ends
        starts = reached.unionByName(last.select("chain", F.col("to").alias("at")))
        onward = last.select("chain", F.col("at").alias("to"), F.col("to").alias("end"))
        longer = last.join(starts, ["chain", "at"], "left_semi").join(onward, ["chain", "to"])
        strides.append(saved(longer.select("chain", "at", F.col("end").alias("to")), f"strides-{len(strides)}"))
    # the longest strides come first, and shorter ones find what lies between
    for number, stride in reversed(list(enumerate(strides[:-1]))):
        between = saved(reached.join(stride, ["chain", "at"]).select("chain", F.col("to").alias("at")), f"found-{number}")
        reached = reached.unionByName(between)
    # each chain's beginning is among the fetches after a gap already
    later = reached.join(begins.select("chain", "key", F.col("at").alias("begin")), "chain").where("at > begin")
    return fresh.select("key", "at").unionByName(later.select("key", "at"))


def _pointers(chained: DataFrame, span: int) -> DataFrame:
    """``(chain, at, to)``: the first time of the chain at least ``span`` after each."""
    # read backwards, the next time is the latest one seen; each time is there to be seen, and asks from a span later
    both = chained.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("asks"))
    back = both.select("chain", F.when(F.col("asks"), -F.col("at") - span).otherwise(-F.col("at")).alias("back"), "asks")
    nearest = ordered.running_all(back, ["chain"], ["back", "asks"], F.floor(F.col("back") / F.lit(span)).cast("long"),
                                  {"next": (F.when(~F.col("asks"), F.col("back")), "max")})
    return nearest.where(F.col("asks") & F.col("next").isNotNull()).select(
        "chain", (-F.col("back") - span).alias("at"), (-F.col("next")).alias("to"))
