"""Mix sources to target shares by weighted sampling without replacement.

Every source gets a budget of words.  Whole passes over a source come first; what is left of its
budget is filled with a random selection.  For that, each document draws an exponential key, scaled by
its quality weight, and documents are taken in ascending order of their keys until the budget is used
up (Efraimidis-Spirakis sampling).  The last document taken may count with only a part of its words.

Keys fall into bins of equal width on a logarithmic scale, and word totals per source and bin tell at once which bins are taken whole; only
the bin where a budget ends is sorted.  So no task ever holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import keep_table, word_count

#: No bin is expected to hold more than this part of a source's documents, whatever their weights are.
BINS = 4096
_NO_BIN = -(1 << 31)


def prose_weight(text: Column) -> Column:
    """Quality weight of a text: the share of letters, which junk, tables and strings of short words lack.

    Blanks, digits and signs other than commas, stops and hyphens count as no letters.  The share is
    raised to the eighth power, as good and bad texts differ by little.  Null and empty texts weigh nothing.
    """
    letters = F.length(F.replace(text, F.lit(" "), F.lit(""))) - F.regexp_count(text, F.lit(r"[!-+/-@\[-`{-~]"))
    return F.coalesce(F.pow(F.try_divide(letters, F.length(text)), F.lit(8.0)), F.lit(0.0))


def _key(quality: Column | None, seed: int) -> Column:
    """Exponential key of a document, the same in every run; a heavier document's tends to be smaller."""
    draw = (F.shiftrightunsigned(F.xxhash64("_doc.id", "_doc.size", "_doc.hash", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.lit(1.0) if quality is None else F.greatest(F.nanvl(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1e-9))
    return -F.log(draw) / weight


def _bin(key: Column) -> Column:
    """Bin of a key; bins ascend with keys.

    The logarithm of an exponential key has a density of at most 1/e, and a weight only shifts it.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * (BINS / math.e)).cast("int")


def source_budgets(totals: DataFrame, max_epochs: float = 3.0, words: float | None = None) -> DataFrame:
    """Words to take from each source: ``(source, weight, size) -> (source, size, target)``.

    ``words`` in all (by default as many as there are) are shared in proportion to ``weight``.  No
    source gives more than ``max_epochs`` times its size; what it can't give is shared among the
    others by weight until none is above.  Closed form: in ascending order of size by weight, sources
    are full up to some place, and the others get an equal level times their weight.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy("_room", F.col("source").isNull(), "source")
    cap = F.col("size") * float(max_epochs)
    total = F.sum("size").over(everything) if words is None else F.lit(float(words))
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        totals.withColumn("_room", cap / F.col("weight"))
        .withColumn("_level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_room"), F.col("_level"))).over(everything))
    )
    return levels.select("source", "size", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)).alias("target"))


def repeating_weights(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in the order of their names with null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix(documents: DataFrame, weigh=repeating_weights, quality: Column | None = None, size: Column | None = None, text_hash: Column | None = None,
        max_epochs: float = 3.0, words: float | None = None, seed: int = 11) -> DataFrame:
    """Decide how much of each document the mix takes.

    Returns the rows of ``documents (doc_id, source, text, ...)`` as a struct ``document``, with
    ``size`` (its words), ``source_size``, ``target`` (both of its source), ``passes`` (how often it is
    taken, a last partial time included) and ``taken`` (words in all).  ``weigh`` adds a ``weight`` to
    ``(source, size)``; ``quality`` is a column of ``documents``, by default equal for all.
    With ``size`` and ``text_hash``, columns that hold each document's words and a hash of its text, ``text``
    isn't needed.

    Null texts have no words; null sources are a source of their own.  A document without words is
    taken as often as its source has full passes.  Repeated rows count one by one.  An empty table
    gives an empty mix.
    """
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
        F.struct(documents["doc_id"].alias("id"), F.coalesce(documents["source"], F.lit("")).alias("source"),
                 documents["source"].isNull().alias("unnamed"), (word_count(documents["text"]) if size is None else size).alias("size"),
                 (F.xxhash64(documents["text"]) if text_hash is None else text_hash).alias("hash")).alias("_doc"),
        (F.lit(1.0) if quality is None else quality).alias("_quality"),
    )
    key = _key(None if quality is None else F.col("_quality"), seed)
    rows = rows.withColumn("_key", key).withColumn("_bin", _bin(F.col("_key")))
    source, unnamed, size = F.col("_doc.source"), F.col("_doc.unnamed"), F.col("_doc.size")
    bins = keep_table(
        rows.groupBy(source.alias("_source"), unnamed.alias("_unnamed"), "_bin").agg(F.sum(size).alias("words")), "mix-bins")
    named = F.when(~F.col("_unnamed"), F.col("_source"))
    totals = bins.groupBy("_source", "_unnamed").agg(F.sum("words").alias("size")).select(named.alias("source"), "size")
    budgets = source_budgets(weigh(totals), max_epochs, words).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_unnamed"),
        F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-12)).otherwise(F.floor(F.lit(max_epochs))).alias("epochs"),
    ).withColumn("rest", F.greatest(F.round(F.col("target") - F.col("epochs") * F.col("source_size")), F.lit(0)).cast("long"))
    by_bin = Window.partitionBy("_source", "_unnamed").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        bins.withColumn("before", F.coalesce(F.sum("words").over(by_bin), F.lit(0))).join(budgets, ["_source", "_unnamed"])
        .where("before < rest").groupBy("_source", "_unnamed").agg(F.max(F.struct("_bin", "before")).alias("end"))
    )
    plan = keep_table(budgets.join(ends, ["_source", "_unnamed"], "left"), "mix-plan")
    planned = rows.join(plan, (source == F.col("_source")) & (unnamed == F.col("_unnamed")))
    last = F.coalesce(F.col("end._bin"), F.lit(_NO_BIN))
    whole = planned.where(F.col("_bin") != last).withColumn("_part", F.when(F.col("_bin") < last, size).otherwise(F.lit(0)))
    in_bin = Window.partitionBy("_source", "_unnamed").orderBy("_key", "_doc.id", size).rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("end.before") - F.coalesce(F.sum(size).over(in_bin), F.lit(0))
    edge = planned.where(F.col("_bin") == last).withColumn("_part", F.greatest(F.least(room, size), F.lit(0)))
    return whole.unionByName(edge).select(
        "document", size.alias("size"), "source_size", "target",
        (F.col("epochs") + F.when(F.col("_part") > 0, 1).otherwise(0)).cast("int").alias("passes"),
        (F.col("epochs") * size + F.col("_part")).cast("long").alias("taken"),
    )


def mixed_documents(documents: DataFrame, quality: Column | None = None, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``documents``.

    Texts stay whole.  The document in which a source's budget ends is taken that last time if this
    comes nearer to the budget than leaving it out.
    """
    # the mix reads its rows several times, texts are looked at once
    columns = documents.columns
    size, weight, text_hash = (f"{'_' * (1 + max(map(len, columns)))}{c}" for c in ("size", "weight", "hash"))
    measured = keep_table(documents.select(
        *[documents[c] for c in columns], word_count(documents["text"]).alias(size),
        (F.lit(1.0) if quality is None else quality).alias(weight), F.xxhash64(documents["text"]).alias(text_hash)), "mix-documents")
    taken = mix(measured, quality=F.col(weight), size=F.col(size), text_hash=F.col(text_hash), **options)
    part = F.col("taken") - (F.col("passes") - 1) * F.col("size")
    times = F.col("passes") - F.when(2 * part < F.col("size"), 1).otherwise(0)
    copies = taken.withColumn("_times", times).withColumn("_pass", F.explode(F.expr("if(_times > 0, sequence(1, _times), array())")))
    return copies.select(*[F.col(f"document.`{c}`").alias(c) for c in documents.columns])
