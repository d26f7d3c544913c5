from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventide.llm.mixture import BINS, _bin, _key, mix, mixed_documents, prose_weight
from eventide.llm.queries import source_mixture

SCHEMA = "doc_id long, text string, source string, n_chars int, size string"


def shared_out(sizes, cap=3.0, weights=(1, 2, 3)):
    """Share the total by weight again and again, filling whatever source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > cap * sizes[s]}
        for s in above or free:
            target[s] = cap * sizes[s] if above else level * weight[s]
        left -= sum(target[s] for s in above)
        free = free - above if above else set()
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 37)), f"s{min(i % 50, 4)}", 5, "own") for i in range(600)]
    rows += [(700 + i, "a b\tc\nd  e", None, None, None) for i in range(3)]
    rows += [(800, None, "s1", None, None), (801, "", "", 0, None), (802, " \n", "", 2, None), (803, "x " * 5000, "É", 10000, None)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_targets_and_taken_words(docs):
    rows = [r.asDict(True) for r in mix(docs).collect()]
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        text = r["document"]["text"] or ""
        assert r["size"] == len(text.replace(" ", "x").split())
        sizes[r["document"]["source"]] = sizes.get(r["document"]["source"], 0) + r["size"]
    want = shared_out(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r["document"]["source"] == source]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(want[source]) for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(want[source], abs=1)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(str(r.asDict(True)) for r in mix(docs).collect())


def test_heavier_documents_are_taken_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d e").alias("text"),
                                    F.when(F.col("id") < 2000, "s0").otherwise("s1").alias("source"), (F.col("id") % 2 * 9 + 1).alias("weight"))
    taken = mix(rows, quality=F.col("weight"), words=5000).groupBy("document.weight").agg(F.sum("taken").alias("n"))
    by_weight = {r.weight: r.n for r in taken.collect()}
    assert by_weight[10] > 4 * by_weight[1]


def test_documents_without_ids_draw_keys_of_their_own(spark):
    rows = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.format_string("a b %d", "id").alias("text"), F.lit("s").alias("source"))
    keys = rows.select(F.struct(F.col("doc_id").alias("id"), F.lit(3).alias("size"), F.xxhash64("text").alias("hash")).alias("_doc"))
    assert keys.select(_bin(_key(None, 11)).alias("bin")).groupBy("bin").count().agg(F.max("count")).first()[0] < 60
    assert mix(rows, words=9_000).agg(F.sum("taken")).first()[0] == 9_000


def test_mixed_documents_are_whole_and_as_many_as_taken(docs, spark):
    out = mixed_documents(docs)
    assert out.columns == docs.columns and out.schema.simpleString() == docs.schema.simpleString()
    rows, copies = [r.asDict(True) for r in mix(docs).collect()], Counter(map(str, out.collect()))
    assert set(copies) <= {str(r) for r in docs.collect()}
    want, last = Counter(), {}
    for r in rows:
        times, part = divmod(r["taken"], r["size"]) if r["size"] else (r["passes"], 0)
        want[str(Row(**r["document"]))] += times + (2 * part >= r["size"] > 0)
        if part:
            last.setdefault(r["document"]["source"], []).append(part)
    assert copies == +want
    assert last and all(len(parts) == 1 for parts in last.values())
    assert mixed_documents(docs.limit(0)).count() == 0
    assert mixed_documents(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 3


def test_no_bin_holds_much_of_a_source_whatever_the_weights(spark):
    keys = spark.range(200_000).select(F.struct("id", F.lit(5).alias("size"), F.lit(1).alias("hash")).alias("_doc"))
    for weight in (None, F.lit(0.1), F.lit(0), F.lit(None), F.lit(float("nan")), F.lit(1e6), F.col("_doc.id") % 3):
        bins = keys.select(_key(weight, 11).alias("key")).groupBy(_bin(F.col("key")).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).orderBy("bin").collect()
        assert sum(b.n for b in bins) == 200_000 and max(b.n for b in bins) < 3 * 200_000 / BINS
        assert all(a.most < b.least for a, b in zip(bins, bins[1:]))


def test_reports_prefer_better_texts(spark, tmp_path):
    good, junk = "Many longer words make sentences, mostly.", "a## | b$$ | 17 %%% c!! | d"
    rows = [(i, good if i % 2 else junk, f"s{i % 4 // 2}") for i in range(8000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    taken = source_mixture(spark, str(tmp_path)).where("source_size > target").groupBy((F.col("doc_id") % 2).alias("good"))
    share = {r.good: r.share for r in taken.agg((F.sum("taken") / F.sum("size")).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.6
    weights = spark.createDataFrame([(None,), ("",), ("  ",), ("abc",)], "text string").select(prose_weight(F.col("text"))).collect()
    assert [w[0] for w in weights] == [0, 0, 0, 1]


def test_a_long_last_document_is_taken_whole_or_not_at_all(spark):
    docs = spark.createDataFrame([(1, "x " * 1000, "s")], "doc_id long, text string, source string")
    for words, copies in ((400, 0), (600, 1), (1400, 1), (1600, 2)):
        assert [r.text for r in mixed_documents(docs, words=words).collect()] == ["x " * 1000] * copies
