from pyspark.sql import functions as F

from eventide.llm.quality import train_quality


def test_held_out_documents_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = train_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = docs.join(labels, "doc_id").where("doc_id % 2 = 1").select("quality", model.score(F.col("text")).alias("score")).collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_tables(spark):
    rows = [(1, "plain words in a row, here."), (2, "!!! ### !!!"), (3, None), (4, ""), (None, "x"), (1, "plain words in a row, here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (4, 1), (4, 0), (None, 0), (9, 5)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    scores = {r.text: r.s for r in docs.select("text", model.score(F.col("text")).alias("s")).collect()}
    assert scores["plain words in a row, here."] >= 0.5 > scores["!!! ### !!!"] and scores[None] == scores[""]
    for some, least, most in ((labels.limit(0), 0.5, 1), (labels.where("quality = 0"), 0, 0.4999), (labels.where("doc_id = 1"), 0.5, 1)):
        scored = docs.select(train_quality(docs, some).score(F.col("text")).alias("s")).collect()
        assert all(least <= r.s <= most for r in scored)
    assert train_quality(docs.limit(0), labels).weights.any() == 0
