"""Reports over the corpus tables, each a function of (spark, root).

``root`` is the folder or store path with ``documents.parquet``, ``labels.parquet`` and so on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import conversations, embeddings, licenses, mixture, packing, personal, quality, repeats, secrets, simhash, warc
from eventide.llm.tables import corpus, keep_table, word_count
from eventide.session import run_dir

BASE_SECRETS = ("assign", "access", "hex")


def held_out() -> Column:
    """A fixed third of the documents, never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix as large as the corpus takes from each document, sources weighing 1, 2, 3 in turn.

    Where a source gives only a part, its better texts are preferred.
    """
    text = F.col("text")
    # the mix reads its rows several times, texts are looked at once
    measured = keep_table(corpus(spark, root).select(
        "doc_id", "source", word_count(text).alias("words"), mixture.prose_weight(text).alias("weight"), F.xxhash64(text).alias("hash")), "mix-documents")
    taken = mixture.mix(measured, quality=F.col("weight"), size=F.col("words"), text_hash=F.col("hash"))
    return taken.select("document.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out third."""
    documents = corpus(spark, root)
    model = quality.train_quality(documents, corpus(spark, root, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.scan_secrets(corpus(spark, root).select("doc_id", "text"))

    def places(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("findings", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*BASE_SECRETS)
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their places, and all places."""
    found = personal.personal_data(corpus(spark, root).select("doc_id", "text"))
    names = F.array(*map(F.lit, personal.KINDS))

    def places(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of_kind(number: int) -> Column:
        return F.filter("spans", lambda s: s["kind"] == number)

    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{k}") for i, k in enumerate(personal.BASE_KINDS)]
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more: links, component, and which one to keep."""
    found = embeddings.near_vectors(corpus(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(corpus(spark, root).select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(corpus(spark, root).select("doc_id", "text"), os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How often each of ``documents (doc_id, text)`` repeats the same few words, the strongest run, and digests.

    The strongest run has the most repetitions; of equal ones the first counts.
    """
    runs = F.col("found.runs")

    def stronger(a: Column, b: Column) -> Column:
        # lengths and periods are exact whole numbers, unlike their ratio
        return a["length"].cast("decimal(19,0)") * b["period"] > b["length"].cast("decimal(19,0)") * a["period"]

    best = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(stronger(r, best), r).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = documents.select("doc_id", repeats.periodic_runs(F.col("text")).alias("found"))
    return found.select("doc_id", "found", best.alias("best"), lines.alias("lines")).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.find_licenses(F.col("text"))
    names = F.array_join(F.array_sort(F.array_distinct(F.transform("found.mentions", lambda m: m["label"]))), ",")
    every = F.array_join(F.array_sort(F.array_distinct(F.concat(
        F.transform("found.mentions", lambda m: m["label"]), F.transform("found.quotes", lambda q: q["label"])))), ",")
    places = F.transform("found.mentions", lambda m: m["start"])
    return corpus(spark, root).select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", F.size("found.mentions").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        names.alias("base_labels"), every.alias("labels"), "found.score")


def conversation_repairs(turns: DataFrame, conversations_table: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend it, and a digest of the mended turns."""
    mended = conversations.repair(turns, conversations_table)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return mended.select(*[c for c in mended.columns if c != "repaired"], F.sha2(lines, 256).alias("repaired_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal ones once, and check what was stored: responses by their payloads, revisits by header."""
    warc.register(spark)
    path = run_dir(spark, "warc")
    warc.capture(corpus(spark, root, "pages"), "page_id", "url", "html").write.format("warc").mode("append").save(path)
    responses = spark.read.format("warc").load(path).where("record_type = 'response'")
    revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    return warc.read_back(responses.unionByName(revisits)).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
