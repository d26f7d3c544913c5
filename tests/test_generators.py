from pyspark.sql import functions as F

from eventide.plans import generators as Gn
from eventide.plans import payments
from eventide.sources import generated as G
from eventide.sources import payments as P


def test_rows_do_not_depend_on_partitioning(spark):
    a = G.rows(spark, 5000, 7, -5, 10, 6).collect()
    b = G.shape_rows(spark.range(5000).repartition(13), 7, -5, 10, 6).collect()
    assert sorted(a) == sorted(b)
    assert all(-5 <= r["a"] <= 10 and len(r["b"]) == 6 for r in a)


def test_rows_uniform(spark):
    df = G.rows(spark, 200_000, 1, 0, 9, 3)
    counts = [r["count"] for r in df.groupBy("a").count().collect()]
    assert len(counts) == 10 and all(abs(c - 20_000) <= 2_000 for c in counts)


def test_payments_distributions_and_parse(spark, sf001):
    msgs = payments.load(spark, sf001)
    gen = Gn.generate_payments(msgs, 100_000, seed=3)
    stats = gen.agg(F.avg((F.col("payPlatform") == 0).cast("double")).alias("p0"), F.avg("payAmount").alias("m"),
                    F.count_distinct("orderId").alias("ids")).first()
    assert abs(stats["p0"] - 0.9) <= 0.01 and abs(stats["m"] - 50_000) <= 1_000 and stats["ids"] == 100_000
    for r in gen.groupBy("provinceId").count().collect():
        assert abs(r["count"] / 100_000 - 1 / 7) <= 0.01
    parsed = P.strict(gen.select(F.col("orderId").alias("msg_offset"), "value"))
    assert parsed.count() == 100_000
    top = P.valid(msgs).agg(F.max("orderId")).first()[0]
    assert gen.agg(F.min("orderId")).first()[0] == top + 1


def test_user_actions_shares(spark, sf001):
    from eventide.session import read_table

    base = read_table(spark, sf001, "user_actions")
    gen = Gn.generate_user_actions(base, 100_000, seed=5)
    total_w = {r["name"]: r["user_weight"] for r in gen.select("name", "user_weight").distinct().collect()}
    s = sum(total_w.values())
    for r in gen.groupBy("name").count().collect():
        assert abs(r["count"] / 100_000 - total_w[r["name"]] / s) <= 0.005
    st = gen.agg(F.avg((F.col("action") == "click").cast("double")), F.avg("is_delete")).first()
    assert abs(st[0] - 0.9) <= 0.01 and abs(st[1] - 0.1) <= 0.01
    assert gen.agg(F.min("action_id")).first()[0] == base.agg(F.max("action_id")).first()[0] + 1


def test_generators_without_usable_source_rows(spark):
    # Made-up source tables with nothing to continue from.
    msgs = spark.createDataFrame([(1, None, "not json")], "msg_offset long, arrival_ts timestamp, value string")
    got = Gn.generate_payments(msgs, 3).collect()
    assert [r["orderId"] for r in got] == [1, 2, 3] and all(r["createTime"].startswith("1970-01-01") for r in got)
    actions = spark.createDataFrame([], "action_id long, ts string, name string, sex string, action string, is_delete int")
    assert [r["action_id"] for r in Gn.generate_user_actions(actions, 2).collect()] == [1, 2]
    tokens = spark.createDataFrame([(1, None, "x")], "row_id long, a int, b string")
    assert all(r["a"] == 0 for r in Gn.generated_rows(spark, tokens, 5).collect())
