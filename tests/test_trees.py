from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eventide.plans import trees as T


def test_three_point_case(spark, tmp_path):
    samples = spark.createDataFrame(
        [(i, x, label) for i, (x, label) in enumerate([(0.1, 0), (0.2, 1), (0.3, 2)] * 3)],
        "sample_id long, x float, label int")
    out = T.tree_train(spark, samples, str(tmp_path / "m"))
    assert all(r["label"] == r["prediction"] for r in out.collect())


def test_quality_and_reload(spark, sf001, tmp_path):
    samples = T.load(spark, sf001)
    path = str(tmp_path / "m")
    trained = T.tree_train(spark, samples, path)
    n = trained.count()
    assert n == T.training_rows(samples).count()
    assert trained.filter("label = prediction").count() >= 0.95 * n
    scored = T.score(PipelineModel.load(path), samples)
    assert scored.count() == samples.count()
    assert scored.filter(F.col("x").isNull() & F.col("prediction").isNotNull()).count() == 0
    again = T.tree_train(spark, samples, str(tmp_path / "m2"))
    assert sorted(trained.collect()) == sorted(again.collect())
    conf = T.confusion(PipelineModel.load(path), samples)
    assert sum(r["samples"] for r in conf.collect()) == n


def test_held_out_accuracy(spark, sf001):
    samples = T.training_rows(T.load(spark, sf001))
    train = samples.filter(F.col("sample_id") % 2 == 0)
    test = samples.filter(F.col("sample_id") % 2 == 1)
    model = T.fit(train)
    scored = T.score(model, test).join(test.select("sample_id", "label"), "sample_id")
    n = scored.count()
    assert n > 0 and scored.filter(F.col("prediction") == F.col("label")).count() >= 0.95 * n


def test_labels_may_be_any_integers(spark):
    data = spark.createDataFrame([(i, float(i % 3), (-1, 150, 7)[i % 3]) for i in range(60)] + [(99, None, 7)], "sample_id long, x float, label int")
    model = T.fit(data)
    got = {(r.x, r.prediction) for r in T.score(model, data).collect()}
    assert got == {(0.0, -1.0), (1.0, 150.0), (2.0, 7.0), (None, None)}
