"""Decision-tree classification of one feature: train and save, score in batch or as a
stream, and confusion counts.

Input: ``tree_samples`` (sample_id, x FLOAT, label INT; unlabelled rows are to be
scored).  The model is an MLlib pipeline (VectorAssembler + DecisionTreeClassifier)
saved to a folder; training is deterministic for the same rows and settings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table, run_dir, use_utc

MAX_DEPTH = 5
MAX_BINS = 64


def load(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "tree_samples")


def training_rows(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("x").isNotNull() & F.col("label").isNotNull())


def fit(samples: DataFrame, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> PipelineModel:
    """Fit the tree on every row with both x and label."""
    rows = training_rows(samples)
    # classes are numbered from 0, whatever the labels are
    labels = sorted(r[0] for r in rows.select(F.col("label").cast("long")).distinct().collect())
    number = F.array_position(F.array(*[F.lit(x) for x in labels]).cast("array<bigint>"), F.col("label").cast("long")) - 1
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["x"], outputCol="_features", handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="_features", labelCol="_label", predictionCol="_class",
                               rawPredictionCol="_raw", probabilityCol="_probability",
                               maxDepth=max_depth, maxBins=max_bins, seed=0),
        IndexToString(inputCol="_class", outputCol="_prediction", labels=[str(x) for x in labels]),
    ])
    return pipeline.fit(rows.withColumn("_label", number.cast("double")))


def train(samples: DataFrame, model_path: str, **params) -> PipelineModel:
    """Fit and save the model to ``model_path`` (replacing an earlier one)."""
    model = fit(samples, **params)
    model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """(sample_id, x, prediction FLOAT) for every row; NULL prediction for NULL x."""
    scored = model.transform(samples.select("sample_id", "x"))
    return scored.select(
        "sample_id", "x", F.when(F.col("x").isNotNull(), F.col("_prediction")).cast("float").alias("prediction")
    )


def tree_train(spark: SparkSession, samples: DataFrame, model_path: str) -> DataFrame:
    """Train, save, reload, and return each training row's prediction from the saved model."""
    train(samples, model_path)
    model = PipelineModel.load(model_path)
    rows = training_rows(samples)
    scored = model.transform(rows.select("sample_id", "label", "x"))
    return scored.select("sample_id", "label", F.col("_prediction").cast("int").alias("prediction"))


def tree_train_query(spark: SparkSession, root: str) -> DataFrame:
    return tree_train(spark, load(spark, root), run_dir(spark, "tree-model"))


def tree_score_query(spark: SparkSession, root: str) -> DataFrame:
    samples = load(spark, root)
    path = run_dir(spark, "tree-model")
    train(samples, path)
    return score(PipelineModel.load(path), samples)


def confusion(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Rows per (label, prediction) over labelled samples with x."""
    scored = model.transform(training_rows(samples).select("x", "label"))
    return scored.groupBy("label", F.col("_prediction").cast("int").alias("prediction")).agg(F.count("*").alias("samples"))


def tree_evaluate_query(spark: SparkSession, root: str) -> DataFrame:
    samples = load(spark, root)
    path = run_dir(spark, "tree-model")
    train(samples, path)
    return confusion(PipelineModel.load(path), samples)


def tree_holdout(samples: DataFrame, folds: int = 5) -> DataFrame:
    """Each labelled sample predicted by a tree that never saw its fold: (sample_id, fold, label, prediction).

    ``prediction`` is NULL where the other folds hold no rows.
    """
    rows = training_rows(samples).select("sample_id", "x", "label", F.pmod("sample_id", F.lit(folds)).cast("int").alias("fold"))
    held = []
    for fold in range(folds):
        others, own = rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)
        if others.isEmpty():
            held.append(own.withColumn("_prediction", F.lit(None).cast("string")))
        else:
            held.append(fit(others).transform(own).select(*rows.columns, "_prediction"))
    return reduce(DataFrame.unionByName, held).select("sample_id", "fold", "label", F.col("_prediction").cast("int").alias("prediction"))


def tree_holdout_query(spark: SparkSession, root: str) -> DataFrame:
    return tree_holdout(load(spark, root))


def run_tree_score_stream(spark: SparkSession, source: str, model_path: str, sink: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Score samples arriving as a stream with the saved model (loaded once per run);
    predictions are appended to ``sink`` exactly once across restarts."""
    from eventide.streaming import replay, sinks

    use_utc(spark)
    model = PipelineModel.load(model_path)
    q = sinks.append_files(score(model, replay.table_stream(spark, source, max_files_per_trigger)), sink, checkpoint, trigger=trigger)
    sinks.run_to_end(q)


def tree_score_stream_query(spark: SparkSession, root: str) -> DataFrame:
    from eventide.session import table_path

    samples = load(spark, root)
    work = run_dir(spark, "tree-stream")
    train(samples, f"{work}/model")
    run_tree_score_stream(spark, table_path(root, "tree_samples"), f"{work}/model", f"{work}/scores",
                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/scores")
