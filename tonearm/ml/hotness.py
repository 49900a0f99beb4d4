"""Predicting song hotness from audio and artist features.

One example per track: its newest version (as in the current catalogue),
kept when the label and every numeric feature are valid and key and mode
are stated. Tracks whose id ends in a digit are held out for testing. A
gradient-boosted tree model is trained with Spark ML on the rest, and its
held-out root mean squared error is reported next to that of always
predicting the training mean.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.plans.upsert import latest_per_track
from tonearm.sinks.tables import settled
from tonearm.sources.typed import TYPED_SONG_COLUMNS

NUMERIC_FEATURES = ("duration", "loudness", "tempo", "key_confidence",
                    "artist_familiarity", "artist_hotness")
LABEL = "song_hotness"
# Training examples that one task goes over at most.
EXAMPLES_PER_TASK = 2_000_000


def hotness_examples(typed: DataFrame) -> DataFrame:
    """Usable examples with an ``is_test`` flag; ``typed`` must carry mode."""
    latest = latest_per_track(typed, (*TYPED_SONG_COLUMNS, "mode"))
    usable = F.col(LABEL).isNotNull() & present("key") & present("mode")
    for c in NUMERIC_FEATURES:
        usable = usable & F.col(c).isNotNull()
    return (latest.where(usable)
                  .select("track_id", "key", "mode", *NUMERIC_FEATURES,
                          F.col(LABEL).cast("double").alias("label"),
                          F.col("track_id").rlike("[0-9]$").alias("is_test")))


def hotness_estimator(max_iter: int = 60, max_depth: int = 5, seed: int = 7) -> Pipeline:
    index = StringIndexer(inputCols=["key", "mode"], outputCols=["_key_i", "_mode_i"],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_key_i", "_mode_i"], outputCols=["_key_v", "_mode_v"])
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_key_v", "_mode_v"],
                               outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter,
                       maxDepth=max_depth, stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[index, onehot, assemble, gbt])


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(test predictions, one-row report of counts and errors).

    The training mean and count are single numbers computed first; the
    test errors are then one aggregation over the predictions.
    """
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
    predictions = model.transform(test).select("track_id", "label", "prediction")
    report = predictions.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline_rmse"))
    return predictions, report


def spread(examples: DataFrame) -> DataFrame:
    """``examples`` dealt by track to one task per core, or more where a task would get too many.

    Training goes over them some hundred times, so many small parts would cost more than the work in them.
    """
    cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(examples.count() / EXAMPLES_PER_TASK))
    return examples.repartition(tasks, "track_id").sortWithinPartitions("track_id")


def train_hotness_model(typed: DataFrame, model_path: str, predictions_path: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Train, save the model and the held-out predictions; return the report."""
    examples = settled(hotness_examples(typed), "hotness-examples")
    test = examples.where(F.col("is_test"))
    train = spread(examples.where(~F.col("is_test"))).persist()
    try:
        model = hotness_estimator().fit(train)
        writer = model.write()
        if mode == "overwrite":
            writer = writer.overwrite()
        writer.save(model_path)
        predictions, report = evaluate(model, train, test)
        predictions.write.mode(mode).parquet(predictions_path)
        rows = report.collect()
    finally:
        train.unpersist()
    return typed.sparkSession.createDataFrame(
        rows, "n_train bigint, n_test bigint, rmse double, baseline_rmse double")
