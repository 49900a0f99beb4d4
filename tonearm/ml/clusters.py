"""Clustering tracks by tempo, loudness and duration.

One point per track (its newest version) with all three measures valid.
The measures are standardized (zero mean, unit variance) so seconds do not
outweigh decibels, and Spark ML's k-means (with k-means|| initialization)
assigns each track to one of k clusters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.plans.upsert import latest_per_track

AUDIO_FEATURES = ("tempo", "loudness", "duration")


def audio_points(typed: DataFrame) -> DataFrame:
    latest = latest_per_track(typed)
    usable = F.lit(True)
    for c in AUDIO_FEATURES:
        usable = usable & F.col(c).isNotNull()
    return latest.where(usable).select("track_id", *AUDIO_FEATURES)


def cluster_estimator(k: int = 8, seed: int = 11) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(AUDIO_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
    ])


def cluster_tracks(typed: DataFrame, k: int = 8, seed: int = 11):
    """(model, assignments) where assignments has track_id, the three
    measures and the int ``cluster``."""
    points = audio_points(typed)
    model = cluster_estimator(k, seed).fit(points)
    assigned = model.transform(points).select(
        "track_id", *AUDIO_FEATURES, F.col("cluster").cast("int").alias("cluster"))
    return model, assigned
