"""Learned models and forecasts over silver trips, trained with Spark ML.

Feature building, training and scoring all run as distributed Spark jobs;
only model coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 256
#: Trees keep every feature of a row in memory, zeros too: 3 to 4 kB for a yellow trip.
ROWS_PER_TASK = 25_000


def fit_predict_regression(train: DataFrame, test: DataFrame, numeric: list[str], categorical: list[str], label: str, seed: int = 7) -> DataFrame:
    """Gradient-boosted trees on numeric and one-hot features; adds ``prediction``.

    The values of ``categorical`` columns are listed on the driver, so they must
    be codes, not free text. Training rows are spread over as many tasks as they
    need, however few files they come from.
    """
    index, vectors = [f"{c}_idx" for c in categorical], [f"{c}_vec" for c in categorical]
    indexer = StringIndexer(inputCols=categorical, outputCols=index, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=index, outputCols=vectors, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + vectors, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=20, maxDepth=5, seed=seed)
    features = Pipeline(stages=[indexer, encoder, assembler]).fit(train)
    model = gbt.fit(spread(features.transform(train).select("features", label)))
    return model.transform(features.transform(test))


def spread(rows: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in tasks of about ``per_task`` rows at most; as they are if one task may hold them all."""
    tasks = -(-rows.count() // per_task)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else rows


def fit_predict_classifier(train: DataFrame, test: DataFrame, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    """Logistic regression; adds ``p1``, the probability of the positive class.

    Values of ``categorical`` columns are hashed into a fixed number of features,
    so free text needs no list of its values.
    """
    hasher = FeatureHasher(inputCols=categorical, outputCol="hashed", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001)
    model = Pipeline(stages=[hasher, assembler, lr]).fit(train)
    return model.transform(test).withColumn("p1", vector_to_array("probability")[1])


def seasonal_median_forecast(counts: DataFrame, keys: list[str], history: Column, weight: str) -> DataFrame:
    """Rows of ``counts`` outside ``history`` with ``predicted``: the weighted
    median of ``n`` over the history of the same keys, weekday and hour.

    ``counts`` holds (keys..., hour_start, n, weight) with a row for every hour,
    empty ones included. The median minimises the absolute error of a noisy
    count. NULL is a key like any other; without history the forecast is 0.
    """
    slot = {"dow": F.dayofweek("hour_start"), "hod": F.hour("hour_start")}
    slots = counts.withColumns(slot)
    names = [*keys, *slot]
    profile = slots.where(history).groupBy(*names).agg(F.percentile("n", F.lit(0.5), F.col(weight)).alias("predicted"))
    profile = profile.withColumnsRenamed({name: f"_{name}" for name in names})
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]
    return slots.where(~history).join(profile, same, "left").drop(*slot, *[f"_{n}" for n in names]).fillna({"predicted": 0.0})


__all__ = ["fit_predict_classifier", "fit_predict_regression", "seasonal_median_forecast"]
