"""Detector models that are fitted every Monday on the past, stored, and used for the week's bars.

A model is named by its ticker and Monday, and that name takes the place of the ticker in the detectors' own fits. Rows
before a Monday are training rows of it and of all later ones, so later bars never change a model or a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.operators.detectors import boundary, forest
from barwatch.operators.detectors.inputs import VECTOR
from barwatch.operators.detectors.outliers import CHI2_3_99, IQR_K, moments, squared_distance, with_inverse

MIN_ROWS = 50
WEEK = "INTERVAL 7 DAYS"
KEYS = ["ticker", "model_time"]


def in_weeks(vectors: DataFrame) -> DataFrame:
    """Add ``model_time``, the Monday at or before each row, and ``model``, the name of that Monday's model."""
    monday = F.date_trunc("week", "time_stamp")
    return vectors.withColumn("model_time", monday).withColumn("model", _name())


def _name():
    return F.concat_ws("@", "ticker", F.date_format("model_time", "yyyy-MM-dd"))


def training_rows(vectors: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Each row once per later Monday up to the ticker's last; models with fewer than ``min_rows`` are left out."""
    weeks = in_weeks(vectors).withColumn("_last", F.max("model_time").over(Window.partitionBy("ticker")))
    later = F.sequence(F.col("model_time") + F.expr(WEEK), F.col("_last"), F.expr(WEEK))
    rows = weeks.filter(F.col("model_time") < F.col("_last")).select("ticker", "time_stamp", *VECTOR, F.explode(later).alias("model_time"))
    counted = rows.withColumn("model", _name()).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("model")))
    return counted.filter(F.col("_rows") >= min_rows).drop("_rows")


def _standardized(rows: DataFrame) -> DataFrame:
    """The features as deviations from a model's means in its standard deviations; a constant feature counts as 0."""
    parts = zip(boundary.Z, VECTOR, ("_mx", "_my", "_mz"), ("_sxx", "_syy", "_szz"), strict=True)
    return rows.withColumns({z: F.when(F.col(s) > 0, (F.col(c) - F.col(m)) / F.sqrt(s)).otherwise(F.lit(0.0)) for z, c, m, s in parts})


def fit_models(vectors: DataFrame, folder: str) -> None:
    """Fit the models of all Mondays and write them as one table under ``folder``, with a part for each detector."""
    spark = vectors.sparkSession
    training_rows(vectors).write.parquet(f"{folder}/training")
    rows = spark.read.parquet(f"{folder}/training")
    by_model = rows.groupBy("model", *KEYS)
    table = f"{folder}/models/detector"
    by_model.agg(*[c.alias(name) for name, c in moments().items()]).write.parquet(f"{table}=mahalanobis")
    by_model.agg(F.percentile("ret", 0.25).alias("q1"), F.percentile("ret", 0.75).alias("q3")).write.parquet(f"{table}=iqr_outliers")
    names = rows.select("model", *KEYS).distinct()
    named = rows.select(F.col("model").alias("ticker"), "time_stamp", *VECTOR)
    trees = forest.fit_forest(forest.training_samples(named)).withColumnRenamed("ticker", "model")
    # A model's name holds both keys, so the many nodes need no join.
    keys = {"ticker": F.expr("left(model, length(model) - 11)"), "model_time": F.to_timestamp(F.expr("right(model, 10)"))}
    trees.withColumns(keys).write.parquet(f"{table}=isolation_forest")
    known = spark.read.parquet(f"{table}=mahalanobis").drop(*KEYS)
    z = _standardized(rows.join(known, "model")).select(F.col("model").alias("ticker"), "time_stamp", *boundary.Z)
    boundary.fit_models(z).withColumnRenamed("ticker", "model").join(names, "model").write.parquet(f"{table}=one_class_svm")


def score_with_models(spark: SparkSession, vectors: DataFrame, folder: str) -> DataFrame:
    """Each row of ``vectors`` whose ticker has models of its Monday, with the scores and verdicts of all four."""

    def models(detector: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/models/detector={detector}").drop(*KEYS)

    rows = in_weeks(vectors).join(models("mahalanobis"), "model")
    rows = with_inverse(_standardized(rows)).join(models("iqr_outliers"), "model").join(models("one_class_svm"), "model")
    d2, fence = squared_distance(), IQR_K * (F.col("q3") - F.col("q1"))
    trees = models("isolation_forest").withColumnRenamed("model", "ticker")
    isolated = forest.scores_by_forest(in_weeks(vectors).select(F.col("model").alias("ticker"), "time_stamp", *VECTOR), trees)
    isolated = isolated.select(F.col("ticker").alias("model"), "time_stamp", F.col("score").alias("forest_score"), F.col("is_anomaly").alias("isolation_forest"))
    decision = boundary.decision_column(boundary.fourier_basis())
    scored = rows.select(
        "model",
        "ticker",
        "time_stamp",
        "model_time",
        d2.alias("d2"),
        F.coalesce(d2 > CHI2_3_99, F.lit(False)).alias("mahalanobis"),
        ((F.col("ret") < F.col("q1") - fence) | (F.col("ret") > F.col("q3") + fence)).alias("iqr_outliers"),
        decision.alias("svm_decision"),
    )
    return scored.join(isolated, ["model", "time_stamp"]).select(
        "ticker", "time_stamp", "model_time", "d2", "mahalanobis", "iqr_outliers", "forest_score", "isolation_forest",
        "svm_decision", (F.col("svm_decision") < 0).alias("one_class_svm"),
    )
