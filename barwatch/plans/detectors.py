"""Statistical and learned detectors over the stored tables under ``root``.

Every job reads the stored bar table through ``distinct_bars`` (exact repeats
once, conflicting keys left out), except the trade-price fences, which read
the ticks with one row per trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import bars as B
from barwatch.operators.detectors import boundary, breaks, consensus, density, drift, ema, forest, outliers, quantiles, stored, structural
from barwatch.operators.detectors.inputs import bar_vectors
from barwatch.operators.features import with_returns
from barwatch.plans.analytics import stored_bars
from barwatch.session import new_run_dir
from barwatch.sources import tables


def ema_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Closes more than 5% away from the ticker's EMA (span 24) of earlier closes."""
    return ema.ema_deviation(stored_bars(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Hourly returns outside their ticker's exact interquartile fences."""
    return outliers.iqr_outliers(stored_bars(spark, root))


def iqr_fences_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and fences of trade prices per ticker, over every trade."""
    trades = B.distinct_trades(tables.ticks(spark, root).select("tick_id", "ticker", "price"))
    return quantiles.approx_fences(trades, ["ticker"], "price").select(
        "ticker", F.col("n").alias("n_trades"), "q1", "q3", "lower_fence", "upper_fence"
    )


def grubbs_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Grubbs' test of each ticker's most extreme hourly return at the 5% level."""
    return outliers.grubbs_outliers(stored_bars(spark, root))


def mahalanobis(spark: SparkSession, root: str) -> DataFrame:
    """Bars far from their ticker's mean (return, range, volume) in covariance-scaled distance."""
    return outliers.mahalanobis(stored_bars(spark, root))


def emd_drift(spark: SparkSession, root: str) -> DataFrame:
    """Earth mover's distance of each ticker-day's returns from the previous seven days."""
    return drift.emd_drift(stored_bars(spark, root))


def ks_drift(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov test of each ticker-day's returns against the previous seven days."""
    return drift.ks_drift(stored_bars(spark, root))


def local_outlier_factor(spark: SparkSession, root: str) -> DataFrame:
    """Local outlier factor (k = 20) of each bar's standardized vector within its ticker and month."""
    return density.local_outlier_factor(stored_bars(spark, root))


def icss_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Times at which each ticker's return variance changes, by the ICSS test."""
    return breaks.icss_breaks(stored_bars(spark, root))


def isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest score of each bar's (return, range, volume) vector, forest fitted per ticker."""
    return forest.isolation_forest(stored_bars(spark, root))


def one_class_svm(spark: SparkSession, root: str) -> DataFrame:
    """Bars outside a per-ticker one-class SVM boundary (RBF kernel, nu = 0.05) of standardized vectors."""
    return boundary.one_class_svm(stored_bars(spark, root))


def bsts_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose log close surprises a per-ticker structural model of trend, daily season and volume."""
    return structural.bsts_anomalies(stored_bars(spark, root))


def hidden_outliers(spark: SparkSession, root: str) -> DataFrame:
    """All outlying hourly returns of each ticker, also those that hide each other."""
    return outliers.hidden_outliers(stored_bars(spark, root))


def detector_consensus(spark: SparkSession, root: str) -> DataFrame:
    """The verdicts of all eleven detectors on each bar, from one stored pass over the bar table."""
    bars, folder = stored_bars(spark, root), new_run_dir(spark, "consensus")
    with_returns(bars).write.parquet(f"{folder}/bars")
    return consensus.detector_consensus(spark.read.parquet(f"{folder}/bars"))


def stored_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each bar scored with the models fitted on the Monday before it, which are stored in the run's folder."""
    folder = new_run_dir(spark, "models")
    bar_vectors(stored_bars(spark, root)).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    stored.fit_models(vectors, folder)
    return stored.score_with_models(spark, vectors, folder)
