"""All detectors over one stored pass of the bars, and how many of them agree on each bar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators.detectors import boundary, breaks, density, drift, ema, forest, outliers, structural
from barwatch.schemas import BAR_KEY

# By detector: its rows for given bars, the column with the verdict, and the column with the time that it is about.
BAR_DETECTORS = {
    "ema_deviation": (ema.ema_deviation, "is_anomaly", "time_stamp"),
    "iqr_outliers": (outliers.iqr_outliers, "is_anomaly", "time_stamp"),
    "mahalanobis": (outliers.mahalanobis, "is_anomaly", "time_stamp"),
    "local_outlier_factor": (density.local_outlier_factor, "is_anomaly", "time_stamp"),
    "isolation_forest": (forest.isolation_forest, "is_anomaly", "time_stamp"),
    "icss_breaks": (breaks.icss_breaks, None, "break_time"),
    "bsts_anomalies": (structural.bsts_anomalies, "is_anomaly", "time_stamp"),
    "grubbs_outliers": (outliers.grubbs_outliers, "is_outlier", "outlier_time"),
    "one_class_svm": (boundary.one_class_svm, "is_anomaly", "time_stamp"),
}
DAY_DETECTORS = {"emd_drift": drift.emd_drift, "ks_drift": drift.ks_drift}
ORDER = [*list(BAR_DETECTORS)[:5], *DAY_DETECTORS, *list(BAR_DETECTORS)[5:]]


def detector_consensus(bars: DataFrame) -> DataFrame:
    """One row per bar with the verdict of each detector and the number of positive ones.

    ``bars`` are distinct and hold the columns of ``with_returns``, which the detectors then share. They are read once
    per detector, so they should be stored. A bar that a detector has no verdict on counts as normal. Only positive
    verdicts are shuffled; those on a day go to all of its bars.
    """
    positive = []
    for name, (detect, verdict, time) in BAR_DETECTORS.items():
        found = detect(bars)
        found = found.filter(F.col(verdict)) if verdict else found
        positive.append(found.select("ticker", F.col(time).alias("time_stamp"), F.lit(name).alias("detector")))
    days = [detect(bars).filter("is_drift").select("ticker", "day", F.lit(name).alias("detector")) for name, detect in DAY_DETECTORS.items()]
    on_days = bars.select(*BAR_KEY, F.to_date("time_stamp").alias("day")).join(reduce(DataFrame.unionByName, days), ["ticker", "day"])
    positive.append(on_days.select(*BAR_KEY, "detector"))
    named = reduce(DataFrame.unionByName, positive).groupBy(*BAR_KEY).agg(F.collect_set("detector").alias("detectors"))
    voted = bars.select(*BAR_KEY).join(named, BAR_KEY, "left").withColumn("detectors", F.coalesce("detectors", F.array().cast("array<string>")))
    return voted.select(*BAR_KEY, *[F.array_contains("detectors", name).alias(name) for name in ORDER], F.size("detectors").alias("votes"))
