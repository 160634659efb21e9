"""What happened after anomalies, and incidents that group them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import is_finite, rel_change
from barwatch.operators.bars import bar_order_window
from barwatch.operators.features import H24, feature_table
from barwatch.operators.rules import fired_rules


def with_outcome(bars: DataFrame, horizon: int = H24) -> DataFrame:
    """Add ``outcome``: how far the latest usable close within ``horizon`` microseconds is from the bar's own.

    A close is usable if it is finite and above 0. The outcome is null without one on either side.
    """
    usable = F.when(is_finite("close") & (F.col("close") > 0), F.col("close"))
    ahead = bar_order_window().rangeBetween(1, horizon)
    return bars.withColumn("outcome", F.abs(F.last(usable, ignorenulls=True).over(ahead) / usable - 1))


def anomaly_follow_up(bars: DataFrame) -> DataFrame:
    """Mean outcome of anomalies by type and tenth of confidence, beside that of all bars.

    Rules and outcomes are windows over one partitioning of the bars. Each bar also gives one row without a type, so
    that the baseline comes out of the same aggregate.
    """
    scored = with_outcome(fired_rules(feature_table(bars)))
    of_bar = F.array(F.struct(F.lit(None).cast("string").alias("anomaly_type"), F.lit(None).cast("int").alias("band")))
    fired = F.transform("fired", lambda x: F.struct(x["anomaly_type"], F.least(F.floor(x["confidence"] * 10), F.lit(9)).cast("int").alias("band")))
    groups = (
        scored.select("outcome", F.inline(F.concat(of_bar, fired)))
        .groupBy("anomaly_type", "band")
        .agg(F.count(F.lit(1)).alias("anomalies"), F.count("outcome").alias("measured"), F.avg("outcome").alias("mean_outcome"))
    )
    # At most ten rows per rule and one for all bars are left here.
    baseline = F.max(F.when(F.col("anomaly_type").isNull(), F.col("mean_outcome"))).over(Window.partitionBy())
    return groups.withColumn("baseline", baseline).filter(F.col("anomaly_type").isNotNull())


def anomaly_incidents(bars: DataFrame, min_confidence: float = 0.8, gap: int = H24) -> DataFrame:
    """Each ticker's alerts grouped into incidents: an alert more than ``gap`` microseconds after the last starts one.

    ``price_change`` goes from the open of an incident's first bar to the close of its last, null where either is
    missing or the open is 0.
    """
    alerts = F.filter("fired", lambda x: x["confidence"] >= min_confidence)
    alerted = fired_rules(feature_table(bars)).withColumn("alerts", alerts).filter(F.size("alerts") > 0)
    order = bar_order_window()
    at = F.unix_micros("time_stamp")
    starts = F.coalesce(at - F.lag(at).over(order) > gap, F.lit(True)).cast("int")
    numbered = alerted.withColumn("_starts", starts).withColumn("_incident", F.sum("_starts").over(order))
    return (
        numbered.groupBy("ticker", "_incident")
        .agg(
            F.min("time_stamp").alias("start_time"),
            F.max("time_stamp").alias("end_time"),
            F.sum(F.size("alerts")).alias("alerts"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("alerts", lambda x: x["anomaly_type"]))))).alias("anomaly_types"),
            F.max(F.array_max(F.transform("alerts", lambda x: x["confidence"]))).alias("peak_confidence"),
            F.min_by("open", "time_stamp").alias("_open"),
            F.max_by("close", "time_stamp").alias("_close"),
        )
        .withColumn("price_change", rel_change("_close", "_open"))
        .drop("_incident", "_open", "_close")
    )
