"""The six threshold rules, their 0-1 confidences and the composite.

All rules read one ``feature_table`` pass, and the per-rule rows and the
composite are derived from one array column per bar, so scoring every rule
costs a single shuffle by ticker after the key fold.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import is_finite, rel_change
from barwatch.operators.bars import bar_states, bars_of_states, bucket_start, distinct_trades
from barwatch.operators.features import feature_table
from barwatch.schemas import BAR_KEY

# Rule name -> (feature column, threshold, comparison). Thresholds are strict.
RULES = {
    "price_volatility": ("volatility_24h", 0.05, "above"),
    "volume_zscore": ("volume_z_24h", 3.0, "abs_above"),
    "price_gap": ("gap", 0.02, "abs_above"),
    "extreme_move": ("move", 0.08, "abs_above"),
    "high_low_ratio": ("hl_ratio", 0.10, "above"),
    "volume_price_divergence": ("pv_corr_24h", -0.5, "below"),
}
RULE_ORDER = list(RULES)

COMPOSITE_MIN_RULES = 2


def _fires(metric: Column, threshold: float, how: str) -> Column:
    if how == "above":
        return metric > threshold
    if how == "abs_above":
        return F.abs(metric) > threshold
    return metric < threshold


def _confidence(name: str, metric: Column, threshold: float) -> Column:
    if name == "volume_price_divergence":
        return -metric
    return F.least(F.lit(1.0), F.abs(metric) / (2 * abs(threshold)))


def rule_hits(metric: Column, threshold: float, how: str) -> Column:
    """True when the rule fires; a NULL metric never fires."""
    return F.coalesce(_fires(metric, threshold, how), F.lit(False))


def single_rule(features: DataFrame, name: str, metric_col: str | None = None, threshold: float | None = None) -> DataFrame:
    """Bars on which one rule fires, with its metric and threshold."""
    col_name, default_threshold, how = RULES[name]
    thr = default_threshold if threshold is None else threshold
    metric = F.col(metric_col or col_name)
    out = features.filter(rule_hits(metric, thr, how)).select(
        "ticker", "time_stamp", metric.alias("metric"), F.lit(float(thr)).alias("threshold")
    )
    if name == "volume_zscore":
        out = out.withColumn("direction", F.when(F.col("metric") > 0, "spike").otherwise("drop"))
    return out


def fired_rules(features: DataFrame, rules: dict | None = None) -> DataFrame:
    """Add ``fired``: array<struct<anomaly_type, metric, threshold, confidence>> of the rules that fire."""
    rules = rules or RULES
    entries = []
    for name, (col_name, thr, how) in rules.items():
        m = F.col(col_name)
        entries.append(
            F.when(
                rule_hits(m, thr, how),
                F.struct(
                    F.lit(name).alias("anomaly_type"),
                    m.alias("metric"),
                    F.lit(float(thr)).alias("threshold"),
                    _confidence(name, m, thr).alias("confidence"),
                ),
            )
        )
    return features.withColumn("fired", F.filter(F.array(*entries), lambda x: x.isNotNull()))


def anomaly_confidence(bars: DataFrame) -> DataFrame:
    """One row per bar and fired rule, with a confidence in (0, 1]."""
    return rows_of_fired(fired_rules(feature_table(bars)))


def rows_of_fired(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "time_stamp", F.inline("fired"))


def composite_of_fired(scored: DataFrame, min_rules: int = COMPOSITE_MIN_RULES) -> DataFrame:
    """Bars with ``min_rules`` or more fired rules; confidence = 1 - prod(1 - c_i)."""
    names = F.array_join(F.array_sort(F.transform("fired", lambda x: x["anomaly_type"])), ",")
    keep = F.aggregate("fired", F.lit(1.0), lambda acc, x: acc * (F.lit(1.0) - x["confidence"]))
    return scored.filter(F.size("fired") >= min_rules).select(
        "ticker",
        "time_stamp",
        F.size("fired").cast("int").alias("rule_count"),
        names.alias("rules"),
        (F.lit(1.0) - keep).alias("confidence"),
    )


def composite_anomaly(bars: DataFrame, min_rules: int = COMPOSITE_MIN_RULES) -> DataFrame:
    """Ticker-hours where several rules fire at once, with boosted confidence."""
    return composite_of_fired(fired_rules(feature_table(bars)), min_rules)


def composite_rows(scored: DataFrame, min_rules: int = COMPOSITE_MIN_RULES) -> DataFrame:
    """Composites in the anomaly-row shape: metric = rule count, threshold = min_rules."""
    return composite_of_fired(scored, min_rules).select(
        "ticker",
        "time_stamp",
        F.lit("composite").alias("anomaly_type"),
        F.col("rule_count").cast("double").alias("metric"),
        F.lit(float(min_rules)).alias("threshold"),
        "confidence",
    )


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Dashboard table: count, peak confidence and latest time per ticker, UTC day and type."""
    return (
        anomalies.withColumn("day", F.to_date("time_stamp"))
        .groupBy("ticker", "day", "anomaly_type")
        .agg(
            F.count(F.lit(1)).alias("anomaly_count"),
            F.max("confidence").alias("max_confidence"),
            F.max("time_stamp").alias("latest_time"),
        )
    )


def daily_range_anomalies(daily: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Whole days whose (high - low) / low exceeds ``threshold``."""
    metric = F.try_divide(F.col("high") - F.col("low"), F.col("low"))
    return (
        daily.select("ticker", "bar_date", metric.alias("metric"))
        .filter(F.col("metric") > threshold)
        .withColumn("confidence", F.least(F.lit(1.0), F.col("metric") / (2 * threshold)))
    )


def single_print_anomalies(ticks: DataFrame) -> DataFrame:
    """Trades without which their hourly bar would not break the move or the range rule, one row per trade and rule.

    ``ticks`` may carry conditions. Copies of a trade don't move a bar's prices, so bars are built from all ticks. Only
    trades of bars that break a rule are looked at one by one, and only there are copies dropped. Leaving a trade out
    changes the open or close if it is the first or last, and the high or low if no other trade has its price.
    ``metric_without`` is null where no bar or a zero divisor is left.
    """
    priced = ticks.filter(is_finite("price")).withColumn("time_stamp", bucket_start("ts", 3600))
    metrics = {
        "extreme_move": lambda x: F.try_divide(x["close"] - x["open"], x["open"]),
        "high_low_ratio": lambda x: F.try_divide(x["high"] - x["low"], x["low"]),
    }
    fires = {name: partial(rule_hits, threshold=RULES[name][1], how=RULES[name][2]) for name in metrics}
    ends = ["open", "close", "high", "low"]
    bars = bars_of_states(bar_states(priced, *BAR_KEY), *BAR_KEY).select(*BAR_KEY, *ends)
    whole = {c: F.col(c) for c in ends}
    broken = bars.filter(fires["extreme_move"](metrics["extreme_move"](whole)) | fires["high_low_ratio"](metrics["high_low_ratio"](whole)))
    in_bar = Window.partitionBy(*BAR_KEY)
    by_time, by_price = in_bar.orderBy("ts", "tick_id"), in_bar.orderBy("price", "tick_id")
    carried = [c for c in ("conditions",) if c in ticks.columns]
    trades = distinct_trades(priced.drop("size").join(broken, BAR_KEY), "time_stamp", *ends, *carried, order=(*BAR_KEY, "ts", "tick_id"))
    placed = trades.withColumns(
        {
            "_later": F.lead("price").over(by_time),
            "_earlier": F.lag("price").over(by_time),
            "_higher": F.lead("price").over(by_price),
            "_lower": F.lag("price").over(by_price),
        }
    )
    only = F.col("_later").isNull() & F.col("_earlier").isNull()
    without = {
        "open": F.when(F.col("_earlier").isNull(), F.col("_later")).otherwise(F.col("open")),
        "close": F.when(F.col("_later").isNull(), F.col("_earlier")).otherwise(F.col("close")),
        "high": F.when(F.col("_higher").isNull(), F.col("_lower")).otherwise(F.col("high")),
        "low": F.when(F.col("_lower").isNull(), F.col("_higher")).otherwise(F.col("low")),
    }
    found = [
        F.when(
            fires[name](metric(whole)) & ~fires[name](metric(without)),
            F.struct(F.lit(name).alias("anomaly_type"), metric(whole).alias("metric"), F.when(~only, metric(without)).alias("metric_without")),
        )
        for name, metric in metrics.items()
    ]
    rows = placed.select(*BAR_KEY, "tick_id", "price", *carried, F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
    return rows.select(*BAR_KEY, "anomaly_type", "tick_id", "price", *carried, "metric", "metric_without")


def vwap_deviation(bars: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Bars whose close is more than ``threshold`` away from their own volume-weighted average price.

    The metric is positive where the close lies above the average. Bars without volume have none and never fire.
    """
    metric = rel_change("close", "volume_weighted_avg")
    return bars.select(*BAR_KEY, metric.alias("metric"), F.lit(threshold).alias("threshold")).filter(F.abs("metric") > threshold)


def cross_ticker_breadth(bars: DataFrame, watched: DataFrame) -> DataFrame:
    """Per hour, how many watched tickers have a bar and on how many of them a rule fired.

    Rules are scored on each ticker's own bars, so the watchlist is applied first. Hours without a watched bar give
    no row, and hours in which nothing fired have a share of 0.
    """
    scored = fired_rules(feature_table(bars.join(watched.select("ticker"), "ticker", "left_semi")))
    by_ticker = scored.groupBy(F.date_trunc("hour", "time_stamp").alias("hour"), "ticker").agg(F.max(F.size("fired")).alias("fired"))
    hours = by_ticker.groupBy("hour").agg(F.count("ticker").alias("active_tickers"), F.count_if(F.col("fired") > 0).alias("fired_tickers"))
    return hours.withColumn("share", F.col("fired_tickers") / F.col("active_tickers"))
