"""Checks of stored prices against the market, the listed splits and the rules on eligible trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import MICROS_PER_DAY, is_finite
from barwatch.operators.bars import bar_order_window, bucket_start, trade_order
from barwatch.schemas import BAR_KEY

ODD_LOT = 37
SPLIT_LIKE = 1.4


def market_adjusted_moves(bars: DataFrame, days: int = 7, min_past: int = 20, min_tickers: int = 3, threshold: float = 3.0) -> DataFrame:
    """Returns that a ticker's usual link with the market doesn't explain.

    The market's return is the median over all tickers at that time. Each ticker's link with it is the least-squares
    line over its past ``days``, from window aggregates, so later bars never change a row.
    """
    order = bar_order_window()
    usable = bars.filter(is_finite("close") & (F.col("close") > 0))
    rets = usable.select(*BAR_KEY, (F.col("close") / F.lag("close").over(order) - 1).alias("ret")).filter("ret is not null")
    market = rets.groupBy("time_stamp").agg(F.percentile("ret", 0.5).alias("market"), F.count(F.lit(1)).alias("_tickers"))
    both = rets.join(market.filter(F.col("_tickers") >= min_tickers).drop("_tickers"), "time_stamp")
    past = order.rangeBetween(-days * MICROS_PER_DAY, -1)
    fits = {
        "_n": F.count(F.lit(1)),
        "_ret": F.avg("ret"),
        "_market": F.avg("market"),
        "_sxx": F.regr_sxx("ret", "market"),
        "_sxy": F.regr_sxy("ret", "market"),
        "_syy": F.regr_syy("ret", "market"),
    }
    fitted = both.withColumns({name: c.over(past) for name, c in fits.items()}).filter(F.col("_n") >= min_past)
    beta = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    own = F.col("ret") - F.col("_ret") - F.col("beta") * (F.col("market") - F.col("_market"))
    left = F.sqrt(F.greatest(F.col("_syy") - F.col("beta") * F.col("_sxy"), F.lit(0.0)) / (F.col("_n") - 2))
    scored = fitted.withColumn("beta", beta).withColumn("own_ret", own).withColumn("score", F.when(left >= 1e-9, F.col("own_ret") / left))
    return scored.select(*BAR_KEY, "ret", "market", "beta", "own_ret", "score", F.coalesce(F.abs("score") > threshold, F.lit(False)).alias("is_anomaly"))


def bar_pairs(bars: DataFrame) -> DataFrame:
    """Each bar with finite positive open and close, and the ratio of the ticker's previous such close to its open."""
    usable = bars.filter(is_finite("open") & is_finite("close") & (F.col("open") > 0) & (F.col("close") > 0))
    order = bar_order_window()
    pairs = usable.select(*BAR_KEY, F.lag("time_stamp").over(order).alias("previous"), (F.lag("close").over(order) / F.col("open")).alias("price_ratio"))
    return pairs.filter("previous is not null")


def split_audit(pairs: DataFrame, events: DataFrame, tolerance: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Listed splits that prices confirm or contradict and jumps that nobody listed; and events that can't be checked.

    ``events`` has one row per split_id. An event falls between two bars of its ticker; several between the same two
    count as one. Events without a bar on both sides come second.
    """
    between = (F.col("e.ticker") == F.col("p.ticker")) & (F.col("p.previous") < F.col("e.effective_ts")) & (F.col("e.effective_ts") <= F.col("p.time_stamp"))
    placed = events.alias("e").join(pairs.alias("p"), between).select("e.split_id", "e.ratio", "p.ticker", "p.time_stamp")
    listed = placed.groupBy(*BAR_KEY).agg(F.product("ratio").alias("listed_ratio"))
    jump = (F.col("price_ratio") >= SPLIT_LIKE) | (F.col("price_ratio") <= 1 / SPLIT_LIKE)
    near = F.abs(F.col("price_ratio") - F.col("listed_ratio")) <= tolerance * F.col("listed_ratio")
    status = F.when(F.col("listed_ratio").isNull(), "unlisted").when(near, "confirmed").otherwise("contradicted")
    audited = pairs.join(listed, BAR_KEY, "left").filter(F.col("listed_ratio").isNotNull() | jump)
    return audited.select(*BAR_KEY, "listed_ratio", "price_ratio", status.alias("status")), events.join(placed, "split_id", "left_anti")


def ineligible_prints(trades: DataFrame, late_seconds: int = 10) -> DataFrame:
    """Hourly bars whose prices were set by odd lots or late reports, beside the prices from eligible trades only.

    Both come out of one aggregate. The eligible prices are null for a bar without an eligible trade.
    """
    late = F.unix_micros("received_at") - F.unix_micros("ts") > late_seconds * 1_000_000
    ineligible = F.coalesce(F.array_contains("conditions", ODD_LOT), F.lit(False)) | late
    order, eligible = trade_order(), F.when(~F.col("ineligible"), F.lit(True))
    dealt = trades.filter(is_finite("price")).withColumn("time_stamp", bucket_start("ts", 3600)).withColumn("ineligible", ineligible)
    price, good = F.col("price"), F.when(eligible, F.col("price"))
    both = dealt.groupBy(*BAR_KEY).agg(
        F.min_by(price, order).alias("open"),
        F.max_by(price, order).alias("close"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.min_by(price, F.when(eligible, order)).alias("eligible_open"),
        F.max_by(price, F.when(eligible, order)).alias("eligible_close"),
        F.max(good).alias("eligible_high"),
        F.min(good).alias("eligible_low"),
        F.count_if("ineligible").alias("ineligible_trades"),
    )
    same = F.lit(True)
    for name in ("open", "close", "high", "low"):
        same = same & F.col(name).eqNullSafe(F.col(f"eligible_{name}"))
    return both.filter(~same)
