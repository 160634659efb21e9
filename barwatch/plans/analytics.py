"""Bar building, features and rule jobs over the stored tables under ``root``.

Each job takes ``(spark, root)``: ``root`` is the folder holding the tables as
``<name>.parquet``. The analytic jobs read the stored bar table through
``distinct_bars`` (exact repeats once, conflicting keys left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators import bars as B
from barwatch.operators import features as FT
from barwatch.operators import follow_up as FU
from barwatch.operators import market as MK
from barwatch.operators import rules as R
from barwatch.operators import splits as SP
from barwatch.session import new_run_dir
from barwatch.sources import tables
from barwatch.sources.watchlist import watched_tickers


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar table with one row per key."""
    return B.distinct_bars(tables.ohlc_table(spark, root))


def split_adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars on the post-split basis of each ticker's splits."""
    return SP.adjusted_bars(stored_bars(spark, root), SP.split_events(tables.splits(spark, root)))


# ---- bar building ---------------------------------------------------------


def ohlcv_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars from trade prints."""
    return B.ohlcv_bars(B.distinct_trades(tables.ticks(spark, root)), 1, "hour")


def five_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute OHLCV bars from trade prints."""
    return B.ohlcv_bars(B.distinct_trades(tables.ticks(spark, root)), 5, "minute")


def adjusted_tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars from split-adjusted trades, on one share basis across splits."""
    trades = B.distinct_trades(tables.ticks(spark, root))
    adjusted = SP.adjust_trades(trades, SP.split_events(tables.splits(spark, root)))
    return B.ohlcv_bars(adjusted, 1, "hour")


def calendar_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars from split-adjusted trades, by US Eastern dates."""
    trades = B.distinct_trades(tables.ticks(spark, root))
    return B.calendar_bars(SP.adjust_trades(trades, SP.split_events(tables.splits(spark, root))))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly bars rolled up per ticker and US Eastern date."""
    return B.daily_bars(stored_bars(spark, root))


def adjust_splits(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars on the post-split basis, with the factor applied."""
    return SP.adjust_splits(stored_bars(spark, root), SP.split_events(tables.splits(spark, root)))


def bars_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's stored bars ranked newest first, the order the vendor returns them in."""
    return B.bars_newest_first(stored_bars(spark, root))


# ---- features -------------------------------------------------------------


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-bar indicators the rules read: returns, gaps, ranges, rolling volatility, volume z-scores, correlation and trend."""
    return FT.feature_table(stored_bars(spark, root)).select(*FT.FEATURE_COLUMNS)


def rolling_context(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sample deviation of close and volume over the prior 24 hours and the prior 7 days."""
    return FT.rolling_context(stored_bars(spark, root))


def volume_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Running volume-price trend per ticker: the cumulative sum of volume times return."""
    return FT.volume_price_trend(stored_bars(spark, root))


# ---- rules ----------------------------------------------------------------


def _rule(spark: SparkSession, root: str, name: str, metric_col: str | None = None) -> DataFrame:
    return R.single_rule(FT.feature_table(stored_bars(spark, root)), name, metric_col)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose 24-hour return volatility is above 5%."""
    return _rule(spark, root, "price_volatility")


def volume_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Volume spikes and drops: more than three deviations from the prior 24 hours."""
    return _rule(spark, root, "volume_zscore")


def volume_zscore_7d(spark: SparkSession, root: str) -> DataFrame:
    """Volume spikes and drops against the prior seven days."""
    return _rule(spark, root, "volume_zscore", metric_col="volume_z_7d")


def price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Bars opening more than 2% away from the previous close."""
    return _rule(spark, root, "price_gap")


def extreme_move(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close is more than 8% from their own open."""
    return _rule(spark, root, "extreme_move")


def high_low_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose high-low range is more than 10% of their low."""
    return _rule(spark, root, "high_low_ratio")


def volume_price_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Bars where 24-hour price and volume changes correlate below -0.5."""
    return _rule(spark, root, "volume_price_divergence")


def anomaly_confidence(spark: SparkSession, root: str) -> DataFrame:
    """One row per fired rule per bar, with a confidence between 0 and 1."""
    return R.anomaly_confidence(stored_bars(spark, root))


def composite_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-hours where two or more rules fire at once."""
    return R.composite_anomaly(stored_bars(spark, root))


def adjusted_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The six rules on split-adjusted bars, so splits do not read as gaps or spikes."""
    return R.anomaly_confidence(split_adjusted_bars(spark, root))


def daily_range_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Trading days whose high-low range, from daily bars, exceeds 10%."""
    return R.daily_range_anomalies(B.daily_bars(stored_bars(spark, root)))


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard table: anomaly counts, peak confidence and latest time per ticker, day and type."""
    return R.anomaly_summary(R.anomaly_confidence(stored_bars(spark, root)))


def vwap_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Bars closing more than 2% away from their own volume-weighted average price."""
    return R.vwap_deviation(stored_bars(spark, root))


def single_print_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The single trades that cause range and move anomalies of hourly bars, with the metric without them."""
    return R.single_print_anomalies(tables.ticks(spark, root))


def cross_ticker_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the share of watched tickers with a fired rule, to tell market-wide moves from single ones."""
    return R.cross_ticker_breadth(stored_bars(spark, root), watched_tickers(tables.watchlist(spark, root)))


def anomaly_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """How far prices moved in the day after anomalies of each type and confidence, against all bars."""
    return FU.anomaly_follow_up(split_adjusted_bars(spark, root))


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """High-confidence anomalies of split-adjusted bars grouped into incidents of each ticker."""
    return FU.anomaly_incidents(split_adjusted_bars(spark, root))


def market_adjusted_moves(spark: SparkSession, root: str) -> DataFrame:
    """Hourly returns that a ticker's usual link with the market doesn't explain."""
    return MK.market_adjusted_moves(split_adjusted_bars(spark, root))


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listed splits against stored prices; events that no two bars enclose are written to the run's folder."""
    events = tables.splits(spark, root).dropDuplicates(["split_id"])
    audited, unchecked = MK.split_audit(MK.bar_pairs(stored_bars(spark, root)), events)
    unchecked.write.parquet(new_run_dir(spark, "split_audit") + "/unchecked")
    return audited


def ineligible_prints(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars whose prices were set by odd lots or late reports, with the prices from other trades."""
    return MK.ineligible_prints(B.distinct_trades(tables.ticks(spark, root), "conditions", "received_at"))
