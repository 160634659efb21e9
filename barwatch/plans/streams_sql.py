"""Reference SQL (DuckDB dialect) stating what the streaming jobs return over the whole input."""

from barwatch.plans.analytics_sql import ANOMALY_CONFIDENCE_SQL, TRADES_CTE, _tick_bars

# Trades in arrival order; late when ts is more than two hours behind the largest
# ts of trades received strictly earlier. Bars whose hour ends after the final
# limit (largest ts minus two hours) are still open and not emitted.
STREAM_BARS_SQL = "WITH " + TRADES_CTE + """,
arrived AS (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(received_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM trades
),
admitted AS (
  SELECT * FROM arrived WHERE prior_max IS NULL OR ts >= prior_max - INTERVAL 2 HOUR
),
bars AS (""" + _tick_bars("date_trunc('hour', ts)", "admitted") + """)
SELECT * FROM bars
WHERE time_stamp + INTERVAL 1 HOUR <= (SELECT max(ts) - INTERVAL 2 HOUR FROM ticks)"""

# Each bar is built again without the trades that a limit would drop.
LATENESS_LIMITS_SQL = "WITH " + TRADES_CTE + """,
arrived AS (
  SELECT *, date_trunc('hour', ts) AS time_stamp,
         epoch_us(max(ts) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) AS behind
  FROM trades WHERE isfinite(price)
),
each AS (
  SELECT *, coalesce(behind > limit_minutes * 60000000::BIGINT, false) AS late
  FROM arrived, (SELECT unnest([1, 5, 15, 60, 120, 360, 1440]) AS limit_minutes)
),
bars AS (
  SELECT limit_minutes, ticker, time_stamp, count_if(late) AS late,
    (arg_min(price, (ts, tick_id)), arg_max(price, (ts, tick_id)), max(price), min(price)) AS a,
    (arg_min(price, (ts, tick_id)) FILTER (NOT late), arg_max(price, (ts, tick_id)) FILTER (NOT late),
     max(price) FILTER (NOT late), min(price) FILTER (NOT late)) AS b
  FROM each GROUP BY ALL
)
SELECT limit_minutes, sum(late)::BIGINT AS late_trades, count_if(late > 0) AS short_bars,
       count_if(late > 0 AND a IS DISTINCT FROM b) AS wrong_bars
FROM bars GROUP BY limit_minutes"""

# Every rule row of the whole table at or above the alert confidence, once.
ALERT_FEED_SQL = (
    "SELECT DISTINCT ticker, time_stamp, anomaly_type, confidence FROM ("
    + ANOMALY_CONFIDENCE_SQL
    + ") WHERE confidence >= 0.8"
)
