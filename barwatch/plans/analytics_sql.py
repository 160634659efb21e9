"""Reference SQL (DuckDB dialect) stating what the analytic jobs return.

Each constant is a complete query over views named like the stored tables
(``ohlc_table``, ``ticks``, ``splits``); the tests run it in DuckDB and compare
it with the Spark job of the same name.
"""

# Stored bars with one row per key: exact repeats once, conflicting keys left out.
BARS_CTE = """
b0 AS (SELECT DISTINCT * FROM ohlc_table),
bars AS (
  SELECT b0.* FROM b0
  JOIN (SELECT ticker, time_stamp FROM b0 GROUP BY ALL HAVING count(*) = 1) k USING (ticker, time_stamp)
)"""

# The per-bar indicators over time-range frames in microseconds.
FEATURES_CTE = BARS_CTE + """,
f1 AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY time_stamp) AS p, epoch_us(time_stamp) AS t FROM bars
),
f2 AS (
  SELECT *,
    (close - p) / nullif(p, 0) AS ret,
    (open - p) / nullif(p, 0) AS gap,
    (close - open) / nullif(open, 0) AS move,
    (high - low) / nullif(low, 0) AS hl_ratio,
    (close - volume_weighted_avg) / nullif(volume_weighted_avg, 0) AS vwap_dev,
    CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN close END AS pc,
    CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN volume::DOUBLE END AS pv
  FROM f1
),
f3 AS (
  SELECT *,
    count(ret) OVER incl AS n_ret, stddev_samp(ret) OVER incl AS sd_ret,
    count(volume) OVER p24 AS n_v24, avg(volume) OVER p24 AS m_v24, stddev_samp(volume) OVER p24 AS s_v24,
    count(volume) OVER p7 AS n_v7, avg(volume) OVER p7 AS m_v7, stddev_samp(volume) OVER p7 AS s_v7,
    count(pc) OVER incl AS n_pair, covar_samp(pc, pv) OVER incl AS cov,
    stddev_samp(pc) OVER incl AS sx, stddev_samp(pv) OVER incl AS sy,
    sum(coalesce(volume * ret, 0)) OVER (PARTITION BY ticker ORDER BY t ROWS UNBOUNDED PRECEDING) AS vpt
  FROM f2
  WINDOW incl AS (PARTITION BY ticker ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
         p24 AS (PARTITION BY ticker ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
         p7 AS (PARTITION BY ticker ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
),
feats AS (
  SELECT ticker, time_stamp, ret, gap, move, hl_ratio, vwap_dev,
    CASE WHEN n_ret >= 5 THEN sd_ret END AS volatility_24h,
    CASE WHEN n_v24 >= 5 AND s_v24 <> 0 THEN (volume - m_v24) / s_v24 END AS volume_z_24h,
    CASE WHEN n_v7 >= 5 AND s_v7 <> 0 THEN (volume - m_v7) / s_v7 END AS volume_z_7d,
    CASE WHEN n_pair >= 5 AND sx <> 0 AND sy <> 0 THEN cov / (sx * sy) END AS pv_corr_24h,
    vpt
  FROM f3
)"""

ANOMALIES_CTE = FEATURES_CTE + """,
anomalies AS (
  SELECT ticker, time_stamp, 'price_volatility' AS anomaly_type, volatility_24h AS metric, 0.05::DOUBLE AS threshold,
         least(1, abs(volatility_24h) / 0.1) AS confidence FROM feats WHERE volatility_24h > 0.05
  UNION ALL
  SELECT ticker, time_stamp, 'volume_zscore', volume_z_24h, 3.0::DOUBLE, least(1, abs(volume_z_24h) / 6.0)
    FROM feats WHERE abs(volume_z_24h) > 3
  UNION ALL
  SELECT ticker, time_stamp, 'price_gap', gap, 0.02::DOUBLE, least(1, abs(gap) / 0.04) FROM feats WHERE abs(gap) > 0.02
  UNION ALL
  SELECT ticker, time_stamp, 'extreme_move', move, 0.08::DOUBLE, least(1, abs(move) / 0.16) FROM feats WHERE abs(move) > 0.08
  UNION ALL
  SELECT ticker, time_stamp, 'high_low_ratio', hl_ratio, 0.10::DOUBLE, least(1, abs(hl_ratio) / 0.2)
    FROM feats WHERE hl_ratio > 0.10
  UNION ALL
  SELECT ticker, time_stamp, 'volume_price_divergence', pv_corr_24h, -0.5::DOUBLE, -pv_corr_24h
    FROM feats WHERE pv_corr_24h < -0.5
)"""

FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM feats"

ANOMALY_CONFIDENCE_SQL = "WITH " + ANOMALIES_CTE + "\nSELECT * FROM anomalies"

COMPOSITE_ANOMALY_SQL = "WITH " + ANOMALIES_CTE + """
SELECT ticker, time_stamp, count(*)::INT AS rule_count,
       string_agg(anomaly_type, ',' ORDER BY anomaly_type) AS rules,
       1 - product(1 - confidence) AS confidence
FROM anomalies GROUP BY ticker, time_stamp HAVING count(*) >= 2"""

ANOMALY_SUMMARY_SQL = "WITH " + ANOMALIES_CTE + """
SELECT ticker, CAST(time_stamp AS DATE) AS day, anomaly_type, count(*) AS anomaly_count,
       max(confidence) AS max_confidence, max(time_stamp) AS latest_time
FROM anomalies GROUP BY ALL"""

PRICE_VOLATILITY_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, volatility_24h AS metric, 0.05::DOUBLE AS threshold FROM feats WHERE volatility_24h > 0.05"""

VOLUME_ZSCORE_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, volume_z_24h AS metric, 3.0::DOUBLE AS threshold,
       CASE WHEN volume_z_24h > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM feats WHERE abs(volume_z_24h) > 3"""

VOLUME_ZSCORE_7D_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, volume_z_7d AS metric, 3.0::DOUBLE AS threshold,
       CASE WHEN volume_z_7d > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM feats WHERE abs(volume_z_7d) > 3"""

PRICE_GAP_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, gap AS metric, 0.02::DOUBLE AS threshold FROM feats WHERE abs(gap) > 0.02"""

EXTREME_MOVE_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, move AS metric, 0.08::DOUBLE AS threshold FROM feats WHERE abs(move) > 0.08"""

HIGH_LOW_RATIO_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, hl_ratio AS metric, 0.10::DOUBLE AS threshold FROM feats WHERE hl_ratio > 0.10"""

VOLUME_PRICE_DIVERGENCE_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, time_stamp, pv_corr_24h AS metric, -0.5::DOUBLE AS threshold FROM feats WHERE pv_corr_24h < -0.5"""

VOLUME_PRICE_TREND_SQL = "WITH " + FEATURES_CTE + "\nSELECT ticker, time_stamp, ret, vpt FROM feats"

ROLLING_CONTEXT_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, epoch_us(time_stamp) AS t FROM bars)
SELECT ticker, time_stamp,
  count(close) OVER p24 AS close_n_24h,
  CASE WHEN count(close) OVER p24 >= 5 THEN avg(close) OVER p24 END AS close_mean_24h,
  CASE WHEN count(close) OVER p24 >= 5 THEN stddev_samp(close) OVER p24 END AS close_sd_24h,
  count(volume) OVER p24 AS volume_n_24h,
  CASE WHEN count(volume) OVER p24 >= 5 THEN avg(volume) OVER p24 END AS volume_mean_24h,
  CASE WHEN count(volume) OVER p24 >= 5 THEN stddev_samp(volume) OVER p24 END AS volume_sd_24h,
  count(close) OVER p7 AS close_n_7d,
  CASE WHEN count(close) OVER p7 >= 5 THEN avg(close) OVER p7 END AS close_mean_7d,
  CASE WHEN count(close) OVER p7 >= 5 THEN stddev_samp(close) OVER p7 END AS close_sd_7d,
  count(volume) OVER p7 AS volume_n_7d,
  CASE WHEN count(volume) OVER p7 >= 5 THEN avg(volume) OVER p7 END AS volume_mean_7d,
  CASE WHEN count(volume) OVER p7 >= 5 THEN stddev_samp(volume) OVER p7 END AS volume_sd_7d
FROM r
WINDOW p24 AS (PARTITION BY ticker ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       p7 AS (PARTITION BY ticker ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)"""

BARS_NEWEST_FIRST_SQL = "WITH " + BARS_CTE + """
SELECT ticker, time_stamp, (row_number() OVER (PARTITION BY ticker ORDER BY time_stamp DESC))::INT AS bar_rank
FROM bars"""

DAILY_BARS_CTE = BARS_CTE + """,
daily AS (
  SELECT ticker, CAST(timezone('America/New_York', time_stamp) AS DATE) AS bar_date,
    arg_min(open, time_stamp) AS open, arg_max(close, time_stamp) AS close,
    max(high) AS high, min(low) AS low,
    sum(number_transactions)::BIGINT AS number_transactions, sum(volume)::BIGINT AS volume,
    sum(CASE WHEN volume_weighted_avg IS NOT NULL AND volume > 0 THEN volume_weighted_avg * volume END)
      / sum(CASE WHEN volume_weighted_avg IS NOT NULL AND volume > 0 THEN volume END) AS volume_weighted_avg
  FROM bars GROUP BY ALL
)"""

DAILY_BARS_SQL = "WITH " + DAILY_BARS_CTE + "\nSELECT * FROM daily"

DAILY_RANGE_ANOMALIES_SQL = "WITH " + DAILY_BARS_CTE + """
SELECT ticker, bar_date, (high - low) / nullif(low, 0) AS metric, least(1, (high - low) / nullif(low, 0) / 0.2) AS confidence
FROM daily WHERE (high - low) / nullif(low, 0) > 0.10"""

# Trades with one row per tick_id.
TRADES_CTE = """
trades AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tick_id) AS rn FROM ticks) WHERE rn = 1)"""


def _tick_bars(bucket: str, source: str = "trades") -> str:
    return f"""
SELECT ticker, {bucket} AS time_stamp,
  arg_min(price, (ts, tick_id)) AS open, arg_max(price, (ts, tick_id)) AS close,
  max(price) AS high, min(price) AS low, count(*) AS number_transactions,
  round(coalesce(sum(size), 0))::BIGINT AS volume,
  sum(CASE WHEN size IS NOT NULL THEN price * size END) / nullif(sum(size), 0) AS volume_weighted_avg
FROM {source} GROUP BY ALL"""


OHLCV_BARS_SQL = "WITH " + TRADES_CTE + _tick_bars("date_trunc('hour', ts)")

FIVE_MINUTE_BARS_SQL = "WITH " + TRADES_CTE + _tick_bars("make_timestamptz((epoch_us(ts) // 300000000) * 300000000)")

SPLIT_FACTOR_CTE = """
events AS (SELECT DISTINCT split_id, ticker, effective_ts, ratio FROM splits)"""

ADJUST_SPLITS_SQL = "WITH " + BARS_CTE + "," + SPLIT_FACTOR_CTE + """,
f AS (
  SELECT b.*, coalesce((SELECT product(e.ratio) FROM events e
                        WHERE e.ticker = b.ticker AND e.effective_ts > b.time_stamp), 1.0) AS factor
  FROM bars b
)
SELECT ticker, time_stamp, open / factor AS open, close / factor AS close, high / factor AS high,
       low / factor AS low, number_transactions, round(volume * factor)::BIGINT AS volume,
       volume_weighted_avg / factor AS volume_weighted_avg, factor
FROM f"""

ADJUSTED_TRADES_CTE = TRADES_CTE + "," + SPLIT_FACTOR_CTE + """,
adj AS (
  SELECT t.ticker, t.ts, t.tick_id, t.price / f.factor AS price, t.size * f.factor AS size
  FROM trades t,
  LATERAL (SELECT coalesce((SELECT product(e.ratio) FROM events e
                            WHERE e.ticker = t.ticker AND e.effective_ts > t.ts), 1.0) AS factor) f
)"""

ADJUSTED_TICK_BARS_SQL = "WITH " + ADJUSTED_TRADES_CTE + _tick_bars("date_trunc('hour', ts)", "adj")

# Each trade counts in one period of every width.
CALENDAR_BARS_SQL = "WITH " + ADJUSTED_TRADES_CTE + """,
placed AS (
  SELECT adj.*, timespan, CAST(date_trunc(timespan, CAST(timezone('America/New_York', ts) AS DATE)) AS DATE) AS bar_start
  FROM adj, (SELECT unnest(['week', 'month', 'quarter', 'year']) AS timespan)
)
SELECT timespan, ticker, bar_start,
  arg_min(price, (ts, tick_id)) AS open, arg_max(price, (ts, tick_id)) AS close,
  max(price) AS high, min(price) AS low, count(*) AS number_transactions,
  round(coalesce(sum(size), 0))::BIGINT AS volume,
  sum(CASE WHEN size IS NOT NULL THEN price * size END) / nullif(sum(size), 0) AS volume_weighted_avg
FROM placed GROUP BY ALL"""

VWAP_DEVIATION_SQL = "WITH " + BARS_CTE + """
SELECT ticker, time_stamp, (close - volume_weighted_avg) / nullif(volume_weighted_avg, 0) AS metric, 0.02::DOUBLE AS threshold
FROM bars WHERE abs((close - volume_weighted_avg) / nullif(volume_weighted_avg, 0)) > 0.02"""

# Every trade of a bar is left out in turn and the bar is built again from the others.
SINGLE_PRINT_ANOMALIES_SQL = "WITH " + TRADES_CTE + """,
t AS (SELECT *, date_trunc('hour', ts) AS time_stamp FROM trades WHERE isfinite(price)),
whole AS (
  SELECT ticker, time_stamp, arg_min(price, (ts, tick_id)) AS o, arg_max(price, (ts, tick_id)) AS c,
         max(price) AS h, min(price) AS l FROM t GROUP BY ALL
),
broken AS (SELECT * FROM whole WHERE abs((c - o) / nullif(o, 0)) > 0.08 OR (h - l) / nullif(l, 0) > 0.10),
rest AS (
  SELECT a.ticker, a.time_stamp, a.tick_id, a.price, a.conditions,
         arg_min(b.price, (b.ts, b.tick_id)) AS o, arg_max(b.price, (b.ts, b.tick_id)) AS c, max(b.price) AS h, min(b.price) AS l
  FROM t a SEMI JOIN broken USING (ticker, time_stamp)
  LEFT JOIN t b ON a.ticker = b.ticker AND a.time_stamp = b.time_stamp AND a.tick_id <> b.tick_id
  GROUP BY ALL
),
both_rules AS (
  SELECT r.*, 'extreme_move' AS anomaly_type, 0.08 AS lim, (w.c - w.o) / nullif(w.o, 0) AS metric, (r.c - r.o) / nullif(r.o, 0) AS metric_without
  FROM rest r JOIN broken w USING (ticker, time_stamp)
  UNION ALL
  SELECT r.*, 'high_low_ratio', 0.10, (w.h - w.l) / nullif(w.l, 0), (r.h - r.l) / nullif(r.l, 0)
  FROM rest r JOIN broken w USING (ticker, time_stamp)
)
SELECT ticker, time_stamp, anomaly_type, tick_id, price, conditions, metric, metric_without FROM both_rules
WHERE (CASE WHEN anomaly_type = 'extreme_move' THEN abs(metric) ELSE metric END) > lim
  AND NOT coalesce((CASE WHEN anomaly_type = 'extreme_move' THEN abs(metric_without) ELSE metric_without END) > lim, false)"""

CROSS_TICKER_BREADTH_SQL = "WITH " + ANOMALIES_CTE + """,
watched AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist WHERE trim(ticker) <> ''),
hours AS (SELECT DISTINCT date_trunc('hour', time_stamp) AS hour, ticker FROM bars SEMI JOIN watched USING (ticker)),
fired AS (SELECT DISTINCT date_trunc('hour', time_stamp) AS hour, ticker, true AS hit FROM anomalies)
SELECT hour, count(*) AS active_tickers, count(hit) AS fired_tickers, count(hit) / count(*) AS share
FROM hours LEFT JOIN fired USING (hour, ticker) GROUP BY hour"""

# The rules on split-adjusted bars: the same statements with adjusted bars in place of the stored ones.
_ADJUSTED_CTE = BARS_CTE.replace("bars AS (", "plain AS (") + "," + SPLIT_FACTOR_CTE + """,
bars AS (
  SELECT ticker, time_stamp, open / f AS open, close / f AS close, high / f AS high, low / f AS low, number_transactions,
         round(volume * f)::BIGINT AS volume, volume_weighted_avg / f AS volume_weighted_avg
  FROM (SELECT b.*, coalesce((SELECT product(e.ratio) FROM events e
                              WHERE e.ticker = b.ticker AND e.effective_ts > b.time_stamp), 1.0) AS f FROM plain b)
)"""
ADJUSTED_ANOMALIES_CTE = ANOMALIES_CTE.replace(BARS_CTE, _ADJUSTED_CTE, 1)

ADJUSTED_ANOMALIES_SQL = "WITH " + ADJUSTED_ANOMALIES_CTE + "\nSELECT * FROM anomalies"

ANOMALY_FOLLOW_UP_SQL = "WITH " + ADJUSTED_ANOMALIES_CTE + """,
later AS (
  SELECT ticker, time_stamp, CASE WHEN isfinite(close) AND close > 0 THEN close END AS c, epoch_us(time_stamp) AS t FROM bars
),
outcomes AS (
  SELECT a.ticker, a.time_stamp, abs(arg_max(b.c, b.t) / a.c - 1) AS outcome
  FROM later a LEFT JOIN later b ON a.ticker = b.ticker AND b.t > a.t AND b.t <= a.t + 86400000000 AND b.c IS NOT NULL
  GROUP BY a.ticker, a.time_stamp, a.c
)
SELECT anomaly_type, least(floor(confidence * 10), 9)::INT AS band, count(*) AS anomalies, count(outcome) AS measured,
       avg(outcome) AS mean_outcome, (SELECT avg(outcome) FROM outcomes) AS baseline
FROM anomalies JOIN outcomes USING (ticker, time_stamp) GROUP BY ALL"""

ANOMALY_INCIDENTS_SQL = "WITH " + ADJUSTED_ANOMALIES_CTE + """,
alerts AS (SELECT * FROM anomalies WHERE confidence >= 0.8),
marked AS (
  SELECT *, coalesce(time_stamp - lag(time_stamp) OVER (PARTITION BY ticker ORDER BY time_stamp) > INTERVAL 24 HOUR, true) AS fresh
  FROM (SELECT DISTINCT ticker, time_stamp FROM alerts)
),
numbered AS (SELECT *, count_if(fresh) OVER (PARTITION BY ticker ORDER BY time_stamp) AS incident FROM marked),
grouped AS (
  SELECT ticker, incident, min(time_stamp) AS start_time, max(time_stamp) AS end_time, count(*) AS alerts,
         list_sort(list(DISTINCT anomaly_type)) AS anomaly_types, max(confidence) AS peak_confidence
  FROM alerts JOIN numbered USING (ticker, time_stamp) GROUP BY ALL
)
SELECT g.ticker, start_time, end_time, alerts, anomaly_types, peak_confidence, (b.close - a.open) / nullif(a.open, 0) AS price_change
FROM grouped g JOIN bars a ON a.ticker = g.ticker AND a.time_stamp = start_time
JOIN bars b ON b.ticker = g.ticker AND b.time_stamp = end_time"""

MARKET_ADJUSTED_MOVES_SQL = "WITH " + _ADJUSTED_CTE + """,
r AS (
  SELECT ticker, time_stamp, epoch_us(time_stamp) AS t, close / lag(close) OVER (PARTITION BY ticker ORDER BY time_stamp) - 1 AS ret
  FROM bars WHERE isfinite(close) AND close > 0
),
m AS (SELECT time_stamp, quantile_cont(ret, 0.5) AS market FROM r WHERE ret IS NOT NULL GROUP BY 1 HAVING count(*) >= 3),
j AS (SELECT r.*, market FROM r JOIN m USING (time_stamp) WHERE ret IS NOT NULL),
f AS (
  SELECT a.ticker, a.time_stamp, a.ret, a.market, count(*) AS n, avg(b.ret) AS mr, avg(b.market) AS mm,
         regr_sxx(b.ret, b.market) AS sxx, regr_sxy(b.ret, b.market) AS sxy, regr_syy(b.ret, b.market) AS syy
  FROM j a JOIN j b ON a.ticker = b.ticker AND b.t < a.t AND b.t >= a.t - 604800000000
  GROUP BY ALL HAVING count(*) >= 20
),
o AS (
  SELECT *, sxy / nullif(sxx, 0) AS beta, ret - mr - sxy / nullif(sxx, 0) * (market - mm) AS own_ret,
         sqrt(greatest(syy - sxy * sxy / nullif(sxx, 0), 0) / (n - 2)) AS s
  FROM f
)
SELECT ticker, time_stamp, ret, market, beta, own_ret, CASE WHEN s >= 1e-9 THEN own_ret / s END AS score,
       coalesce(s >= 1e-9 AND abs(own_ret / s) > 3, false) AS is_anomaly
FROM o"""

SPLIT_AUDIT_SQL = "WITH " + BARS_CTE + "," + SPLIT_FACTOR_CTE + """,
usable AS (SELECT * FROM bars WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0),
pairs AS (
  SELECT ticker, time_stamp, lag(time_stamp) OVER w AS previous, lag(close) OVER w / open AS price_ratio
  FROM usable WINDOW w AS (PARTITION BY ticker ORDER BY time_stamp)
),
listed AS (
  SELECT p.*, (SELECT product(ratio) FROM events e
               WHERE e.ticker = p.ticker AND e.effective_ts > p.previous AND e.effective_ts <= p.time_stamp) AS listed_ratio
  FROM pairs p WHERE previous IS NOT NULL
)
SELECT ticker, time_stamp, listed_ratio, price_ratio,
  CASE WHEN listed_ratio IS NULL THEN 'unlisted' WHEN abs(price_ratio - listed_ratio) <= 0.1 * listed_ratio THEN 'confirmed'
       ELSE 'contradicted' END AS status
FROM listed WHERE listed_ratio IS NOT NULL OR price_ratio >= 1.4 OR price_ratio <= 1 / 1.4"""

# 37 is the condition code of odd lots; a report more than ten seconds after its trade is late.
INELIGIBLE_PRINTS_SQL = "WITH " + TRADES_CTE + """,
t AS (
  SELECT *, date_trunc('hour', ts) AS time_stamp,
         NOT (coalesce(list_contains(conditions, 37), false) OR received_at > ts + INTERVAL 10 SECOND) AS ok
  FROM trades WHERE isfinite(price)
),
b AS (
  SELECT ticker, time_stamp,
    arg_min(price, (ts, tick_id)) AS open, arg_max(price, (ts, tick_id)) AS close, max(price) AS high, min(price) AS low,
    arg_min(price, (ts, tick_id)) FILTER (ok) AS eligible_open, arg_max(price, (ts, tick_id)) FILTER (ok) AS eligible_close,
    max(price) FILTER (ok) AS eligible_high, min(price) FILTER (ok) AS eligible_low, count(*) FILTER (NOT ok) AS ineligible_trades
  FROM t GROUP BY ALL
)
SELECT * FROM b WHERE (open, close, high, low) IS DISTINCT FROM (eligible_open, eligible_close, eligible_high, eligible_low)"""
