"""Reference SQL (DuckDB dialect) stating what the detector jobs return.

Each constant is a complete query over views named like the stored tables;
the tests run it in DuckDB and compare it with the Spark job of the same name.
"""

from barwatch.plans.analytics_sql import BARS_CTE

RETURNS_CTE = BARS_CTE + """,
r0 AS (
  SELECT ticker, time_stamp, close, high, low, volume,
         lag(close) OVER (PARTITION BY ticker ORDER BY time_stamp) AS p
  FROM bars
),
r1 AS (
  SELECT ticker, time_stamp, (close - p) / nullif(p, 0) AS ret,
         (high - low) / nullif(low, 0) AS hl_ratio, volume::DOUBLE AS vol
  FROM r0
),
rets AS (SELECT ticker, time_stamp, ret FROM r1 WHERE ret IS NOT NULL)"""

# The EMA recursion evaluated literally, one bar after another.
EMA_DEVIATION_SQL = "WITH RECURSIVE " + BARS_CTE + """,
n AS (
  SELECT ticker, time_stamp, close, row_number() OVER (PARTITION BY ticker ORDER BY time_stamp) AS rn
  FROM bars WHERE close IS NOT NULL
),
e AS (
  SELECT ticker, rn, time_stamp, close, close AS ema, NULL::DOUBLE AS prev FROM n WHERE rn = 1
  UNION ALL
  SELECT n.ticker, n.rn, n.time_stamp, n.close, (2.0 / 25.0) * n.close + (1 - 2.0 / 25.0) * e.ema, e.ema
  FROM e JOIN n ON n.ticker = e.ticker AND n.rn = e.rn + 1
)
SELECT ticker, time_stamp, ema, abs(close / nullif(prev, 0) - 1) AS score,
       coalesce(abs(close / nullif(prev, 0) - 1) > 0.05, false) AS is_anomaly
FROM e"""

IQR_OUTLIERS_SQL = "WITH " + RETURNS_CTE + """,
q AS (SELECT ticker, quantile_cont(ret, 0.25) AS q1, quantile_cont(ret, 0.75) AS q3 FROM rets GROUP BY ticker)
SELECT ticker, time_stamp, ret AS value, q1, q3,
       ret < q1 - 1.5 * (q3 - q1) OR ret > q3 + 1.5 * (q3 - q1) AS is_anomaly
FROM rets JOIN q USING (ticker)"""

MAHALANOBIS_SQL = "WITH " + RETURNS_CTE + """,
v AS (SELECT * FROM r1 WHERE ret IS NOT NULL AND hl_ratio IS NOT NULL AND vol IS NOT NULL),
s AS (
  SELECT ticker, count(*) AS n, avg(ret) AS mx, avg(hl_ratio) AS my, avg(vol) AS mz,
         var_samp(ret) AS a, covar_samp(ret, hl_ratio) AS b, covar_samp(ret, vol) AS c,
         var_samp(hl_ratio) AS d, covar_samp(hl_ratio, vol) AS e, var_samp(vol) AS f
  FROM v GROUP BY ticker
),
c AS (
  SELECT *, d * f - e * e AS cxx, c * e - b * f AS cxy, b * e - c * d AS cxz,
         a * f - c * c AS cyy, b * c - a * e AS cyz, a * d - b * b AS czz
  FROM s
),
i AS (
  SELECT *, a * cxx + b * cxy + c * cxz AS det,
         n > 3 AND a * d * f > 0 AND (a * cxx + b * cxy + c * cxz) / (a * d * f) > 1e-12 AS regular
  FROM c
),
d AS (
  SELECT v.ticker, v.time_stamp,
    CASE WHEN regular THEN
      (cxx * (ret - mx) * (ret - mx) + cyy * (hl_ratio - my) * (hl_ratio - my) + czz * (vol - mz) * (vol - mz)
       + 2 * (cxy * (ret - mx) * (hl_ratio - my) + cxz * (ret - mx) * (vol - mz) + cyz * (hl_ratio - my) * (vol - mz)))
      / det
    END AS d2
  FROM v JOIN i USING (ticker)
)
SELECT ticker, time_stamp, d2, coalesce(d2 > 11.345, false) AS is_anomaly FROM d"""

# Both distances over all pairs of a day's sample and its week's sample.
_DRIFT_CTE = RETURNS_CTE + """,
days AS (SELECT ticker, time_stamp::DATE AS d, ret FROM rets),
tgt AS (SELECT ticker, d AS day, count(*) AS n_a FROM days GROUP BY ALL HAVING count(*) >= 5),
hist AS (
  SELECT tgt.ticker, tgt.day, tgt.n_a, count(*) AS n_b FROM tgt
  JOIN days ON days.ticker = tgt.ticker AND days.d >= tgt.day - 7 AND days.d <= tgt.day - 1
  GROUP BY ALL HAVING count(*) >= 5
),
pool AS (
  SELECT h.ticker, h.day, h.n_a, h.n_b, x.ret FROM hist h
  JOIN days x ON x.ticker = h.ticker AND x.d >= h.day - 7 AND x.d <= h.day
),
vals AS (SELECT DISTINCT ticker, day, n_a, n_b, ret FROM pool),
ecdf AS (
  SELECT v.ticker, v.day, v.n_a, v.n_b, v.ret,
    (SELECT count(*) FROM days a WHERE a.ticker = v.ticker AND a.d = v.day AND a.ret <= v.ret) / v.n_a AS fa,
    (SELECT count(*) FROM days b WHERE b.ticker = v.ticker AND b.d >= v.day - 7 AND b.d <= v.day - 1
       AND b.ret <= v.ret) / v.n_b AS fb
  FROM vals v
),
steps AS (
  SELECT *, lead(ret) OVER (PARTITION BY ticker, day ORDER BY ret) AS nxt FROM ecdf
)"""

KS_DRIFT_SQL = "WITH " + _DRIFT_CTE + """
SELECT ticker, day, n_a, n_b, max(abs(fa - fb)) AS distance,
       1.358 * sqrt((n_a + n_b) / (n_a * n_b)) AS critical,
       max(abs(fa - fb)) > 1.358 * sqrt((n_a + n_b) / (n_a * n_b)) AS is_drift
FROM steps GROUP BY ticker, day, n_a, n_b"""

EMD_DRIFT_SQL = "WITH " + _DRIFT_CTE + """
SELECT ticker, day, n_a, n_b, coalesce(sum(abs(fa - fb) * (nxt - ret)), 0) AS distance,
       coalesce(sum(abs(fa - fb) * (nxt - ret)), 0) > 0.01 AS is_drift
FROM steps GROUP BY ticker, day, n_a, n_b"""

# Every pair of bars of a ticker-month, ranked by distance: a brute-force statement of the neighbours.
LOCAL_OUTLIER_FACTOR_SQL = "WITH " + RETURNS_CTE + """,
v AS (SELECT * FROM r1 WHERE ret IS NOT NULL AND hl_ratio IS NOT NULL AND vol IS NOT NULL),
s AS (
  SELECT ticker, avg(ret) AS m1, stddev_samp(ret) AS s1, avg(hl_ratio) AS m2, stddev_samp(hl_ratio) AS s2,
         avg(vol) AS m3, stddev_samp(vol) AS s3
  FROM v GROUP BY ticker
),
z AS (
  SELECT v.ticker, v.time_stamp, date_trunc('month', v.time_stamp) AS mon,
         CASE WHEN s1 > 0 THEN (ret - m1) / s1 ELSE 0 END AS z1,
         CASE WHEN s2 > 0 THEN (hl_ratio - m2) / s2 ELSE 0 END AS z2,
         CASE WHEN s3 > 0 THEN (vol - m3) / s3 ELSE 0 END AS z3
  FROM v JOIN s USING (ticker)
),
sizes AS (SELECT ticker, mon, count(*) AS n FROM z GROUP BY ticker, mon),
pairs AS (
  SELECT a.ticker, a.time_stamp AS p, b.time_stamp AS o,
         sqrt((a.z1 - b.z1) * (a.z1 - b.z1) + (a.z2 - b.z2) * (a.z2 - b.z2) + (a.z3 - b.z3) * (a.z3 - b.z3)) AS d
  FROM z a JOIN z b ON a.ticker = b.ticker AND a.mon = b.mon AND a.time_stamp <> b.time_stamp
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, p ORDER BY d, o) AS rn FROM pairs),
nb AS (SELECT * FROM ranked WHERE rn <= 20),
kd AS (SELECT ticker, p, d AS kdist FROM nb WHERE rn = 20),
lrd AS (
  SELECT nb.ticker, nb.p, 1 / (avg(greatest(kd.kdist, nb.d)) + 1e-10) AS lrd
  FROM nb JOIN kd ON kd.ticker = nb.ticker AND kd.p = nb.o
  GROUP BY nb.ticker, nb.p
),
lof AS (
  SELECT nb.ticker, nb.p, avg(l2.lrd) / any_value(l1.lrd) AS lof
  FROM nb JOIN lrd l1 ON l1.ticker = nb.ticker AND l1.p = nb.p
          JOIN lrd l2 ON l2.ticker = nb.ticker AND l2.p = nb.o
  GROUP BY nb.ticker, nb.p
)
SELECT z.ticker, z.time_stamp, CASE WHEN sizes.n > 20 THEN lof.lof END AS lof,
       coalesce(CASE WHEN sizes.n > 20 THEN lof.lof END > 1.5, false) AS is_anomaly
FROM z JOIN sizes USING (ticker, mon)
LEFT JOIN lof ON lof.ticker = z.ticker AND lof.p = z.time_stamp"""
