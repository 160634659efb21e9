"""Reference SQL (DuckDB dialect) stating what the check jobs return at their default instants."""

WATCHED_CTE = """
watched AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist WHERE upper(trim(ticker)) <> '')"""

# The ten integrity tests; a NULL operand makes a test not true.
_TESTS = [
    ("high_lt_low", "high < low"),
    ("high_lt_open", "high < open"),
    ("high_lt_close", "high < close"),
    ("low_gt_open", "low > open"),
    ("low_gt_close", "low > close"),
    ("open_nonpos", "open <= 0"),
    ("high_nonpos", "high <= 0"),
    ("low_nonpos", "low <= 0"),
    ("close_nonpos", "close <= 0"),
    ("volume_neg", "volume < 0"),
]
INVALID_PREDICATE = "(" + " OR ".join(f"coalesce({t}, false)" for _, t in _TESTS) + ")"

MARKET_HOURS_SQL = """
SELECT ticker, time_stamp,
  CASE WHEN isodow(timezone('America/New_York', time_stamp)) >= 6 THEN 'weekend'
       WHEN hour(timezone('America/New_York', time_stamp)) BETWEEN 9 AND 15 THEN 'market_open'
       ELSE 'outside_hours' END AS market_state
FROM ohlc_table"""

TRAILING_WINDOW_SQL = "SELECT * FROM ohlc_table WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 18:00:00+00'"

FETCH_WINDOW_SQL = """
SELECT * FROM ohlc_table
WHERE time_stamp >= TIMESTAMPTZ '2026-03-26 00:00:00+00' AND time_stamp < TIMESTAMPTZ '2026-03-28 00:00:00+00'"""

INVALID_BARS_SQL = "SELECT *, list_filter([" + ", ".join(
    f"CASE WHEN coalesce({t}, false) THEN '{n}' END" for n, t in _TESTS
) + "], lambda x: x IS NOT NULL) AS reasons FROM ohlc_table WHERE " + INVALID_PREDICATE

RECENCY_COUNT_SQL = """
SELECT count(*) AS recent_count, count(*) > 0 AS passed
FROM ohlc_table WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 18:00:00+00'"""

TICKER_COUNTS_SQL = """
SELECT ticker, count(*) AS record_count FROM ohlc_table
WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 19:00:00+00' GROUP BY ticker"""

INVALID_COUNT_SQL = f"""
SELECT count(*) AS invalid_ohlc, count(*) = 0 AS passed FROM ohlc_table
WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 18:00:00+00' AND {INVALID_PREDICATE}"""

PROCESSED_COUNT_SQL = """
SELECT count(*) AS processed_records FROM ohlc_table
WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 19:00:00+00' AND (volume > 0 OR close > 0)"""

FOUND_TICKERS_SQL = """
SELECT DISTINCT ticker FROM ohlc_table WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 19:00:00+00'"""

MISSING_TICKERS_SQL = "WITH " + WATCHED_CTE + """
SELECT ticker FROM watched
WHERE ticker NOT IN (SELECT ticker FROM ohlc_table WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 19:00:00+00')"""

QUALITY_REPORT_SQL = "WITH " + WATCHED_CTE + f""",
t AS (
  SELECT count(*) FILTER (WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 18:00:00+00') AS recent_count,
         coalesce(list_sort(list_distinct(list(ticker) FILTER (WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 19:00:00+00'))), []) AS found_tickers,
         count(*) FILTER (WHERE time_stamp >= TIMESTAMPTZ '2026-03-27 18:00:00+00' AND {INVALID_PREDICATE}) AS invalid_count
  FROM ohlc_table
),
w AS (SELECT coalesce(list_sort(list(ticker)), []) AS expected_tickers FROM watched),
r AS (
  SELECT recent_count, expected_tickers, found_tickers,
         list_sort(list_filter(expected_tickers, lambda x: NOT list_contains(found_tickers, x))) AS missing_tickers,
         invalid_count
  FROM t, w
)
SELECT recent_count, expected_tickers, found_tickers, missing_tickers, invalid_count,
  CASE WHEN recent_count = 0 THEN 'recency' WHEN len(missing_tickers) > 0 THEN 'completeness'
       WHEN invalid_count > 0 THEN 'integrity' END IS NULL AS passed,
  CASE WHEN recent_count = 0 THEN 'recency' WHEN len(missing_tickers) > 0 THEN 'completeness'
       WHEN invalid_count > 0 THEN 'integrity' END AS failed_check
FROM r"""

KEY_VIOLATIONS_SQL = """
SELECT ticker, time_stamp, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ohlc_table o
         WHERE o.ticker IS NOT DISTINCT FROM k.ticker AND o.time_stamp IS NOT DISTINCT FROM k.time_stamp)) AS distinct_rows
FROM ohlc_table k GROUP BY ticker, time_stamp
HAVING count(*) > 1 OR ticker IS NULL OR time_stamp IS NULL"""

TICKER_DAY_QUALITY_SQL = f"""
WITH d AS (
  SELECT *, CAST(timezone('America/New_York', time_stamp) AS DATE) AS bar_date,
         hour(timezone('America/New_York', time_stamp)) AS lh
  FROM ohlc_table
),
rep AS (SELECT ticker, bar_date, time_stamp, count(*) AS n FROM d GROUP BY ALL)
SELECT ticker, bar_date, count(*) AS row_count,
  count(DISTINCT time_stamp) AS key_count,
  (SELECT count(*) FROM rep WHERE rep.ticker = d.ticker AND rep.bar_date = d.bar_date AND n > 1) AS repeated_keys,
  count(*) FILTER (WHERE {INVALID_PREDICATE}) AS invalid_rows,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_rows,
  (CASE WHEN isodow(bar_date) >= 6 THEN 0
        ELSE 7 - count(DISTINCT lh) FILTER (WHERE lh BETWEEN 9 AND 15 AND time_stamp = date_trunc('hour', time_stamp)) END)::INT
    AS missing_market_hours
FROM d GROUP BY ticker, bar_date"""

SLOT_COMPLETENESS_SQL = "WITH " + WATCHED_CTE + """,
slots AS (
  SELECT slot FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-27 23:00:00+00', INTERVAL 1 HOUR)) AS slot)
  WHERE isodow(timezone('America/New_York', slot)) <= 5 AND hour(timezone('America/New_York', slot)) BETWEEN 9 AND 15
)
SELECT w.ticker, s.slot FROM watched w, slots s
WHERE NOT EXISTS (SELECT 1 FROM ohlc_table o WHERE o.ticker = w.ticker
                  AND o.time_stamp >= s.slot - INTERVAL 1 HOUR AND o.time_stamp <= s.slot)"""

WATCHLIST_LOAD_SQL = """
SELECT upper(trim(ticker)) AS ticker, count(*) AS entries, list_sort(list_distinct(list(list_name))) AS lists
FROM watchlist WHERE upper(trim(ticker)) <> '' GROUP BY 1"""

WATCHLIST_FILTER_SQL = "WITH " + WATCHED_CTE + "\nSELECT * FROM ohlc_table WHERE ticker IN (SELECT ticker FROM watched)"

TABLE_SCAN_SQL = """
SELECT *, CAST(time_stamp AS DATE) AS bar_date FROM ohlc_table
WHERE time_stamp >= TIMESTAMPTZ '2026-03-20 20:00:00+00'"""

RETENTION_PURGE_SQL = """
SELECT count(*) FILTER (WHERE time_stamp < TIMESTAMPTZ '2026-03-20 20:00:00+00') AS deleted_records,
       count(*) FILTER (WHERE time_stamp >= TIMESTAMPTZ '2026-03-20 20:00:00+00') AS remaining_records
FROM ohlc_table"""
