"""Reference SQL (DuckDB dialect) for the ingestion jobs that SQL states without a JSON parser."""

_ELEMENTS = """
e AS (
  SELECT response_id, request_ticker, fetched_at, status, results, unnest(range(len(results))) AS i
  FROM vendor_responses WHERE results IS NOT NULL AND len(results) > 0
),
el AS (
  SELECT response_id, i::INT AS elem_pos, request_ticker, fetched_at, status,
         results[i + 1].ticker AS ticker, results[i + 1].o AS o, results[i + 1].h AS h, results[i + 1].l AS l,
         results[i + 1].c AS c, results[i + 1].v AS v, results[i + 1].vw AS vw, results[i + 1].t AS t,
         results[i + 1].n AS n
  FROM e
)"""

VENDOR_SCAN_SQL = "WITH " + _ELEMENTS + "\nSELECT * FROM el"

NORMALIZE_BARS_SQL = "WITH " + _ELEMENTS + """
SELECT ticker, make_timestamptz(t * 1000) AS time_stamp, o AS open, h AS high, l AS low, c AS close,
       v AS volume, vw AS vwap, n AS number_transactions, fetched_at AS fetch_time
FROM el"""

_FINITE = " AND ".join(f"{f} IS NOT NULL AND coalesce(isfinite({f}), false)" for f in ("o", "h", "l", "c", "v"))

BACKFILL_CTE = _ELEMENTS + f""",
good AS (
  SELECT * FROM el
  WHERE status IN ('OK', 'DELAYED') AND ticker IS NOT NULL AND length(ticker) BETWEEN 1 AND 10
    AND t IS NOT NULL AND {_FINITE}
),
backfill AS (
  SELECT ticker, make_timestamptz(t * 1000) AS time_stamp,
         arg_max(o, (fetched_at, response_id, elem_pos)) AS open,
         arg_max(c, (fetched_at, response_id, elem_pos)) AS close,
         arg_max(h, (fetched_at, response_id, elem_pos)) AS high,
         arg_max(l, (fetched_at, response_id, elem_pos)) AS low,
         arg_max(n, (fetched_at, response_id, elem_pos)) AS number_transactions,
         round(arg_max(v, (fetched_at, response_id, elem_pos)))::BIGINT AS volume,
         arg_max(vw, (fetched_at, response_id, elem_pos)) AS volume_weighted_avg
  FROM good GROUP BY ALL
)"""

VENDOR_BACKFILL_LOAD_SQL = "WITH " + BACKFILL_CTE + "\nSELECT * FROM backfill"


def _agree(a: str, b: str, double: bool) -> str:
    eq = f"({a} = {b} OR abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})))" if double else f"{a} = {b}"
    return f"(({a} IS NULL AND {b} IS NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND {eq}))"


_COMPARED = [("open", True), ("close", True), ("high", True), ("low", True), ("number_transactions", False),
             ("volume", False), ("volume_weighted_avg", True)]
_DIFFS = "list_filter([" + ", ".join(
    f"CASE WHEN NOT {_agree('v.' + c, 't.' + c, d)} THEN '{c}' END" for c, d in _COMPARED
) + "], lambda x: x IS NOT NULL)"

VENDOR_TABLE_RECONCILE_SQL = "WITH " + BACKFILL_CTE + f""",
tb AS (SELECT DISTINCT * FROM ohlc_table),
tk AS (
  SELECT ticker, time_stamp, count(*) AS nrows, first(open) AS open, first(close) AS close, first(high) AS high,
         first(low) AS low, first(number_transactions) AS number_transactions, first(volume) AS volume,
         first(volume_weighted_avg) AS volume_weighted_avg
  FROM tb GROUP BY ALL
),
j AS (
  SELECT coalesce(v.ticker, t.ticker) AS ticker, coalesce(v.time_stamp, t.time_stamp) AS time_stamp,
         t.nrows, v.ticker IS NOT NULL AS in_v, t.ticker IS NOT NULL AS in_t, {_DIFFS} AS diffs
  FROM backfill v FULL OUTER JOIN tk t ON v.ticker = t.ticker AND v.time_stamp = t.time_stamp
),
s AS (
  SELECT ticker, time_stamp,
    CASE WHEN coalesce(nrows, 0) > 1 THEN 'table_conflict' WHEN NOT in_t THEN 'vendor_only'
         WHEN NOT in_v THEN 'table_only' WHEN len(diffs) > 0 THEN 'mismatch' END AS status, diffs
  FROM j
)
SELECT ticker, time_stamp, status, CASE WHEN status = 'mismatch' THEN diffs ELSE []::VARCHAR[] END AS diff_columns
FROM s WHERE status IS NOT NULL"""

# A bar is good when its prices are finite, it has a volume, and no integrity test fails.
_GOOD = """isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND volume >= 0 AND high >= greatest(low, open, close)
  AND low <= least(open, close) AND least(open, high, low, close) > 0"""

BAR_TABLE_REPAIR_SQL = "WITH " + BACKFILL_CTE + f""",
stored AS (SELECT *, count(*) OVER (PARTITION BY ticker, time_stamp) AS versions FROM (SELECT DISTINCT * FROM ohlc_table)),
kept AS (SELECT * EXCLUDE (versions) FROM stored WHERE versions = 1 AND {_GOOD}),
fetched AS (SELECT * FROM backfill ANTI JOIN kept USING (ticker, time_stamp) WHERE {_GOOD})
SELECT *, 'kept' AS action FROM kept
UNION ALL BY NAME
SELECT *, CASE WHEN (ticker, time_stamp) IN (SELECT (ticker, time_stamp) FROM stored) THEN 'replaced' ELSE 'added' END AS action
FROM fetched"""

HOURLY_FETCH_PUBLISH_SQL = "WITH " + _ELEMENTS.replace(
    "FROM vendor_responses WHERE results IS NOT NULL",
    """FROM vendor_responses WHERE response_id IN (SELECT response_id FROM chosen) AND results IS NOT NULL""",
).replace("e AS (", """watched AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlist WHERE upper(trim(ticker)) <> ''),
resp AS (
  SELECT * FROM vendor_responses
  WHERE status IN ('OK', 'DELAYED') AND from_date IN ('2026-03-26', '2026-03-27')
    AND upper(request_ticker) IN (SELECT ticker FROM watched)
),
chosen AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id FROM resp GROUP BY upper(request_ticker), from_date),
e AS (""", 1) + """
SELECT ticker, make_timestamptz(t * 1000) AS time_stamp, o AS open, h AS high, l AS low, c AS close,
       v AS volume, vw AS vwap, n AS number_transactions, TIMESTAMPTZ '2026-03-27 00:30:00+00' AS fetch_time
FROM el
WHERE t IS NOT NULL AND """ + " AND ".join(f"{f} IS NOT NULL AND coalesce(isfinite({f}), false)" for f in ("o", "h", "l", "c"))

MESSAGE_PROBE_SQL = "SELECT least(10, count(*)) AS message_count, count(*) > 0 AS passed FROM bar_messages"

TOPIC_READ_SQL = """
SELECT msg_partition, msg_offset, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, msg_time FROM bar_messages"""
