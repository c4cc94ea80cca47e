"""Reference SQL (DuckDB dialect) for queries whose answer plain SQL can state.

Each constant computes one query's result straight from the base tables, registered as
views under their own names, without reusing any of the Spark code. Tests compare the Spark
jobs with these.
"""

OFFSET_AUDIT_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n_rows,
         max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS is_null,
         max(CASE WHEN value IS NOT NULL AND regexp_replace(value, '[\\x00-\\x20]', '', 'g') = '' THEN 1 ELSE 0 END) AS is_blank
  FROM change_feed GROUP BY ALL)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS n_records,
       max("offset") - min("offset") + 1 - count(*) AS missing, sum(n_rows) - count(*) AS relanded,
       sum(is_null) AS null_values, sum(is_blank) AS blank_values
FROM per_offset GROUP BY ALL
"""

TOP_CHANGED_KEYS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", msg_key FROM change_feed),
     total AS (SELECT count(*) AS n FROM recs),
     counts AS (SELECT msg_key, count(*) AS n_records FROM recs WHERE msg_key IS NOT NULL GROUP BY msg_key)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, msg_key) AS INTEGER) AS rank, msg_key, n_records,
       n_records / (SELECT n FROM total) AS share
FROM counts ORDER BY n_records DESC, msg_key LIMIT 10
"""

DEAD_LETTER_SUMMARY_SQL = """
WITH firsts AS (
  SELECT _seq, arg_min(error_info, dead_time) AS error_info, arg_min(target_table, dead_time) AS target_table,
         min(dead_time) AS dead_time
  FROM dead_letters GROUP BY _seq)
SELECT CAST(timezone('UTC', dead_time) AS DATE) AS day, error_info, target_table, count(*) AS n
FROM firsts GROUP BY ALL
"""

SCAN_TABLE_WHERE_SQL = """
SELECT * FROM contact_base WHERE CUST_LEVEL IN ('VIP1', 'VIP2') AND CREDIT_BAL < 0
"""

SHARED_PROTECTED_VALUES_SQL = """
WITH cells AS (
  SELECT 'CUST_NAME' AS field, CUST_NAME AS value, CUST_ID FROM contact_base
  UNION ALL SELECT 'ID_NO', ID_NO, CUST_ID FROM contact_base
  UNION ALL SELECT 'ID_ADDRESS', ID_ADDRESS, CUST_ID FROM contact_base)
SELECT field, value, count(*) AS n_rows, min(CUST_ID) AS min_cust_id
FROM cells WHERE value IS NOT NULL GROUP BY field, value HAVING count(*) >= 2
"""

REPLAY_FROM_OFFSET_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM change_feed),
     starts AS (SELECT topic, "partition", CAST(floor((min("offset") + max("offset")) / 2) AS BIGINT) AS s
                FROM change_feed GROUP BY ALL)
SELECT r."partition", r."offset", r.value FROM recs r JOIN starts USING (topic, "partition") WHERE r."offset" >= s
"""

REPLAY_FROM_TIMESTAMP_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_feed),
     starts AS (SELECT topic, "partition", min("offset") AS s FROM change_feed
                WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY ALL)
SELECT r."partition", r."offset", r."timestamp" FROM recs r JOIN starts USING (topic, "partition") WHERE r."offset" >= s
"""

SELECT_REPAIRABLE_SQL = """
WITH firsts AS (
  SELECT * FROM dead_letters
  QUALIFY row_number() OVER (PARTITION BY _seq ORDER BY dead_time, payload) = 1)
SELECT _seq, json_extract_string(payload, '$.OP') AS op
FROM firsts
WHERE error_info = 'rowDataLack' AND target_table = 'CUST_CONTACT_INFO'
  AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_extract_string(payload, '$.OP') IN ('U', 'D')
"""

ORACLES = {
    "scan_table_where": SCAN_TABLE_WHERE_SQL,
    "shared_protected_values": SHARED_PROTECTED_VALUES_SQL,
    "replay_from_offset": REPLAY_FROM_OFFSET_SQL,
    "replay_from_timestamp": REPLAY_FROM_TIMESTAMP_SQL,
}
