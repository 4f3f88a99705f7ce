"""Reference SQL (DuckDB dialect, tables as views) of the ledger correction jobs.

Restates ``ledger_jobs`` key_corrections, quarantine_corrections,
conflicting_corrections and upsert_ledger in a second engine.
"""

from bytemeter.plans.usage_sql import UUID, _instant, _is_int_text, _local

_AT_TEXT = "CAST(json_extract(s, '$.recordedAt') AS VARCHAR)"

CORRECTION_CTES = f"""
c_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM ledger_corrections
), c_typed AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_obj FROM c_valid
), c_obj AS (
  SELECT *, CASE WHEN is_obj THEN js END AS s FROM c_typed
), c_fields AS (
  SELECT *,
    CASE WHEN json_type(s, '$.recordedAt') = 'VARCHAR' THEN {_instant("json_extract_string(s, '$.recordedAt')")}
         WHEN {_is_int_text(_AT_TEXT)}
              AND try_cast({_AT_TEXT} AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamp(CAST({_AT_TEXT} AS BIGINT) * 1000) END AS at_time,
    json_extract_string(s, '$.internalRecordId') AS record_text,
    CAST(json_extract(s, '$.recordedBytes') AS VARCHAR) AS bytes_text,
    coalesce(json_type(s, '$.internalRecordId') = 'VARCHAR', false) AS record_is_text
  FROM c_obj
), c_reason AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_matches(agreement_id, '{UUID}'), false) THEN 'agreement'
         WHEN NOT is_obj THEN 'json'
         WHEN at_time IS NULL OR NOT record_is_text OR NOT {_is_int_text("bytes_text")}
              OR NOT coalesce(try_cast(bytes_text AS HUGEINT) BETWEEN -9223372036854775808
                                                                  AND 9223372036854775807, false) THEN 'field'
         WHEN NOT coalesce(regexp_matches(record_text, '{UUID}'), false) THEN 'record' END AS reason
  FROM c_fields
), keyed AS (
  SELECT request_id, lower(agreement_id) AS agreement_id,
         CAST(year({_local("at_time - INTERVAL 1 SECOND", "'Europe/Warsaw'")}) AS SMALLINT) AS year,
         CAST(month({_local("at_time - INTERVAL 1 SECOND", "'Europe/Warsaw'")}) AS TINYINT) AS month,
         date_trunc('millisecond', at_time) AS recorded_at, lower(record_text) AS internal_record_id,
         CAST(bytes_text AS BIGINT) AS recorded_bytes, received_at
  FROM c_reason WHERE reason IS NULL
), winners AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, year, month, recorded_at, internal_record_id
                               ORDER BY received_at DESC, request_id DESC) AS nth
  FROM keyed
)"""

KEY_CORRECTIONS_SQL = ("WITH " + CORRECTION_CTES +
                       "\nSELECT request_id, agreement_id, year, month, recorded_at, internal_record_id, "
                       "recorded_bytes FROM keyed")

QUARANTINE_CORRECTIONS_SQL = ("WITH " + CORRECTION_CTES +
                              "\nSELECT request_id, agreement_id, body, reason FROM c_reason WHERE reason IS NOT NULL")

CONFLICTING_CORRECTIONS_SQL = "WITH " + CORRECTION_CTES + """
SELECT w.agreement_id, w.year, w.month, w.recorded_at, w.internal_record_id, g.requests, g."values",
       w.recorded_bytes AS winning_bytes, w.request_id AS winning_request_id
FROM winners w JOIN (
  SELECT agreement_id, year, month, recorded_at, internal_record_id, count(*) AS requests,
         count(DISTINCT recorded_bytes) AS "values"
  FROM keyed GROUP BY ALL
) g USING (agreement_id, year, month, recorded_at, internal_record_id)
WHERE w.nth = 1 AND g."values" >= 2"""

UPSERT_LEDGER_SQL = "WITH " + CORRECTION_CTES + """
SELECT agreement_id, year, month, recorded_at, internal_record_id, recorded_bytes FROM winners WHERE nth = 1
UNION ALL
SELECT l.agreement_id, l.year, l.month, l.recorded_at, l.internal_record_id, l.recorded_bytes
FROM ledger_rows l ANTI JOIN (SELECT * FROM winners WHERE nth = 1) w
  USING (agreement_id, year, month, recorded_at, internal_record_id)"""

SCAN_LEDGER_SQL = "SELECT * FROM ledger_rows"

TRUNCATE_LEDGER_SQL = "SELECT * FROM ledger_rows WHERE false"

REPLY_TO_CORRECTIONS_SQL = "WITH " + CORRECTION_CTES + """,
steps AS (
  SELECT *, row_number() OVER w AS step, lag(recorded_bytes) OVER w AS earlier FROM keyed
  WINDOW w AS (PARTITION BY agreement_id, year, month, recorded_at, internal_record_id ORDER BY received_at, request_id)
)
SELECT s.request_id, s.agreement_id, s.year, s.month, s.recorded_at, s.internal_record_id, s.recorded_bytes,
       CASE WHEN step = 1 THEN l.recorded_bytes ELSE earlier END AS previous_bytes
FROM steps s LEFT JOIN ledger_rows l USING (agreement_id, year, month, recorded_at, internal_record_id)"""
