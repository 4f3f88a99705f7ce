"""Reference SQL (DuckDB dialect, tables as views) of decoding, matching and metering.

The SQL restates the jobs of ``usage_jobs`` row for row, in a second engine,
so the Spark jobs can be checked against it. Every constant is a full query;
they share the common table expressions below.
"""

ZONED_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})(\[[^\[\]]+\])?$"
UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _instant(x: str) -> str:
    """Instant (naive UTC) of zoned time text ``x``, null when it is not zoned time."""
    off = rf"regexp_extract({x}, '(Z|[+-]\d{{2}}:\d{{2}})(\[[^\[\]]+\])?$', 1)"
    minutes = (f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER))")
    sign = f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    local = (f"try_strptime(substr({x}, 1, 10) || ' ' || substr({x}, 12, 5) || ':' || "
             rf"coalesce(nullif(regexp_extract({x}, '^.{{16}}:(\d{{2}})', 1), ''), '00') || '.' || "
             rf"rpad(substr(regexp_extract({x}, '^.{{16}}:\d{{2}}\.(\d{{1,9}})', 1), 1, 6), 6, '0'), "
             "'%Y-%m-%d %H:%M:%S.%f')")
    return (f"(CASE WHEN regexp_matches({x}, '{ZONED_TIME}') THEN "
            f"CASE WHEN {off} = 'Z' THEN {local} "
            f"WHEN CAST(substr({off}, 5, 2) AS INTEGER) <= 59 AND {minutes} <= 1080 "
            f"THEN {local} - to_minutes({sign} * {minutes}) END END)")


def _zone(x: str) -> str:
    bracket = rf"regexp_extract({x}, '\[([^\[\]]+)\]$', 1)"
    off = rf"regexp_extract({x}, '(Z|[+-]\d{{2}}:\d{{2}})(\[[^\[\]]+\])?$', 1)"
    return f"(CASE WHEN {bracket} <> '' THEN {bracket} ELSE {off} END)"


def _is_int_text(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '^-?[0-9]+$'), false)"


def _in_bigint(x: str) -> str:
    return f"coalesce(try_cast({x} AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false)"


def _local(instant: str, zone: str) -> str:
    """Wall-clock time of a naive UTC instant in a region zone or a fixed offset."""
    off_minutes = (f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                   f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER))")
    return (f"(CASE WHEN {zone} = 'Z' THEN {instant} "
            rf"WHEN regexp_matches({zone}, '^[+-]\d{{2}}:\d{{2}}$') THEN {instant} + to_minutes({off_minutes}) "
            f"WHEN {zone} IN (SELECT name FROM pg_timezone_names()) "
            f"THEN timezone({zone}, timezone('UTC', {instant})) END)")


def _is_region(zone: str) -> str:
    return (f"({zone} IN (SELECT name FROM pg_timezone_names()) AND {zone} <> 'Z' "
            rf"AND NOT regexp_matches({zone}, '^[+-]'))")


_USAGE_FIELDS = ["externalId", "recordedAt", "msisdn", "internalId"]

USAGE_DECODE_CTES = f"""
u_raw AS (
  SELECT msg_partition, msg_offset, msg_value, decode(msg_value) AS s FROM usage_messages
), u_valid AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS js FROM u_raw
), u_typed AS (
  SELECT * EXCLUDE (s), coalesce(json_type(js) = 'OBJECT', false) AS is_obj FROM u_valid
), u_obj AS (
  SELECT *, CASE WHEN is_obj THEN js END AS s FROM u_typed
), u_fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(s, '$.externalId') END AS external_id,
    CASE WHEN is_obj THEN json_extract_string(s, '$.recordedAt') END AS recorded_text,
    CASE WHEN is_obj THEN json_extract_string(s, '$.msisdn') END AS msisdn,
    CASE WHEN is_obj THEN json_extract_string(s, '$.internalId') END AS internal_id,
    CASE WHEN is_obj THEN CAST(json_extract(s, '$.recordedBytes') AS VARCHAR) END AS bytes_text,
    is_obj AND {" AND ".join(f"coalesce(json_type(s, '$.{k}') = 'VARCHAR', false)" for k in _USAGE_FIELDS)}
      AND {_is_int_text("CAST(json_extract(s, '$.recordedBytes') AS VARCHAR)")} AS fields_ok
  FROM u_obj
), u_classified AS (
  SELECT *, {_instant("recorded_text")} AS recorded_at, {_zone("recorded_text")} AS recorded_zone FROM u_fields
), u_reason AS (
  SELECT *, CASE WHEN msg_value IS NULL THEN 'null' WHEN NOT is_obj THEN 'json' WHEN NOT fields_ok THEN 'field'
                 WHEN recorded_at IS NULL THEN 'time' WHEN NOT {_in_bigint("bytes_text")} THEN 'bytes' END AS reason
  FROM u_classified
), usage_decoded AS (
  SELECT msg_partition, msg_offset, external_id, recorded_at, recorded_zone, msisdn,
         CAST(bytes_text AS BIGINT) AS recorded_bytes, internal_id
  FROM u_reason WHERE reason IS NULL
)"""

AGREEMENT_DECODE_CTES = f"""
a_raw AS (
  SELECT msg_partition, msg_offset, msg_value, decode(msg_value) AS s FROM agreement_messages
), a_valid AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS js FROM a_raw
), a_typed AS (
  SELECT * EXCLUDE (s), coalesce(json_type(js) = 'OBJECT', false) AS is_obj FROM a_valid
), a_obj AS (
  SELECT *, CASE WHEN is_obj THEN js END AS s FROM a_typed
), a_fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(s, '$.id') END AS raw_id,
    CASE WHEN is_obj THEN json_extract_string(s, '$.msisdn') END AS msisdn,
    CASE WHEN is_obj THEN json_extract_string(s, '$.signedAt') END AS signed_text,
    CASE WHEN is_obj THEN json_extract_string(s, '$.serviceStartAt') END AS start_text,
    CASE WHEN is_obj THEN json_extract_string(s, '$.billingPeriodTimeZone') END AS zone,
    CASE WHEN is_obj THEN CAST(json_extract(s, '$.maxBytesInBillingPeriod') AS VARCHAR) END AS cap_text,
    is_obj AND {" AND ".join(f"coalesce(json_type(s, '$.{k}') = 'VARCHAR', false)"
                             for k in ["id", "msisdn", "signedAt", "serviceStartAt", "billingPeriodTimeZone"])}
      AND {_is_int_text("CAST(json_extract(s, '$.maxBytesInBillingPeriod') AS VARCHAR)")} AS fields_ok
  FROM a_obj
), a_classified AS (
  SELECT *, {_instant("signed_text")} AS signed_at, {_instant("start_text")} AS service_start_at FROM a_fields
), a_reason AS (
  SELECT *, CASE WHEN msg_value IS NULL THEN 'null' WHEN NOT is_obj THEN 'json' WHEN NOT fields_ok THEN 'field'
                 WHEN NOT coalesce(regexp_matches(raw_id, '{UUID}'), false) THEN 'id'
                 WHEN signed_at IS NULL OR service_start_at IS NULL THEN 'time'
                 WHEN NOT {_in_bigint("cap_text")} THEN 'bytes' END AS reason
  FROM a_classified
), agreements_decoded AS (
  SELECT msg_partition, msg_offset, lower(raw_id) AS agreement_id, msisdn, signed_at, service_start_at,
         zone AS billing_period_time_zone, CAST(cap_text AS BIGINT) AS max_bytes_in_billing_period
  FROM a_reason WHERE reason IS NULL
)"""

DECODE_CTES = USAGE_DECODE_CTES + "," + AGREEMENT_DECODE_CTES

MATCH_BODY = f"""
best_per_start AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn, service_start_at
                               ORDER BY signed_at DESC, msg_partition, msg_offset) AS rn
  FROM agreements_decoded
), validity AS (
  SELECT msisdn, agreement_id, billing_period_time_zone, max_bytes_in_billing_period,
         service_start_at AS valid_after,
         lead(service_start_at) OVER (PARTITION BY msisdn ORDER BY service_start_at) AS valid_until
  FROM best_per_start WHERE rn = 1
), joined AS (
  SELECT u.*, v.agreement_id, v.billing_period_time_zone, v.max_bytes_in_billing_period
  FROM usage_decoded u LEFT JOIN validity v
    ON u.msisdn = v.msisdn AND v.valid_after < u.recorded_at
   AND (v.valid_until IS NULL OR u.recorded_at <= v.valid_until)
  WHERE coalesce(regexp_matches(u.internal_id, '{UUID}'), false)
), matched AS (
  SELECT msg_partition, msg_offset, agreement_id,
         CAST(year({_local("recorded_at - INTERVAL 1 SECOND", "recorded_zone")}) AS SMALLINT) AS year,
         CAST(month({_local("recorded_at - INTERVAL 1 SECOND", "recorded_zone")}) AS TINYINT) AS month,
         date_trunc('millisecond', recorded_at) AS recorded_at, lower(internal_id) AS internal_record_id,
         recorded_bytes, billing_period_time_zone, max_bytes_in_billing_period
  FROM joined WHERE agreement_id IS NOT NULL
)"""

MATCH_CTES = DECODE_CTES + "," + MATCH_BODY

PERIOD_BODY = f"""
periods AS (
  SELECT *,
    timezone('UTC', timezone(billing_period_time_zone,
      date_trunc('month', timezone(billing_period_time_zone, timezone('UTC', recorded_at)))))
      AS period_start,
    timezone('UTC', timezone(billing_period_time_zone,
      date_trunc('month', timezone(billing_period_time_zone, timezone('UTC', recorded_at))) + INTERVAL 1 MONTH))
      AS period_end
  FROM matched WHERE {_is_region("billing_period_time_zone")}
), running AS (
  SELECT *,
    row_number() OVER w AS position,
    CAST(sum(recorded_bytes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_bytes,
    row_number() OVER (PARTITION BY agreement_id, period_start
                       ORDER BY recorded_at DESC, internal_record_id DESC, msg_partition DESC, msg_offset DESC)
      AS from_last,
    CAST(sum(recorded_bytes) OVER (PARTITION BY agreement_id, period_start) AS BIGINT) AS total,
    count(*) OVER (PARTITION BY agreement_id, period_start) AS records
  FROM periods
  WINDOW w AS (PARTITION BY agreement_id, period_start
               ORDER BY recorded_at, internal_record_id, msg_partition, msg_offset)
), period_totals AS (
  SELECT agreement_id, period_start, period_end, year, month, recorded_at AS latest_recorded_at,
         internal_record_id AS latest_internal_record_id, total AS total_recorded_bytes,
         billing_period_time_zone, max_bytes_in_billing_period, records
  FROM running WHERE from_last = 1
), crossings AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, period_start ORDER BY position) AS nth
  FROM running WHERE running_bytes >= max_bytes_in_billing_period
), clock AS (
  SELECT max(recorded_at) AS t FROM usage_decoded
)"""

PERIOD_CTES = MATCH_CTES + "," + PERIOD_BODY

DECODE_USAGE_MESSAGES_SQL = "WITH " + DECODE_CTES + "\nSELECT * FROM usage_decoded"

QUARANTINE_USAGE_MESSAGES_SQL = ("WITH " + DECODE_CTES +
                                 "\nSELECT msg_partition, msg_offset, msg_value, reason FROM u_reason "
                                 "WHERE reason IS NOT NULL")

DECODE_AGREEMENT_MESSAGES_SQL = "WITH " + DECODE_CTES + "\nSELECT * FROM agreements_decoded"

MATCH_AGREEMENTS_SQL = "WITH " + MATCH_CTES + "\nSELECT * FROM matched"

UNMATCHED_USAGE_SQL = ("WITH " + MATCH_CTES +
                       "\nSELECT msg_partition, msg_offset, msisdn, recorded_at, recorded_bytes FROM joined "
                       "WHERE agreement_id IS NULL")

PERIOD_USAGE_SQL = "WITH " + PERIOD_CTES + "\nSELECT * FROM period_totals"

CLOSED_PERIOD_TOTALS_SQL = ("WITH " + PERIOD_CTES +
                            "\nSELECT * FROM period_totals WHERE period_end <= (SELECT t FROM clock)")

NOTIFICATIONS_SELECT = """
SELECT agreement_id, period_start, period_end, 'DATA_PLAN_EXCEEDED' AS type, year, month,
       recorded_at AS latest_recorded_at, internal_record_id AS latest_internal_record_id,
       running_bytes AS total_recorded_bytes, billing_period_time_zone, max_bytes_in_billing_period
FROM crossings WHERE nth = 1
UNION ALL
SELECT agreement_id, period_start, period_end, 'BILLING_PERIOD_CLOSED' AS type, year, month,
       latest_recorded_at, latest_internal_record_id, total_recorded_bytes, billing_period_time_zone,
       max_bytes_in_billing_period
FROM period_totals WHERE period_end <= (SELECT t FROM clock)"""

USAGE_NOTIFICATIONS_SQL = "WITH " + PERIOD_CTES + NOTIFICATIONS_SELECT

PROJECT_MATCHED_RECORDS_SQL = MATCH_AGREEMENTS_SQL

FILTER_PLAN_REACHED_SQL = ("WITH " + PERIOD_CTES +
                           "\nSELECT * FROM period_totals WHERE total_recorded_bytes >= max_bytes_in_billing_period")

FIRST_PLAN_CROSSING_SQL = "WITH " + PERIOD_CTES + """
SELECT agreement_id, period_start, period_end, year, month, recorded_at AS latest_recorded_at,
       internal_record_id AS latest_internal_record_id, running_bytes AS total_recorded_bytes,
       billing_period_time_zone, max_bytes_in_billing_period
FROM crossings WHERE nth = 1"""

RUNNING_USAGE_SQL = ("WITH " + PERIOD_CTES +
                     "\nSELECT msg_partition, msg_offset, agreement_id, period_start, position, running_bytes "
                     "FROM running")

ASSIGN_BILLING_PERIODS_SQL = ("WITH " + PERIOD_CTES +
                              "\nSELECT msg_partition, msg_offset, agreement_id, period_start, period_end FROM periods")

STAMP_EVENT_TIME_SQL = ("WITH " + DECODE_CTES +
                        "\nSELECT msg_partition, msg_offset, recorded_at, date_trunc('millisecond', recorded_at) "
                        "AS event_time FROM usage_decoded")

DISTINCT_SUBSCRIBERS_SQL = "WITH " + DECODE_CTES + "\nSELECT DISTINCT msisdn FROM usage_decoded"

RANK_AGREEMENTS_SQL = "WITH " + DECODE_CTES + """
SELECT msg_partition, msg_offset, msisdn, agreement_id,
       CAST(row_number() OVER (PARTITION BY msisdn ORDER BY service_start_at DESC, signed_at DESC,
                                                   msg_partition, msg_offset) AS INTEGER) AS rank
FROM agreements_decoded"""

AGREEMENT_VALIDITY_SQL = "WITH " + MATCH_CTES + """,
kept AS (SELECT *, lead(service_start_at) OVER (PARTITION BY msisdn ORDER BY service_start_at) AS next_start
         FROM best_per_start WHERE rn = 1)
SELECT msisdn, agreement_id, msg_partition, msg_offset, service_start_at AS valid_after, next_start AS valid_until
FROM kept"""

QUARANTINE_AGREEMENT_MESSAGES_SQL = ("WITH " + DECODE_CTES +
                                     "\nSELECT msg_partition, msg_offset, msg_value, reason FROM a_reason "
                                     "WHERE reason IS NOT NULL")

LABEL_BILLING_MONTH_SQL = "WITH " + DECODE_CTES + f""",
labelled AS (
  SELECT msg_partition, msg_offset, {_local("recorded_at - INTERVAL 1 SECOND", "recorded_zone")} AS local_time
  FROM usage_decoded
)
SELECT msg_partition, msg_offset, CAST(year(local_time) AS SMALLINT) AS year,
       CAST(month(local_time) AS TINYINT) AS month
FROM labelled WHERE local_time IS NOT NULL"""

NORMALIZE_ZONED_TIMES_SQL = "WITH " + DECODE_CTES + f""",
texts AS (
  SELECT msg_partition, msg_offset, json_extract_string(s, '$.recordedAt') AS text FROM u_obj
  WHERE coalesce(json_type(s, '$.recordedAt') = 'VARCHAR', false)
)
SELECT msg_partition, msg_offset, text, {_instant("text")} AS instant,
       CASE WHEN {_instant("text")} IS NOT NULL THEN {_zone("text")} END AS zone
FROM texts"""

REDELIVERED_USAGE_SQL = "WITH " + DECODE_CTES + """,
groups AS (
  SELECT internal_id, recorded_at, count(*) AS copies, count(DISTINCT recorded_bytes) AS distinct_bytes
  FROM usage_decoded GROUP BY internal_id, recorded_at HAVING count(*) > 1
), ranked AS (
  SELECT internal_id, recorded_at, msg_partition, msg_offset,
         row_number() OVER (PARTITION BY internal_id, recorded_at ORDER BY msg_partition, msg_offset) AS first_n,
         row_number() OVER (PARTITION BY internal_id, recorded_at
                            ORDER BY msg_partition DESC, msg_offset DESC) AS last_n
  FROM usage_decoded
)
SELECT g.internal_id, g.recorded_at, g.copies, g.distinct_bytes,
       f.msg_partition AS first_partition, f.msg_offset AS first_offset,
       l.msg_partition AS last_partition, l.msg_offset AS last_offset
FROM groups g
JOIN ranked f ON f.internal_id = g.internal_id AND f.recorded_at = g.recorded_at AND f.first_n = 1
JOIN ranked l ON l.internal_id = g.internal_id AND l.recorded_at = g.recorded_at AND l.last_n = 1"""

REISSUED_AGREEMENTS_SQL = "WITH " + DECODE_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id ORDER BY msg_partition, msg_offset) AS first_n,
            row_number() OVER (PARTITION BY agreement_id ORDER BY msg_partition DESC, msg_offset DESC) AS last_n
  FROM agreements_decoded
)
SELECT agreement_id, count(*) AS messages,
       count(DISTINCT (msisdn, signed_at, service_start_at, billing_period_time_zone,
                       max_bytes_in_billing_period)) AS versions,
       max(CASE WHEN first_n = 1 THEN max_bytes_in_billing_period END) AS first_cap,
       max(CASE WHEN last_n = 1 THEN max_bytes_in_billing_period END) AS last_cap
FROM ranked GROUP BY agreement_id HAVING count(*) > 1"""

BATCH_SUMMARY_SQL = "WITH " + DECODE_CTES + """,
per_id AS (
  SELECT agreement_id, count(*) AS messages,
         arg_min(msg_partition, (msg_partition, msg_offset)) AS first_p,
         arg_min(msg_offset, (msg_partition, msg_offset)) AS first_o
  FROM agreements_decoded GROUP BY agreement_id
)
SELECT agreement_id, messages, row_number() OVER (ORDER BY first_p, first_o) AS first_seen FROM per_id"""

MATCH_RATE_BY_MONTH_SQL = "WITH " + MATCH_CTES + """
SELECT CAST(year(recorded_at) AS INTEGER) AS year, CAST(month(recorded_at) AS INTEGER) AS month,
       count(agreement_id) AS matched_records,
       CAST(coalesce(sum(CASE WHEN agreement_id IS NOT NULL THEN recorded_bytes END), 0) AS BIGINT) AS matched_bytes,
       count(*) - count(agreement_id) AS unmatched_records,
       CAST(coalesce(sum(CASE WHEN agreement_id IS NULL THEN recorded_bytes END), 0) AS BIGINT) AS unmatched_bytes
FROM joined GROUP BY ALL"""

SUBSCRIBER_AGREEMENT_GAPS_SQL = "WITH " + MATCH_CTES + """
SELECT msisdn, count(*) AS records, CAST(sum(recorded_bytes) AS BIGINT) AS bytes,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       msisdn IN (SELECT msisdn FROM agreements_decoded) AS has_agreement
FROM joined WHERE agreement_id IS NULL GROUP BY msisdn"""

OPEN_PERIOD_STATUS_SQL = "WITH " + PERIOD_CTES + """,
open_periods AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id ORDER BY period_start DESC) AS nth
  FROM period_totals WHERE NOT (period_end <= (SELECT t FROM clock))
)
SELECT agreement_id, period_start, period_end, total_recorded_bytes, max_bytes_in_billing_period,
       CASE WHEN max_bytes_in_billing_period <> 0
            THEN CAST(total_recorded_bytes AS DOUBLE) / CAST(max_bytes_in_billing_period AS DOUBLE) END
         AS used_fraction,
       total_recorded_bytes >= max_bytes_in_billing_period AS reached
FROM open_periods WHERE nth = 1"""

MERGE_PERIOD_USAGE_SQL = PERIOD_USAGE_SQL

RECONCILE_LEDGER_WITH_PERIODS_SQL = "WITH " + PERIOD_CTES + """,
stored AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, year, month, recorded_at, internal_record_id
                               ORDER BY msg_partition DESC, msg_offset DESC) AS nth
  FROM matched
), label_side AS (
  SELECT agreement_id, year, month, sum(recorded_bytes) AS label_bytes FROM stored WHERE nth = 1 GROUP BY ALL
), period_side AS (
  SELECT agreement_id,
         CAST(year(timezone(billing_period_time_zone, timezone('UTC', period_start))) AS SMALLINT) AS year,
         CAST(month(timezone(billing_period_time_zone, timezone('UTC', period_start))) AS TINYINT) AS month,
         sum(total_recorded_bytes) AS period_bytes
  FROM period_totals GROUP BY ALL
)
SELECT agreement_id, year, month, CAST(coalesce(label_bytes, 0) AS BIGINT) AS label_bytes,
       CAST(coalesce(period_bytes, 0) AS BIGINT) AS period_bytes,
       CAST(coalesce(period_bytes, 0) - coalesce(label_bytes, 0) AS BIGINT) AS difference
FROM label_side FULL OUTER JOIN period_side USING (agreement_id, year, month)"""

INGEST_LEDGER_BATCH_SQL = "WITH " + MATCH_CTES + """,
new_rows AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, year, month, recorded_at, internal_record_id
                               ORDER BY msg_partition DESC, msg_offset DESC) AS nth
  FROM matched
)
SELECT agreement_id, year, month, recorded_at, internal_record_id, recorded_bytes FROM new_rows WHERE nth = 1
UNION ALL
SELECT l.agreement_id, l.year, l.month, l.recorded_at, l.internal_record_id, l.recorded_bytes
FROM ledger_rows l ANTI JOIN (SELECT * FROM new_rows WHERE nth = 1) n
  USING (agreement_id, year, month, recorded_at, internal_record_id)"""

RELABEL_LEDGER_SQL = "WITH " + DECODE_CTES + f""",
first_zone AS (
  SELECT agreement_id, billing_period_time_zone AS zone,
         row_number() OVER (PARTITION BY agreement_id ORDER BY msg_partition, msg_offset) AS nth
  FROM agreements_decoded
), labelled AS (
  SELECT l.agreement_id, l.recorded_at, l.internal_record_id, l.year AS stored_year, l.month AS stored_month,
         {_local("timezone('UTC', l.recorded_at) - INTERVAL 1 SECOND", "z.zone")} AS local_time
  FROM ledger_rows l JOIN first_zone z ON z.agreement_id = l.agreement_id AND z.nth = 1
)
SELECT agreement_id, recorded_at, internal_record_id, stored_year, stored_month,
       CAST(year(local_time) AS SMALLINT) AS year, CAST(month(local_time) AS TINYINT) AS month
FROM labelled
WHERE local_time IS NOT NULL
  AND (year(local_time) <> stored_year OR month(local_time) <> stored_month)"""

USAGE_WATERMARK_SQL = "WITH " + DECODE_CTES + """
SELECT msg_partition, msg_offset, recorded_at,
       max(recorded_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM usage_decoded"""

CONSUME_USAGE_TOPIC_SQL = "SELECT msg_partition, msg_offset, msg_key, msg_value, msg_time FROM usage_messages"

CONSUME_AGREEMENTS_TOPIC_SQL = ("SELECT msg_partition, msg_offset, msg_key, msg_value, msg_time "
                                "FROM agreement_messages")

NOTIFICATION_VALUE = """'{' || chr(10)
  || '  "agreementId" : ' || to_json(agreement_id) || ',' || chr(10)
  || '  "year" : ' || year || ',' || chr(10)
  || '  "month" : ' || month || ',' || chr(10)
  || '  "latestRecordedAt" : "' || strftime(latest_recorded_at, '%a %b %d %H:%M:%S UTC %Y') || '",' || chr(10)
  || '  "latestInternalRecordId" : ' || to_json(latest_internal_record_id) || ',' || chr(10)
  || '  "totalRecordedBytes" : ' || total_recorded_bytes || ',' || chr(10)
  || '  "billingPeriodTimeZone" : ' || to_json(billing_period_time_zone) || ',' || chr(10)
  || '  "maxBytesInBillingPeriod" : ' || max_bytes_in_billing_period || ',' || chr(10)
  || '  "type" : ' || to_json(type) || chr(10) || '}'"""

ENCODE_NOTIFICATION_MESSAGES_SQL = ("WITH " + PERIOD_CTES + ", notes AS (" + NOTIFICATIONS_SELECT + ")\n"
                                    "SELECT agreement_id, period_start, type, " + NOTIFICATION_VALUE +
                                    " AS value FROM notes")

PUBLISH_NOTIFICATIONS_SQL = ("WITH " + PERIOD_CTES + ", notes AS (" + NOTIFICATIONS_SELECT + ")\n"
                             "SELECT agreement_id, period_start, type, encode(agreement_id) AS msg_key, "
                             "encode(" + NOTIFICATION_VALUE + ") AS msg_value, "
                             "period_end - INTERVAL 1 MILLISECOND AS msg_time FROM notes")

PLAN_EXCEEDED_STREAM_SQL = ("WITH " + PERIOD_CTES + ", notes AS (" + NOTIFICATIONS_SELECT + ")\n"
                            "SELECT * FROM notes WHERE type = 'DATA_PLAN_EXCEEDED'")

PERIOD_CLOSED_STREAM_SQL = ("WITH " + PERIOD_CTES + ", notes AS (" + NOTIFICATIONS_SELECT + ")\n"
                            "SELECT * FROM notes WHERE type = 'BILLING_PERIOD_CLOSED'")


def _is_known(zone: str) -> str:
    return (f"({zone} = 'Z' OR coalesce(regexp_matches({zone}, '^[+-]\\d{{2}}:\\d{{2}}$'), false) "
            f"OR {zone} IN (SELECT name FROM pg_timezone_names()))")


def _render(instant: str, zone: str) -> str:
    """Zoned time text of a naive UTC instant in a zone, as the encoders write it."""
    local = _local(instant, zone)
    micros = f"(((epoch_us({local}) % 1000000) + 1000000) % 1000000)"
    secs = f"second({local})"
    fraction = (f"(CASE WHEN {micros} = 0 THEN '' WHEN {micros} % 1000 = 0 "
                f"THEN '.' || lpad(CAST({micros} // 1000 AS VARCHAR), 3, '0') "
                f"ELSE '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') END)")
    seconds_part = (f"(CASE WHEN {secs} = 0 AND {micros} = 0 THEN '' "
                    f"ELSE ':' || lpad(CAST({secs} AS VARCHAR), 2, '0') || {fraction} END)")
    off = f"CAST(epoch({local}) - epoch({instant}) AS BIGINT)"
    offset = (f"(CASE WHEN {off} = 0 THEN 'Z' ELSE (CASE WHEN {off} < 0 THEN '-' ELSE '+' END) "
              f"|| lpad(CAST(abs({off}) // 3600 AS VARCHAR), 2, '0') || ':' "
              f"|| lpad(CAST((abs({off}) % 3600) // 60 AS VARCHAR), 2, '0') END)")
    return (f"(CASE WHEN {_is_known(zone)} THEN strftime({local}, '%Y-%m-%dT%H:%M') || {seconds_part} || {offset} "
            f"|| (CASE WHEN {_is_region(zone)} THEN '[' || {zone} || ']' ELSE '' END) END)")


def _pretty(*pairs: tuple[str, str]) -> str:
    """Pretty JSON text from (name, SQL expression giving JSON text) pairs."""
    inner = " || ',' || chr(10) || ".join(f"'  \"{name}\" : ' || {expr}" for name, expr in pairs)
    return f"('{{' || chr(10) || {inner} || chr(10) || '}}')"


AGREEMENT_VALUE = _pretty(
    ("id", "to_json(agreement_id)"), ("msisdn", "to_json(msisdn)"),
    ("signedAt", "to_json(" + _render("signed_at", "billing_period_time_zone") + ")"),
    ("serviceStartAt", "to_json(" + _render("service_start_at", "billing_period_time_zone") + ")"),
    ("billingPeriodTimeZone", "to_json(billing_period_time_zone)"),
    ("maxBytesInBillingPeriod", "CAST(max_bytes_in_billing_period AS VARCHAR)"))

ENCODE_AGREEMENT_MESSAGES_SQL = ("WITH " + DECODE_CTES + "\nSELECT msg_partition, msg_offset, " + AGREEMENT_VALUE +
                                 " AS value FROM agreements_decoded WHERE " + _is_known("billing_period_time_zone"))

PUBLISH_AGREEMENTS_SQL = ("WITH " + DECODE_CTES + "\nSELECT msg_partition, msg_offset, encode(msisdn) AS msg_key, "
                          "encode(" + AGREEMENT_VALUE + ") AS msg_value, date_trunc('millisecond', signed_at) "
                          "AS msg_time FROM agreements_decoded WHERE " + _is_known("billing_period_time_zone"))

USAGE_VALUE = _pretty(
    ("externalId", "to_json(external_id)"),
    ("recordedAt", "to_json(" + _render("recorded_at", "recorded_zone") + ")"),
    ("msisdn", "to_json(msisdn)"), ("recordedBytes", "CAST(recorded_bytes AS VARCHAR)"),
    ("internalId", "to_json(internal_id)"))

FIT_PLANS_SQL = "WITH " + PERIOD_CTES + """,
peaks AS (
  SELECT agreement_id, count(DISTINCT (period_start, period_end)) AS closed_periods, max(running_bytes) AS peak_bytes
  FROM running WHERE period_end <= (SELECT t FROM clock) GROUP BY agreement_id
), latest AS (
  SELECT agreement_id, arg_max(max_bytes_in_billing_period, (msg_partition, msg_offset)) AS current_plan
  FROM agreements_decoded GROUP BY agreement_id
)
SELECT agreement_id, closed_periods, peak_bytes, current_plan,
       (SELECT min(max_bytes_in_billing_period) FROM agreements_decoded WHERE max_bytes_in_billing_period > peak_bytes) AS fitting_plan
FROM peaks JOIN latest USING (agreement_id)"""

ARRIVAL_ORDER_NOTIFICATIONS_SQL = "WITH " + PERIOD_CTES + """,
seen AS (
  SELECT msg_partition, msg_offset, max(recorded_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM usage_decoded
), counted AS (
  SELECT periods.*, CAST(sum(recorded_bytes) OVER w AS BIGINT) AS running_bytes, row_number() OVER w AS position,
         count(*) OVER (PARTITION BY agreement_id, period_start, period_end) AS records
  FROM periods JOIN seen USING (msg_partition, msg_offset) WHERE NOT coalesce(period_end <= seen_before, false)
  WINDOW w AS (PARTITION BY agreement_id, period_start, period_end ORDER BY msg_offset, msg_partition ROWS UNBOUNDED PRECEDING)
), reached AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, period_start, period_end ORDER BY position) AS nth
  FROM counted WHERE running_bytes >= max_bytes_in_billing_period
), notes AS (
  SELECT * EXCLUDE nth, 'DATA_PLAN_EXCEEDED' AS type FROM reached WHERE nth = 1
  UNION ALL
  SELECT *, 'BILLING_PERIOD_CLOSED' FROM counted WHERE position = records AND period_end <= (SELECT t FROM clock)
)
SELECT agreement_id, period_start, period_end, type, year, month, recorded_at AS latest_recorded_at,
       internal_record_id AS latest_internal_record_id, running_bytes AS total_recorded_bytes, billing_period_time_zone,
       max_bytes_in_billing_period
FROM notes"""
