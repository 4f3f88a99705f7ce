"""Jobs of the ledger service: storing, looking up, totalling and correcting.

Jobs that write take their output locations from the arguments or, for the
``(spark, base_dir)`` forms, a fresh folder under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.json_fields import is_uuid
from bytemeter.operators import decoding, ledger, matching
from bytemeter.plans import usage_jobs
from bytemeter.schemas import LEDGER_COLUMNS
from bytemeter.session import join_path, new_work_path
from bytemeter.sources.ledger_table import LedgerTable, ledger_table
from bytemeter.sources.tables import (
    LEDGER_CORRECTIONS,
    LEDGER_ROWS,
    USAGE_REQUESTS,
    read_table,
)

# Reference SQL (DuckDB dialect, tables as views) of the ledger lookups.
MONTHLY_LEDGER_TOTALS_SQL = """
SELECT agreement_id, year, month, CAST(sum(recorded_bytes) AS BIGINT) AS total_bytes, count(*) AS records
FROM ledger_rows GROUP BY agreement_id, year, month
"""

RECORDS_NEWEST_FIRST_SQL = """
SELECT agreement_id, year, month, recorded_at, internal_record_id, recorded_bytes,
       row_number() OVER (PARTITION BY agreement_id, year, month
                          ORDER BY recorded_at DESC, internal_record_id ASC) AS pos
FROM ledger_rows
"""

USAGE_UNIT_REPORT_SQL = """
WITH t AS (
  SELECT agreement_id, year, month, CAST(sum(recorded_bytes) AS BIGINT) AS total_bytes
  FROM ledger_rows GROUP BY agreement_id, year, month
), u AS (
  SELECT *,
    CASE WHEN total_bytes >= 0 THEN (total_bytes + 512) // 1024
         ELSE -((512 - total_bytes) // 1024) END AS kb,
    CASE WHEN total_bytes >= 0 THEN (total_bytes + 524288) // 1048576
         ELSE -((524288 - total_bytes) // 1048576) END AS mb,
    CASE WHEN total_bytes >= 0 THEN (total_bytes + 536870912) // 1073741824
         ELSE -((536870912 - total_bytes) // 1073741824) END AS gb
  FROM t
)
SELECT agreement_id, year, month, total_bytes, kb, mb, gb,
       total_bytes || ' B' || chr(10) || kb || ' KB' || chr(10) || mb || ' MB' || chr(10) || gb || ' GB' AS text
FROM u
"""

TOTAL_DATA_USAGE_SQL = """
WITH t AS (
  SELECT agreement_id, year, month, CAST(sum(recorded_bytes) AS BIGINT) AS total_bytes
  FROM ledger_rows GROUP BY agreement_id, year, month
), r AS (
  SELECT q.request_id, q.agreement_id, q.year, q.month, CAST(coalesce(t.total_bytes, 0) AS BIGINT) AS total_bytes
  FROM usage_requests q
  LEFT JOIN t ON t.agreement_id = lower(q.agreement_id) AND t.year = q.year AND t.month = q.month
  WHERE q.kind = 'total'
)
SELECT request_id, agreement_id, year, month, total_bytes,
       total_bytes || ' B' || chr(10)
       || (CASE WHEN total_bytes >= 0 THEN (total_bytes + 512) // 1024 ELSE -((512 - total_bytes) // 1024) END)
       || ' KB' || chr(10)
       || (CASE WHEN total_bytes >= 0 THEN (total_bytes + 524288) // 1048576
                ELSE -((524288 - total_bytes) // 1048576) END)
       || ' MB' || chr(10)
       || (CASE WHEN total_bytes >= 0 THEN (total_bytes + 536870912) // 1073741824
                ELSE -((536870912 - total_bytes) // 1073741824) END)
       || ' GB' AS text
FROM r
"""

FIND_RECORDS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agreement_id, year, month
                               ORDER BY recorded_at DESC, internal_record_id ASC) AS pos
  FROM ledger_rows
)
SELECT q.request_id, l.pos, l.agreement_id, l.year, l.month, l.recorded_at, l.internal_record_id, l.recorded_bytes
FROM usage_requests q
JOIN ranked l ON l.agreement_id = lower(q.agreement_id) AND l.year = q.year AND l.month = q.month
WHERE q.kind = 'find'
"""


def _ledger_rows(spark, base_dir):
    return read_table(spark, base_dir, LEDGER_ROWS).select(*LEDGER_COLUMNS)


def load_snapshot(table: LedgerTable, rows: DataFrame, batch: str = "snapshot") -> LedgerTable:
    """Store a snapshot of ledger rows (unique keys) as one commit."""
    table.append(rows, batch=batch, kind="load")
    return table


def snapshot_table(spark, base_dir, purpose) -> LedgerTable:
    table = ledger_table(spark, new_work_path(spark, purpose))
    return load_snapshot(table, _ledger_rows(spark, base_dir))


# --- table ------------------------------------------------------------------

def scan_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the ledger table if missing and return all its rows.

    The stored snapshot is loaded into a new table, which is then read
    back; labels are returned as stored, never recomputed.
    """
    return snapshot_table(spark, base_dir, "ledger").read()


def truncate_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every row from the ledger table, keeping the table and its schema."""
    table = snapshot_table(spark, base_dir, "ledger")
    table.truncate()
    return table.read()


# --- lookups ----------------------------------------------------------------

def find_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every 'find' request: the asked month's rows, newest first."""
    return ledger.find_records(read_table(spark, base_dir, USAGE_REQUESTS), _ledger_rows(spark, base_dir))


def total_data_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every 'total' request: summed bytes of the asked month, 0 when empty."""
    return ledger.total_data_usage(read_table(spark, base_dir, USAGE_REQUESTS), _ledger_rows(spark, base_dir))


def monthly_ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and rows per agreement and stored month, for the whole ledger."""
    return ledger.monthly_ledger_totals(_ledger_rows(spark, base_dir))


def usage_unit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ledger totals in B, KB, MB and GB with the service's text."""
    return ledger.usage_unit_report(monthly_ledger_totals(spark, base_dir))


def records_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records ranked newest first within agreement and stored month."""
    return ledger.records_newest_first(_ledger_rows(spark, base_dir)).select(*LEDGER_COLUMNS, "pos")


def nest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records as nested objects: a key structure plus the byte count."""
    return ledger.nest_records(_ledger_rows(spark, base_dir))


# --- corrections --------------------------------------------------------------

def _corrections(spark, base_dir):
    return read_table(spark, base_dir, LEDGER_CORRECTIONS)


def key_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid correction requests as ledger rows with their storage key."""
    return ledger.key_corrections(_corrections(spark, base_dir))


def quarantine_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correction requests that cannot be applied, with the reason."""
    return ledger.quarantine_corrections(_corrections(spark, base_dir))


def _keyed_with_time(spark, base_dir):
    requests = _corrections(spark, base_dir)
    return ledger.key_corrections(requests).join(requests.select("request_id", "received_at"), "request_id")


def conflicting_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger keys whose corrections disagree, with the winning request."""
    return ledger.conflicting_corrections(_keyed_with_time(spark, base_dir))


def upsert_corrections(table: LedgerTable, requests: DataFrame, quarantine_path: str, batch: str) -> bool:
    """Merge correction requests into a ledger table as one appended commit.

    Invalid requests are written to ``quarantine_path`` with their reason.
    Every valid request is appended with precedence (received_at,
    request_id), so the latest request wins per key on read. Returns False
    when ``batch`` was applied before (a replay changes nothing).
    """
    if table.has_batch(batch):
        return False
    classified = ledger.classify_corrections(requests)
    keyed = (classified.where(F.col("reason").isNull())
             .select(F.col("key_agreement_id").alias("agreement_id"), "year", "month", "recorded_at",
                     "internal_record_id", "recorded_bytes", "received_at", "request_id"))
    # The ledger commit comes last: a run that fails before it is simply done again.
    (classified.where(F.col("reason").isNotNull())
     .select("request_id", "agreement_id", "body", "reason")
     .write.mode("overwrite").parquet(join_path(quarantine_path, f"batch={batch}")))
    return table.append(keyed, batch=batch, order_a=F.unix_micros("received_at"),
                        order_b=F.col("request_id"), kind="corrections", series="corrections")


def upsert_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ledger after applying every correction request."""
    table = snapshot_table(spark, base_dir, "ledger")
    quarantine = join_path(table.path + "-quarantine")
    upsert_corrections(table, _corrections(spark, base_dir), quarantine, batch="corrections-0")
    return table.read()


def serve_corrections(table: LedgerTable, requests: DataFrame, side_dir: str, batch: str) -> DataFrame:
    """Apply correction requests to a ledger table and return the reply to each valid one.

    Serving a batch again changes nothing and gives the same replies. Invalid
    requests go to a quarantine in ``side_dir``.
    """
    path = join_path(side_dir, f"replies-{batch}")
    if not table.has_batch(batch):
        keyed = ledger.key_corrections(requests).join(requests.select("request_id", "received_at"), "request_id")
        ledger.correction_replies(keyed, table.read()).write.mode("overwrite").parquet(path)
        upsert_corrections(table, requests, join_path(side_dir, "quarantine"), batch)
    return table.spark.read.parquet(path)


def reply_to_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row that each valid correction request stored in the ledger, with the bytes it replaced."""
    table = snapshot_table(spark, base_dir, "ledger")
    return serve_corrections(table, _corrections(spark, base_dir), table.path + "-side", batch="corrections-0")


def relabel_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose year and month disagree with their time, with the right label."""
    return ledger.relabel_ledger(_ledger_rows(spark, base_dir), usage_jobs.decoded_agreements(spark, base_dir)).select(
        "agreement_id", "recorded_at", "internal_record_id", "stored_year", "stored_month", "year", "month")


def move_relabelled_rows(table: LedgerTable, relabelled: DataFrame, batch: str) -> bool:
    """Move rows to their right label: delete the old key and store the new one, in one commit."""
    old = relabelled.select("agreement_id", F.col("stored_year").alias("year"),
                            F.col("stored_month").alias("month"), "recorded_at", "internal_record_id",
                            "recorded_bytes", F.lit(True).alias("_del"))
    new = relabelled.select("agreement_id", "year", "month", "recorded_at", "internal_record_id",
                            "recorded_bytes", F.lit(False).alias("_del"))
    return table.append(old.unionByName(new), batch=batch, deleted=F.col("_del"), kind="relabel")


# --- ingest -------------------------------------------------------------------

def ingest_usage_batch(spark: SparkSession, usage_envelopes: DataFrame, agreement_envelopes: DataFrame,
                       table: LedgerTable, side_dir: str, batch: str) -> dict:
    """Decode, match and merge one batch of usage messages into the ledger.

    Every message is classified and matched once, and the result is staged
    as a table in ``side_dir``. From the stage, matched records are appended
    to the ledger (the later message wins among equal keys), invalid
    messages go to a quarantine and unmatched records to a pending table, from
    which ``release_pending_usage`` takes them. Rerunning a committed batch
    changes nothing.
    """
    stage_path = join_path(side_dir, f"stage-{batch}")
    if table.has_batch(batch):
        return {"applied": False, "stage": stage_path}
    classified = decoding.classify_usage_messages(usage_envelopes).select(
        *decoding.USAGE_COLUMNS, "msg_value", "reason")
    agreements = decoding.decode_agreement_messages(agreement_envelopes)
    # Invalid messages carry no msisdn, so they never match.
    matching.match_usage(classified, agreements).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    matched = matching.project_matched_records(staged.where(F.col("reason").isNull()))
    # The ledger commit comes last: a run that fails before it is simply done again.
    (staged.where(F.col("reason").isNotNull()).select(*decoding.QUARANTINE_COLUMNS)
     .write.mode("overwrite").parquet(join_path(side_dir, "quarantine", f"batch={batch}")))
    (staged.where(F.col("reason").isNull() & F.col("agreement_id").isNull()).select(*decoding.USAGE_COLUMNS)
     .write.mode("overwrite").parquet(join_path(side_dir, "pending", f"batch={batch}")))
    applied = table.append(matched, batch=batch, order_a=F.col("msg_partition"),
                           order_b=F.col("msg_offset"), kind="ingest")
    return {"applied": applied, "stage": stage_path}


def pending_usage(table: LedgerTable, side_dir: str) -> DataFrame | None:
    """Usage records held as unmatched, or None before the first ingest.

    They are what the latest release left and what later ingests added. The
    ledger's commits tell which pending batches these are, so that a record
    leaves the pending ones in the same step in which the ledger gets it. A
    compacted copy of the ledger starts without pending records.
    """
    folders = []
    for commit in table.commits():
        if commit.kind == "release":
            folders = [f"batch={commit.attempt}"]
        elif commit.kind == "ingest":
            folders.append(f"batch={commit.batch}")
    if not folders:
        return None
    return table.spark.read.parquet(*[join_path(side_dir, "pending", folder) for folder in folders]).select(*decoding.USAGE_COLUMNS)


def release_pending_usage(table: LedgerTable, agreements: DataFrame, side_dir: str, batch: str) -> DataFrame | None:
    """Move the pending records that ``agreements`` cover into the ledger, and return them with their agreement.

    ``side_dir`` is the one the ingests used. All other records stay pending,
    as do those whose internal id is not a UUID. Rerunning a committed batch
    changes nothing and returns the records it released. None if nothing was
    ever ingested.
    """
    done = [c for c in table.commits() if c.batch == batch]
    if done and done[0].kind != "release":
        raise ValueError(f"the ledger has a batch {batch!r} that is no release")
    attempt = done[0].attempt if done else uuid.uuid4().hex
    stage_path = join_path(side_dir, f"release-{attempt}")
    if done:
        return matching.project_matched_records(table.spark.read.parquet(stage_path))
    held = pending_usage(table, side_dir)
    if held is None:
        return None
    matching.match_usage(held, agreements).write.parquet(stage_path)
    staged = table.spark.read.parquet(stage_path)
    released = matching.project_matched_records(staged)
    # The ledger commit comes last: a run that fails before it leaves all records pending.
    (staged.where(F.col("agreement_id").isNull() | ~F.coalesce(is_uuid(F.col("internal_id")), F.lit(False)))
     .select(*decoding.USAGE_COLUMNS).write.parquet(join_path(side_dir, "pending", f"batch={attempt}")))
    table.append(released, batch=batch, order_a=F.col("msg_partition"), order_b=F.col("msg_offset"), kind="release", attempt=attempt)
    return released


def pending_usage_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records held by a batch ingest that a later agreement covers, once they are stored in the ledger."""
    table, side_dir = ingested_ledger(spark, base_dir)
    return release_pending_usage(table, usage_jobs.later_agreements(spark, base_dir), side_dir, batch="later-agreements")


def ingested_ledger(spark, base_dir) -> tuple[LedgerTable, str]:
    """The stored ledger after a batch ingest of the usage topic, and the folder of its side tables."""
    table = snapshot_table(spark, base_dir, "ledger")
    side_dir = table.path + "-side"
    ingest_usage_batch(spark, read_table(spark, base_dir, "usage_messages", spread=("msg_partition", "msg_offset")),
                       read_table(spark, base_dir, "agreement_messages"), table, side_dir, batch="usage-topic")
    return table, side_dir


def ingest_ledger_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after a batch ingest of the usage topic into the stored ledger."""
    return ingested_ledger(spark, base_dir)[0].read()
