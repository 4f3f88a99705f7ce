"""Usage-file import and export, and the publishing of topic messages.

The importer reads eligible files of a watched folder, parses their lines,
gives each record its internal id and publishes it to the usage topic. Bad
lines fail the job by default or are diverted to a quarantine. The export
writes usage back out as files the importer accepts, staged under a 'tmp_'
name and renamed when complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.zoned_time import local_time, render_record_time, truncate_to_millis
from bytemeter.operators import messages
from bytemeter.operators.ordering import with_global_position
from bytemeter.plans import usage_jobs
from bytemeter.session import checkpointed, join_path, new_work_path
from bytemeter.sources import files, fs
from bytemeter.sources.tables import USAGE_LINES, read_table
from bytemeter.sources.topics import envelope, publish_batch, published, stream_id

# Reference SQL (DuckDB dialect, tables as views) of the folder listing jobs.
SKIP_INCOMPLETE_FILES_SQL = """
SELECT file_name,
       NOT (starts_with(file_name, 'tmp') OR starts_with(file_name, '.') OR starts_with(file_name, '_')
            OR ends_with(file_name, '._COPYING_')) AS eligible,
       count(*) AS lines
FROM usage_lines GROUP BY file_name
"""

SCAN_USAGE_FILES_SQL = """
SELECT file_name, line_no, line FROM usage_lines
WHERE NOT (starts_with(file_name, 'tmp') OR starts_with(file_name, '.') OR starts_with(file_name, '_')
           OR ends_with(file_name, '._COPYING_'))
"""


def _lines(spark, base_dir):
    return read_table(spark, base_dir, USAGE_LINES)


def _parsed_with_ids(spark, base_dir):
    return files.assign_internal_ids(files.parse_usage_lines(_lines(spark, base_dir)))


# --- reading the import folder --------------------------------------------------

def scan_usage_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every eligible file, exactly as stored."""
    return files.scan_usage_files(_lines(spark, base_dir))


def skip_incomplete_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: whether the importer may read it, and its number of lines."""
    return files.skip_incomplete_files(_lines(spark, base_dir))


def parse_usage_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed usage records of the good lines of eligible files."""
    return files.parse_usage_lines(_lines(spark, base_dir))


def quarantine_usage_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad lines of eligible files with the reason."""
    return files.quarantine_usage_lines(_lines(spark, base_dir))


def assign_internal_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed usage records with their internal id."""
    return _parsed_with_ids(spark, base_dir)


def encode_usage_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed usage records rendered as usage-topic JSON."""
    return messages.encode_usage_messages(_parsed_with_ids(spark, base_dir))


# --- publishing -------------------------------------------------------------------

def publish_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed usage records published to a usage-topic folder, read back."""
    topic = new_work_path(spark, "usage-topic")
    publish_batch(spark, messages.publish_usage(_parsed_with_ids(spark, base_dir)), topic, "0")
    return published(spark, topic).drop("msg_partition", "msg_offset")


def import_envelopes(classified: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Envelopes of the good lines; bad lines fail the job unless diverted.

    The value keeps recordedAt as the text that was read.
    """
    recorded_text = F.get(F.split(F.col("line"), ";", -1), 1)
    value = F.to_json(F.struct(F.col("external_id").alias("externalId"), recorded_text.alias("recordedAt"),
                               F.col("msisdn").alias("msisdn"), F.col("recorded_bytes").alias("recordedBytes"),
                               F.col("external_id").alias("internalId")))
    if on_bad == "fail":
        # Every line must be good: producing the value of a bad line fails the job.
        good = classified
        value = F.when(F.col("reason").isNull(), value).otherwise(F.raise_error(F.concat(
            F.lit("bad usage line ("), F.col("reason"), F.lit("): "), F.col("file_name"), F.lit(":"),
            F.col("line_no").cast("string"))))
    else:
        good = classified.where(F.col("reason").isNull())
    return good.select("file_name", "line_no",
                       *envelope(F.col("msisdn"), value, truncate_to_millis("recorded_at"))[2:])


def import_lines(spark: SparkSession, lines: DataFrame, topic: str, quarantine: str, batch: str,
                 on_bad: str = "fail", partition: int | None = None) -> None:
    """Import one batch of folder lines: quarantine bad lines, publish good ones.

    With ``partition``, all messages go to that partition of the topic, in order
    of file name and line; otherwise the subscriber decides.
    """
    classified = files.classify_usage_lines(lines)
    if on_bad != "fail":
        (classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(join_path(quarantine, f"batch={batch}")))
    envelopes = import_envelopes(classified, on_bad)
    if partition is not None:
        envelopes = with_global_position(envelopes, ["file_name", "line_no"], "msg_offset").withColumn("msg_partition", F.lit(partition))
    publish_batch(spark, envelopes, topic, batch)


def start_import_stream(spark: SparkSession, folder: str, topic: str, quarantine: str, checkpoint: str,
                        on_bad: str = "fail", trigger: dict | None = None):
    """The import job as a stream: new eligible files of ``folder`` go to ``topic``.

    The checkpoint remembers the files taken, so a restart reads no file
    twice and loses none; each micro-batch is published at most once.
    """
    lines = files.read_usage_files_stream(spark, folder)

    def each_batch(batch_df, batch_id):
        import_lines(spark, files.number_lines(batch_df), topic, quarantine, f"{stream_id(spark, checkpoint)}-{batch_id}", on_bad)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "500 milliseconds"}))
    return writer.start()


def import_usage_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The import job over the folder's lines, bad lines diverted; the published messages."""
    work = new_work_path(spark, "import")
    topic, quarantine = join_path(work, "topic"), join_path(work, "quarantine")
    import_lines(spark, _lines(spark, base_dir), topic, quarantine, "0", on_bad="divert")
    return published(spark, topic).drop("msg_partition", "msg_offset")


def import_without_copies(spark: SparkSession, lines: DataFrame, topic: str, quarantine: str, batch: str) -> DataFrame:
    """Import all files but those that copy another, and return the copies that were held back."""
    copies = checkpointed(files.copied_files(lines))
    import_lines(spark, lines.join(copies.select("file_name"), "file_name", "left_anti"), topic, quarantine, batch, on_bad="divert")
    return copies


def hold_copied_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage files that were delivered again under another name and kept out of the import."""
    work = new_work_path(spark, "import")
    return import_without_copies(spark, _lines(spark, base_dir), join_path(work, "topic"), join_path(work, "quarantine"), "0")


# --- export -------------------------------------------------------------------------

def unwritable(*fields: str):
    """Why a record's text fields do not fit in a line of ';' fields, or null if they do."""
    text = F.concat(*fields)    # null if one of them is
    return F.when(text.isNull(), "missing").when(text.contains(";"), "separator").when(text.contains("\n"), "line break")


def export_usage_files(usage: DataFrame, folder: str, files_count: int, first_sequence: int = 1, quarantine: str | None = None) -> list[str]:
    """Write usage records as headerless ';' files the importer accepts.

    Records that no line can hold fail the export, or go to ``quarantine`` with a reason.

    Each record goes to one of ``files_count`` files by a hash of its
    identity; lines are sorted by time within a file. Files are written
    under a 'tmp_' staging folder and then renamed to
    ``idr_<sequence>_<first local date>_<uuid>.csv``. Returns the names.
    """
    spark = usage.sparkSession
    # Stored once: the quarantine, the lines and the dates of the files are all made from these rows.
    usage, reason = checkpointed(usage.withColumn("reason", unwritable("external_id", "msisdn"))), F.col("reason")
    if quarantine:
        usage.where(reason.isNotNull()).write.parquet(quarantine)
        usage = usage.where(reason.isNull())
    line = F.concat_ws(";", F.col("external_id"), render_record_time("recorded_at", "recorded_zone"),
                       F.col("msisdn"), F.col("recorded_bytes").cast("string"))
    file_no = F.pmod(F.xxhash64("external_id", "recorded_at", "msisdn", "recorded_bytes"), F.lit(files_count))
    # The check comes after the line: inside a condition, the local time would be worked out anew for each of its uses.
    line = F.concat(line, F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("cannot export a record: "), reason))).otherwise(F.lit("")))
    rows = usage.select(line.alias("value"), file_no.alias("file_no"), "recorded_at",
                        F.to_date(local_time("recorded_at", "recorded_zone")).alias("_local_date"))
    staging = join_path(folder, f"tmp_export-{uuid.uuid4().hex}")
    (rows.repartition(files_count, "file_no").sortWithinPartitions("file_no", "recorded_at")
     .select("value", "file_no").write.partitionBy("file_no").text(staging))
    # One row per file: the local date of its first line.
    first_dates = {r.file_no: r.d for r in rows.groupBy("file_no")
                   .agg(F.min_by("_local_date", "recorded_at").alias("d")).collect()}
    names = []
    for file_no in sorted(first_dates):
        parts = sorted(p for p in fs.list_files(spark, join_path(staging, f"file_no={file_no}"))
                       if not p.rsplit("/", 1)[-1].startswith((".", "_")))
        for part in parts:
            seq = first_sequence + len(names)
            name = f"idr_{seq}_{first_dates[file_no]}_{uuid.uuid4()}.csv"
            fs.rename(spark, part, join_path(folder, name))
            names.append(name)
    # The staging folder was written above, in this call.
    fs.remove_tree(spark, staging)
    return names


def export_usage_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded usage exported as files, then read back with the importer's reader."""
    folder = new_work_path(spark, "export")
    usage = usage_jobs.decoded_usage(spark, base_dir)
    export_usage_files(usage, folder, files_count=int(spark.conf.get("spark.sql.shuffle.partitions")), quarantine=folder + "-rejected")
    return files.read_usage_files(spark, folder).select("line")


# --- agreements and notifications ----------------------------------------------

def encode_agreement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreements with a known zone rendered as agreements-topic JSON."""
    return messages.encode_agreement_messages(usage_jobs.decoded_agreements(spark, base_dir))


def publish_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreements published to an agreements-topic folder, read back."""
    topic = new_work_path(spark, "agreements-topic")
    publish_batch(spark, messages.publish_agreements(usage_jobs.decoded_agreements(spark, base_dir)), topic, "0")
    return published(spark, topic)


def encode_notification_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications rendered as notifications-topic JSON."""
    return messages.encode_notification_messages(usage_jobs.usage_notifications(spark, base_dir))


def publish_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications published to a notifications-topic folder, read back."""
    topic = new_work_path(spark, "notifications-topic")
    publish_batch(spark, messages.publish_notifications(usage_jobs.usage_notifications(spark, base_dir)),
                  topic, "0")
    return published(spark, topic).drop("msg_partition", "msg_offset")


def meter_usage_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan-reached and period-closed notifications computed from the usage files.

    As the topic-based feed, with (file_name, line_no) as record identity;
    copies of a file count twice and the clock is the latest parsed record.
    """
    from bytemeter.operators import matching, metering
    ids = ("file_name", "line_no")
    usage = checkpointed(_parsed_with_ids(spark, base_dir))
    matched = checkpointed(
        matching.match_agreements(usage, usage_jobs.decoded_agreements(spark, base_dir), id_columns=ids))
    return metering.usage_notifications(metering.assign_billing_periods(matched), metering.usage_clock(usage),
                                        id_columns=ids)


# Reference SQL (DuckDB dialect) of line parsing, built on the same rules.
def _line_ctes() -> str:
    from bytemeter.plans.usage_sql import _instant, _zone
    return f"""
eligible AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f FROM usage_lines
  WHERE NOT (starts_with(file_name, 'tmp') OR starts_with(file_name, '.') OR starts_with(file_name, '_')
             OR ends_with(file_name, '._COPYING_'))
), parsed AS (
  SELECT *, {_instant("f[2]")} AS recorded_at, {_zone("f[2]")} AS recorded_zone,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN try_cast(f[4] AS BIGINT) END AS recorded_bytes
  FROM eligible
), classified AS (
  SELECT *, CASE WHEN len(f) < 4 THEN 'fields' WHEN recorded_at IS NULL THEN 'time'
                 WHEN recorded_bytes IS NULL THEN 'bytes' END AS reason
  FROM parsed
)"""


HOLD_COPIED_FILES_SQL = "WITH " + _line_ctes() + """,
files AS (
  SELECT c.file_name, count(*) AS lines, list((c.line_no, c.line) ORDER BY c.line_no, c.line) AS content, max(u.file_modified_at) AS modified,
         count(*) FILTER (reason IS NULL) AS records, CAST(coalesce(sum(recorded_bytes) FILTER (reason IS NULL), 0) AS BIGINT) AS recorded_bytes
  FROM classified c JOIN usage_lines u USING (file_name, line_no) GROUP BY c.file_name
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY modified, file_name) AS copy_of FROM files
)
SELECT file_name, copy_of, lines, records, recorded_bytes FROM ranked WHERE file_name <> copy_of"""


def _line_sql(select: str, where: str) -> str:
    return "WITH " + _line_ctes() + f"\nSELECT {select} FROM classified WHERE {where}"


def _meter_usage_files_sql() -> str:
    from bytemeter.plans import usage_sql
    usage = """,
usage_decoded AS (
  SELECT file_name AS msg_partition, line_no AS msg_offset, f[1] AS external_id, recorded_at, recorded_zone,
         f[3] AS msisdn, recorded_bytes, f[1] AS internal_id
  FROM classified WHERE reason IS NULL
)"""
    return ("WITH " + _line_ctes() + usage + "," + usage_sql.AGREEMENT_DECODE_CTES + "," + usage_sql.MATCH_BODY
            + "," + usage_sql.PERIOD_BODY + usage_sql.NOTIFICATIONS_SELECT)


PARSE_USAGE_LINES_SQL = _line_sql(
    "file_name, line_no, f[1] AS external_id, recorded_at, recorded_zone, f[3] AS msisdn, recorded_bytes",
    "reason IS NULL")
ASSIGN_INTERNAL_IDS_SQL = _line_sql(
    "file_name, line_no, f[1] AS external_id, recorded_at, recorded_zone, f[3] AS msisdn, recorded_bytes, "
    "f[1] AS internal_id", "reason IS NULL")
QUARANTINE_USAGE_LINES_SQL = _line_sql("file_name, line_no, line, reason", "reason IS NOT NULL")

METER_USAGE_FILES_SQL = _meter_usage_files_sql()


def _encoded_lines_sql(select: str) -> str:
    from bytemeter.plans import usage_sql
    usage = """,
usage_parsed AS (
  SELECT file_name, line_no, f[1] AS external_id, recorded_at, recorded_zone, f[3] AS msisdn, recorded_bytes,
         f[1] AS internal_id
  FROM classified WHERE reason IS NULL
)"""
    return ("WITH " + _line_ctes() + usage + "\nSELECT file_name, line_no, "
            + select.format(value=usage_sql.USAGE_VALUE) + " FROM usage_parsed")


ENCODE_USAGE_MESSAGES_SQL = _encoded_lines_sql("{value} AS value")
PUBLISH_USAGE_SQL = _encoded_lines_sql(
    "encode(msisdn) AS msg_key, encode({value}) AS msg_value, date_trunc('millisecond', recorded_at) AS msg_time")
