"""Where every delivered usage record ended up, for questions such as "why is my usage not on the bill?"."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.json_fields import is_uuid
from bytemeter.functions.zoned_time import is_region_zone
from bytemeter.operators import decoding, matching, metering
from bytemeter.plans import usage_jobs
from bytemeter.schemas import LEDGER_KEY
from bytemeter.session import checkpointed
from bytemeter.sources import files
from bytemeter.sources.tables import USAGE_LINES, USAGE_MESSAGES, read_table

PLACE = ["source", "place", "position"]
RECORD = ["recorded_at", "recorded_zone", "msisdn", "recorded_bytes", "internal_id"]


def delivered_messages(envelopes: DataFrame) -> DataFrame:
    """Every usage message, with ``lost`` naming why it has no record."""
    return decoding.classify_usage_messages(envelopes).select(
        F.lit("topic").alias("source"), F.col("msg_partition").cast("string").alias("place"), F.col("msg_offset").alias("position"),
        F.when(F.col("reason").isNotNull(), "invalid").alias("lost"), *RECORD)


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Every line of the import folder, with ``lost`` naming why it has no record."""
    place = [F.lit("file").alias("source"), F.col("file_name").alias("place"), F.col("line_no").cast("long").alias("position")]
    read = files.assign_internal_ids(files.classify_usage_lines(lines)).select(
        *place, F.when(F.col("reason").isNotNull(), "invalid").alias("lost"), *RECORD)
    skipped = lines.where(~files.is_eligible_file("file_name")).select(*place, F.lit("skipped").alias("lost"))
    return read.unionByName(skipped, allowMissingColumns=True)


def trace(delivered: DataFrame, agreements: DataFrame) -> DataFrame:
    """The outcome of each delivered row, with the agreement and the billing period that count it.

    Outcomes: 'skipped' (its file is not imported), 'invalid', 'record' (no UUID as
    its id), 'waiting' (no agreement covers it), 'replaced' (a later record has the
    same ledger key) and 'stored'. Lines count as later than all messages.
    """
    # Without a subscriber and a time, a row matches no agreement; nor may one without a ledger id.
    storable = F.col("lost").isNull() & F.coalesce(is_uuid(F.col("internal_id")), F.lit(False))
    rows = delivered.withColumn("lost", F.coalesce("lost", F.when(~storable, F.lit("record"))))
    rows = rows.withColumn("msisdn", F.when(F.col("lost").isNull(), F.col("msisdn")))
    matched = checkpointed(matching.match_usage(rows, agreements))
    from_file = F.col("source") == "file"
    arrival = F.struct(from_file.alias("from_file"), F.when(~from_file, F.col("place").cast("int")).alias("partition"),
                       F.when(from_file, F.col("place")).alias("file"), "position")
    records = matching.project_matched_records(matched.withColumn("arrival", arrival), [*PLACE, "arrival"])
    # Most keys have one record; only the others can replace any.
    last = (records.groupBy(*LEDGER_KEY).agg(F.max("arrival").alias("last"), F.count(F.lit(1)).alias("_records")).where("_records > 1")
            .select(*[F.col(c).alias(f"_{c}") for c in LEDGER_KEY], "last"))
    ends = records.join(last, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEDGER_KEY], "left")
    outcome = F.when(F.col("arrival") < F.col("last"), "replaced").otherwise("stored")
    stored = ends.select(*PLACE, outcome.alias("outcome"), "agreement_id", "recorded_at", "recorded_bytes", "billing_period_time_zone")
    counted = metering.assign_billing_periods(stored).select(*stored.columns, "period_start")
    uncounted = stored.where(~F.coalesce(is_region_zone(F.col("billing_period_time_zone")), F.lit(False)))
    columns = [*PLACE, "outcome", "agreement_id", "period_start", "recorded_bytes"]
    others = matched.where(F.col("agreement_id").isNull()).select(
        *PLACE, F.coalesce("lost", F.lit("waiting")).alias("outcome"), "agreement_id", F.lit(None).cast("timestamp").alias("period_start"),
        F.when(~F.coalesce(F.col("lost").isin("skipped", "invalid"), F.lit(False)), F.col("recorded_bytes")).alias("recorded_bytes"))
    return (counted.unionByName(uncounted, allowMissingColumns=True).select(*columns)).unionByName(others)


def trace_usage_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end of every message of the usage topic and every line of the import folder."""
    delivered = delivered_messages(read_table(spark, base_dir, USAGE_MESSAGES, spread=("msg_partition", "msg_offset"))).unionByName(
        delivered_lines(read_table(spark, base_dir, USAGE_LINES)))
    return trace(delivered, usage_jobs.decoded_agreements(spark, base_dir))
