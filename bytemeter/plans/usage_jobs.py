"""Jobs over the usage and agreements topics: decoding, matching and metering.

Each job takes a session and the folder holding the service's tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.json_fields import rows_where
from bytemeter.functions.zoned_time import truncate_to_millis
from bytemeter.operators import decoding, matching, metering
from bytemeter.operators.ordering import with_global_position
from bytemeter.session import checkpointed
from bytemeter.sources.tables import AGREEMENT_MESSAGES, LATER_AGREEMENT_MESSAGES, USAGE_MESSAGES, read_table


def _usage_envelopes(spark, base_dir):
    return read_table(spark, base_dir, USAGE_MESSAGES, spread=("msg_partition", "msg_offset"))


def _agreement_envelopes(spark, base_dir):
    return read_table(spark, base_dir, AGREEMENT_MESSAGES)


def decoded_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoding.decode_usage_messages(_usage_envelopes(spark, base_dir))


def decoded_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoding.decode_agreement_messages(_agreement_envelopes(spark, base_dir))


# --- decoding -------------------------------------------------------------

def decode_usage_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed usage records of every valid usage message."""
    return decoded_usage(spark, base_dir)


def quarantine_usage_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage messages that cannot be decoded, with the reason."""
    return decoding.quarantine_usage_messages(_usage_envelopes(spark, base_dir))


def decode_agreement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed agreements of every valid agreement message."""
    return decoded_agreements(spark, base_dir)


def quarantine_agreement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement messages that cannot be decoded, with the reason."""
    return decoding.quarantine_agreement_messages(_agreement_envelopes(spark, base_dir))


def normalize_zoned_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instant and zone of the recordedAt text of every usage message."""
    return decoding.normalize_zoned_times(_usage_envelopes(spark, base_dir))


def stamp_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usage record's event time: its instant cut to whole milliseconds."""
    from bytemeter.functions.zoned_time import truncate_to_millis
    return decoded_usage(spark, base_dir).select(
        "msg_partition", "msg_offset", "recorded_at", truncate_to_millis("recorded_at").alias("event_time"))


def label_billing_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored year and month of each usage record."""
    return matching.label_billing_month(decoded_usage(spark, base_dir))


def distinct_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct subscriber numbers in the usage, compared exactly."""
    return decoded_usage(spark, base_dir).select("msisdn").distinct()


def redelivered_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage records delivered more than once: same internal id and time."""
    pos = F.struct("msg_partition", "msg_offset")
    return (decoded_usage(spark, base_dir)
            .groupBy("internal_id", "recorded_at")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("recorded_bytes").alias("distinct_bytes"),
                 F.min(pos).alias("_first"), F.max(pos).alias("_last"))
            .where(F.col("copies") > 1)
            .select("internal_id", "recorded_at", "copies", "distinct_bytes",
                    F.col("_first.msg_partition").alias("first_partition"),
                    F.col("_first.msg_offset").alias("first_offset"),
                    F.col("_last.msg_partition").alias("last_partition"),
                    F.col("_last.msg_offset").alias("last_offset")))


# --- agreements -------------------------------------------------------------

def rank_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's agreements by precedence, newest service start first."""
    return matching.rank_agreements(decoded_agreements(spark, base_dir))


def agreement_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time span in which each agreement is the one that applies."""
    return matching.agreement_validity(decoded_agreements(spark, base_dir)).select(
        "msisdn", "agreement_id", "msg_partition", "msg_offset", "valid_after", "valid_until")


def reissued_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement ids sent more than once, with versions and first and last caps."""
    pos = F.struct("msg_partition", "msg_offset")
    version = F.struct("msisdn", "signed_at", "service_start_at", "billing_period_time_zone",
                       "max_bytes_in_billing_period")
    return (decoded_agreements(spark, base_dir).groupBy("agreement_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct(version).alias("versions"),
                 F.min_by("max_bytes_in_billing_period", pos).alias("first_cap"),
                 F.max_by("max_bytes_in_billing_period", pos).alias("last_cap"))
            .where(F.col("messages") > 1))


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agreement id: messages carrying it and the rank of its first appearance."""
    per_id = (decoded_agreements(spark, base_dir).groupBy("agreement_id")
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.min(F.struct("msg_partition", "msg_offset")).alias("_first")))
    # Positions are over distinct ids, not messages; numbered range by range.
    return (with_global_position(per_id, ["_first"], "first_seen")
            .select("agreement_id", "messages", "first_seen"))


# --- matching ---------------------------------------------------------------

def match_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usage record matched to the agreement in force when it was recorded."""
    return matching.match_agreements(decoded_usage(spark, base_dir), decoded_agreements(spark, base_dir))


def project_matched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched usage and agreement pairs shaped as ledger-ready records."""
    return match_agreements(spark, base_dir)


def unmatched_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage records that no agreement covers yet."""
    return matching.unmatched_usage(decoded_usage(spark, base_dir), decoded_agreements(spark, base_dir))


def match_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC calendar month: matched and unmatched records and bytes."""
    usage = matching.with_uuid_internal_id(decoded_usage(spark, base_dir))
    joined = matching.match_usage(usage, decoded_agreements(spark, base_dir))
    hit = F.col("agreement_id").isNotNull()
    return (joined.groupBy(F.year("recorded_at").alias("year"), F.month("recorded_at").alias("month"))
            .agg(F.count(F.when(hit, 1)).alias("matched_records"),
                 F.coalesce(F.sum(F.when(hit, F.col("recorded_bytes"))), F.lit(0)).cast("long").alias("matched_bytes"),
                 F.count(F.when(~hit, 1)).alias("unmatched_records"),
                 F.coalesce(F.sum(F.when(~hit, F.col("recorded_bytes"))), F.lit(0)).cast("long").alias("unmatched_bytes")))


def subscriber_agreement_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers with usage no agreement covers: count, bytes, span, any agreement."""
    agreements = decoded_agreements(spark, base_dir)
    gaps = (matching.unmatched_usage(decoded_usage(spark, base_dir), agreements)
            .groupBy("msisdn")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("recorded_bytes").cast("long").alias("bytes"),
                 F.min("recorded_at").alias("first_recorded_at"),
                 F.max("recorded_at").alias("last_recorded_at")))
    known = agreements.select("msisdn").distinct().withColumn("_known", F.lit(True))
    return (gaps.join(known, "msisdn", "left")
            .select("msisdn", "records", "bytes", "first_recorded_at", "last_recorded_at",
                    F.coalesce("_known", F.lit(False)).alias("has_agreement")))


# --- metering ---------------------------------------------------------------

def billing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return metering.assign_billing_periods(match_agreements(spark, base_dir))


def matched_once(spark: SparkSession, base_dir: str) -> tuple[DataFrame, object]:
    """Billing periods of matched usage, and the usage clock, from one matching pass.

    Jobs that need both (alerts and closing) would otherwise decode and
    match the usage once per branch. The as-of match of all decoded usage
    (matched or not) is computed once and checkpointed; periods and clock
    are read from it.
    """
    joined = checkpointed(matching.match_usage(decoded_usage(spark, base_dir), decoded_agreements(spark, base_dir)))
    clock = metering.usage_clock(joined)
    periods = metering.assign_billing_periods(matching.project_matched_records(joined))
    return periods, clock


def assign_billing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matched record's billing period in the agreement's zone."""
    return billing_periods(spark, base_dir).select(
        "msg_partition", "msg_offset", "agreement_id", "period_start", "period_end")


def running_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative bytes of each record within its agreement's billing period."""
    periods, _ = matched_once(spark, base_dir)
    return metering.running_usage(periods).select(
        "msg_partition", "msg_offset", "agreement_id", "period_start", "position", "running_bytes")


def period_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bytes per agreement and billing period, with the latest record's fields."""
    return metering.period_usage(billing_periods(spark, base_dir))


def first_plan_crossing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agreement and period, the first record at which usage reaches the plan."""
    periods, _ = matched_once(spark, base_dir)
    return metering.first_plan_crossing(metering.running_usage(periods))


def filter_plan_reached(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period totals that have reached their plan."""
    return metering.filter_plan_reached(period_usage(spark, base_dir))


def usage_clock(spark: SparkSession, base_dir: str):
    return metering.usage_clock(decoded_usage(spark, base_dir))


def closed_period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final usage of every billing period that has ended."""
    periods, clock = matched_once(spark, base_dir)
    return metering.closed_period_totals(metering.period_usage(periods), clock)


def usage_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan-reached alerts and period-closed totals per agreement and period."""
    periods, clock = matched_once(spark, base_dir)
    return metering.usage_notifications(periods, clock)


def open_period_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agreement, usage so far in its latest open billing period against its plan."""
    periods, clock = matched_once(spark, base_dir)
    return metering.open_period_status(metering.period_usage(periods), clock)


def merge_period_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period totals built as two partial totals (even and odd offsets) and merged."""
    periods, _ = matched_once(spark, base_dir)
    even = metering.period_usage(periods.where(F.col("msg_offset") % 2 == 0))
    odd = metering.period_usage(periods.where(F.col("msg_offset") % 2 == 1))
    return metering.merge_period_usage(even, odd)


def reconcile_ledger_with_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agreement and month: ledger total by stored label against the billing-period total."""
    matched = checkpointed(match_agreements(spark, base_dir))
    stored = (matched.groupBy("agreement_id", "year", "month", "recorded_at", "internal_record_id")
              .agg(F.max_by("recorded_bytes", F.struct("msg_partition", "msg_offset")).alias("recorded_bytes")))
    label = stored.groupBy("agreement_id", "year", "month").agg(F.sum("recorded_bytes").alias("label_bytes"))
    from bytemeter.functions.zoned_time import local_time
    totals = metering.period_usage(metering.assign_billing_periods(matched))
    start_local = local_time("period_start", "billing_period_time_zone")
    period = (totals.groupBy("agreement_id", F.year(start_local).cast("smallint").alias("year"),
                             F.month(start_local).cast("tinyint").alias("month"))
              .agg(F.sum("total_recorded_bytes").alias("period_bytes")))
    joined = label.join(period, ["agreement_id", "year", "month"], "full")
    lb = F.coalesce("label_bytes", F.lit(0)).cast("long")
    pb = F.coalesce("period_bytes", F.lit(0)).cast("long")
    return joined.select("agreement_id", "year", "month", lb.alias("label_bytes"), pb.alias("period_bytes"),
                         (pb - lb).alias("difference"))


def usage_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time progress of each topic partition after each usage message (zero delay).

    The watermark after a message is the latest recorded_at of the valid
    usage messages at or before it in its partition.
    """
    from bytemeter.operators.ordering import with_running_max
    usage = decoded_usage(spark, base_dir).select("msg_partition", "msg_offset", "recorded_at")
    return with_running_max(usage, ["msg_partition"], ["msg_offset"], "recorded_at", "watermark")


def split_late_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched records tagged late when their billing period had closed before they arrived.

    A record is late when its period end is at or before the event time
    already seen on its topic partition (the latest recorded_at of earlier
    valid messages, matched or not). Late records go to the ledger only;
    on-time ones count in notifications.
    """
    from bytemeter.operators.ordering import with_running_max
    usage = checkpointed(decoded_usage(spark, base_dir))
    seen = with_running_max(usage.select("msg_partition", "msg_offset", "recorded_at"), ["msg_partition"],
                            ["msg_offset"], "recorded_at", "seen_before", inclusive=False)
    periods = metering.assign_billing_periods(
        matching.match_agreements(usage, decoded_agreements(spark, base_dir)))
    return (periods.join(seen.select("msg_partition", "msg_offset", "seen_before"),
                         ["msg_partition", "msg_offset"])
            .select("msg_partition", "msg_offset", "agreement_id", "period_start", "period_end",
                    "recorded_at", "recorded_bytes", "seen_before",
                    F.coalesce(F.col("period_end") <= F.col("seen_before"), F.lit(False)).alias("late")))


def fit_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agreement, the smallest plan that it would not have reached in any closed billing period."""
    periods, clock = matched_once(spark, base_dir)
    running = metering.running_usage(periods).where(F.col("period_end") <= clock)
    return metering.fitting_plans(running, decoded_agreements(spark, base_dir))


def later_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid agreements that arrived after the usage and agreements topics were ingested."""
    return decoding.decode_agreement_messages(read_table(spark, base_dir, LATER_AGREEMENT_MESSAGES))


def following(first: DataFrame, later: DataFrame) -> DataFrame:
    """``later`` agreement messages, placed after all of ``first`` where the message order decides."""
    after = first.agg(F.coalesce(F.max("msg_partition") + 1, F.lit(0)).cast("int")).scalar()
    return later.withColumn("msg_partition", F.col("msg_partition") + after)


def superseded_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches that a later, backdated agreement would now take over."""
    first = decoded_agreements(spark, base_dir)
    later = following(first, later_agreements(spark, base_dir))
    stored = matching.match_usage(matching.with_uuid_internal_id(decoded_usage(spark, base_dir)), first)
    stored = (stored.where(F.col("agreement_id").isNotNull()).withColumnRenamed("agreement_id", "stored_agreement_id")
              .drop("billing_period_time_zone", "max_bytes_in_billing_period"))
    revised = matching.match_usage(stored, first.unionByName(later)).where("agreement_id != stored_agreement_id")
    return revised.select("msg_partition", "msg_offset", "stored_agreement_id", F.col("agreement_id").alias("revised_agreement_id"),
                          truncate_to_millis("recorded_at").alias("recorded_at"), "recorded_bytes")


def subscriber_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's share of usage rows and bytes per topic partition, for choosing salt buckets."""
    usage = rows_where(decoding.classify_usage_messages(_usage_envelopes(spark, base_dir)), F.col("reason").isNull(),
                       ["msisdn", "msg_partition", "msg_value", "recorded_bytes"])
    totals = checkpointed(usage.groupBy("msisdn", "msg_partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("msg_value").cast("long")).alias("message_bytes"),
        F.sum("recorded_bytes").alias("recorded_bytes")))

    def share(column: str, name: str):
        whole = totals.agg(F.sum(column)).scalar()
        return F.when(whole != 0, F.col(column).cast("double") / whole).alias(name)
    return totals.select(
        "msisdn", "msg_partition", "records", "message_bytes", "recorded_bytes",
        share("records", "record_share"), share("message_bytes", "message_share"), share("recorded_bytes", "recorded_share"))
