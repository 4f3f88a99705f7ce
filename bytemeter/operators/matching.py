"""Matching usage records to the subscriber agreement in force (as-of join).

Precedence among a subscriber's agreements: latest service start first,
then latest signature, then the earliest message. A record recorded at time
t belongs to the first-ranked agreement whose service start is strictly
before t, so a record exactly at a service start still belongs to the
previous agreement.

Instead of ranking every candidate agreement per record, the agreements are
first turned into validity intervals (start, next distinct start] per
subscriber. Each record then matches at most one interval, and the match
is a single equi-join on the subscriber number with a range condition.
Only the agreements side is windowed; the large usage side is never sorted
by subscriber beyond the join itself. A subscriber that owns a large share
of the usage (a shared gateway) is a skewed join key: adaptive execution
splits its partition, and a validity table small enough is broadcast at
runtime after its real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.functions.billing import label_month, label_time, label_year
from bytemeter.functions.json_fields import is_uuid
from bytemeter.functions.zoned_time import truncate_to_millis


def precedence() -> list:
    """Agreement precedence: latest start, then latest signature, then first message."""
    return [F.col("service_start_at").desc(), F.col("signed_at").desc(),
            F.col("msg_partition").asc(), F.col("msg_offset").asc()]


def rank_agreements(agreements: DataFrame) -> DataFrame:
    """Every agreement message with its 1-based precedence rank within its msisdn."""
    w = Window.partitionBy("msisdn").orderBy(*precedence())
    return agreements.select("msg_partition", "msg_offset", "msisdn", "agreement_id",
                             F.row_number().over(w).cast("int").alias("rank"))


def agreement_validity(agreements: DataFrame) -> DataFrame:
    """The span (valid_after, valid_until] in which each agreement applies.

    Per msisdn and distinct service start only the first-ranked message is
    kept (an aggregate, so a subscriber with many messages is combined map
    side); valid_until is the next later distinct start, null for the latest.
    Zone and cap of the kept message ride along.
    """
    fields = ["agreement_id", "msg_partition", "msg_offset", "signed_at",
              "billing_period_time_zone", "max_bytes_in_billing_period"]
    best = (agreements.groupBy("msisdn", "service_start_at")
            .agg(F.max_by(F.struct(*fields),
                          F.struct(F.col("signed_at"), -F.col("msg_partition"), -F.col("msg_offset")))
                 .alias("a"))
            .select("msisdn", "service_start_at", "a.*"))
    w = Window.partitionBy("msisdn").orderBy("service_start_at")
    return best.select(
        "msisdn", "agreement_id", "msg_partition", "msg_offset",
        F.col("service_start_at").alias("valid_after"),
        F.lead("service_start_at").over(w).alias("valid_until"),
        "billing_period_time_zone", "max_bytes_in_billing_period",
    )


def match_usage(usage: DataFrame, agreements: DataFrame) -> DataFrame:
    """Usage rows with the agreement in force, or null agreement columns when none.

    Usage rows keep all their columns; the agreement adds ``agreement_id``,
    ``billing_period_time_zone`` and ``max_bytes_in_billing_period``. At most
    one output row per usage row.
    """
    validity = agreement_validity(agreements).select(
        F.col("msisdn").alias("_a_msisdn"), "agreement_id",
        "valid_after", "valid_until", "billing_period_time_zone", "max_bytes_in_billing_period")
    t = F.col("recorded_at")
    cond = ((F.col("msisdn") == F.col("_a_msisdn")) & (F.col("valid_after") < t)
            & (F.col("valid_until").isNull() | (t <= F.col("valid_until"))))
    return usage.join(validity, cond, "left").drop("_a_msisdn", "valid_after", "valid_until")


def with_uuid_internal_id(usage: DataFrame) -> DataFrame:
    """Records whose internal id is a UUID; others cannot be stored in the ledger."""
    return usage.where(is_uuid(F.col("internal_id")))


def project_matched_records(matched: DataFrame, id_columns=("msg_partition", "msg_offset")) -> DataFrame:
    """Ledger-ready records from matched usage rows.

    Agreement id, zone and cap come from the agreement; the stored label
    from (recorded_at - 1 s) in the record's own zone; the time is cut to
    milliseconds and the record id lower-cased. Rows whose internal id is not
    a UUID are left out.
    """
    # Zones are slow to look up, so both parts of the label come from one local time.
    return (with_uuid_internal_id(matched.where(F.col("agreement_id").isNotNull()))
            .withColumn("_label_time", label_time("recorded_at", "recorded_zone"))
            .select(*id_columns, "agreement_id",
                    F.year("_label_time").cast("smallint").alias("year"),
                    F.month("_label_time").cast("tinyint").alias("month"),
                    truncate_to_millis("recorded_at").alias("recorded_at"),
                    F.lower("internal_id").alias("internal_record_id"),
                    "recorded_bytes", "billing_period_time_zone", "max_bytes_in_billing_period"))


def match_agreements(usage: DataFrame, agreements: DataFrame,
                     id_columns=("msg_partition", "msg_offset")) -> DataFrame:
    """As-of match of every usage record to its agreement, in ledger-ready form."""
    return project_matched_records(match_usage(with_uuid_internal_id(usage), agreements), id_columns)


def unmatched_usage(usage: DataFrame, agreements: DataFrame) -> DataFrame:
    """Usage records that no agreement covers yet (none, or all start at or after them)."""
    return (match_usage(with_uuid_internal_id(usage), agreements)
            .where(F.col("agreement_id").isNull())
            .select("msg_partition", "msg_offset", "msisdn", "recorded_at", "recorded_bytes"))


def label_billing_month(usage: DataFrame) -> DataFrame:
    """Stored year and month of each usage record; rows of an unknown zone are left out."""
    return (usage.select("msg_partition", "msg_offset",
                         label_year("recorded_at", "recorded_zone").alias("year"),
                         label_month("recorded_at", "recorded_zone").alias("month"))
            .where(F.col("year").isNotNull()))
