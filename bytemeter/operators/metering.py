"""Billing-period totals, running usage, plan alerts and period closing.

Rows are matched, ledger-ready records (see ``matching.match_agreements``)
that carry the agreement's zone and cap. Within an agreement's billing
period rows are ordered by (recorded_at, internal_record_id) and then by
their identity columns (topic partition and offset, or file and line), so
the order is total and the result does not depend on partitioning.

Scale: one agreement may own a large share of all rows (a shared gateway).
Totals and "last row" fields are plain aggregates and are combined map side.
Running sums need order, so a billing period is cut into fixed time chunks:
per-chunk totals are aggregated (map side), a prefix over the chunks of a
period runs on the small chunk table, and the running sum within a chunk
runs in a window partitioned by (agreement, period, chunk). No task ever
holds more than one chunk of one agreement. Plan alerts put only those periods
in order whose usage can have reached the plan at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.billing import month_start, next_month
from bytemeter.functions.zoned_time import is_region_zone
from bytemeter.operators.ordering import with_group_positions
from bytemeter.schemas import (
    BILLING_PERIOD_CLOSED,
    DATA_PLAN_EXCEEDED,
    NOTIFICATION_COLUMNS,
    PERIOD_TOTAL_COLUMNS,
)

DEFAULT_ID_COLUMNS = ("msg_partition", "msg_offset")
# Width of the time chunks that running sums are split into.
DEFAULT_CHUNK_SECONDS = 600
GROUP = ["agreement_id", "period_start"]
ARRIVALS_PER_CHUNK = 100_000    # messages of each topic partition that are ordered together


def assign_billing_periods(matched: DataFrame) -> DataFrame:
    """Adds the billing period [period_start, period_end) of each matched record.

    The period is the calendar month holding recorded_at in the agreement's
    billing zone. Rows whose billing zone is not a known region id are left out.
    """
    zone = F.col("billing_period_time_zone")
    # The local month is worked out once for both ends. It is null in an unknown zone, and so are they.
    return (matched.where(is_region_zone(zone))
            .withColumn("_month", month_start("recorded_at", zone))
            .withColumns({"period_start": F.to_utc_timestamp("_month", zone),
                          "period_end": F.to_utc_timestamp(next_month("_month"), zone)})
            .drop("_month"))


def _order_struct(id_columns) -> list[Column]:
    return [F.col("recorded_at"), F.col("internal_record_id"), *[F.col(c) for c in id_columns]]


def _last_row(id_columns) -> Column:
    """Struct whose maximum is the last row in order, carrying the reported fields."""
    return F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(_order_struct(id_columns))],
        "period_end", "year", "month", "billing_period_time_zone", "max_bytes_in_billing_period",
    )


def _period_total_columns(last: str, total: Column, records: Column) -> list[Column]:
    return [
        "agreement_id", "period_start", F.col(f"{last}.period_end").alias("period_end"),
        F.col(f"{last}.year").alias("year"), F.col(f"{last}.month").alias("month"),
        F.col(f"{last}._o0").alias("latest_recorded_at"),
        F.col(f"{last}._o1").alias("latest_internal_record_id"),
        total.cast("long").alias("total_recorded_bytes"),
        F.col(f"{last}.billing_period_time_zone").alias("billing_period_time_zone"),
        F.col(f"{last}.max_bytes_in_billing_period").alias("max_bytes_in_billing_period"),
        records.cast("long").alias("records"),
    ]


def period_usage(periods: DataFrame, id_columns=DEFAULT_ID_COLUMNS) -> DataFrame:
    """Per agreement and billing period: summed bytes, record count, last row's fields."""
    return (periods.groupBy(*GROUP)
            .agg(F.sum("recorded_bytes").alias("_total"), F.count(F.lit(1)).alias("_records"),
                 F.max(_last_row(id_columns)).alias("_last"))
            .select(*_period_total_columns("_last", F.col("_total"), F.col("_records"))))


def _chunk(chunk_seconds: int) -> Column:
    return F.floor(F.unix_millis("recorded_at") / F.lit(chunk_seconds * 1000))


def running_usage(periods: DataFrame, id_columns=DEFAULT_ID_COLUMNS,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every row with its 1-based position and cumulative bytes in its period.

    Returns the input columns plus ``position`` and ``running_bytes``.
    """
    return with_group_positions(periods, GROUP, _order_struct(id_columns), _chunk(chunk_seconds),
                                sum_column="recorded_bytes", running="running_bytes")


def first_plan_crossing(running: DataFrame) -> DataFrame:
    """Per agreement and period, the first row whose running sum reaches its cap.

    'Reaches' is ``>=``; sums may fall with negative bytes, so the first
    qualifying position is taken, not the first after a monotone climb.
    """
    crossing = F.struct(
        F.col("position"), "period_end", "year", "month", "recorded_at", "internal_record_id",
        "running_bytes", "billing_period_time_zone", "max_bytes_in_billing_period")
    return (running.where(F.col("running_bytes") >= F.col("max_bytes_in_billing_period"))
            .groupBy(*GROUP).agg(F.min(crossing).alias("_c"))
            .select("agreement_id", "period_start", F.col("_c.period_end").alias("period_end"),
                    F.col("_c.year").alias("year"), F.col("_c.month").alias("month"),
                    F.col("_c.recorded_at").alias("latest_recorded_at"),
                    F.col("_c.internal_record_id").alias("latest_internal_record_id"),
                    F.col("_c.running_bytes").alias("total_recorded_bytes"),
                    F.col("_c.billing_period_time_zone").alias("billing_period_time_zone"),
                    F.col("_c.max_bytes_in_billing_period").alias("max_bytes_in_billing_period")))


def filter_plan_reached(totals: DataFrame) -> DataFrame:
    """Period totals at or over their plan."""
    return totals.where(F.col("total_recorded_bytes") >= F.col("max_bytes_in_billing_period"))


def usage_clock(usage: DataFrame) -> Column:
    """Event-time progress: the latest recorded_at of all decoded usage, matched or not.

    A scalar subquery, so it is computed once and compared per row.
    """
    return usage.agg(F.max("recorded_at")).scalar()


def closed_period_totals(totals: DataFrame, clock: Column) -> DataFrame:
    """Period totals whose period has ended by the usage clock (end <= clock)."""
    return totals.where(F.col("period_end") <= clock)


def open_period_totals(totals: DataFrame, clock: Column) -> DataFrame:
    return totals.where(~F.coalesce(F.col("period_end") <= clock, F.lit(False)))


def usage_notifications(periods: DataFrame, clock: Column, id_columns=DEFAULT_ID_COLUMNS,
                        chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Plan-reached alerts and period-closed totals as one feed.

    A period yields zero, one or two rows: one DATA_PLAN_EXCEEDED row at the
    first crossing, carrying the running sum there, and one
    BILLING_PERIOD_CLOSED row with the full total once the period has ended.
    """
    # One table of parts serves both outputs.
    parts = usage_parts(periods, id_columns)
    alerts = crossings_after(periods, parts, id_columns, chunk_seconds).withColumn("type", F.lit(DATA_PLAN_EXCEEDED))
    closed = closed_period_totals(totals_of_parts(parts), clock).withColumn("type", F.lit(BILLING_PERIOD_CLOSED))
    return alerts.select(*NOTIFICATION_COLUMNS).unionByName(closed.select(*NOTIFICATION_COLUMNS))


def usage_parts(periods: DataFrame, id_columns=DEFAULT_ID_COLUMNS) -> DataFrame:
    """One part for each billing period: its rows, bytes and last row.

    ``_before`` are bytes counted before these rows, ``_rise`` the most that they can
    add on the way (bytes can be negative) and ``_plan`` is their smallest cap.
    """
    rise = F.greatest("recorded_bytes", F.lit(0)).cast("decimal(28,0)")    # may go beyond BIGINT where the sum does not
    return (periods.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("_chunk_rows"), F.sum("recorded_bytes").alias("_chunk_sum"),
                 F.max(_last_row(id_columns)).alias("_chunk_last"), F.lit(0).cast("long").alias("_before"),
                 F.sum(rise).alias("_rise"), F.min("max_bytes_in_billing_period").alias("_plan")))


def merge_parts(parts: DataFrame, earlier: DataFrame) -> DataFrame:
    """``parts`` continued from those of ``earlier`` usage, again one part for each billing period."""
    before = earlier.select(*GROUP, "_chunk_rows", "_chunk_sum", "_chunk_last", F.col("_chunk_sum").alias("_before"))
    return (parts.unionByName(before, allowMissingColumns=True).groupBy(*GROUP)
            .agg(*[F.sum(c).alias(c) for c in ("_chunk_rows", "_chunk_sum", "_before", "_rise")],
                 F.max("_chunk_last").alias("_chunk_last"), F.min("_plan").alias("_plan")))


def totals_of_parts(parts: DataFrame) -> DataFrame:
    """Period totals from parts, as ``period_usage`` gives them from rows."""
    return parts.select(*_period_total_columns("_chunk_last", F.col("_chunk_sum"), F.col("_chunk_rows")))


def crossings_after(periods: DataFrame, parts: DataFrame, id_columns=DEFAULT_ID_COLUMNS,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """First plan crossings among the rows of ``periods``, given their parts.

    Most periods stay below their plan even if only their positive bytes are added up.
    Their rows need no order.
    """
    near = parts.where(F.col("_before") + F.col("_rise") >= F.col("_plan")).select(*GROUP, "_before")
    running = running_usage(periods.join(near, GROUP), id_columns, chunk_seconds)
    return first_plan_crossing(running.withColumn("running_bytes", F.col("_before") + F.col("running_bytes")))


def merge_period_usage(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial period totals of the same periods.

    Sums and counts add up; the other fields come from the side whose latest
    record is later, ``b`` on ties; a period on one side only passes through.
    """
    tagged = a.withColumn("_side", F.lit(0)).unionByName(b.withColumn("_side", F.lit(1)))
    carried = F.struct(
        F.col("latest_recorded_at").alias("_t"), F.col("_side"), "period_end", "year", "month",
        "latest_internal_record_id", "billing_period_time_zone", "max_bytes_in_billing_period")
    return (tagged.groupBy(*GROUP)
            .agg(F.sum("total_recorded_bytes").alias("_total"), F.sum("records").alias("_records"),
                 F.max(carried).alias("_w"))
            .select("agreement_id", "period_start", F.col("_w.period_end").alias("period_end"),
                    F.col("_w.year").alias("year"), F.col("_w.month").alias("month"),
                    F.col("_w._t").alias("latest_recorded_at"),
                    F.col("_w.latest_internal_record_id").alias("latest_internal_record_id"),
                    F.col("_total").cast("long").alias("total_recorded_bytes"),
                    F.col("_w.billing_period_time_zone").alias("billing_period_time_zone"),
                    F.col("_w.max_bytes_in_billing_period").alias("max_bytes_in_billing_period"),
                    F.col("_records").cast("long").alias("records"))
            .select(*PERIOD_TOTAL_COLUMNS))


def open_period_status(totals: DataFrame, clock: Column) -> DataFrame:
    """Per agreement, its latest billing period that has not closed, against the plan."""
    open_ = open_period_totals(totals, clock)
    latest = (open_.groupBy("agreement_id")
              .agg(F.max(F.struct("period_start", "period_end", "total_recorded_bytes",
                                  "max_bytes_in_billing_period")).alias("_p")))
    total, cap = F.col("_p.total_recorded_bytes"), F.col("_p.max_bytes_in_billing_period")
    return latest.select(
        "agreement_id", F.col("_p.period_start").alias("period_start"),
        F.col("_p.period_end").alias("period_end"), total.alias("total_recorded_bytes"),
        cap.alias("max_bytes_in_billing_period"),
        F.when(cap != 0, total.cast("double") / cap.cast("double")).alias("used_fraction"),
        (total >= cap).alias("reached"))


def arrival_notifications(periods: DataFrame, clock: Column, id_columns=("msg_offset", "msg_partition"),
                          chunk_rows: int = ARRIVALS_PER_CHUNK) -> DataFrame:
    """Notifications as a service sends them that adds up usage in the order it arrives.

    ``id_columns`` give that order, a number first. The plan is reached at the first
    arrival whose running total reaches its cap. The closing total names the record
    that arrived last, even if another was recorded later. Periods that start alike
    but end apart are told apart.
    """
    group = [*GROUP, "period_end"]
    running = with_group_positions(periods, group, [F.col(c) for c in id_columns], F.floor(F.col(id_columns[0]) / chunk_rows),
                                   sum_column="recorded_bytes", running="running_bytes")
    row = F.struct("position", "year", "month", F.col("recorded_at").alias("latest_recorded_at"),
                   F.col("internal_record_id").alias("latest_internal_record_id"), F.col("running_bytes").alias("total_recorded_bytes"),
                   "billing_period_time_zone", "max_bytes_in_billing_period")
    reached = F.min(F.when(F.col("running_bytes") >= F.col("max_bytes_in_billing_period"), row))
    found = running.groupBy(*group).agg(reached.alias("reached"), F.max(row).alias("last"))
    notes = F.array(F.struct(F.lit(DATA_PLAN_EXCEEDED).alias("type"), F.col("reached").alias("row")),
                    F.struct(F.lit(BILLING_PERIOD_CLOSED).alias("type"), F.when(F.col("period_end") <= clock, F.col("last")).alias("row")))
    return (found.select(*group, F.explode(notes).alias("note")).select(*group, "note.type", "note.row.*")
            .where("position is not null").select(*NOTIFICATION_COLUMNS))


def fitting_plans(running: DataFrame, agreements: DataFrame) -> DataFrame:
    """Per agreement, the smallest plan on offer that its usage would never have reached.

    ``running`` has the running totals of the periods to judge by. Bytes can be
    negative, so a total on the way can be higher than any final one. Plans on offer
    are the caps of ``agreements``, a price list that is kept in one row.
    """
    offered = agreements.agg(F.array_sort(F.collect_set("max_bytes_in_billing_period"))).scalar()
    current = agreements.groupBy("agreement_id").agg(
        F.max_by("max_bytes_in_billing_period", F.struct("msg_partition", "msg_offset")).alias("current_plan"))
    periods = running.groupBy("agreement_id", "period_start", "period_end").agg(F.max("running_bytes").alias("peak"))
    peaks = periods.groupBy("agreement_id").agg(F.count(F.lit(1)).alias("closed_periods"), F.max("peak").alias("peak_bytes"))
    return (peaks.join(current, "agreement_id").withColumn("_offered", offered)
            .select("agreement_id", "closed_periods", "peak_bytes", "current_plan",
                    F.get(F.filter("_offered", lambda plan: plan > F.col("peak_bytes")), 0).alias("fitting_plan")))
