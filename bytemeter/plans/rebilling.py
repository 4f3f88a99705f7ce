"""Rebilling: what changes once agreements are known that arrived after their usage.

A backdated agreement takes over usage that was stored under another agreement or held
as unmatched. The ledger is corrected in one commit, and each notification that
would have been another is published as a change.

Only subscribers of the late agreements can get other matches. Their usage is matched
anew, with that of subscribers who share an agreement id with them, so the
work follows the late agreements and not the whole ledger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.json_fields import is_uuid
from bytemeter.functions.zoned_time import truncate_to_millis
from bytemeter.operators import decoding, matching, metering
from bytemeter.plans import ledger_jobs, usage_jobs
from bytemeter.schemas import LEDGER_KEY, NOTIFICATION_COLUMNS
from bytemeter.session import checkpointed, join_path
from bytemeter.sources.ledger_table import SETTLED, USAGE_KINDS, LedgerTable
from bytemeter.sources.topics import envelope, publish_batch, published

AGREED = ["agreement_id", "billing_period_time_zone", "max_bytes_in_billing_period"]
NOTE_KEY = ["agreement_id", "period_start", "period_end", "type"]
CHANGE_COLUMNS = [*NOTE_KEY, "change", "old_bytes", "new_bytes"]


def ingested_usage(table: LedgerTable, side_dir: str) -> DataFrame:
    """The valid usage records of all batch ingests into ``table``, matched or not."""
    stages = [join_path(side_dir, f"stage-{c.batch}") for c in table.commits() if c.kind == "ingest"]
    return table.spark.read.parquet(*stages).where("reason is null").select(*decoding.USAGE_COLUMNS)


def rematch(usage: DataFrame, known: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usage with its agreement before (``old``) and after (``new``) the later ones are known.

    Returns the usage of all subscribers that can matter, and the ids of the
    agreements whose usage it holds completely.
    """
    agreements = known.unionByName(usage_jobs.following(known, later))
    ids = checkpointed(agreements.join(later.select("msisdn"), "msisdn", "left_semi").select("agreement_id").distinct())
    subscribers = agreements.join(ids, "agreement_id", "left_semi").select("msisdn").distinct()
    before = matching.match_usage(usage.join(subscribers, "msisdn", "left_semi"), known)
    before = before.select(*decoding.USAGE_COLUMNS, F.struct(*AGREED).alias("old"))
    after = matching.match_usage(before, agreements)
    return checkpointed(after.select(*decoding.USAGE_COLUMNS, "old", F.struct(*AGREED).alias("new"))), ids


def records_of(rematched: DataFrame, side: str) -> DataFrame:
    """Ledger-ready records under the agreements of one side, ``old`` or ``new``."""
    return matching.project_matched_records(rematched.select(*decoding.USAGE_COLUMNS, f"{side}.*"))


def changed_notifications(old: DataFrame, new: DataFrame) -> DataFrame:
    """Notifications that are only in ``new`` ('added'), only in ``old`` ('withdrawn') or have other contents ('changed')."""
    contents = F.struct(*[c for c in NOTIFICATION_COLUMNS if c not in NOTE_KEY])
    both = old.select(*NOTE_KEY, contents.alias("old")).join(new.select(*NOTE_KEY, contents.alias("new")), NOTE_KEY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *NOTE_KEY, change.alias("change"), F.col("old.total_recorded_bytes").alias("old_bytes"),
        F.col("new.total_recorded_bytes").alias("new_bytes"))


def corrected_rows(table: LedgerTable, rematched: DataFrame) -> DataFrame:
    """The right row, or a deletion, for every ledger key that a changed match has left or reached.

    A key goes to the last message that now has it. Without one, what was stored
    there by other means than usage comes back; what was stored so after
    the usage stays in any case.
    """
    changed = rematched.where(~F.col("old").eqNullSafe(F.col("new")))
    keys = checkpointed(records_of(changed, "old").select(*LEDGER_KEY).union(records_of(changed, "new").select(*LEDGER_KEY)).distinct())
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEDGER_KEY]
    asked = keys.select(*[F.col(c).alias(f"_{c}") for c in LEDGER_KEY])

    def candidates(rows: DataFrame, size: Column, deleted: Column, *order: Column) -> DataFrame:
        return rows.select(*LEDGER_KEY, F.struct(size.cast("long").alias("recorded_bytes"), deleted.alias("deleted")).alias("row"),
                           F.struct(*[o.cast("long").alias(f"o{i}") for i, o in enumerate(order)]).alias("order"))
    zero, last_usage = F.lit(0), max(c.version for c in table.commits() if c.kind in USAGE_KINDS)
    rank = F.col("_order.version")
    settled = table.stored_rows().where(rank % SETTLED == 0).join(asked, same, "left_semi")
    usage = records_of(rematched, "new").join(asked, same, "left_semi")
    found = (candidates(keys, F.lit(None), F.lit(True), F.lit(-1), zero, zero, zero)
             .union(candidates(settled, F.col("recorded_bytes"), F.col("_deleted"), F.when(rank > last_usage * SETTLED, 2).otherwise(0),
                               rank, F.col("_order.a"), F.col("_order.b")))
             .union(candidates(usage, F.col("recorded_bytes"), F.lit(False), F.lit(1), F.col("msg_partition"), F.col("msg_offset"), zero)))
    return found.groupBy(*LEDGER_KEY).agg(F.max_by("row", "order").alias("row")).select(*LEDGER_KEY, "row.*")


def rebill(table: LedgerTable, known: DataFrame, later: DataFrame, side_dir: str, topic: str, batch: str) -> DataFrame:
    """Correct the ledger for ``later`` agreements and publish the changed notifications to ``topic``.

    ``known`` are the agreements that the ledger and the notifications rest on so far,
    and ``side_dir`` is the folder that the ingests used. Corrections of single
    records stay in force. A batch that is run again changes and publishes
    nothing; one that stopped halfway is completed. Returns the published changes.
    """
    spark = table.spark
    done = next((c for c in table.commits() if c.batch == batch), None)
    attempt = done.attempt if done else uuid.uuid4().hex
    changes = join_path(side_dir, f"rebilling-{attempt}")
    if not done:
        usage = ingested_usage(table, side_dir)
        rematched, ids = rematch(usage, known, later)
        clock = metering.usage_clock(usage)
        old, new = (metering.usage_notifications(metering.assign_billing_periods(
            records_of(rematched, side).join(ids, "agreement_id", "left_semi")), clock) for side in ("old", "new"))
        changed_notifications(old, new).write.parquet(changes)
        matched = rematched.where(F.col("new.agreement_id").isNotNull() & is_uuid(F.col("internal_id"))).select("msg_partition", "msg_offset")
        (ledger_jobs.pending_usage(table, side_dir).join(matched, ["msg_partition", "msg_offset"], "left_anti")
         .select(*decoding.USAGE_COLUMNS).write.parquet(join_path(side_dir, "pending", f"batch={attempt}")))
        # The ledger commit comes last: with it, the records that now match are no longer pending.
        table.append(corrected_rows(table, rematched), batch=batch, deleted=F.col("deleted"), kind="release", attempt=attempt)
    value = F.to_json(F.struct(
        F.col("agreement_id").alias("agreementId"), F.col("period_start").alias("periodStart"), F.col("period_end").alias("periodEnd"),
        "type", "change", F.col("old_bytes").alias("oldBytes"), F.col("new_bytes").alias("newBytes")))
    messages = spark.read.parquet(changes).select(*CHANGE_COLUMNS, *envelope(F.col("agreement_id"), value, truncate_to_millis("period_end"))[2:])
    publish_batch(spark, messages, topic, batch)
    return published(spark, topic).select(*CHANGE_COLUMNS)


def rebill_backdated_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications that were missing, wrong or not due, now that the late agreements are known."""
    table, side_dir = ledger_jobs.ingested_ledger(spark, base_dir)
    return rebill(table, usage_jobs.decoded_agreements(spark, base_dir), usage_jobs.later_agreements(spark, base_dir),
                  side_dir, join_path(side_dir, "changes"), "later-agreements")
