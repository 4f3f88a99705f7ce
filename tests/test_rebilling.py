"""Rebilling for late agreements. All records, agreements and ids are made up for these tests."""

import os
from bytemeter.plans import ledger_jobs, rebilling, usage_jobs
from bytemeter.plans.ledger_jobs import  pending_usage
from helpers import  utc, uuid_n

OLD, NEW, OTHER = (uuid_n(i, "a") for i in range(3))


def test_rebilling_ends_where_complete_agreements_start(spark, data_dir, scratch):
    """The corrected ledger and the notifications equal those of a run that knew all agreements from the start."""
    tables = os.path.join(data_dir, "odd")
    table, side_dir = ledger_jobs.ingested_ledger(spark, tables)
    known, later = usage_jobs.decoded_agreements(spark, tables), usage_jobs.later_agreements(spark, tables)
    changes = rebilling.rebill(table, known, later, side_dir, os.path.join(scratch, "changes"), "r").collect()

    everything = known.unionByName(usage_jobs.following(known, later))
    usage, clock = usage_jobs.decoded_usage(spark, tables), usage_jobs.usage_clock(spark, tables)
    sides = []
    for agreements in (known, everything):
        records = rebilling.matching.match_agreements(usage, agreements)
        notes = rebilling.metering.usage_notifications(rebilling.metering.assign_billing_periods(records), clock)
        sides.append({(r.agreement_id, r.period_start, r.period_end, r["type"]): r for r in notes.collect()})
    old, new = sides
    want = {k: (old.get(k) and old[k].total_recorded_bytes, new.get(k) and new[k].total_recorded_bytes)
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r)[:4]: (r.old_bytes, r.new_bytes) for r in changes} == want and want and len(changes) == len(want)

    fresh = ledger_jobs.snapshot_table(spark, tables, "fresh")
    fresh.append(records, batch="all", order_a=records.msg_partition, order_b=records.msg_offset, kind="ingest")
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, fresh.read().collect()), key=str)
