"""Jobs over the stored tables, checked against the plain-Python restatement."""

import datetime as dt
import os

import pytest

import brute_force as B
from bytemeter.plans import usage_jobs

UTC = dt.timezone.utc


def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    usage, usage_bad = B.decode_usage(folder)
    agreements, agreement_bad = B.decode_agreements(folder)
    matched, unmatched = B.match(usage, agreements)
    return dict(folder=folder, usage=usage, usage_bad=usage_bad, agreement_bad=agreement_bad,
                matched=matched, unmatched=unmatched, notes=B.notifications(usage, matched))


def test_decoding_and_quarantine_partition_the_topics(spark, tables):
    f = tables["folder"]
    got = {(r.msg_partition, r.msg_offset) for r in usage_jobs.decode_usage_messages(spark, f).collect()}
    assert got == {(u["p"], u["o"]) for u in tables["usage"]}
    bad = {(r.msg_partition, r.msg_offset): r.reason for r in usage_jobs.quarantine_usage_messages(spark, f).collect()}
    assert bad == tables["usage_bad"]
    bad_a = {(r.msg_partition, r.msg_offset): r.reason
             for r in usage_jobs.quarantine_agreement_messages(spark, f).collect()}
    assert bad_a == tables["agreement_bad"]


def test_match_and_unmatched(spark, tables):
    f = tables["folder"]
    got = {(r.msg_partition, r.msg_offset): (r.agreement_id, r.year, r.month, _utc(r.recorded_at),
                                             r.internal_record_id, r.recorded_bytes, r.billing_period_time_zone,
                                             r.max_bytes_in_billing_period)
           for r in usage_jobs.match_agreements(spark, f).collect()}
    assert got == {(m["p"], m["o"]): (m["aid"], m["year"], m["month"], m["t"], m["rid"], m["b"], m["zone"], m["cap"])
                   for m in tables["matched"]}
    unmatched = {(r.msg_partition, r.msg_offset) for r in usage_jobs.unmatched_usage(spark, f).collect()}
    assert unmatched == {(u["p"], u["o"]) for u in tables["unmatched"]}


def test_usage_notifications(spark, tables):
    got = {(r.agreement_id, _utc(r.period_start), r.type): (r.year, r.month, _utc(r.latest_recorded_at),
                                                            r.latest_internal_record_id, r.total_recorded_bytes,
                                                            r.billing_period_time_zone, r.max_bytes_in_billing_period)
           for r in usage_jobs.usage_notifications(spark, tables["folder"]).collect()}
    assert got == tables["notes"]
    # The closed rows are exactly the closed period totals.
    closed = {(r.agreement_id, _utc(r.period_start)): r.total_recorded_bytes
              for r in usage_jobs.closed_period_totals(spark, tables["folder"]).collect()}
    assert closed == {(k[0], k[1]): v[4] for k, v in tables["notes"].items() if k[2] == "BILLING_PERIOD_CLOSED"}


def test_late_records_are_those_whose_period_closed_before_they_arrived(spark, scratch):
    from helpers import agreement_json, envelopes, usage_json, uuid_n
    from bytemeter.schemas import ENVELOPE

    a = envelopes(spark, [agreement_json(uuid_n(1, "a"), "m", "2019-12-01T00:00Z",
                                         "2020-01-01T00:00+01:00[Europe/Warsaw]")])
    days = ["2020-01-20", "2020-02-02", "2020-02-03", "2020-01-25"]
    u = envelopes(spark, [usage_json(uuid_n(n), f"{d}T12:00+01:00[Europe/Warsaw]", "m", 10)
                          for n, d in enumerate(days)])
    # A second partition whose clock is still in January.
    u2 = envelopes(spark, [usage_json(uuid_n(9), "2020-01-26T12:00+01:00[Europe/Warsaw]", "m", 10)], partition=1)
    a.write.parquet(os.path.join(scratch, "agreement_messages.parquet"))
    u.unionByName(u2).select(*[f.name for f in ENVELOPE.fields]).write.parquet(
        os.path.join(scratch, "usage_messages.parquet"))
    got = {(r.msg_partition, r.msg_offset): r.late for r in usage_jobs.split_late_usage(spark, scratch).collect()}
    assert got == {(0, 0): False, (0, 1): False, (0, 2): False, (0, 3): True, (1, 0): False}
