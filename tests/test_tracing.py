"""Tracing of delivered usage. All messages, lines and ids are made up for these tests."""

import datetime as dt
import os

from bytemeter.operators import decoding
from bytemeter.plans import tracing, usage_jobs
from bytemeter.schemas import USAGE_LINES
from helpers import agreement_json, envelopes, usage_json, uuid_n

A = uuid_n(0, "a")
AT = "2020-01-05T00:00Z"


def test_every_outcome(spark):
    agreements = decoding.decode_agreement_messages(envelopes(spark, [agreement_json(A, "48", "2019-12-01T00:00Z", "2019-12-31T00:00Z", "UTC", 100)]))
    messages = envelopes(spark, [usage_json(uuid_n(1), AT, "48", 1), usage_json(uuid_n(1), AT, "48", 2), "{broken", None,
                                 usage_json("no-uuid", AT, "48", 3), usage_json(uuid_n(2), AT, "49", 4), usage_json(uuid_n(3), AT, "48", 5)], partition=10)
    lines = spark.createDataFrame([(name, number, line, dt.datetime(2020, 1, 1)) for name, number, line in [
        ("b.csv", 1, f"{uuid_n(3)};{AT};48;6"), ("a.csv", 2, f"{uuid_n(3)};{AT};48;7"), ("a.csv", 3, "broken"), ("tmp_c.csv", 1, f"{uuid_n(4)};{AT};48;8")]], USAGE_LINES)
    found = tracing.trace(tracing.delivered_messages(messages).unionByName(tracing.delivered_lines(lines)), agreements).collect()
    month = dt.datetime(2020, 1, 1)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        ("topic", "10", 0): ("replaced", A, month, 1), ("topic", "10", 1): ("stored", A, month, 2),
        ("topic", "10", 2): ("invalid", None, None, None), ("topic", "10", 3): ("invalid", None, None, None),
        ("topic", "10", 4): ("record", None, None, 3), ("topic", "10", 5): ("waiting", None, None, 4),
        ("topic", "10", 6): ("replaced", A, month, 5), ("file", "a.csv", 2): ("replaced", A, month, 7),
        ("file", "a.csv", 3): ("invalid", None, None, None), ("file", "b.csv", 1): ("stored", A, month, 6),
        ("file", "tmp_c.csv", 1): ("skipped", None, None, None)}
    assert len(found) == 11


def test_outcomes_agree_with_the_jobs(spark, data_dir):
    """All rows are accounted for, and those of the topic end as the jobs for matching and metering say."""
    tables = os.path.join(data_dir, "odd")
    found = tracing.trace_usage_records(spark, tables).collect()
    assert len(found) == sum(spark.read.parquet(os.path.join(tables, f"{name}.parquet")).count() for name in ("usage_messages", "usage_lines"))

    def topic(*outcomes):
        return [(int(r.place), r.position) for r in found if r.source == "topic" and r.outcome in outcomes]

    def places(rows):
        return sorted((r.msg_partition, r.msg_offset) for r in rows.collect())
    assert sorted(topic("stored", "replaced")) == places(usage_jobs.match_agreements(spark, tables))
    assert sorted(topic("waiting")) == places(usage_jobs.unmatched_usage(spark, tables))
    assert sorted(topic("invalid")) == places(usage_jobs.quarantine_usage_messages(spark, tables))
    periods = {(r.msg_partition, r.msg_offset): r.period_start for r in usage_jobs.assign_billing_periods(spark, tables).collect()}
    assert {(int(r.place), r.position): r.period_start for r in found if r.source == "topic" and r.period_start} == periods
