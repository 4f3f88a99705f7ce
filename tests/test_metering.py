import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bytemeter.operators import matching, metering
from helpers import utc
from test_matching import agreements, uid, usage

GOLDEN_ID = "0b12c601-9287-3f5c-a78c-df508fe0f889"
CROSSING_ID = "523d8cc7-e611-3508-90bc-fab260b2973e"
CLOSING_ID = "b58a3008-23a9-384c-b4e6-2cc837d1ef07"
CAP = 5368709120


def golden_inputs(spark):
    """One Warsaw agreement and 31 daily records at local midnight, 2 Jan to 1 Feb 2020."""
    a = agreements(spark, [(0, 0, GOLDEN_ID, "48000000001", utc(2019, 12, 19, 23), utc(2019, 12, 31, 23),
                            "Europe/Warsaw", CAP)])
    rows = []
    for n in range(1, 32):
        t = utc(2019, 12, 31, 23) + dt.timedelta(days=n)
        b, rid = 550000000, uid(n)
        if n == 10:
            b, rid = 747948758, CROSSING_ID
        elif 11 <= n <= 29:
            b = 400000000
        elif n == 30:
            b, rid = 262045603, CLOSING_ID
        elif n == 31:
            b = 100000000
        rows.append((0, n, rid, t, "Europe/Warsaw", "48000000001", b, rid))
    return usage(spark, rows), a


def notifications(u, a, chunk_seconds=600):
    periods = metering.assign_billing_periods(matching.match_agreements(u, a))
    return metering.usage_notifications(periods, metering.usage_clock(u), chunk_seconds=chunk_seconds)


@pytest.mark.parametrize("chunk_seconds", [600, 3600 * 24 * 3])
def test_golden_run_gives_the_published_messages(spark, chunk_seconds):
    u, a = golden_inputs(spark)
    got = {r.type: r for r in notifications(u, a, chunk_seconds).collect()}
    assert set(got) == {"DATA_PLAN_EXCEEDED", "BILLING_PERIOD_CLOSED"}
    ex, cl = got["DATA_PLAN_EXCEEDED"], got["BILLING_PERIOD_CLOSED"]
    assert (ex.year, ex.month, ex.latest_internal_record_id, ex.total_recorded_bytes) == (2020, 1, CROSSING_ID, 5697948758)
    assert ex.latest_recorded_at == dt.datetime(2020, 1, 10, 23)
    assert (cl.year, cl.month, cl.latest_internal_record_id, cl.total_recorded_bytes) == (2020, 1, CLOSING_ID, 13559994361)
    assert cl.latest_recorded_at == dt.datetime(2020, 1, 30, 23)


def _one_agreement(spark, cap=100, start=utc(2020, 1, 1)):
    return agreements(spark, [(0, 0, "a", "m", utc(2019, 12, 1), start, "Europe/Warsaw", cap)])


def _records(spark, items):
    return usage(spark, [(0, i, uid(i), t, "Europe/Warsaw", m, b, uid(i)) for i, (t, m, b) in enumerate(items)])


def test_plan_test_is_at_or_over_and_fires_once(spark):
    u = _records(spark, [(utc(2020, 1, 5), "m", 60), (utc(2020, 1, 6), "m", 40), (utc(2020, 1, 7), "m", 10),
                         (utc(2020, 2, 10), "m", 1)])
    got = {(r.period_start.month, r.type): r.total_recorded_bytes
           for r in notifications(u, _one_agreement(spark)).collect()}
    assert got == {(12, "DATA_PLAN_EXCEEDED"): 100, (12, "BILLING_PERIOD_CLOSED"): 110}


def test_falling_sums_keep_the_first_crossing(spark):
    u = _records(spark, [(utc(2020, 1, 5), "m", 100), (utc(2020, 1, 6), "m", -50), (utc(2020, 1, 7), "m", 60)])
    got = [(r.type, r.total_recorded_bytes, r.latest_internal_record_id)
           for r in notifications(u, _one_agreement(spark)).collect()]
    assert got == [("DATA_PLAN_EXCEEDED", 100, uid(0))]


def test_a_record_at_the_end_closes_any_open_period_even_unmatched(spark):
    # The last record sits 1 ms before February in Warsaw: January stays open.
    u = _records(spark, [(utc(2020, 1, 5), "m", 1), (utc(2020, 1, 31, 22, 59, 59, 999000), "m", 1)])
    assert notifications(u, _one_agreement(spark)).count() == 0
    # An unmatched subscriber's record at 1 Feb 00:00 Warsaw closes it.
    u2 = _records(spark, [(utc(2020, 1, 5), "m", 1), (utc(2020, 1, 31, 23), "nobody", 1)])
    assert [r.type for r in notifications(u2, _one_agreement(spark)).collect()] == ["BILLING_PERIOD_CLOSED"]


def test_totals_are_per_agreement_id(spark):
    a = agreements(spark, [(0, 0, "a", "m", utc(2019, 12, 1), utc(2020, 1, 1), "UTC", 100),
                           (0, 1, "b", "m", utc(2019, 12, 1), utc(2020, 1, 10), "UTC", 100)])
    u = _records(spark, [(utc(2020, 1, 5), "m", 60), (utc(2020, 1, 15), "m", 60), (utc(2020, 3, 1), "x", 0)])
    got = sorted((r.agreement_id, r.type, r.total_recorded_bytes) for r in notifications(u, a).collect())
    assert got == [("a", "BILLING_PERIOD_CLOSED", 60), ("b", "BILLING_PERIOD_CLOSED", 60)]


def test_a_replayed_record_counts_twice(spark):
    rows = [(0, 0, uid(1), utc(2020, 1, 5), "UTC", "m", 60, uid(1)), (0, 1, uid(1), utc(2020, 1, 5), "UTC", "m", 60, uid(1))]
    got = [(r.type, r.total_recorded_bytes) for r in notifications(usage(spark, rows), _one_agreement(spark)).collect()]
    assert got == [("DATA_PLAN_EXCEEDED", 120)]


def test_chunked_running_sums_equal_brute_force(spark):
    rng = random.Random(3)
    a = agreements(spark, [(0, 0, "a", "m", utc(2019, 12, 1), utc(2019, 12, 1), "Europe/Warsaw", 10 ** 9),
                           (0, 1, "b", "n", utc(2019, 12, 1), utc(2019, 12, 1), "America/New_York", 5000)])
    rows = []
    for i in range(400):
        t = utc(2020, 1, 1) + dt.timedelta(minutes=rng.randrange(60 * 24 * 70))
        rows.append((i % 3, i, uid(rng.randrange(50)), t, "UTC", rng.choice(["m", "n"]), rng.randrange(-50, 200), None))
    rows = [r[:7] + (r[2],) for r in rows]
    periods = metering.assign_billing_periods(matching.match_agreements(usage(spark, rows), a))
    got = {(r.msg_partition, r.msg_offset): (r.position, r.running_bytes)
           for r in metering.running_usage(periods, chunk_seconds=3600).collect()}
    expected = {}
    groups = {}
    for r in periods.collect():
        groups.setdefault((r.agreement_id, r.period_start), []).append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: (r.recorded_at, r.internal_record_id, r.msg_partition, r.msg_offset))
        total = 0
        for pos, r in enumerate(rs, 1):
            total += r.recorded_bytes
            expected[(r.msg_partition, r.msg_offset)] = (pos, total)
    assert got == expected


def test_merging_partial_totals_equals_the_whole(spark):
    u, a = golden_inputs(spark)
    periods = metering.assign_billing_periods(matching.match_agreements(u, a))
    even = metering.period_usage(periods.where(F.col("msg_offset") % 2 == 0))
    odd = metering.period_usage(periods.where(F.col("msg_offset") % 2 == 1))
    merged = sorted(metering.merge_period_usage(even, odd).collect())
    whole = sorted(metering.period_usage(periods).collect())
    assert merged == whole


def test_totals_in_arrival_order(spark):
    # Made-up records: the third to arrive was recorded first, one has negative bytes, and two zones end the same start apart.
    rows = [("a", 0, 0, 5, 60, 100), ("a", 1, 1, 6, -20, 100), ("a", 0, 1, 4, 55, 100), ("a", 0, 2, 7, 10, 100), ("b", 0, 3, 5, 9, 10)]
    periods = spark.createDataFrame([(i, p, o, dt.datetime(2020, 1, d), f"r{d}", b, cap) for i, p, o, d, b, cap in rows],
                                    "agreement_id string, msg_partition int, msg_offset long, recorded_at timestamp, internal_record_id string, "
                                    "recorded_bytes long, max_bytes_in_billing_period long").selectExpr(
        "*", "timestamp '2020-01-01' period_start", "timestamp '2020-02-01' period_end", "2020S year", "1Y month", "'UTC' billing_period_time_zone")
    for end, closed in ((dt.datetime(2020, 2, 1), {("a", 105, "r7"), ("b", 9, "r5")}), (dt.datetime(2020, 1, 31), set())):
        notes = metering.arrival_notifications(periods, F.lit(end), chunk_rows=2).collect()
        assert {(r.agreement_id, r.total_recorded_bytes, r.latest_internal_record_id) for r in notes if r.type == "BILLING_PERIOD_CLOSED"} == closed
        assert [(r.agreement_id, r.total_recorded_bytes, r.latest_internal_record_id) for r in notes if r.type == "DATA_PLAN_EXCEEDED"] == [("a", 115, "r4")]


def test_fitting_plans(spark):
    running = spark.createDataFrame([("a", 1, 1, 50), ("a", 1, 1, 20), ("a", 2, 2, 10), ("b", 1, 1, 100), ("c", 1, 1, 0)],
                                    "agreement_id string, period_start int, period_end int, running_bytes long")
    agreements = spark.createDataFrame([("a", 0, 0, 50), ("a", 0, 1, 100), ("b", 0, 2, 10), ("c", 1, 0, 0)],
                                       "agreement_id string, msg_partition int, msg_offset long, max_bytes_in_billing_period long")
    got = {tuple(r) for r in metering.fitting_plans(running, agreements).collect()}
    assert got == {("a", 2, 50, 100, 100), ("b", 1, 100, 10, None), ("c", 1, 0, 0, 10)}


def test_only_periods_that_can_reach_their_plan_are_put_in_order(spark, monkeypatch):
    # Made-up usage: "b" reaches its plan of 100 and falls below it again, "a" stays far below.
    rows = [(0, n, agreement, 2020, 1, dt.datetime(2020, 1, n + 1), f"r{n}", size, "UTC", 100)
            for n, (agreement, size) in enumerate([("a", 50), ("b", 60), ("a", 40), ("b", 50), ("b", -90), ("a", -10)])]
    periods = metering.assign_billing_periods(spark.createDataFrame(
        rows, "msg_partition int, msg_offset long, agreement_id string, year int, month int, recorded_at timestamp, internal_record_id string, "
              "recorded_bytes long, billing_period_time_zone string, max_bytes_in_billing_period long"))
    ordered, running_usage = [], metering.running_usage
    monkeypatch.setattr(metering, "running_usage", lambda rows, *args: ordered.append(rows) or running_usage(rows, *args))
    notes = metering.usage_notifications(periods, F.lit(dt.datetime(2020, 2, 1))).collect()
    assert sorted((r.type, r.agreement_id, r.total_recorded_bytes) for r in notes) == [
        ("BILLING_PERIOD_CLOSED", "a", 80), ("BILLING_PERIOD_CLOSED", "b", 20), ("DATA_PLAN_EXCEEDED", "b", 110)]
    assert {r.agreement_id for r in ordered[0].collect()} == {"b"}
