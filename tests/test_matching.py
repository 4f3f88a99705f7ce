import random

from bytemeter.operators import matching
from helpers import utc

AGREEMENT_SCHEMA = ("msg_partition int, msg_offset long, agreement_id string, msisdn string, signed_at timestamp, "
                    "service_start_at timestamp, billing_period_time_zone string, max_bytes_in_billing_period long")
USAGE_SCHEMA = ("msg_partition int, msg_offset long, external_id string, recorded_at timestamp, "
                "recorded_zone string, msisdn string, recorded_bytes long, internal_id string")
A_ID = "ca9681a2-d5fd-47bc-91bc-34ca6d26b6c5"


def uid(n):
    return f"00000000-0000-4000-8000-{n:012d}"


def agreements(spark, rows):
    return spark.createDataFrame(rows, AGREEMENT_SCHEMA)


def usage(spark, rows):
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def test_record_after_agreement_start_matches_and_record_before_waits(spark):
    a = agreements(spark, [(0, 0, A_ID, "IRRELEVANT", utc(2019, 12, 22, 16, 33, 53), utc(2019, 12, 31, 23),
                            "IRRELEVANT", 4124)])
    u = usage(spark, [(0, 0, uid(1), utc(2020, 1, 1, 6), "Europe/Warsaw", "IRRELEVANT", 4124, uid(1)),
                      (0, 1, uid(2), utc(2019, 12, 31, 23), "Europe/Warsaw", "IRRELEVANT", 1, uid(2))])
    got = matching.match_agreements(u, a).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.agreement_id, r.year, r.month, r.recorded_bytes, r.max_bytes_in_billing_period,
            r.billing_period_time_zone) == (A_ID, 2020, 1, 4124, 4124, "IRRELEVANT")
    # The record exactly at the service start is not covered.
    assert [r.msg_offset for r in matching.unmatched_usage(u, a).collect()] == [1]


def test_precedence_start_then_signature_then_first_message(spark):
    a = agreements(spark, [
        (0, 0, "a", "m", utc(2019, 12, 10), utc(2020, 1, 1), "UTC", 1),
        (0, 1, "b", "m", utc(2019, 12, 20), utc(2020, 1, 1), "UTC", 2),   # same start, signed later: wins
        (0, 2, "c", "m", utc(2020, 1, 10), utc(2020, 1, 15), "UTC", 3),
        (1, 0, "d", "m", utc(2020, 1, 10), utc(2020, 1, 15), "UTC", 4),   # full tie, later message: loses
    ])
    u = usage(spark, [(0, 0, uid(1), utc(2020, 1, 15), "UTC", "m", 1, uid(1)),
                      (0, 1, uid(2), utc(2020, 1, 15, 0, 0, 1), "UTC", "m", 1, uid(2)),
                      (0, 2, uid(3), utc(2020, 1, 2), "UTC", "other", 1, uid(3))])
    got = {r.msg_offset: r.agreement_id for r in matching.match_agreements(u, a).collect()}
    assert got == {0: "b", 1: "c"}
    ranks = {(r.msg_partition, r.msg_offset): r.rank for r in matching.rank_agreements(a).collect()}
    assert ranks == {(0, 2): 1, (1, 0): 2, (0, 1): 3, (0, 0): 4}


def test_non_uuid_internal_ids_are_left_out_of_both_sides(spark):
    a = agreements(spark, [(0, 0, "a", "m", utc(2019, 12, 10), utc(2020, 1, 1), "UTC", 1)])
    u = usage(spark, [(0, 0, "x", utc(2020, 1, 2), "UTC", "m", 1, "not-a-uuid"),
                      (0, 1, "y", utc(2019, 1, 2), "UTC", "m", 1, "bad")])
    assert matching.match_agreements(u, a).count() == 0
    assert matching.unmatched_usage(u, a).count() == 0


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(7)
    msisdns = ["m1", "m2", "m3", "hot"]
    a_rows = []
    for i in range(40):
        start = utc(2020, 1, 1 + rng.randrange(20))
        a_rows.append((rng.randrange(2), i, f"a{i}", rng.choice(msisdns), utc(2019, 12, 1 + rng.randrange(3)),
                       start, "UTC", rng.randrange(100)))
    u_rows = []
    for i in range(600):
        m = "hot" if i % 3 == 0 else rng.choice(msisdns + ["none"])
        t = utc(2020, 1, 1 + rng.randrange(25), rng.randrange(24))
        u_rows.append((0, i, uid(i), t, "UTC", m, rng.randrange(1000), uid(i)))
    got = {r.msg_offset: r.agreement_id for r in matching.match_agreements(usage(spark, u_rows),
                                                                          agreements(spark, a_rows)).collect()}
    expected = {}
    for (_, off, _, t, _, m, _, _) in u_rows:
        cands = [a for a in a_rows if a[3] == m and a[5] < t]
        if cands:
            best = sorted(cands, key=lambda a: (-a[5].timestamp(), -a[4].timestamp(), a[0], a[1]))[0]
            expected[off] = best[2]
    assert got == expected
