import datetime as dt
import re

from bytemeter.operators import generate
from helpers import utc
from test_matching import agreements

GIB = 1024 ** 3
START_UTC = dt.datetime(2019, 12, 31, 23)  # 1 Jan 2020 00:00 in Warsaw


def test_generated_agreements_have_the_shape_and_do_not_depend_on_partitioning(spark):
    rows = generate.generate_agreements(spark, 500, seed=7).collect()
    again = generate.generate_agreements(spark, 500, seed=7).repartition(13).collect()
    assert sorted(rows) == sorted(again)
    assert len({r.agreement_id for r in rows}) == 500 and len({r.msisdn for r in rows}) == 500
    for r in rows:
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.agreement_id)
        assert re.fullmatch(r"48[1-9][0-9]{0,8}|480", r.msisdn)
        assert r.service_start_at == START_UTC and r.billing_period_time_zone == "Europe/Warsaw"
        days = (r.service_start_at - r.signed_at) / dt.timedelta(days=1)
        assert days == int(days) and 10 <= days <= 29
        assert r.max_bytes_in_billing_period in (5 * GIB, 10 * GIB)
    assert sorted(generate.generate_agreements(spark, 500, seed=8).collect()) != sorted(rows)


def test_generated_usage_is_daily_within_the_span(spark):
    a = agreements(spark, [(0, 0, "a", "m", utc(2023, 12, 1), utc(2023, 12, 10, 12), "UTC", 1),
                           (0, 1, "a", "m", utc(2023, 12, 1), utc(2023, 12, 10, 12), "UTC", 1),  # a re-send
                           (0, 2, "b", "n", utc(2023, 12, 1), utc(2024, 1, 20), "Europe/Warsaw", 1),
                           (0, 3, "c", "o", utc(2023, 12, 1), utc(2024, 3, 1), "UTC", 1),
                           (0, 4, "d", "p", utc(2023, 12, 1), utc(2023, 12, 1), "IRRELEVANT", 1)])
    rows = generate.generate_usage(a, start="2024-01-01 00:00:00", months=1, seed=3).collect()
    by = {}
    for r in rows:
        by.setdefault(r.msisdn, []).append(r.recorded_at)
    # a: 10 Dec 12:00 + k days inside January -> 1 Jan 12:00 .. 31 Jan 12:00
    assert sorted(by["m"]) == [dt.datetime(2024, 1, d, 12) for d in range(1, 32)]
    # b: starts 20 Jan -> 21 Jan .. 31 Jan at the start's time of day
    assert sorted(by["n"]) == [dt.datetime(2024, 1, d) for d in range(21, 32)]
    assert "o" not in by and "p" not in by
    assert len({r.external_id for r in rows}) == len(rows)
    assert all(0 <= r.recorded_bytes < GIB for r in rows)
    assert sorted(rows) == sorted(generate.generate_usage(a.repartition(3), "2024-01-01 00:00:00", 1, 3).collect())
