"""A plain-Python restatement of decoding, matching and notifications, for tests.

Row at a time and single process: it only serves to check the Spark jobs on
small tables.
"""

import datetime as dt
import json
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ZONED = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                   r"(Z|[+-]\d{2}:\d{2})(?:\[([^\[\]]+)\])?\Z")
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\Z")
OFFSET = re.compile(r"^[+-]\d{2}:\d{2}\Z")


def parse_zoned(text):
    m = ZONED.match(text)
    if not m:
        return None, None
    y, mo, d, h, mi, se, fr, off, br = m.groups()
    try:
        if off == "Z":
            tz = UTC
        else:
            if int(off[1:3]) > 18:
                return None, None
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        micro = int(fr.ljust(6, "0")[:6]) if fr else 0
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se or 0), micro, tzinfo=tz)
    except ValueError:
        return None, None
    return t.astimezone(UTC), (br if br else off)


def zone_info(z):
    if z is None:
        return None
    if z == "Z":
        return UTC
    if OFFSET.match(z):
        sign = 1 if z[0] == "+" else -1
        return dt.timezone(sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
    try:
        return ZoneInfo(z)
    except (ValueError, KeyError, OSError):
        return None


def is_region(z):
    return z is not None and z != "Z" and not z.startswith(("+", "-")) and zone_info(z) is not None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _load(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [(r["msg_partition"], r["msg_offset"],
             None if r["msg_value"] is None else r["msg_value"].decode("utf-8", "replace")) for r in rows]


def _object(v):
    if v is None:
        return "null", None
    try:
        o = json.loads(v)
    except ValueError:
        return "json", None
    return (None, o) if isinstance(o, dict) else ("json", None)


def decode_usage(folder):
    good, bad = [], {}
    for p, o, v in _load(folder, "usage_messages"):
        reason, obj = _object(v)
        if reason is None:
            if not (all(isinstance(obj.get(k), str) for k in ("externalId", "recordedAt", "msisdn", "internalId"))
                    and _is_int(obj.get("recordedBytes"))):
                reason = "field"
            elif parse_zoned(obj["recordedAt"])[0] is None:
                reason = "time"
            elif not -2 ** 63 <= obj["recordedBytes"] < 2 ** 63:
                reason = "bytes"
        if reason:
            bad[(p, o)] = reason
            continue
        t, z = parse_zoned(obj["recordedAt"])
        good.append(dict(p=p, o=o, t=t, zone=z, msisdn=obj["msisdn"], b=obj["recordedBytes"], iid=obj["internalId"]))
    return good, bad


def decode_agreements(folder):
    good, bad = [], {}
    for p, o, v in _load(folder, "agreement_messages"):
        reason, obj = _object(v)
        if reason is None:
            if not (all(isinstance(obj.get(k), str) for k in ("id", "msisdn", "signedAt", "serviceStartAt",
                                                              "billingPeriodTimeZone"))
                    and _is_int(obj.get("maxBytesInBillingPeriod"))):
                reason = "field"
            elif not UUID.match(obj["id"]):
                reason = "id"
            elif parse_zoned(obj["signedAt"])[0] is None or parse_zoned(obj["serviceStartAt"])[0] is None:
                reason = "time"
            elif not -2 ** 63 <= obj["maxBytesInBillingPeriod"] < 2 ** 63:
                reason = "bytes"
        if reason:
            bad[(p, o)] = reason
            continue
        good.append(dict(p=p, o=o, id=obj["id"].lower(), msisdn=obj["msisdn"], signed=parse_zoned(obj["signedAt"])[0],
                         start=parse_zoned(obj["serviceStartAt"])[0], zone=obj["billingPeriodTimeZone"],
                         cap=obj["maxBytesInBillingPeriod"]))
    return good, bad


def match(usage, agreements):
    by_msisdn = {}
    for a in agreements:
        by_msisdn.setdefault(a["msisdn"], []).append(a)
    for cands in by_msisdn.values():
        cands.sort(key=lambda a: (-a["start"].timestamp(), -a["signed"].timestamp(), a["p"], a["o"]))
    matched, unmatched = [], []
    for u in usage:
        if not UUID.match(u["iid"]):
            continue
        best = next((a for a in by_msisdn.get(u["msisdn"], []) if a["start"] < u["t"]), None)
        if best is None:
            unmatched.append(u)
            continue
        zi = zone_info(u["zone"])
        label = (u["t"] - dt.timedelta(seconds=1)).astimezone(zi) if zi else None
        matched.append(dict(p=u["p"], o=u["o"], aid=best["id"], year=label.year if label else None,
                            month=label.month if label else None,
                            t=u["t"].replace(microsecond=u["t"].microsecond // 1000 * 1000),
                            rid=u["iid"].lower(), b=u["b"], zone=best["zone"], cap=best["cap"]))
    return matched, unmatched


def notifications(usage, matched):
    clock = max(u["t"] for u in usage)
    groups = {}
    for r in matched:
        if not is_region(r["zone"]):
            continue
        zi = ZoneInfo(r["zone"])
        local = r["t"].astimezone(zi)
        start = dt.datetime(local.year, local.month, 1, tzinfo=zi).astimezone(UTC)
        nxt = (local.year + (local.month == 12), local.month % 12 + 1)
        end = dt.datetime(nxt[0], nxt[1], 1, tzinfo=zi).astimezone(UTC)
        groups.setdefault((r["aid"], start), []).append(dict(r, end=end))
    out = {}
    for (aid, start), rows in groups.items():
        rows.sort(key=lambda r: (r["t"], r["rid"], r["p"], r["o"]))
        total, fired = 0, False
        for r in rows:
            total += r["b"]
            if not fired and total >= r["cap"]:
                fired = True
                out[(aid, start, "DATA_PLAN_EXCEEDED")] = (r["year"], r["month"], r["t"], r["rid"], total,
                                                           r["zone"], r["cap"])
        last = rows[-1]
        if last["end"] <= clock:
            out[(aid, start, "BILLING_PERIOD_CLOSED")] = (last["year"], last["month"], last["t"], last["rid"],
                                                          total, last["zone"], last["cap"])
    return out
