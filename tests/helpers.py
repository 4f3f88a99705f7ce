"""Builders of small envelope tables for tests."""

import datetime as dt
import json

from bytemeter.schemas import ENVELOPE

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def usage_json(external_id, recorded_at, msisdn, recorded_bytes, internal_id=None, compact=False):
    body = {"externalId": external_id, "recordedAt": recorded_at, "msisdn": msisdn,
            "recordedBytes": recorded_bytes, "internalId": internal_id or external_id}
    return json.dumps(body) if compact else json.dumps(body, indent=2).replace('": ', '" : ')


def agreement_json(agreement_id, msisdn, signed_at, start_at, zone="Europe/Warsaw", cap=4124):
    return json.dumps({"id": agreement_id, "msisdn": msisdn, "signedAt": signed_at, "serviceStartAt": start_at,
                       "billingPeriodTimeZone": zone, "maxBytesInBillingPeriod": cap}, indent=2)


def envelopes(spark, values, partition=0, start_offset=0, key=b"k"):
    """One envelope per value (str or None), at consecutive offsets of one partition."""
    rows = [(partition, start_offset + i, key, None if v is None else v.encode("utf-8"), utc(2020, 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def uuid_n(n: int, prefix: str = "0") -> str:
    return f"{prefix * 8}-0000-4000-8000-{n:012d}"
