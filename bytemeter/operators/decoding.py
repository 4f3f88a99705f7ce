"""Decoding of topic messages into typed usage records and agreements.

Each decoder classifies every message once: a valid message yields a typed
row, an invalid one a reason. ``decode_*`` keeps the valid rows and
``quarantine_*`` the invalid ones, so the two always account for every
message exactly once. A job that needs both writes them from the same
classified frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.functions import json_fields as J
from bytemeter.functions.zoned_time import parse_zoned_time, zone_of_valid_time, zoned_time_instant
from bytemeter.schemas import ENVELOPE

USAGE_COLUMNS = ["msg_partition", "msg_offset", "external_id", "recorded_at", "recorded_zone",
                 "msisdn", "recorded_bytes", "internal_id"]
AGREEMENT_COLUMNS = ["msg_partition", "msg_offset", "agreement_id", "msisdn", "signed_at",
                     "service_start_at", "billing_period_time_zone", "max_bytes_in_billing_period"]
QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "msg_value", "reason"]


def classify_usage_messages(envelopes: DataFrame) -> DataFrame:
    """Every usage message with its decoded fields and ``reason`` (null when valid).

    Valid: a JSON object whose externalId, msisdn and internalId are strings,
    recordedAt a string of zoned time and recordedBytes a JSON integer in
    BIGINT range. Other fields are ignored; strings are kept exactly.
    """
    # Each step uses columns of the one before, so that nothing is computed twice.
    framed = envelopes.withColumn("_framed", J.framed_json(F.col("msg_value").cast("string")))
    v = F.col("_v")
    fields = framed.withColumn("_v", F.when(J.is_alone("_framed"), F.col("_framed"))).select(
        *ENVELOPE.names,
        J.text_field(v, "externalId", "$[0]").alias("external_id"),
        J.text_field(v, "recordedAt", "$[0]").alias("recorded_text"),
        J.text_field(v, "msisdn", "$[0]").alias("msisdn"),
        J.text_field(v, "internalId", "$[0]").alias("internal_id"),
        F.variant_get(v, "$[0].recordedBytes", "variant").alias("_bytes"),
        v.isNotNull().alias("_is_object"),
    ).withColumns({"_bytes_type": F.schema_of_variant("_bytes"), "recorded_at": zoned_time_instant("recorded_text")})
    texts_ok = (F.col("external_id").isNotNull() & F.col("recorded_text").isNotNull() & F.col("msisdn").isNotNull()
                & F.col("internal_id").isNotNull())
    reason = J.first_failure(
        (F.col("msg_value").isNotNull(), "null"),
        (F.col("_is_object"), "json"),
        (texts_ok & J.is_integer_type(F.col("_bytes_type"), "recordedBytes", F.col("msg_value").cast("string")), "field"),
        (F.col("recorded_at").isNotNull(), "time"),
        (F.col("_bytes_type") == "BIGINT", "bytes"),
    )
    return fields.select(
        *ENVELOPE.names, "external_id", "recorded_text", "recorded_at",
        F.when(F.col("recorded_at").isNotNull(), zone_of_valid_time("recorded_text")).alias("recorded_zone"),
        "msisdn", F.try_variant_get("_bytes", "$", "bigint").alias("recorded_bytes"), "internal_id", reason.alias("reason"))


def decode_usage_messages(envelopes: DataFrame) -> DataFrame:
    """Typed usage records of the valid usage messages; replays stay separate rows."""
    return J.rows_where(classify_usage_messages(envelopes), F.col("reason").isNull(), USAGE_COLUMNS)


def quarantine_usage_messages(envelopes: DataFrame) -> DataFrame:
    """Usage messages that cannot be decoded, with the first failing reason."""
    return J.rows_where(classify_usage_messages(envelopes), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def normalize_zoned_times(envelopes: DataFrame) -> DataFrame:
    """Instant and zone of the recordedAt text of every usage message that has one.

    Messages whose value is a JSON object with a string recordedAt give one
    row; instant and zone are null when the text is not zoned time.
    """
    v = F.col("_v")
    parsed = envelopes.withColumn("_v", J.parse_json_object(F.col("msg_value").cast("string")))
    text = J.string_field(v, "recordedAt")
    instant, zone = parse_zoned_time(text)
    staged = parsed.select("msg_partition", "msg_offset", J.is_string_field(v, "recordedAt").alias("_has_text"),
                           text.alias("text"), instant.alias("instant"), zone.alias("zone"))
    return J.rows_where(staged, F.col("_has_text"), ["msg_partition", "msg_offset", "text", "instant", "zone"])


def classify_agreement_messages(envelopes: DataFrame) -> DataFrame:
    """Every agreement message with its decoded fields and ``reason`` (null when valid).

    Valid: a JSON object with id a UUID string (any case), msisdn a string,
    signedAt and serviceStartAt zoned time strings, billingPeriodTimeZone a
    string and maxBytesInBillingPeriod a JSON integer in BIGINT range. The
    billing zone is not checked here.
    """
    v = F.col("_v")
    parsed = envelopes.withColumn("_v", J.parse_json_object(F.col("msg_value").cast("string")))
    signed, _ = parse_zoned_time(J.string_field(v, "signedAt"))
    start, _ = parse_zoned_time(J.string_field(v, "serviceStartAt"))
    fields_ok = (J.is_string_field(v, "id") & J.is_string_field(v, "msisdn")
                 & J.is_string_field(v, "signedAt") & J.is_string_field(v, "serviceStartAt")
                 & J.is_string_field(v, "billingPeriodTimeZone")
                 & J.is_integer_field(v, "maxBytesInBillingPeriod", F.col("msg_value").cast("string")))
    decoded = parsed.select(
        "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_time",
        J.string_field(v, "id").alias("raw_id"),
        J.string_field(v, "msisdn").alias("msisdn"),
        signed.alias("signed_at"),
        start.alias("service_start_at"),
        J.string_field(v, "billingPeriodTimeZone").alias("billing_period_time_zone"),
        J.bigint_field(v, "maxBytesInBillingPeriod").alias("max_bytes_in_billing_period"),
        F.col("msg_value").isNotNull().alias("_has_value"),
        v.isNotNull().alias("_is_object"),
        fields_ok.alias("_fields_ok"),
        J.is_bigint_field(v, "maxBytesInBillingPeriod").alias("_bytes_ok"),
    )
    reason = J.first_failure(
        (F.col("_has_value"), "null"),
        (F.col("_is_object"), "json"),
        (F.col("_fields_ok"), "field"),
        (J.is_uuid(F.col("raw_id")), "id"),
        (F.col("signed_at").isNotNull() & F.col("service_start_at").isNotNull(), "time"),
        (F.col("_bytes_ok"), "bytes"),
    )
    return (decoded.withColumn("reason", reason)
            .withColumn("agreement_id", F.lower("raw_id"))
            .drop("_has_value", "_is_object", "_fields_ok", "_bytes_ok"))


def decode_agreement_messages(envelopes: DataFrame) -> DataFrame:
    """Typed agreements of the valid agreement messages, ids in lower case."""
    return J.rows_where(classify_agreement_messages(envelopes), F.col("reason").isNull(), AGREEMENT_COLUMNS)


def quarantine_agreement_messages(envelopes: DataFrame) -> DataFrame:
    """Agreement messages that cannot be decoded, with the first failing reason."""
    return J.rows_where(classify_agreement_messages(envelopes), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)
