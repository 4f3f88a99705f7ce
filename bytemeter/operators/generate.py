"""Synthetic agreements, usage and ledger rows for load tests, of any size.

Every value is drawn from a hash of (seed, row identity), never from a
random generator, so the same inputs give the same rows however the data
is partitioned. Rows are produced by ``spark.range`` and ``explode`` on the
executors; nothing is built on the driver.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.billing import label_month, label_year
from bytemeter.functions.zoned_time import is_known_zone, truncate_to_millis

GIB = 1024 ** 3
MIB = 1024 ** 2
DAY_US = 86_400 * 1_000_000
# Shape of generated agreements: start, zone, and the two plan sizes.
AGREEMENT_START = "2020-01-01 00:00:00"
AGREEMENT_ZONE = "Europe/Warsaw"
PLAN_SIZES = (5 * GIB, 10 * GIB)
MSISDN_PREFIX = "48"
MSISDN_SPACE = 10 ** 9


def uuid_from(*parts: Column) -> Column:
    """A lower-case UUID-formatted md5 of the parts (name-based, reproducible)."""
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def draw(seed: int, *parts, modulus: int) -> Column:
    """A number in [0, modulus) drawn from a hash of the seed and the parts."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), *parts), F.lit(modulus))


def _msisdn_permutation(seed: int) -> tuple[int, int]:
    """Multiplier and offset of a bijection on [0, 10^9): distinct numbers for distinct ids."""
    h = int(hashlib.sha256(f"msisdn-{seed}".encode()).hexdigest(), 16)
    a = (h % (MSISDN_SPACE // 2)) * 2 + 1
    while math.gcd(a, MSISDN_SPACE) != 1:
        a += 2
    return a, (h >> 64) % MSISDN_SPACE


def generate_agreements(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` agreements, one per new subscriber, all starting 1 Jan 2020 in Warsaw.

    Signed 10 to 29 whole days before the start; plan 5 or 10 GiB; msisdn
    '48' followed by a distinct unpadded number below 10^9.
    """
    a, b = _msisdn_permutation(seed)
    rid = F.col("id")
    number = F.pmod(rid * F.lit(a) + F.lit(b), F.lit(MSISDN_SPACE))
    start = F.to_utc_timestamp(F.lit(AGREEMENT_START).cast("timestamp"), AGREEMENT_ZONE)
    days_before = F.lit(10) + draw(seed, rid, F.lit("signed"), modulus=20)
    cap = F.when(draw(seed, rid, F.lit("cap"), modulus=2) == 0, F.lit(PLAN_SIZES[0])).otherwise(F.lit(PLAN_SIZES[1]))
    return spark.range(n).select(
        uuid_from(F.lit(seed), F.lit("agreement"), rid.cast("string")).alias("agreement_id"),
        F.concat(F.lit(MSISDN_PREFIX), number.cast("string")).alias("msisdn"),
        (start - F.make_interval(days=days_before.cast("int"))).alias("signed_at"),
        start.alias("service_start_at"),
        F.lit(AGREEMENT_ZONE).alias("billing_period_time_zone"),
        cap.cast("long").alias("max_bytes_in_billing_period"))


def _daily_rows(agreements: DataFrame, start: str, months: int) -> DataFrame:
    """One row per agreement and day: service start + k days inside [start, start + months)."""
    begin = F.lit(start).cast("timestamp")
    end = begin + F.make_ym_interval(F.lit(0), F.lit(months))
    offset_us = F.unix_micros(begin) - F.unix_micros("service_start_at")
    first_k = F.greatest(F.lit(1), F.ceil(offset_us / F.lit(DAY_US)))
    last_k = F.ceil((F.unix_micros(end) - F.unix_micros("service_start_at")) / F.lit(DAY_US)) - 1
    per_id = (agreements.where(is_known_zone("billing_period_time_zone")
                               & (F.col("service_start_at") < F.lit("2100-01-01").cast("timestamp")))
              .groupBy("agreement_id")
              .agg(F.min_by(F.struct("msisdn", "service_start_at", "billing_period_time_zone"),
                            F.struct("msg_partition", "msg_offset")).alias("a"))
              .select("agreement_id", "a.*"))
    # sequence() counts down when start > stop, so an empty span must give no days.
    days = per_id.select("*", F.explode(F.when(first_k <= last_k, F.sequence(first_k.cast("long"),
                                                                             last_k.cast("long")))).alias("k"))
    return days.withColumn(
        "recorded_at", F.timestamp_micros(F.unix_micros("service_start_at") + F.col("k") * F.lit(DAY_US)))


def generate_usage(agreements: DataFrame, start: str = "2024-01-01 00:00:00", months: int = 1,
                   seed: int = 0) -> DataFrame:
    """Daily usage of every agreement (first message per id), bytes below 1 GiB."""
    rows = _daily_rows(agreements, start, months)
    return rows.select(
        uuid_from(F.lit(seed), F.lit("usage"), F.col("agreement_id"), F.col("k").cast("string")).alias("external_id"),
        "recorded_at", F.col("billing_period_time_zone").alias("recorded_zone"), "msisdn",
        draw(seed, F.col("agreement_id"), F.col("k"), F.lit("bytes"), modulus=GIB).alias("recorded_bytes"))


def generate_ledger(agreements: DataFrame, start: str = "2024-01-01 00:00:00", months: int = 1,
                    seed: int = 0) -> DataFrame:
    """Daily ledger rows of every agreement, bytes below 10 MiB, labelled as stored."""
    rows = _daily_rows(agreements, start, months)
    zone = F.col("billing_period_time_zone")
    return rows.select(
        "agreement_id", label_year("recorded_at", zone).alias("year"), label_month("recorded_at", zone).alias("month"),
        truncate_to_millis("recorded_at").alias("recorded_at"),
        uuid_from(F.lit(seed), F.lit("ledger"), F.col("agreement_id"), F.col("k").cast("string"))
        .alias("internal_record_id"),
        draw(seed, F.col("agreement_id"), F.col("k"), F.lit("ledger-bytes"), modulus=10 * MIB)
        .alias("recorded_bytes"))
