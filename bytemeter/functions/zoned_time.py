"""Zoned time text: parsing to an instant plus zone, and rendering back.

The wire form is ISO-8601 local date-time with an offset and an optional
bracketed zone id, as ``2024-03-05T10:15+01:00[Europe/Warsaw]``. Seconds are
left out when zero and the fraction has 1 to 9 digits. The instant always
comes from the local time and the offset, so a repeated autumn hour is
settled by the offset even when it disagrees with the bracket zone.

Everything here is a Column expression and runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of zoned time text: local date and hour:minute, optional seconds and
# fraction, a 'Z' or +HH:MM offset, then optionally a bracketed zone id.
ZONED_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})(\[[^\[\]]+\])?\z"
)
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})(\[[^\[\]]+\])?\z"
BRACKET_ZONE_PATTERN = r"\[([^\[\]]+)\]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zoned_time_instant(text) -> Column:
    """Instant of zoned time text, or null when the text is not zoned time."""
    t = _col(text)
    plain = F.substring_index(t, "[", 1)
    # A cast reads such text much faster than a datetime pattern does, but wants seconds.
    with_seconds = F.when(F.substring(t, 17, 1) == ":", plain).otherwise(
        F.concat(F.substring(plain, 1, 16), F.lit(":00"), F.substring(plain, 17, 6)))
    return F.when(t.rlike(ZONED_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def zoned_time_zone(text) -> Column:
    """Zone of zoned time text: the bracket text, else the offset as written."""
    t = _col(text)
    bracket = F.regexp_extract(t, BRACKET_ZONE_PATTERN, 1)
    offset = F.regexp_extract(t, OFFSET_PATTERN, 1)
    return F.when(bracket != "", bracket).otherwise(offset)


def parse_zoned_time(text) -> tuple[Column, Column]:
    """(instant, zone) of zoned time text; both null when the text is invalid."""
    instant = zoned_time_instant(text)
    return instant, F.when(instant.isNotNull(), zone_of_valid_time(text))


def zone_of_valid_time(text) -> Column:
    """As ``zoned_time_zone``, but only for text that is known to be zoned time."""
    t = _col(text)
    return (F.when(t.endswith("]"), F.substring_index(F.substring_index(t, "[", -1), "]", 1))
            .when(t.endswith("Z"), F.lit("Z")).otherwise(F.substring(t, -6, 6)))


def is_known_zone(zone) -> Column:
    """True when Spark accepts the zone: a region id or a fixed offset."""
    z = _col(zone)
    return F.coalesce(F.try_make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                           F.lit(0), z).isNotNull(), F.lit(False))


def is_offset_zone(zone) -> Column:
    z = _col(zone)
    return (z == "Z") | z.rlike(r"^[+-]\d{2}(:\d{2}(:\d{2})?)?\z")


def is_region_zone(zone) -> Column:
    """True for a known region id such as 'Europe/Warsaw' or 'UTC' (not an offset)."""
    z = _col(zone)
    return is_known_zone(z) & ~F.coalesce(is_offset_zone(z), F.lit(False))


def known_zone(zone) -> Column:
    """The zone when Spark knows it, else null, with which zone functions give null instead of raising."""
    z = _col(zone)
    return F.when(is_known_zone(z), z)


def local_time(instant, zone) -> Column:
    """Wall-clock time of an instant in a zone, as a timestamp read in UTC.

    Null when the zone is unknown.
    """
    return F.from_utc_timestamp(_col(instant), known_zone(zone))


def instant_of_local(local, zone) -> Column:
    """Instant of a wall-clock time in a zone; null when the zone is unknown."""
    return F.to_utc_timestamp(_col(local), known_zone(zone))


def offset_text(instant, local) -> Column:
    """The offset between an instant and its wall-clock time as 'Z' or +HH:MM (ISO style)."""
    seconds = F.unix_seconds(_col(local)) - F.unix_seconds(_col(instant))
    mag = F.abs(seconds)
    hhmm = F.concat(
        F.lpad((mag / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.when(mag % 60 != 0, F.concat(F.lit(":"), F.lpad((mag % 60).cast("string"), 2, "0")))
        .otherwise(F.lit("")),
    )
    return F.when(seconds == 0, F.lit("Z")).otherwise(
        F.concat(F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")), hhmm))


def render_zoned_time(instant, zone) -> Column:
    """ISO text of an instant in a zone, as zoned date-times print themselves.

    Seconds are left out when seconds and fraction are zero; the fraction has
    3 or 6 digits as needed; the offset is 'Z' or +HH:MM; a region zone follows
    in brackets. Null when the zone is unknown.
    """
    i, z = _col(instant), _col(zone)
    local = local_time(i, z)    # null in an unknown zone, and so is the whole text
    micros = F.pmod(F.unix_micros(local), F.lit(1_000_000))
    secs = F.second(local)
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    seconds_part = F.when((secs == 0) & (micros == 0), F.lit("")).otherwise(
        F.concat(F.lit(":"), F.lpad(secs.cast("string"), 2, "0"), fraction))
    return F.concat(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm"), seconds_part, offset_text(i, local),
        F.when(is_offset_zone(z), F.lit("")).otherwise(F.concat(F.lit("["), z, F.lit("]"))))


def truncate_to_millis(instant) -> Column:
    """Cut an instant to whole milliseconds, toward the past."""
    return F.date_trunc("millisecond", _col(instant))


def render_record_time(instant, zone) -> Column:
    """As ``render_zoned_time``, but in UTC where the zone is unknown, so that no record loses its time."""
    return F.coalesce(render_zoned_time(instant, zone), render_zoned_time(instant, F.lit("Z")))
