"""Billing calendar: stored month labels and billing periods.

Two different months are in play. The ledger stores a record under the
month of (time - 1 second) in the record's own zone, so a record at exactly
local midnight on the 1st is stored in the month that just ended. Totals for
alerts use the calendar month of the unshifted time in the agreement's
billing zone. Both are kept as the service defines them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bytemeter.functions.zoned_time import _col, instant_of_local, local_time


def label_time(instant, zone) -> Column:
    """The wall-clock time whose year and month are the stored label: (instant - 1 s) in ``zone``."""
    return local_time(_col(instant) - F.expr("INTERVAL 1 SECOND"), zone)


def label_year(instant, zone) -> Column:
    """Stored year: year of (instant - 1 s) as local time in ``zone``."""
    return F.year(label_time(instant, zone)).cast("smallint")


def label_month(instant, zone) -> Column:
    """Stored month: month of (instant - 1 s) as local time in ``zone``."""
    return F.month(label_time(instant, zone)).cast("tinyint")


def month_start(instant, zone) -> Column:
    """Wall-clock midnight on the 1st of the month holding ``instant``; null when the zone is unknown."""
    return F.date_trunc("month", local_time(instant, zone))


def period_start(instant, zone) -> Column:
    """Instant of local midnight on the 1st of the month holding ``instant``."""
    return instant_of_local(month_start(instant, zone), zone)


def period_end(instant, zone) -> Column:
    """Instant of local midnight on the 1st of the following month.

    The month is added in local time and converted back, so months across a
    clock change last 743 or 745 hours.
    """
    return instant_of_local(next_month(month_start(instant, zone)), zone)


def next_month(start) -> Column:
    """Wall-clock start of the month after the one that starts at ``start``."""
    return F.add_months(_col(start), 1).cast("timestamp")
