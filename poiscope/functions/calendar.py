"""Calendar expressions over edit times.

Periods are always UTC calendar periods, whatever the session time zone: the
day is derived from the instant's seconds since the epoch, never from a
session-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar day (DateType) of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    """First day (DateType) of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def month_label(ts) -> Column:
    """UTC calendar month of a timestamp as text ``yyyy-MM``."""
    return F.date_format(utc_month_start(ts), "yyyy-MM")


def date_epoch_seconds(day) -> Column:
    """First instant of a calendar day, in seconds since 1970-01-01 UTC."""
    return F.unix_date(_col(day)).cast("long") * F.lit(SECONDS_PER_DAY)


def weekday(day) -> Column:
    """Day of the week, 0 for Monday through 6 for Sunday."""
    return F.weekday(_col(day))


def day_type(weekday_col) -> Column:
    """``weekday`` for Monday to Friday, ``weekend`` for Saturday and Sunday."""
    wd = _col(weekday_col)
    return F.when(wd < 5, F.lit("weekday")).when(wd >= 5, F.lit("weekend"))


# Accepted edit-time text: ISO-8601 date and time with optional fraction and a
# zone designator (Z or a numeric offset).  Text without a zone is read as UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def edit_time(text) -> Column:
    """Parse an ISO-8601 edit time to a UTC instant truncated to whole seconds.

    Unparseable text gives NULL.  The text is normalised to carry an explicit
    zone so the result never depends on the session time zone.
    """
    t = F.trim(_col(text))
    has_zone = t.rlike(r"T.*(Z|[+-]\d{2}(:?\d{2})?)$")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    parsed = F.try_to_timestamp(zoned)
    return F.when(t.rlike(ISO_INSTANT), F.date_trunc("second", parsed))
