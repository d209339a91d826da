"""Calendar expressions.  None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd or yyyy/MM/dd at the start of the text, alone or followed by a space and anything.
_DASH_OR_SLASH_DATE = r"(?s)^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})( .*)?\z"
_DASH_DATE = r"(?s)^\d{4}-\d{2}-\d{2}( .*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts) -> Column:
    """Weekday of the date of ``ts``: Monday 1 to Sunday 7."""
    return (F.weekday(F.to_date(_col(ts))) + 1).cast("int")


def week_of_month(ts) -> Column:
    """Week of the month with weeks starting on Sunday and the 1st in week 1 (1 to 6).

    floor((day_of_month + w - 2) / 7) + 1, where w is the weekday of the month's first day
    counted Sunday 1 to Saturday 7.
    """
    d = F.to_date(_col(ts))
    first_weekday = F.dayofweek(F.trunc(d, "month"))
    return (F.floor((F.dayofmonth(d) + first_weekday - 2) / 7) + 1).cast("int")


def iso_date_prefix(text) -> Column:
    """Date read from text that starts ``yyyy-MM-dd`` (a valid date), alone or followed by a
    space and anything; any other text, empty or NULL gives NULL, never an error."""
    t = _col(text)
    return F.when(t.rlike(_DASH_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def order_day(text) -> Column:
    """Like :func:`iso_date_prefix` but also accepting ``yyyy/MM/dd``."""
    t = _col(text)
    return F.when(
        t.rlike(_DASH_OR_SLASH_DATE),
        F.try_to_date(F.translate(F.substring(t, 1, 10), "/", "-"), "yyyy-MM-dd"),
    )


def epoch_seconds_utc(date) -> Column:
    """Seconds from 1970-01-01T00:00Z to midnight UTC of ``date``, whatever the session zone."""
    return (F.unix_date(_col(date)).cast("bigint") * F.lit(86400)).cast("bigint")


def age_years(birth_date, on_date) -> Column:
    """Whole years completed between ``birth_date`` and ``on_date``.

    A birthday counts from its own day; 29 February birthdays count from 1 March in other years,
    which is what comparing (month, day) pairs gives.
    """
    b, d = _col(birth_date), _col(on_date)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def utc_instant(ts) -> Column:
    """The instant of a wall-clock ``TIMESTAMP_NTZ`` read as UTC, independent of the session
    zone (watermarks need an instant, and a zone with daylight saving would shift hours)."""
    c = _col(ts)
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.extract(F.lit("SECOND"), c), F.lit("UTC"))


def wall_clock_hour(ts) -> Column:
    """The wall-clock hour holding a ``TIMESTAMP_NTZ``, computed without any time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_clock_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``TIMESTAMP_NTZ`` (no zone involved)."""
    c = _col(ts)
    return (F.unix_date(F.to_date(c)).cast("double") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.extract(F.lit("SECOND"), c).cast("double"))
