"""Date helpers.

Sale dates arrive as text written at local midnight with a UTC offset, for
example ``2024-05-06T00:00:00.000+02:00``.  Casting such text to a timestamp
and then to a date moves the day whenever the session zone differs from the
writer's zone, so the calendar day is read from the text itself and the
offset is never applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day alone, or a day followed by 'T', a time and an optional offset.
WRITTEN_DAY_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?$"
)

# White space removed from both ends of the written text.
EDGE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_day(written: str | Column) -> Column:
    """Calendar day written at the start of ``written``; NULL when unreadable.

    Leading and trailing white space is ignored.  The text must be a valid
    ``yyyy-MM-dd`` (years 0001 to 9999) alone or followed by ``T``, a time and
    an optional offset.
    Impossible days (``2024-02-30``), other layouts and NULL give NULL; no
    input raises, whatever the ANSI setting.  A ``DATE`` column passes
    through unchanged.

    The expression holds a regular expression, so project it once (as
    :func:`tallyhouse.operators.sales.dated` does) before deriving year and
    month from it; otherwise the optimizer may copy it into each derived key.
    """
    text = F.btrim(_col(written).cast("string"), F.lit(EDGE_SPACE))
    return F.when(
        text.rlike(WRITTEN_DAY_PATTERN) & ~text.startswith("0000"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def local_day(instant: str | Column, zone: str, session_zone: str) -> Column:
    """Calendar day of a timestamp (an instant) as seen in ``zone``.

    ``session_zone`` is the session's ``spark.sql.session.timeZone``: casting
    the instant to a zone-less timestamp gives its wall clock there, which
    ``convert_timezone`` moves to ``zone``; the day of that wall clock does
    not depend on where the job runs.  For sales written as text use
    :func:`sale_day`, which reads the written day and needs no zone.
    """
    wall = F.convert_timezone(F.lit(session_zone), F.lit(zone),
                              _col(instant).cast("timestamp_ntz"))
    return F.to_date(wall)


def calendar_month(day: str | Column) -> Column:
    """Month number 1..12 of a date; years are not told apart."""
    return F.month(_col(day)).cast("int")


def calendar_year(day: str | Column) -> Column:
    """Calendar year of a date."""
    return F.year(_col(day)).cast("int")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(_col(instant))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_text(instant: str | Column) -> Column:
    """UTC date and time of a timestamp as text, such as ``2025-03-01T08:05:09.000120Z``."""
    second = F.pmod(F.unix_seconds(_col(instant)), F.lit(86400))
    micros = F.pmod(F.unix_micros(_col(instant)), F.lit(1_000_000))
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(instant).cast("string"),
        F.floor(second / 3600), F.floor(second / 60) % 60, second % 60, micros)
    return F.when(_col(instant).isNotNull(), text)
