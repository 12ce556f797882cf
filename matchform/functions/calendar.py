"""UTC calendar fields and ISO text for timestamps, independent of the session time zone.

Spark's ``month``, ``year`` and ``date_format`` follow ``spark.sql.session.timeZone``.
Seasons and match ids must not change with that setting, so the UTC day and time
of day are derived here from the epoch microseconds, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a TIMESTAMP column."""
    return F.unix_micros(ts)


def _micros_of_day(ts: Column) -> Column:
    return F.pmod(utc_micros(ts), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    micros = utc_micros(ts)
    days = ((micros - _micros_of_day(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def infer_season(ts: Column) -> Column:
    """Season start year of a kickoff: its UTC year from August on, else the year before.

    June and July belong to the season that began the previous August.  A null
    kickoff gives a null season.
    """
    day = utc_date(ts)
    return F.when(F.month(day) >= 8, F.year(day)).otherwise(F.year(day) - 1).cast("long")


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC: ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``.

    The six-digit fraction appears only when the microseconds are not zero, which
    is how Python's ``datetime.isoformat`` writes a UTC datetime.
    """
    of_day = _micros_of_day(ts)
    seconds = (of_day / F.lit(MICROS_PER_SECOND)).cast("long")
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    frac_text = F.when(fraction != 0, F.format_string(".%06d", fraction.cast("int"))).otherwise(
        F.lit("")
    )
    text = F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, frac_text, F.lit("+00:00"))
    return F.when(ts.isNotNull(), text)
