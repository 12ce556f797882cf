"""Parsing and coercion of stored text into typed values.

Two policies exist.  The ingest steps are lenient: text that does not parse
becomes null.  The feature steps are strict: a kickoff that does not parse fails
the job, because a silently missing date would reorder a team's history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date, with or without a time of day, its seconds and their fraction, and a zone.
_ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"


def _as_utc_text(text: Column) -> Column:
    """ISO-8601 text with its seconds and zone spelled out, so no session zone applies; null for other text."""
    t = F.trim(text)
    rest = F.substring(t, 17, 64)  # what follows the minutes
    seconds = F.when(rest.startswith(":"), rest).otherwise(F.concat(F.lit(":00"), rest))
    zoned = F.upper(rest).endswith("Z") | rest.contains("+") | rest.contains("-")
    minutes = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00"))).otherwise(F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 5)))
    return F.when(t.rlike(_ISO_8601), F.concat(minutes, F.upper(seconds), F.when(zoned, F.lit("")).otherwise(F.lit("Z"))))


def _ntz_as_utc(c: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall clock as a UTC instant."""
    return F.concat(c.cast("string"), F.lit("Z")).try_cast("timestamp")


def coerce_utc(c: Column, dtype: T.DataType | None = None) -> Column:
    """Lenient ISO-8601 parse into a UTC instant; bad text gives null.

    Accepts ``T`` or a space between date and time, an optional fraction, and
    ``Z``, an offset (applied) or no zone (read as UTC).  Each value is parsed on
    its own, so one file's style never affects another's.  ``dtype`` is the
    column's current type when known; timestamps pass through unchanged.
    """
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return _ntz_as_utc(c)
    if isinstance(dtype, T.DateType):
        return _ntz_as_utc(c.cast("timestamp_ntz"))
    return _as_utc_text(c.cast("string")).try_cast("timestamp")


def parse_date_strict(c: Column, dtype: T.DataType | None = None) -> Column:
    """Strict parse of a kickoff for the feature steps: null stays null, bad text fails.

    Each text is parsed once, which also keeps the scans that do it small enough to be compiled.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return coerce_utc(c, dtype)
    failure = F.raise_error(F.concat(F.lit("cannot parse date: "), c.cast("string"))).cast("timestamp")
    return F.coalesce(coerce_utc(c, dtype), F.when(c.isNotNull(), failure))


def coerce_goals(c: Column, dtype: T.DataType | None = None) -> Column:
    """Goal text to a nullable whole number.

    ``"2"`` and ``"2.0"`` give 2; null, empty or non-numeric text (``"-"``,
    ``"n/a"``, ``"2d"``) gives null; a non-zero fraction such as ``"2.5"`` fails
    the job.  Integer columns are only widened to BIGINT.
    """
    if isinstance(dtype, T.IntegralType):
        return c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        number = F.nanvl(c, F.lit(None).cast("double")).try_cast("decimal(38,18)")
    else:
        number = c.cast("string").try_cast("decimal(38,18)")
    return F.when(
        number != F.floor(number),
        F.raise_error(F.concat(F.lit("goals are not a whole number: "), c.cast("string"))),
    ).otherwise(number.cast("long"))


def coerce_strings(c: Column, null_as_empty: bool = False) -> Column:
    """Cast to text, keeping the value exactly as spelled.

    With ``null_as_empty`` a missing value becomes ``""``, as the canonical table
    stores team names.  Nothing is trimmed or case-folded here.
    """
    text = c.cast("string")
    return F.coalesce(text, F.lit("")) if null_as_empty else text
