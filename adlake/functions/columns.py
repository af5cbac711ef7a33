"""JVM-side column expressions (no Python UDFs).

Everything here is time-zone independent: instants are handled through epoch
microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: ISO-8601 date-time with optional fraction and an
# explicit offset (Z, +HH:MM or -HH:MM), or the same with a space for "T" and no
# offset, which means UTC.
# Hours run 00-23 and minutes and seconds 00-59; "24:00:00" is rejected.
_CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T" + _CLOCK + r"(Z|[+-]\d{2}:\d{2})$"
SPACE_WITHOUT_OFFSET = r"^\d{4}-\d{2}-\d{2} " + _CLOCK + r"$"

LANDING_NAME = r"^(.+)_(\d{4}-\d{2}-\d{2})\.json$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_event_time_text(c: str | Column) -> Column:
    """True when the text has one of the accepted event-time shapes."""
    s = _col(c)
    return s.rlike(ISO_WITH_OFFSET) | s.rlike(SPACE_WITHOUT_OFFSET)


def event_time(c: str | Column) -> Column:
    """Parse event-time text to a timestamp; anything else (or an impossible date) is NULL.

    A value that is already a timestamp passes through unchanged.
    """
    s = _col(c).cast("string")
    text = (
        F.when(s.rlike(ISO_WITH_OFFSET), s)
        .when(s.rlike(SPACE_WITHOUT_OFFSET), F.concat(s, F.lit("Z")))
    )
    return text.try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour containing an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_midnight(day: str | Column) -> Column:
    """The instant 00:00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def landing_date(c: str | Column = "landing_file") -> Column:
    """Date embedded in a landing name ``<entity>_<YYYY-MM-DD>.json``."""
    return F.regexp_extract(_col(c), LANDING_NAME, 2).try_cast("date")


def entity_of_landing(c: str | Column = "landing_file") -> Column:
    """Entity prefix of a landing name ``<entity>_<YYYY-MM-DD>.json``."""
    return F.nullif(F.regexp_extract(_col(c), LANDING_NAME, 1), F.lit(""))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half up on the shortest decimal text of a double (2.675 -> 2.68)."""
    return F.round(_col(c), scale)


def exact_sum(c: str | Column, scale: int = 10) -> Column:
    """Order-independent sum of doubles, carried as a wide decimal."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))
