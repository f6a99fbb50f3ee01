"""Parsing of zoneless timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape after trimming: date, one blank, time, and an optional fraction of 1-6 digits.
# The end anchor is \z: Java's $ would also accept a trailing line break.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text into ``timestamp_ntz``.

    Surrounding blanks are trimmed first. Text of any other shape, an impossible calendar
    date or time (``2019-02-30``, ``25:61``, year ``0000``), or null gives null; nothing
    raises, whatever the session's ANSI setting. No time zone is applied.
    """
    trimmed = F.trim(_col(text))
    shaped = trimmed.rlike(TIMESTAMP_TEXT_PATTERN) & (F.substring(trimmed, 1, 4) != F.lit("0000"))
    return F.when(shaped, trimmed.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, read from its fields.

    Built from the date and the time of day, so no session time zone is involved; Spark's
    own ``timestamp_diff`` applies the session zone and loses an hour across a
    daylight-saving gap even for zoneless values.
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond and zone independent."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(3_600_000_000.0)
