"""Time expressions.

Feeds carry reading times as ISO 8601 text in several forms: ``...Z``, ``+00:00``,
another offset such as ``+05:30``, or no offset at all, which means UTC. Parsing
turns all of them into one UTC instant. Windows are aligned to the Unix epoch, so
any width dividing a day starts at UTC midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as written by the collectors: date, 'T' or a blank, time with
# optional fraction, then 'Z'/'z', a +hh:mm or -hh:mm offset, or nothing (UTC).
ISO_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})?$"
OFFSET_RE = r"([Zz]|[+-]\d{2}:\d{2})$"
# The usual forms, which Spark casts as they are: no blanks around, and 'Z' or an offset at the end.
ZONED_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Sites keep local time at +05:30; daytime capture runs 06:00 up to 18:00 local.
DEFAULT_LOCAL_OFFSET_MINUTES = 330
DAYTIME_FIRST_HOUR = 6
DAYTIME_END_HOUR = 18

MICROS_PER_MINUTE = 60_000_000


# Blank characters trimmed from both ends of time text (those of the regex class \s).
BLANKS = " \t\n\x0b\f\r"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(BLANKS))


def _as_offset_text(trimmed: Column) -> Column:
    """Trimmed ISO text with an explicit offset: 'z'/'Z' and no offset become +00:00.

    Only meant for text that already matched ``ISO_TIMESTAMP_RE``: there an offset
    is present exactly when the sixth character from the end is a sign, so plain
    character tests replace regular expressions on this hot path.
    """
    last = F.substring(trimmed, -1, 1)
    zulu = F.concat(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1), F.lit("+00:00"))
    return (
        F.when(last.isin("Z", "z"), zulu)
        .when(F.substring(trimmed, -6, 1).isin("+", "-"), trimmed)
        .otherwise(F.concat(trimmed, F.lit("+00:00")))
    )


def is_iso_timestamp(col: Column | str) -> Column:
    """True when the trimmed text is an ISO 8601 date-time in one of the accepted forms."""
    return _trimmed(col).rlike(ISO_TIMESTAMP_RE)


def parse_utc(col: Column | str, strict: bool = False) -> Column:
    """Parse ISO 8601 text to a UTC timestamp.

    Null text gives null. Text that is not ISO 8601 (or names an impossible date)
    gives null, or fails the job when ``strict`` is set: a malformed reading must
    not silently disappear from a fused table. Only text in an unusual form is trimmed
    and given an offset first, which takes several times as long.
    """
    c, s = F.col(col) if isinstance(col, str) else col, _trimmed(col)
    parsed = F.when(c.rlike(ZONED_TIMESTAMP_RE), c.try_cast("timestamp")).when(
        s.rlike(ISO_TIMESTAMP_RE), _as_offset_text(s).try_cast("timestamp")
    )
    if strict:
        failure = F.raise_error(F.concat(F.lit("timestamp_utc is not ISO 8601: "), s)).cast("timestamp")
        return F.coalesce(parsed, F.when(s.isNotNull(), failure))
    return parsed


def timestamp_form(col: Column | str) -> Column:
    """Classify timestamp text: null, z, utc_offset, other_offset, naive or invalid."""
    s = _trimmed(col)
    return (
        F.when(s.isNull() | (s == ""), F.lit("null"))
        .when(~is_iso_timestamp(s) | _as_offset_text(s).try_cast("timestamp").isNull(), F.lit("invalid"))
        .when(s.rlike(r"[Zz]$"), F.lit("z"))
        .when(s.rlike(r"[+-]00:00$"), F.lit("utc_offset"))
        .when(s.rlike(OFFSET_RE), F.lit("other_offset"))
        .otherwise(F.lit("naive"))
    )


def window_start(ts: Column | str, width_minutes: int) -> Column:
    """Start of the tumbling UTC window of ``width_minutes`` holding ``ts``."""
    if (24 * 60) % width_minutes:
        raise ValueError(f"window width {width_minutes} min must divide a day")
    t = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(t)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_minutes * MICROS_PER_MINUTE)))


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def local_wall_time(ts: Column | str, offset_minutes: int = DEFAULT_LOCAL_OFFSET_MINUTES) -> Column:
    """The instant shown as local wall time (TIMESTAMP_NTZ) at a fixed UTC offset."""
    return plus_minutes(ts, offset_minutes).cast("timestamp_ntz")


def local_date(ts: Column | str, offset_minutes: int = DEFAULT_LOCAL_OFFSET_MINUTES) -> Column:
    return F.to_date(local_wall_time(ts, offset_minutes))


def local_hour(ts: Column | str, offset_minutes: int = DEFAULT_LOCAL_OFFSET_MINUTES) -> Column:
    return F.hour(local_wall_time(ts, offset_minutes))


def is_daytime(ts: Column | str, offset_minutes: int = DEFAULT_LOCAL_OFFSET_MINUTES,
               first_hour: int = DAYTIME_FIRST_HOUR, end_hour: int = DAYTIME_END_HOUR) -> Column:
    h = local_hour(ts, offset_minutes)
    return (h >= first_hour) & (h < end_hour)


def utc_month(ts: Column | str) -> Column:
    """UTC month of an instant as YYYY-MM (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(ts)
