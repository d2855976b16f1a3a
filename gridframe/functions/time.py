"""Time helpers: interval positions, resolutions, offsets and local clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions._cols import as_col

# Instant texts that a plain cast to timestamp does not accept: minutes with
# a zone but no seconds, as the market documents write period bounds.
_INSTANT_PATTERNS = ("yyyy-MM-dd'T'HH:mmXXX", "yyyy-MM-dd HH:mmXXX")


def to_instant(text) -> Column:
    """Text with its own UTC offset (or ``Z``) as a timestamp instant; NULL if unreadable."""
    c = as_col(text)
    candidates = [c.try_cast("timestamp")]
    candidates += [F.try_to_timestamp(c, F.lit(p)) for p in _INSTANT_PATTERNS]
    return F.coalesce(*candidates)


def to_wall_clock(text) -> Column:
    """Text with an offset as the local wall-clock time it names, offset dropped."""
    c = as_col(text)
    local = F.regexp_replace(c, r"(Z|[+-]\d{2}:?\d{2})$", "")
    return local.try_cast("timestamp_ntz")


def resolution_minutes(text) -> Column:
    """ISO-8601 duration such as ``PT15M``, ``PT1H`` or ``P1D`` in minutes."""
    c = as_col(text)
    minutes = F.regexp_extract(c, r"^PT(\d+)M$", 1)
    hours = F.regexp_extract(c, r"^PT(\d+)H$", 1)
    days = F.regexp_extract(c, r"^P(\d+)D$", 1)
    return (F.when(minutes != "", minutes.cast("int"))
            .when(hours != "", hours.cast("int") * 60)
            .when(days != "", days.cast("int") * 1440))


def resolution_label(text) -> Column:
    """Resolution label as stored with prices: ``PT60M`` gives ``60min``."""
    return F.concat(resolution_minutes(text).cast("string"), F.lit("min"))


def point_time(start, minutes, position) -> Column:
    """Start of the interval at ``position`` (1-based) of a series of ``minutes`` steps."""
    steps = (as_col(position) - 1) * as_col(minutes)
    return F.timestamp_add("MINUTE", steps, as_col(start))


def local_to_utc(wall, tz) -> Column:
    """Local wall-clock timestamp in zone ``tz`` as a UTC instant.

    A repeated autumn time takes the later instant (standard time) and a
    skipped spring time is read with the standard offset, so both resolve to
    the winter offset of the zone.
    """
    w = as_col(wall)
    zone = as_col(tz)
    first = F.to_utc_timestamp(w, zone)
    later = F.timestamp_add("HOUR", F.lit(1), first)
    return F.when(F.from_utc_timestamp(later, zone) == w, later).otherwise(first)


def local_day_bounds(first_day, last_day, tz, last_hour: int | None = None) -> tuple[Column, Column, bool]:
    """UTC bounds of the local market days from ``first_day`` to ``last_day``.

    Returns ``(lower, upper, upper_inclusive)``.  Without ``last_hour`` the
    range is half-open and ends at local midnight after ``last_day``, so a day
    lasts 23, 24 or 25 hours.  With ``last_hour`` it ends inclusively at that
    local hour of ``last_day``.
    """
    zone = as_col(tz)
    lower = F.to_utc_timestamp(as_col(first_day).cast("date").cast("timestamp"), zone)
    if last_hour is None:
        next_day = F.date_add(as_col(last_day).cast("date"), 1).cast("timestamp")
        return lower, F.to_utc_timestamp(next_day, zone), False
    end_wall = F.timestamp_add("HOUR", F.lit(last_hour), as_col(last_day).cast("date").cast("timestamp"))
    return lower, F.to_utc_timestamp(end_wall, zone), True
