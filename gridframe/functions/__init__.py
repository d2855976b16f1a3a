"""Column-to-column helpers used inside the jobs."""

from gridframe.functions.time import (
    local_to_utc,
    local_day_bounds,
    point_time,
    resolution_label,
    resolution_minutes,
    to_instant,
    to_wall_clock,
)
from gridframe.functions.text import (
    decode_code,
    decode_text,
    locale_number,
    null_sentinels,
    strip_html,
)
from gridframe.functions.choice import first_available

__all__ = [
    "decode_code",
    "decode_text",
    "first_available",
    "local_day_bounds",
    "local_to_utc",
    "locale_number",
    "null_sentinels",
    "point_time",
    "resolution_label",
    "resolution_minutes",
    "strip_html",
    "to_instant",
    "to_wall_clock",
]
