"""Column expressions used by the cleaning and curation steps."""

from .calendar import ISO, MMWR, week_ending
from .measures import bed_utilization
from .parsing import (
    UNICODE_WHITE_SPACE,
    normalize_code,
    parse_day,
    parse_number,
    round_half_even,
    strip_ws,
    to_int_exact,
    to_int_rounded,
)

__all__ = [
    "ISO",
    "MMWR",
    "UNICODE_WHITE_SPACE",
    "bed_utilization",
    "normalize_code",
    "parse_day",
    "parse_number",
    "round_half_even",
    "strip_ws",
    "to_int_exact",
    "to_int_rounded",
    "week_ending",
]
