"""Column expressions shared by the cleaning rules, reports and streams."""

from adlake.functions.columns import (
    entity_of_landing,
    event_time,
    is_event_time_text,
    landing_date,
    round_half_up,
    trim_spaces,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "entity_of_landing",
    "event_time",
    "is_event_time_text",
    "landing_date",
    "round_half_up",
    "trim_spaces",
    "utc_date",
    "utc_hour_start",
]
