"""Date and time expressions for UTC ``timestamp_ntz`` values, independent of session time zone."""

from __future__ import annotations

from holdfast.functions.sql import case_when, literal

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_utc(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and a zone offset to UTC. Other input gives null."""
    local_time_template = (
        f"try_cast(left({text}, length({text}) - {{}}) AS timestamp_ntz)"
    )
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    return case_when(
        [
            (f"{text} NOT RLIKE {literal(_ISO_TIMESTAMP_PATTERN)}", "NULL"),
            (f"endswith({text}, 'Z')", local_time_template.format(1)),
        ],
        otherwise=f"{local_time_template.format(6)} - {offset}",
    )


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), cast(date({timestamp}) AS timestamp_ntz))"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"
