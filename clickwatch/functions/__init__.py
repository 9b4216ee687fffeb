"""Column expressions shared by every job: labels and ratios, event time,
payload framing and JSON, and their SQL registrations."""

from clickwatch.functions.labels import (
    array_distinct_count,
    array_label_ratio,
    label_match,
    rule_ratio_passes,
    safe_ratio,
)
from clickwatch.functions.payload import (
    EVENT_FIELDS,
    event_json,
    is_valid_utf8_bytes,
    parse_event_text,
    strip_framing,
)
from clickwatch.functions.sql import register_sql_functions
from clickwatch.functions.timefuncs import MAX_EPOCH_S, event_time, usable_time

__all__ = [
    "EVENT_FIELDS",
    "MAX_EPOCH_S",
    "array_distinct_count",
    "array_label_ratio",
    "event_json",
    "event_time",
    "is_valid_utf8_bytes",
    "label_match",
    "parse_event_text",
    "register_sql_functions",
    "rule_ratio_passes",
    "safe_ratio",
    "strip_framing",
    "usable_time",
]
