"""Readers: stored tables, JSON event logs, framed log lines and topic records."""

from clickwatch.sources.events import (
    EVENT_SCHEMA,
    click_events,
    events_as_clicks,
    read_json_events,
    stream_click_events,
)
from clickwatch.sources.kafka import KAFKA_SCHEMA, decode_records, read_kafka
from clickwatch.sources.logs import parse_log_lines, read_log_folder
from clickwatch.sources.tables import read_table, stream_table, table_path

__all__ = [
    "EVENT_SCHEMA",
    "KAFKA_SCHEMA",
    "click_events",
    "decode_records",
    "events_as_clicks",
    "parse_log_lines",
    "read_json_events",
    "read_kafka",
    "read_log_folder",
    "read_table",
    "stream_click_events",
    "stream_table",
    "table_path",
]
