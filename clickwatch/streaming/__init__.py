"""Structured Streaming jobs: detection in complete, append and update
modes, ingest to tables with quarantine, and fan-out copies."""

from clickwatch.streaming.detection import MODES, alert_stream, start_detection, start_file_job, start_kafka_job
from clickwatch.streaming.sinks import BlocklistSink, SnapshotSink, VersionedSink, fan_out

__all__ = [
    "MODES",
    "BlocklistSink",
    "SnapshotSink",
    "VersionedSink",
    "alert_stream",
    "fan_out",
    "start_detection",
    "start_file_job",
    "start_kafka_job",
]
