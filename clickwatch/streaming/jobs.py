"""Streaming jobs over stored tables, each run once over all available input.

A stored table is read as a file stream (each file once), which is how a
landing folder of finished files is consumed in production; topic records
stored with the topic source's columns stand in for a live subscription
and go through the same decoding. Each job keeps its checkpoint and sink
under the session's ``spark.checkpoint.dir`` and returns what its sink
holds when the run ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators.rules import ALERT_COLUMNS
from clickwatch.plans.detection import ALERTS_SQL, FLAGGED_SQL, RATIO_SQL, features_sql
from clickwatch.sinks.topics import FolderTopic, KafkaTopic
from clickwatch.sources.events import as_events, stream_click_events
from clickwatch.sources.kafka import decode_records
from clickwatch.sources.logs import parse_log_lines
from clickwatch.sources.tables import stream_table
from clickwatch.streaming.detection import UPDATE_COLUMNS, run_to_end, start_detection
from clickwatch.streaming.ingest import LineRelay, QuarantineIngest, first_copies, start_ingest
from clickwatch.streaming.sinks import BlocklistSink, SnapshotSink, VersionedSink, fan_out
from clickwatch.workspace import new_folder

ALERT_TOPIC = "click-alerts"

# Columns of an alert row as the file sink stores them; given when reading so
# that a folder holding no alerts yet still reads as an empty table.
ALERT_SCHEMA = (
    "window_end timestamp, window_start timestamp, ip string, uniq_cnt int, cnt bigint, ratio double, "
    "utime_end bigint, utime_start bigint"
)


def _complete_run(spark: SparkSession, events: DataFrame, purpose: str) -> DataFrame:
    folder = new_folder(spark, purpose)
    sink = SnapshotSink(f"{folder}/alerts")
    run_to_end(start_detection(events, sink, f"{folder}/checkpoint", mode="complete", available_now=True,
                               query_name=purpose))
    return sink.read(spark).select(*ALERT_COLUMNS)


def stream_complete_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard detector as a complete-mode stream over the event table."""
    return _complete_run(spark, stream_click_events(spark, data_dir), "stream_complete")


def file_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode alerts from the request log lines, parsed with the fixed schema."""
    lines = stream_table(spark, data_dir, "log_lines")
    events = as_events(parse_log_lines(lines, keep=()))
    return _complete_run(spark, events, "file_stream")


def kafka_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode alerts from topic records, value decoded and parsed."""
    records = stream_table(spark, data_dir, "kafka_records")
    events = as_events(decode_records(records, keep=()))
    return _complete_run(spark, events, "kafka_stream")


def append_alerts_to_folder(spark: SparkSession, events: DataFrame, folder: str,
                            query_name: str = "append_alerts") -> DataFrame:
    """Append-mode alerts into a Parquet folder; readers see committed files only."""
    run_to_end(start_detection(events, f"{folder}/alerts", f"{folder}/checkpoint", mode="append",
                               available_now=True, query_name=query_name))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts").select(*ALERT_COLUMNS)


def stream_append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-window alerts, each emitted once, with a 300 s watermark."""
    return append_alerts_to_folder(spark, stream_click_events(spark, data_dir), new_folder(spark, "stream_append"),
                                   "stream_append_alerts")


def alerts_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-window alerts archived as files, each alert written once."""
    return append_alerts_to_folder(spark, stream_click_events(spark, data_dir), new_folder(spark, "alerts_to_files"),
                                   "alerts_to_files")


def stream_update_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-mode detection; the sink keeps the latest row per (window, ip)."""
    folder = new_folder(spark, "stream_update")
    sink = VersionedSink(f"{folder}/alerts", ["utime_start", "ip"])
    run_to_end(start_detection(stream_click_events(spark, data_dir), sink, f"{folder}/checkpoint", mode="update",
                               available_now=True, query_name="stream_update"))
    return sink.read(spark).select(*UPDATE_COLUMNS)


def stream_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-mode detection feeding the blocklist sink; returns its current versions."""
    from clickwatch.plans.blocklist import BLOCKLIST_COLUMNS, current_versions

    folder = new_folder(spark, "stream_blocklist")
    sink = BlocklistSink(f"{folder}/blocklist")
    run_to_end(start_detection(stream_click_events(spark, data_dir), sink, f"{folder}/checkpoint", mode="update",
                               available_now=True, query_name="stream_blocklist"))
    return current_versions(sink.read(spark)).select(*BLOCKLIST_COLUMNS)


def alert_records(updates: DataFrame) -> DataFrame:
    """Topic records for update-mode rows: JSON value while flagged, a null value once withdrawn.

    The key is the address. The topic chooses a record's partition from its
    key, so all records of an address stay in order. Consumers keep the latest
    record per (key, utime_start).
    """
    ratio = F.when(~F.isnan("ratio") & (F.abs("ratio") != F.lit(float("inf"))), F.col("ratio"))
    value = F.to_json(
        F.struct("ip", "utime_start", "utime_end", "cnt", "uniq_cnt", ratio.alias("ratio")),
        {"ignoreNullFields": "false"},
    )
    return updates.where(F.col("ip").isNotNull()).select(
        F.lit(ALERT_TOPIC).alias("topic"),
        F.col("ip").alias("key"),
        "utime_start",
        F.when(F.col("flagged"), value).alias("value"),
    )


class AlertPublisher:
    """Micro-batch writer of alert records to topics (``KafkaTopic`` or ``FolderTopic``)."""

    durable = True

    def __init__(self, *topics):
        self.topics = topics

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = alert_records(batch).persist()
        try:
            for topic in self.topics:
                topic.write(records, batch_id)
        finally:
            records.unpersist()


def alerts_to_topic(spark: SparkSession, data_dir: str, brokers: str | None = None) -> DataFrame:
    """Alerts published as JSON records keyed by address; returns the consumers' final view."""
    folder = new_folder(spark, "alerts_to_topic")
    topic = FolderTopic(f"{folder}/topic")
    targets = [topic] + ([KafkaTopic(brokers, ALERT_TOPIC)] if brokers else [])
    run_to_end(start_detection(stream_click_events(spark, data_dir), AlertPublisher(*targets),
                               f"{folder}/checkpoint", mode="update", available_now=True,
                               query_name="alerts_to_topic"))
    records = topic.read(spark)
    from clickwatch.operators.latest import latest_by

    latest = latest_by(records, ["key", "utime_start"], F.col("batch_id"), ["topic", "value"])
    return latest.where(F.col("value").isNotNull()).select("topic", "key", "utime_start", "value")


def file_ingest_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request log lines streamed into an event table, unusable lines quarantined."""
    folder = new_folder(spark, "file_ingest")
    writer = QuarantineIngest(f"{folder}/events", f"{folder}/quarantine", ("file_name", "line_no"), "line")
    run_to_end(start_ingest(stream_table(spark, data_dir, "log_lines"), writer, f"{folder}/checkpoint",
                            available_now=True))
    return writer.read(spark).select("file_name", "line_no", "ip", "unix_time", "type", "category_id", "event_time")


def kafka_ingest_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records streamed into an event table keyed by position, rejects quarantined."""
    folder = new_folder(spark, "kafka_ingest")
    writer = QuarantineIngest(f"{folder}/events", f"{folder}/quarantine", ("partition", "offset", "timestamp"),
                              "value", decode_bytes=True)
    run_to_end(start_ingest(stream_table(spark, data_dir, "kafka_records"), writer, f"{folder}/checkpoint",
                            available_now=True))
    return writer.read(spark).select("partition", "offset", "timestamp", "ip", "unix_time", "type", "category_id",
                                     "event_time")


def live_log_relay(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Log lines relayed to the click topic as they arrive, with a log copy; returns the topic's records."""
    folder = new_folder(spark, "live_relay")
    topic = FolderTopic(f"{folder}/topic")
    run_to_end(start_ingest(stream_table(spark, data_dir, "log_lines"), LineRelay(f"{folder}/log", partitions, topic),
                            f"{folder}/checkpoint", available_now=True, query_name="live_log_relay"))
    return first_copies(topic.read(spark))


class LineCopy:
    """Micro-batch writer of (file_name, line_no, line) copies under the batch id."""

    durable = True

    def __init__(self, folder: str):
        self.topic = FolderTopic(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.topic.write(batch.select("file_name", "line_no", "line"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.topic.read(spark).drop("batch_id")


def fan_out_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed log line copied to a topic target and a log target from one read."""
    folder = new_folder(spark, "fan_out")
    topic, log = LineCopy(f"{folder}/topic"), LineCopy(f"{folder}/log")
    lines = stream_table(spark, data_dir, "log_lines")
    query = lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        fan_out(topic, log)).trigger(availableNow=True).start()
    run_to_end(query)
    return topic.read(spark).select(F.lit("topic").alias("target"), "*").unionByName(
        log.read(spark).select(F.lit("log").alias("target"), "*")
    )


# ---------------------------------------------------------------- reference SQL

APPEND_ALERTS_SQL = f"""
SELECT * FROM ({ALERTS_SQL}) a
WHERE utime_end <= (SELECT max(unix_time) FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799) - 300"""

UPDATE_ALERTS_SQL = f"""
SELECT utime_start, utime_end, ip, cnt, uniq_cnt, {RATIO_SQL} AS ratio, ({FLAGGED_SQL}) AS flagged
FROM ({features_sql()}) f WHERE cnt > 59 AND uniq_cnt > 15"""

STREAM_BLOCKLIST_SQL = f"""
SELECT ip, utime_start, utime_end, 0::BIGINT AS batch_id, cnt, uniq_cnt, clicks, views
FROM ({features_sql()}) f WHERE ip IS NOT NULL AND cnt > 59 AND uniq_cnt > 15"""

FAN_OUT_COPIES_SQL = """
SELECT 'topic' AS target, file_name, line_no, line FROM log_lines
UNION ALL SELECT 'log' AS target, file_name, line_no, line FROM log_lines"""
