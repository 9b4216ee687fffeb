"""Streaming ingest of raw lines and topic records into event tables.

Each micro-batch is parsed once; accepted events go to the event table and
rejected input, with its raw text and a reason, to a quarantine table.
Both are batch tables (a replayed batch replaces only its own rows), and
the checkpoint records which input each batch covered, so after any number of
stops, restarts and replays every input row is in exactly one output once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from clickwatch.functions.payload import parse_event_text
from clickwatch.functions.timefuncs import event_time
from clickwatch.plans.ingest import parse_outcome, relay_records
from clickwatch.sinks.batches import BatchTable
from clickwatch.sinks.tables import write_table
from clickwatch.sources.kafka import decoded_text
from clickwatch.sources.logs import read_log_folder
from clickwatch.workspace import new_folder, remove_own_folder


class QuarantineIngest:
    """Micro-batch writer splitting parsed input into accepted and quarantined rows."""

    durable = True

    def __init__(self, table: str, quarantine: str, keys: tuple[str, ...], raw: str, decode_bytes: bool = False):
        self.table = BatchTable(table)
        self.quarantine = BatchTable(quarantine)
        self.keys = keys
        self.raw = raw
        self.decode_bytes = decode_bytes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        raw = F.col(self.raw)
        text = decoded_text(raw) if self.decode_bytes else raw
        parsed = batch.select(*self.keys, raw.alias("raw"), parse_event_text(text).alias("e"))
        parsed = parsed.withColumn("reason", parse_outcome(F.col("raw").isNull(), F.col("e")))
        # Stored rather than cached: a cached block holds all texts of a task uncompressed. Only rejects need theirs.
        folder = new_folder(batch.sparkSession, "parsed-input")
        parsed = write_table(parsed.select(
            *self.keys, F.when(F.col("reason") != "ok", F.col("raw")).alias("raw"), F.col("e").dropFields("body").alias("e"), "reason"), folder)
        try:
            accepted = parsed.where(F.col("reason") == "ok").select(
                *self.keys, "e.ip", "e.unix_time", "e.type", "e.category_id",
                event_time(F.col("e.unix_time")).alias("event_time"),
            )
            rejected = parsed.where(F.col("reason") != "ok").select(*self.keys, "raw", "reason")
            self.table.write(accepted, batch_id)
            self.quarantine.write(rejected, batch_id)
        finally:
            remove_own_folder(batch.sparkSession, folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.rows(spark).drop("batch_id")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.rows(spark).drop("batch_id")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of whole files (file_name, block_start, line) with their ``line_no``, counted from 1.

    A task reads the lines of a block in order, so its row ids order them. A
    file is never split over micro-batches, so a line keeps its number when its
    batch is read again.
    """
    order = Window.partitionBy("file_name").orderBy("block_start", "line_at")
    placed = lines.withColumn("line_at", F.monotonically_increasing_id())
    return placed.select("file_name", F.row_number().over(order).cast("bigint").alias("line_no"), "line")


class LineRelay:
    """Micro-batch writer: every line unchanged to the topics, and a second copy to a log table.

    Lines keep their order within a file; the files spread over the topic's
    ``partitions``. Each record carries its file and line number as headers.
    A restart may publish a batch again; consumers keep one record per file
    and line (see ``first_copies``). The log holds every line once.
    """

    durable = True

    def __init__(self, log: str, partitions: int, *topics):
        self.log = BatchTable(log)
        self.partitions = partitions
        self.topics = topics

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else numbered_lines(batch)
        headers = F.array(*[F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))
                            for name in ("file_name", "line_no")])
        records = relay_records(lines, partitions=self.partitions).withColumn("headers", headers)
        for topic in self.topics:
            topic.write(records, batch_id)
        self.log.write(lines.select("file_name", "line_no", "line"), batch_id)

    def read_log(self, spark: SparkSession) -> DataFrame:
        return self.log.rows(spark).drop("batch_id")


def first_copies(records: DataFrame) -> DataFrame:
    """Relayed ``records`` without those that a restart published again: one per file_name and line_no."""
    return records.select("file_name", "line_no", "topic", "partition", "value").dropDuplicates(["file_name", "line_no"])


def start_ingest(stream: DataFrame, writer: QuarantineIngest | LineRelay, checkpoint: str, available_now: bool = False,
                 trigger_s: int = 60, query_name: str | None = None):
    """Run ``writer`` over a stream of raw input with a checkpoint."""
    if not checkpoint:
        raise ValueError("ingest needs a checkpoint folder")
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_s} seconds")
    return w.start()


def start_topic_ingest(spark: SparkSession, brokers: str, table: str, quarantine: str, checkpoint: str,
                       topics: str = "clickstream", starting_offsets: str = "earliest",
                       trigger_s: int = 60) -> StreamingQuery:
    """Subscribe from an explicit starting offset and ingest records into an event table.

    Accepted records are keyed by (partition, offset); rejects keep their
    raw value and a reason. After the first start the checkpoint, not
    ``starting_offsets``, decides where to resume. Needs the Kafka connector.
    """
    from clickwatch.sources.kafka import read_kafka

    writer = QuarantineIngest(table, quarantine, ("partition", "offset", "timestamp"), "value", decode_bytes=True)
    return start_ingest(read_kafka(spark, brokers, topics, starting_offsets), writer, checkpoint,
                        trigger_s=trigger_s, query_name="topic_ingest")


def start_file_ingest(spark: SparkSession, folder: str, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = False, trigger_s: int = 60) -> StreamingQuery:
    """Ingest request log files moved into ``folder`` into an event table.

    Accepted events keep the name of their file; rejected lines go to
    ``quarantine`` with their text and a reason.
    """
    writer = QuarantineIngest(table, quarantine, ("file_name",), "line")
    return start_ingest(read_log_folder(spark, folder), writer, checkpoint, available_now, trigger_s, "file_ingest")


def start_relay(spark: SparkSession, folder: str, topic, partitions: int, log: str, checkpoint: str,
                available_now: bool = False, trigger_s: int = 60) -> StreamingQuery:
    """Relay the lines of log files moved into ``folder`` to ``topic``, and copy them to ``log``.

    ``topic`` is a ``KafkaTopic`` or ``FolderTopic``, ``partitions`` the
    number of partitions that the topic has.
    """
    writer = LineRelay(log, partitions, topic)
    return start_ingest(read_log_folder(spark, folder), writer, checkpoint, available_now, trigger_s, "log_relay")
