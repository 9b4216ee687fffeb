"""Blocking bots while the topic's records arrive.

``LiveBlocks`` keeps the records of a stream by micro-batch. Each batch looks
again at the windows that it touches, over all their records so far, so a
detection does not depend on how the records were cut into batches. A detected
window blocks its address until ``ttl_s`` seconds after its end; blocks that
overlap or touch are one. The beginning and the release of each block are
announced once.

``CleanTopic`` uses the blocks to hold back the requests of blocked addresses.

Everything is written by batch id. A batch that is run again after a failure sees
the batches before it only and replaces its own rows, so nothing is lost,
repeated or announced twice. Decisions follow the timestamps of the records. A
record read long after later ones can move a block that was announced already; the
moved block is announced anew, while records that passed stay passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.timefuncs import usable_time
from clickwatch.operators.features import assign_windows
from clickwatch.operators.intervals import in_intervals
from clickwatch.operators.latest import latest_by
from clickwatch.plans.latency import busy_windows
from clickwatch.sinks.batches import BatchTable
from clickwatch.sinks.tables import write_table
from clickwatch.sinks.topics import FolderTopic
from clickwatch.sources.kafka import decode_records
from clickwatch.sources.tables import stream_table
from clickwatch.streaming.detection import run_to_end
from clickwatch.streaming.ingest import start_ingest
from clickwatch.workspace import new_folder

POSITION = ("topic", "partition", "offset")


def joined_blocks(detections: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Blocks of ``detections`` (utime_start, ip, detected_at): ip, blocked_at, released_at, windows.

    A window detected only when its block would have ended blocks nothing.
    """
    end = F.timestamp_seconds(F.col("utime_start") + config.window_s + config.ttl_s)
    spans = detections.where(F.col("ip").isNotNull()).select("ip", F.col("detected_at").alias("first"), end.alias("end"))
    spans = spans.where(F.col("first") < F.col("end"))
    order = Window.partitionBy("ip").orderBy("first", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int")).withColumn(
        "block", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ip", "block").agg(
        F.min("first").alias("blocked_at"), F.max("end").alias("released_at"), F.count(F.lit(1)).alias("windows")).drop("block")


class LiveBlocks:
    """Micro-batch writer that detects bots in decoded records and keeps their blocks under ``folder``."""

    durable = True

    def __init__(self, folder: str, config: DetectorConfig = STANDARD):
        self.config = config
        self.records = BatchTable(f"{folder}/records")
        self.detections = BatchTable(f"{folder}/detections")
        self.announced = BatchTable(f"{folder}/announcements")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in ``batch`` (timestamp and the event columns) and announce what it changes."""
        spark, config = batch.sparkSession, self.config
        usable = batch.where(usable_time("unix_time")).select("timestamp", "ip", "unix_time", "type", "category_id")
        self.records.write(usable, batch_id)
        known = self.records.rows(spark).where(F.col("batch_id") <= batch_id)
        own = known.where(F.col("batch_id") == batch_id)
        first, last, clock = own.agg(F.min("unix_time"), F.max("unix_time"), F.max("timestamp")).first()
        near = known.where(F.col("unix_time").between((first or 0) - config.window_s, (last or 0) + config.window_s))
        touched = assign_windows(own, config.window_s, config.slide_s).select(
            F.col("utime_start").alias("own_start"), F.col("ip").alias("own_ip")).distinct()
        windowed = assign_windows(near.drop("batch_id"), config.window_s, config.slide_s).join(
            touched, (F.col("utime_start") == F.col("own_start")) & F.col("ip").eqNullSafe(F.col("own_ip")), "left_semi")
        self.detections.write(busy_windows(windowed, config), batch_id)

        blocks = self.blocks(spark, batch_id)
        began = blocks.select("ip", F.lit("block").alias("action"), F.col("blocked_at").alias("at"))
        over = blocks.where(F.col("released_at") < F.lit(clock)).select("ip", F.lit("release").alias("action"), F.col("released_at").alias("at"))
        news = began.unionByName(over)
        if batch_id > 0:
            told = self.announced.rows(spark).where(F.col("batch_id") < batch_id)
            news = news.join(told, ["ip", "action", "at"], "left_anti")
        self.announced.write(news, batch_id)

    def blocks(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """All blocks known after the batch ``up_to``, or after the last one."""
        found = self.detections.rows(spark)
        if up_to is not None:
            found = found.where(F.col("batch_id") <= up_to)
        latest = latest_by(found, ["utime_start", "ip"], F.col("batch_id"), ["detected_at"], ties_identical=True)
        return joined_blocks(latest.where(F.col("detected_at").isNotNull()), self.config)

    def announcements(self, spark: SparkSession) -> DataFrame:
        """Every announcement: ip, action (block or release) and the moment it is about."""
        return self.announced.rows(spark).drop("batch_id")


class BlockRecords:
    """Micro-batch writer of raw topic records to ``LiveBlocks``."""

    durable = True

    def __init__(self, blocks: LiveBlocks):
        self.blocks = blocks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.blocks(decode_records(batch, ("timestamp",)), batch_id)


class CleanTopic:
    """Micro-batch writer: records of blocked addresses go to a table under ``folder``, all others to ``topic``.

    A record is held back when its timestamp lies inside a block of its
    address. The record that completes a detection still passes, and so does
    every record without an address.
    """

    durable = True

    def __init__(self, folder: str, topic, config: DetectorConfig = STANDARD):
        self.live = LiveBlocks(f"{folder}/blocks", config)
        self.held = BatchTable(f"{folder}/held-back")
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = write_table(decode_records(batch, (*POSITION, "timestamp", "value")), new_folder(spark, "decoded-records"))
        self.live(records, batch_id)
        blocks = self.live.blocks(spark, batch_id).select(
            "ip", (F.unix_micros("blocked_at") + 1).alias("first"), F.unix_micros("released_at").alias("end"))
        judged = in_intervals(records.select(*POSITION, "ip", "value", F.unix_micros("timestamp").alias("at")), blocks,
                              "ip", "at", "first", "end", "held_back", slot=60_000_000).drop("at")
        self.topic.write(judged.where(~F.col("held_back")).drop("held_back"), batch_id)
        self.held.write(judged.where("held_back").drop("held_back"), batch_id)


def live_ip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of bot addresses found while the topic's records stream in."""
    folder = new_folder(spark, "live_blocks")
    live = LiveBlocks(folder)
    run_to_end(start_ingest(stream_table(spark, data_dir, "kafka_records"), BlockRecords(live), f"{folder}/checkpoint",
                            available_now=True, query_name="live_ip_blocks"))
    return live.blocks(spark)


def live_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records, parted into those passed on to a clean topic and those held back."""
    folder = new_folder(spark, "clean_topic")
    clean = CleanTopic(folder, FolderTopic(f"{folder}/topic"))
    run_to_end(start_ingest(stream_table(spark, data_dir, "kafka_records"), clean, f"{folder}/checkpoint",
                            available_now=True, query_name="live_clean_topic"))
    passed, held = clean.topic.read(spark), clean.held.rows(spark)
    return passed.withColumn("held_back", F.lit(False)).unionByName(held.withColumn("held_back", F.lit(True))).drop("batch_id")
