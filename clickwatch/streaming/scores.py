"""Bot scores that keep up with the traffic.

The model is trained once on stored events and saved. A stream then counts the
traffic of each address, and every micro-batch scores the addresses whose
counts changed. All features come from one aggregation and describe how an
address behaves, not how much of its traffic is seen, so a model trained on the
event table also fits a topic that carries a part of it. Distinct categories
and minutes are sketched, so the state of an address has a fixed size.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwatch.config import STANDARD
from clickwatch.functions.labels import label_match
from clickwatch.functions.timefuncs import usable_time
from clickwatch.operators.features import GROUP_TASKS, deal
from clickwatch.plans.labels import latest_labels
from clickwatch.plans.models import score, train_bot_classifier
from clickwatch.sinks.tables import write_table
from clickwatch.sources.events import click_events
from clickwatch.sources.kafka import decode_records
from clickwatch.sources.tables import read_table, stream_table
from clickwatch.streaming.detection import run_to_end
from clickwatch.streaming.sinks import VersionedSink
from clickwatch.workspace import new_folder

RATES = ("click_share", "log_events_per_minute", "log_categories_per_minute")


def traffic_rates(events: DataFrame) -> DataFrame:
    """One row per non-null address with a usable event time: its RATES so far, batch or stream.

    The sketches of an address take some kilobytes, so events are dealt out by
    address first: a task that reads a large file would hold sketches of nearly all
    addresses. Stored events are counted per minute and category before that, so
    that a busy address is no burden to its task.
    """
    rows = events.where(F.col("ip").isNotNull() & usable_time("unix_time")).select(
        "ip", F.floor(F.col("unix_time") / 60).alias("minute"), "category_id", F.lit(1).cast("bigint").alias("n"),
        *[F.coalesce(label_match("type", label), F.lit(False)).cast("bigint").alias(name)
          for name, label in (("c", STANDARD.numerator), ("v", STANDARD.denominator))])
    if not events.isStreaming:
        rows = deal(rows, "ip", "minute", times=GROUP_TASKS).groupBy("ip", "minute", "category_id").agg(
            *[F.sum(name).alias(name) for name in ("n", "c", "v")])
    counted = deal(rows, "ip", times=GROUP_TASKS).groupBy("ip").agg(
        F.sum("n").alias("events"), F.sum("c").alias("clicks"), F.sum("v").alias("views"),
        F.approx_count_distinct("category_id", 0.02).alias("categories"), F.approx_count_distinct("minute", 0.02).alias("minutes"),
    )
    # Addresses hardly seen yet start from the usual share of clicks, a quarter.
    share = (F.col("clicks") + 1) / (F.col("clicks") + F.col("views") + 4)
    return counted.select(
        "ip", share.alias("click_share"), F.log1p(F.col("events") / F.col("minutes")).alias("log_events_per_minute"),
        F.log1p(F.col("categories") / F.col("minutes")).alias("log_categories_per_minute"))


def train_live_model(events: DataFrame, labels: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Train and save a model of ``events`` and ``labels`` (ip, is_bot).

    Returns the path of the model and the labelled addresses (ip) that it did
    not learn from, the same fifth that ``bot_classifier`` holds out.
    """
    rates = write_table(traffic_rates(events), f"{folder}/features")
    scores, _ = train_bot_classifier(rates, labels, f"{folder}/model", columns=RATES)
    learned = scores.where(~F.col("held_out")).select("ip")
    return f"{folder}/model", labels.join(learned, "ip", "left_anti").select("ip")


def start_live_scores(events: DataFrame, model_path: str, sink: VersionedSink, checkpoint: str,
                      available_now: bool = False, trigger_s: int = STANDARD.trigger_s) -> StreamingQuery:
    """Score the addresses of a stream of events with a saved model; ``sink`` keeps the current score of each.

    The checkpoint holds what has been read and counted, so a restart goes on
    where the stream stopped.
    """
    if not checkpoint:
        raise ValueError("live scores need a checkpoint folder to resume without loss or repeats")
    model = PipelineModel.load(model_path)

    def write(changed: DataFrame, batch_id: int) -> None:
        sink(score(model, changed), batch_id)

    writer = traffic_rates(events).writeStream.outputMode("update").queryName("live_bot_scores")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_s} seconds")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(write)
    # The stream keeps the settings that hold when it starts. Its state is spread like the events (see traffic_rates).
    conf, tasks = events.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(tasks)
    conf.set(tasks, str(GROUP_TASKS * int(before)))
    try:
        return writer.start()
    finally:
        conf.set(tasks, before)


def live_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bot score of every address of the click topic, by a model of the stored events."""
    folder = new_folder(spark, "live_scores")
    labels = latest_labels(read_table(spark, data_dir, "ip_labels"))
    model, held_out = train_live_model(click_events(spark, data_dir), labels, folder)
    sink = VersionedSink(f"{folder}/scores", ["ip"])
    records = decode_records(stream_table(spark, data_dir, "kafka_records"), keep=())
    run_to_end(start_live_scores(records, model, sink, f"{folder}/checkpoint", available_now=True))
    return sink.read(spark).join(held_out.withColumn("held", F.lit(True)), "ip", "left").select(
        "ip", "bot_score", F.col("held").isNotNull().alias("held_out"))
