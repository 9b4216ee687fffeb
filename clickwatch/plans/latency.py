"""How soon the detector can know.

Records reach the topic some time after the event. ``first_detection`` replays
the records of each window in order of their topic time and finds the moment
from which all rules hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import label_match, safe_ratio
from clickwatch.functions.timefuncs import usable_time
from clickwatch.operators.features import assign_windows, feature_aggregates
from clickwatch.operators.rules import flagged_condition
from clickwatch.sinks.tables import write_table
from clickwatch.sources.kafka import decode_records
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder


def busy_windows(windowed: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Windows with more events and categories than the limits, and when all rules first held.

    ``windowed`` holds the event columns, ``timestamp`` and ``utime_start``, a row
    for each window of a record. Records of equal timestamp count together.
    Returns utime_start, ip, detected_at (null if the rules never held together)
    and still_flagged (whether they hold over all records). Event and category
    counts only grow, so just these few groups are replayed record by record.
    """
    features = windowed.groupBy("utime_start", "ip").agg(*feature_aggregates(config)).withColumn(
        "ratio", safe_ratio(F.col("clicks"), F.col("views")))
    busy = features.where((F.col("cnt") > config.max_events) & (F.col("uniq_cnt") > config.max_categories)).select(
        F.col("utime_start").alias("busy_start"), F.col("ip").alias("busy_ip"), flagged_condition(config).alias("still_flagged"))
    rows = windowed.join(busy, (F.col("utime_start") == F.col("busy_start")) & F.col("ip").eqNullSafe(F.col("busy_ip")))

    group = Window.partitionBy("utime_start", "ip")
    so_far = group.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    newest = F.row_number().over(Window.partitionBy("utime_start", "ip", "category_id").orderBy("timestamp")) == 1
    rows = rows.repartition("utime_start", "ip").withColumn("new_category", newest & F.col("category_id").isNotNull())
    running = rows.select(
        "utime_start", "ip", "timestamp", "still_flagged",
        F.count(F.lit(1)).over(so_far).alias("cnt"), F.count_if("new_category").over(so_far).alias("uniq_cnt"),
        safe_ratio(F.count_if(label_match("type", config.numerator)).over(so_far),
                   F.count_if(label_match("type", config.denominator)).over(so_far)).alias("ratio"),
    )
    detected_at = F.min(F.when(flagged_condition(config), F.col("timestamp"))).alias("detected_at")
    return running.groupBy("utime_start", "ip", "still_flagged").agg(detected_at).select(
        "utime_start", "ip", "detected_at", "still_flagged")


def first_detection(records: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """The first moment at which the records of a (window, ip) group break all rules, where there is one.

    ``records`` holds the event columns and ``timestamp``. Returns utime_start,
    ip, detected_at, delay_s (whole seconds since the window began) and still_flagged.
    """
    found = busy_windows(assign_windows(records, config.window_s, config.slide_s), config)
    delay = F.unix_seconds("detected_at") - F.col("utime_start")
    return found.where(F.col("detected_at").isNotNull()).select("utime_start", "ip", "detected_at", delay.alias("delay_s"), "still_flagged")


def timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records with a usable event time, decoded once and stored without their payload."""
    decoded = decode_records(read_table(spark, data_dir, "kafka_records"))
    rows = decoded.where(usable_time("unix_time")).select("timestamp", "ip", "unix_time", "type", "category_id")
    return write_table(rows, new_folder(spark, "timed-records"))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each bot window could first be flagged from the topic, and whether the alert stands."""
    return first_detection(timed_records(spark, data_dir))
