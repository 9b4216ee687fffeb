"""Raw input: framed log lines and topic records.

Parsing is a narrow projection (regex framing strip, one JSON parse into
typed fields, all in the JVM), so it runs at scan speed and keeps every
line traceable to its (file, line) or (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.functions.payload import event_json, parse_events
from clickwatch.functions.timefuncs import usable_time
from clickwatch.sinks.tables import replace_table, write_table
from clickwatch.sinks.topics import partition_for, publish
from clickwatch.sources.events import as_events, click_events
from clickwatch.sources.kafka import decode_records, decoded_text
from clickwatch.sources.logs import parse_log_lines
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

CLICK_TOPIC = "clickstream"


def framed_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its typed event fields and whether it held an object."""
    return parse_log_lines(read_table(spark, data_dir, "log_lines"))


def kafka_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record with its position, broker time and typed event fields."""
    return decode_records(read_table(spark, data_dir, "kafka_records"))


def parse_outcome(raw_is_null: Column, parsed: Column) -> Column:
    """First matching outcome: empty, not_object, missing_ip, bad_time, ok."""
    blank = F.coalesce(F.trim(F.regexp_replace(parsed["body"], r"\s", "")) == "", F.lit(False))
    return (
        F.when(raw_is_null | blank, F.lit("empty"))
        .when(~parsed["is_object"], F.lit("not_object"))
        .when(parsed["ip"].isNull(), F.lit("missing_ip"))
        .when(F.coalesce(~usable_time(parsed["unix_time"]), F.lit(True)), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (source, parse outcome) over log lines and topic records."""
    lines = parse_events(
        read_table(spark, data_dir, "log_lines").select(
            F.lit("log_lines").alias("source"), F.col("line").isNull().alias("raw_null"), "line"),
        F.col("line"), ("source", "raw_null"),
    )
    # Invalid UTF-8 decodes to null text: no object, yet not a missing value.
    recs = parse_events(
        read_table(spark, data_dir, "kafka_records").select(
            F.lit("kafka_records").alias("source"), F.col("value").isNull().alias("raw_null"), "value"),
        decoded_text(F.col("value")), ("source", "raw_null"),
    )
    both = lines.unionByName(recs)
    fields = F.struct("ip", "unix_time", "is_object", "body")
    return both.groupBy("source", parse_outcome(F.col("raw_null"), fields).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, usable events, event-time range and array framing."""
    lines = read_table(spark, data_dir, "log_lines")
    parsed = parse_events(lines, F.col("line"), ("file_name", "line_no", "line"))
    usable = F.col("ip").isNotNull() & F.coalesce(usable_time(F.col("unix_time")), F.lit(False))
    usable_t = F.when(usable, F.col("unix_time"))
    summary = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(usable).alias("events"),
        F.min(usable_t).alias("min_unix_time"),
        F.max(usable_t).alias("max_unix_time"),
        F.min_by("line", "line_no").alias("_first"),
        F.max_by("line", "line_no").alias("_last"),
    )
    first = F.regexp_replace(F.col("_first"), r"^\s+|\s+$", "")
    last = F.regexp_replace(F.col("_last"), r"^\s+|\s+$", "")
    framed = F.coalesce(first.startswith("[") & last.endswith("]"), F.lit(False))
    return summary.select("file_name", "lines", "max_line_no", "events", "min_unix_time", "max_unix_time",
                          framed.alias("framed"))


def redelivered_counts(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records whose non-null value equals an earlier record's value.

    Values are grouped by (64-bit hash, length) first, so the shuffle carries
    a few bytes per record instead of the payload; only records in a hash
    group with more than one member are then compared byte for byte, which
    keeps the count exact.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "value", F.xxhash64("value").alias("_h"), F.length("value").alias("_n")
    )
    shared = keyed.groupBy("topic", "partition", "_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    candidates = keyed.join(shared.drop("_c"), ["topic", "partition", "_h", "_n"], "left_semi")
    copies = candidates.groupBy("topic", "partition", "value").agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("topic", "partition").agg(F.sum(F.col("_copies") - 1).alias("redelivered"))


def kafka_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, nulls, re-deliveries, broker time range."""
    records = read_table(spark, data_dir, "kafka_records")
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    joined = stats.join(redelivered_counts(records), ["topic", "partition"], "left")
    return joined.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_values",
        F.coalesce(F.col("redelivered"), F.lit(0)).cast("bigint").alias("redelivered"),
        "min_ts", "max_ts",
    )


def prior_max(df: DataFrame, keys: list[str], order: str, value: str, block_size: int = 1 << 13) -> DataFrame:
    """Add ``prior``: the largest ``value`` among rows of the same keys with smaller ``order``.

    A topic partition can be far larger than one task should sort, so
    ``order`` is cut into blocks: each block's maximum is found by an
    aggregation, maxima of earlier blocks come from a window over the
    (small) block table, and only rows inside one block are sorted together.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size))
    block = Window.partitionBy(*keys, "_block")
    within = blocked.select(
        "*",
        F.max(value).over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)).alias("_within"),
        F.max(value).over(block).alias("_block_max"),
    )
    block_max = within.groupBy(*keys, "_block").agg(F.max("_block_max").alias("_block_max"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    joined = within.drop("_block_max").join(carried, [*keys, "_block"], "left")
    return joined.withColumn("prior", F.greatest("_carry", "_within")).drop("_block", "_carry", "_within")


def late_arrival_report(spark: SparkSession, data_dir: str, allowance_s: int = 300) -> DataFrame:
    """Per partition: how late events arrive against the event time already seen."""
    decoded = decode_records(read_table(spark, data_dir, "kafka_records"))
    timed = decoded.where(usable_time(F.col("unix_time"))).select("topic", "partition", "offset", "unix_time")
    # Both sides of the join below need these few columns; stored, the payloads are parsed once.
    timed = write_table(timed, new_folder(spark, "timed_records"))
    with_prior = prior_max(timed, ["topic", "partition"], "offset", "unix_time")
    lateness = F.greatest(F.coalesce(F.col("prior") - F.col("unix_time"), F.lit(0)), F.lit(0))
    return with_prior.withColumn("lateness", lateness).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("timed_records"),
        F.count_if(F.col("lateness") > 0).alias("late_records"),
        F.count_if(F.col("lateness") > allowance_s).alias("beyond_watermark"),
        F.coalesce(F.max("lateness"), F.lit(0)).cast("bigint").alias("max_lateness_s"),
    )


def event_records(events: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """(topic, value): each event as a compact JSON record (null fields left out)."""
    return events.select(F.lit(topic).alias("topic"), event_json().alias("value"))


def topic_sink_records(spark: SparkSession, data_dir: str, brokers: str | None = None) -> DataFrame:
    """Every stored event serialised as a click-topic record (published when ``brokers`` is given)."""
    records = event_records(click_events(spark, data_dir))
    if brokers:
        publish(records.select("value"), brokers, CLICK_TOPIC, acks="1")
    return records


def export_json_log(events: DataFrame, folder: str) -> DataFrame:
    """Write events as the JSON Lines log in ``folder`` and read them back with the fixed schema.

    An export replaces an earlier one in the same folder.
    """
    lines = events.select("unix_time", "category_id", "ip", "type")
    return as_events(replace_table(lines, folder, "json", ignoreNullFields="true"))


def json_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events round-tripped through a JSON Lines log folder."""
    return export_json_log(click_events(spark, data_dir), new_folder(spark, "json_log"))


def relay_records(lines: DataFrame, order: tuple[str, ...] = ("line_no",), topic: str = CLICK_TOPIC,
                  partitions: int | None = None) -> DataFrame:
    """Log lines as topic records, unchanged bytes, in the ``order`` of lines within each file.

    With the topic's number of ``partitions``, all lines of a file get the
    same one, chosen from the file name, so the topic keeps their order
    while the files spread over all partitions.
    """
    records = lines.select(
        "file_name", *order, F.lit(topic).alias("topic"), F.encode(F.col("line"), "UTF-8").alias("value"))
    if partitions is not None:
        records = records.withColumn("partition", partition_for(F.col("file_name"), partitions))
    return records.repartition("file_name").sortWithinPartitions("file_name", *order)


def log_relay_to_topic(spark: SparkSession, data_dir: str, brokers: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Relay every log line to the click topic and keep a second copy in a log.

    With ``brokers`` the records are published (leader acknowledgement) over
    the topic's ``partitions``; the log copy is always written. Returns the
    relayed records.
    """
    if brokers and partitions is None:
        raise ValueError("give the number of partitions of the topic, so that files spread over all of them")
    records = relay_records(read_table(spark, data_dir, "log_lines"), partitions=partitions)
    if brokers:
        publish(records.select("value", "partition"), brokers, CLICK_TOPIC, acks="1")
    folder = new_folder(spark, "log_relay")
    records.select("file_name", "line_no", F.decode("value", "UTF-8").alias("line")).write.mode("errorifexists").parquet(
        f"{folder}/log_copy"
    )
    return records.select("file_name", "line_no", "topic", "value")


KAFKA_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(value) - count(DISTINCT value) AS redelivered,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM kafka_records GROUP BY ALL"""

JSON_LOG_EXPORT_SQL = "SELECT ip, unix_time, type, category_id FROM click_events"

LOG_RELAY_TO_TOPIC_SQL = "SELECT file_name, line_no, 'clickstream' AS topic, encode(line) AS value FROM log_lines"
