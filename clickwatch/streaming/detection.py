"""The detector as a streaming query.

``alert_stream`` declares the watermark on ``event_time`` and applies the
same window features and rules as the batch jobs, so a finished stream
equals the batch result over the same rows:

* ``complete``: every trigger re-emits all current alerts; late rows are
  always counted and state is never dropped (state grows with the data).
* ``append``: a window's alerts are emitted once, after the watermark
  passes its end; later rows for it are dropped and its state released.
* ``update``: rows are filtered only on the two counts, which can only
  grow; the ratio verdict rides along as ``flagged`` so a withdrawn alert
  is corrected downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import rule_ratio_passes
from clickwatch.functions.timefuncs import floor_to, usable_time
from clickwatch.operators.features import window_features, with_event_time
from clickwatch.operators.rules import alert_order, alerts
from clickwatch.workspace import new_folder

MODES = ("complete", "append", "update")

UPDATE_COLUMNS = ("utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "ratio", "flagged")

# Update-mode rows also carry the label counts, for sinks that keep them.
UPDATE_ROW_COLUMNS = ("utime_start", "utime_end", "ip", "cnt", "uniq_cnt", "clicks", "views", "ratio", "flagged")


def alert_stream(events: DataFrame, config: DetectorConfig = STANDARD, mode: str = "complete") -> DataFrame:
    """Streaming alerts of ``events`` (any DataFrame with the event columns)."""
    if mode not in MODES:
        raise ValueError(f"output mode must be one of {MODES}, got {mode!r}")
    watermarked = with_event_time(events).withWatermark("event_time", f"{config.watermark_s} seconds")
    features = window_features(watermarked, config)
    if mode != "update":
        return alerts(features, config)
    growing = (F.col("cnt") > config.max_events) & (F.col("uniq_cnt") > config.max_categories)
    verdict = rule_ratio_passes(F.col("ratio"), config.max_ratio, config.flag_undefined_ratio)
    return features.where(growing).select(*UPDATE_ROW_COLUMNS[:-1], verdict.alias("flagged"))


def start_detection(
    events: DataFrame,
    sink,
    checkpoint: str | None = None,
    config: DetectorConfig = STANDARD,
    mode: str = "complete",
    available_now: bool = False,
    query_name: str = "stream1",
    show_schemas: bool = False,
    console_rows: int = 20,
) -> StreamingQuery:
    """Start the detection stream and return its handle.

    ``sink`` is ``"console"`` (rows untruncated, ordered in complete mode),
    a folder path (Parquet file sink, append mode, exactly once) or a
    micro-batch writer ``f(batch_df, batch_id)`` such as ``SnapshotSink``.
    A durable sink needs a ``checkpoint`` folder, which keeps source
    progress and aggregation state across restarts. The trigger is every
    ``config.trigger_s`` seconds, or one run over the available input.
    """
    result = alert_stream(events, config, mode)
    durable = sink != "console" and getattr(sink, "durable", True)
    if durable and not checkpoint:
        raise ValueError("a durable sink needs a checkpoint folder to resume without loss or repeats")
    if not checkpoint:
        # Keep even a console query's progress on shared storage, not the driver's local disk.
        checkpoint = new_folder(events.sparkSession, f"checkpoint-{query_name}")
    if show_schemas:
        events.printSchema()
        result.printSchema()
    # The console shows alerts busiest first; a stream can be sorted only in complete mode.
    shown = result.orderBy(*alert_order()) if sink == "console" and mode == "complete" else result
    writer = shown.writeStream.outputMode(mode).queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.trigger_s} seconds")
    writer = writer.option("checkpointLocation", checkpoint)
    if sink == "console":
        return writer.format("console").option("truncate", False).option("numRows", console_rows).start()
    if isinstance(sink, str):
        if mode != "append":
            raise ValueError("a file sink takes append mode only")
        return writer.format("parquet").option("path", sink).start()
    return writer.foreachBatch(sink).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a run-once query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def watermark_metrics(query: StreamingQuery) -> list[dict]:
    """Per finished micro-batch: input rows, rows dropped as too late, state rows, watermark.

    Spark keeps the progress of the last batches only, 100 by default. When
    earlier ones may be gone, this fails rather than leave them out.
    """
    out = []
    kept = int(SparkSession.active().conf.get("spark.sql.streaming.numRecentProgressUpdates", "100"))
    if len(query.recentProgress) >= kept:
        raise ValueError("early batches may be missing: raise spark.sql.streaming.numRecentProgressUpdates")
    for p in query.recentProgress:
        ops = p.get("stateOperators") or [{}]
        out.append({
            "batch_id": int(p["batchId"]),
            "input_rows": int(p.get("numInputRows", 0)),
            "dropped_by_watermark": int(sum(o.get("numRowsDroppedByWatermark", 0) for o in ops)),
            "state_rows": int(sum(o.get("numRowsTotal", 0) for o in ops)),
            "watermark": (p.get("eventTime") or {}).get("watermark"),
        })
    return out


def missed_windows(events: DataFrame, watermark: Column, config: DetectorConfig = STANDARD) -> DataFrame:
    """Events that come too late for one or more of their windows, with ``missed``: how many.

    A window that ends at or before ``watermark``, the one under which the
    events are read, is closed: append and update mode leave the event out.
    """
    last_end = floor_to(F.col("unix_time"), config.slide_s) + config.window_s
    still_open = F.ceil((last_end - F.unix_seconds(watermark)) / config.slide_s)
    windows = F.lit(config.windows_per_event).cast("bigint")
    missed = windows - F.greatest(F.lit(0).cast("bigint"), F.least(windows, still_open))
    return events.where(usable_time(F.col("unix_time"))).withColumn("missed", missed).where(F.col("missed") > 0)


def start_file_job(spark, folder: str, sink="console", checkpoint: str | None = None,
                   config: DetectorConfig = STANDARD, mode: str = "complete", available_now: bool = False,
                   await_termination: bool = False) -> StreamingQuery:
    """The file job: request log files moved into ``folder`` -> detector -> sink.

    Each new file is read once, line by line: framed as one JSON array or
    plain JSON Lines. A field of the wrong type is null. By default the
    whole result is printed every ``config.trigger_s`` seconds, cells
    untruncated, as query ``stream1``, with both schemas shown at start.
    """
    from clickwatch.sources.events import as_events
    from clickwatch.sources.logs import parse_log_lines, read_log_folder

    events = as_events(parse_log_lines(read_log_folder(spark, folder), keep=()))
    query = start_detection(events, sink, checkpoint, config, mode, available_now, "stream1", show_schemas=True)
    if await_termination:
        query.awaitTermination()
    return query


def start_kafka_job(spark, brokers: str, topics: str = "clickstream", starting_offsets: str = "latest",
                    sink="console", checkpoint: str | None = None, config: DetectorConfig = STANDARD,
                    mode: str = "complete", await_termination: bool = False) -> StreamingQuery:
    """The topic job: subscribe -> decode each value -> detector -> sink.

    Needs the Spark Kafka connector. ``starting_offsets`` applies to the
    first start only; afterwards the checkpoint decides where to resume.
    """
    from clickwatch.sources.events import as_events
    from clickwatch.sources.kafka import decode_records, read_kafka

    events = as_events(decode_records(read_kafka(spark, brokers, topics, starting_offsets), keep=()))
    query = start_detection(events, sink, checkpoint, config, mode, False, "stream1", show_schemas=True)
    if await_termination:
        query.awaitTermination()
    return query
