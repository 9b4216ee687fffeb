"""Sliding event-time windows and the per-(window, address) features.

Windows are ``window_s`` long and start at every multiple of ``slide_s``
since the epoch, so each usable event lies in ``window_s / slide_s``
windows; events without a usable time lie in none. Grouping is on the raw
address string (case, blanks and Unicode matter) and a null address forms
one group. Repeated rows count again: events carry no id.

Batch jobs count events per (address, category, pane) first and build the
windows from those counts (see ``window_counts``), so the rows that Spark moves
do not multiply with the windows. Streams aggregate the windows directly; their
state per group stays O(distinct categories) instead of holding every event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.config import STANDARD, DetectorConfig
from clickwatch.functions.labels import label_match, safe_ratio
from clickwatch.functions.timefuncs import event_time, floor_to, usable_time

FEATURE_COLUMNS = (
    "window_start",
    "window_end",
    "utime_start",
    "utime_end",
    "ip",
    "cnt",
    "uniq_cnt",
    "clicks",
    "views",
    "ratio",
)

# Length of a block of time in windows: long enough that few panes lie in two blocks.
BLOCK_WINDOWS = 8

# Where a task keeps nearly every row as a group of its own, or a sketch per group, rows go to so many times the usual tasks.
GROUP_TASKS = 4


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC instant of ``unix_time``, null when unusable) if absent."""
    if "event_time" in events.columns:
        return events
    return events.withColumn("event_time", event_time(F.col("unix_time")))


def timed_events(events: DataFrame) -> DataFrame:
    """Events with a usable time, with ``event_time``; the range test reaches the file scan."""
    return with_event_time(events.where(usable_time(F.col("unix_time"))))


def time_window(config: DetectorConfig) -> Column:
    return F.window("event_time", f"{config.window_s} seconds", f"{config.slide_s} seconds")


def distinct_count(col: str, streaming: bool) -> Column:
    """Exact count of distinct non-null values.

    Batch plans use ``count(DISTINCT)``, which Spark runs as two hash
    aggregations in generated code; streaming aggregation does not accept
    distinct aggregates, so streams keep the set of values per group (its
    size bounded by the distinct values, not the events).
    """
    if streaming:
        return F.size(F.collect_set(col))
    return F.count_distinct(F.col(col)).cast("int")


def feature_aggregates(config: DetectorConfig, streaming: bool = False) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("cnt"),
        distinct_count("category_id", streaming).alias("uniq_cnt"),
        F.count_if(label_match("type", config.numerator)).alias("clicks"),
        F.count_if(label_match("type", config.denominator)).alias("views"),
    ]


def window_counts(events: DataFrame, shapes: list[tuple[int, int]], labels: dict[str, str]) -> DataFrame:
    """Batch counts of every (window, ip) group for several window lengths at once.

    ``shapes`` lists (window_s, slide_s); ``labels`` gives the event type that
    each extra column counts. Returns window_s, slide_s, utime_start, ip, cnt,
    uniq_cnt and the label columns.

    Events are counted per (ip, category, pane), the pane being the gcd of all
    slides, and repeated for their windows after the shuffle (see ``deal``). A
    category counts where it occurs last in a window, so distinct categories are
    a plain sum.
    """
    pane_s = math.gcd(*[slide for _, slide in shapes])
    timed = timed_events(events).where(F.col("event_time").isNotNull())
    counts = _in_blocks(timed, pane_s, shapes).groupBy("ip", "block", "category_id", "pane").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(label_match("type", label)).alias(name) for name, label in labels.items()])
    following = F.lead("pane").over(Window.partitionBy("ip", "block", "category_id").orderBy("pane"))
    placed = _in_windows(deal(counts, "ip", "block", times=len(shapes)).withColumn("following", following), shapes)
    last = F.col("category_id").isNotNull() & F.coalesce(F.col("following") >= F.col("utime_start") + F.col("window_s"), F.lit(True))
    keys = ["window_s", "slide_s", "utime_start", "ip"]
    return placed.groupBy("block", *keys).agg(
        F.sum("n").alias("cnt"), F.count_if(last).cast("int").alias("uniq_cnt"), *[F.sum(name).alias(name) for name in labels],
    ).drop("block")


def _block(start: Column, shapes: list[tuple[int, int]]) -> Column:
    return F.floor(start / (BLOCK_WINDOWS * max(window for window, _ in shapes)))


def _in_blocks(timed: DataFrame, pane_s: int, shapes: list[tuple[int, int]]) -> DataFrame:
    """Add the ``pane`` of each event and the ``block`` of time of its windows; events at a border go to both blocks."""
    pane = F.col("pane")
    earliest = [floor_to(pane, slide) - (window - slide) for window, slide in shapes]
    blocks = F.array_distinct(F.array(*[_block(start, shapes) for start in (*earliest, pane)]))
    return timed.withColumn("pane", floor_to(F.unix_seconds("event_time"), pane_s)).withColumn("block", F.explode(blocks))


def deal(rows: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """Deal out ``rows`` by ``keys``, always to ``times`` as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark joins small partitions by their compressed size. Where rows multiply
    afterwards, or most of them are groups of their own, such a task would hold too many.
    """
    return rows.repartition(times * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _in_windows(dealt: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """Each dealt row once per window of its block: adds window_s, slide_s and utime_start."""
    windows = F.concat(*[_windows_of(F.col("pane"), window, slide) for window, slide in shapes])
    placed = dealt.select("*", F.explode(windows).alias("w")).select("*", "w.*")
    return placed.where(_block(F.col("utime_start"), shapes) == F.col("block"))


def _windows_of(pane: Column, window_s: int, slide_s: int) -> Column:
    """The windows of one length that contain a pane."""
    latest = floor_to(pane, slide_s)
    starts = F.sequence(latest - F.lit(window_s - slide_s), latest, F.lit(slide_s).cast("bigint"))
    return F.transform(starts, lambda start: F.struct(
        F.lit(window_s).cast("bigint").alias("window_s"), F.lit(slide_s).cast("bigint").alias("slide_s"), start.alias("utime_start")))


def window_features(events: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """One row per (window, ip) holding at least one usable event.

    Columns: window_start, window_end, utime_start, utime_end, ip, cnt,
    uniq_cnt, clicks, views, ratio. ``clicks``/``views`` count the configured
    numerator/denominator labels; ratio is +Infinity or NaN without views.
    Works on batch and streaming input (declare the watermark on
    ``event_time`` first when streaming).
    """
    if events.isStreaming:
        grouped = timed_events(events).groupBy(time_window(config).alias("window"), F.col("ip"))
        agg = grouped.agg(*feature_aggregates(config, streaming=True))
        start, end = F.unix_seconds("window.start"), F.unix_seconds("window.end")
        bounds = [F.col("window.start"), F.col("window.end")]
    else:
        agg = window_counts(events, [(config.window_s, config.slide_s)], {"clicks": config.numerator, "views": config.denominator})
        start, end = F.col("utime_start"), F.col("utime_start") + config.window_s
        bounds = [F.timestamp_seconds(start), F.timestamp_seconds(end)]
    return agg.select(
        bounds[0].alias("window_start"),
        bounds[1].alias("window_end"),
        start.alias("utime_start"),
        end.alias("utime_end"),
        "ip",
        "cnt",
        "uniq_cnt",
        "clicks",
        "views",
        safe_ratio(F.col("clicks"), F.col("views")).alias("ratio"),
    )


def events_in_blocks(events: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Usable events dealt out by address and ``block`` of time, with the ``pane`` (slide) each lies in.

    Windows are built from them without another shuffle: repeat each event for its
    windows, keep those that start in its block (``BLOCK_WINDOWS`` window lengths), and group by block too.
    """
    timed = timed_events(events).where(F.col("event_time").isNotNull())
    return deal(_in_blocks(timed, config.slide_s, [(config.window_s, config.slide_s)]), "ip", "block", times=GROUP_TASKS)


def window_evidence(events: DataFrame, config: DetectorConfig = STANDARD) -> DataFrame:
    """Per (window, ip): every non-null type and category, duplicates kept, sorted.

    Events are first counted per (ip, type, category, pane), so a flooding
    address has one row per distinct pair rather than every event; windows and
    lists are built from the counts after the shuffle. Few events are alike, so
    they are dealt out before they are counted, and to more tasks than usual: a
    task holds nearly all its rows as groups. Batch only: streams keep lists with ``collect_list``.
    """
    if events.isStreaming:
        windowed = timed_events(events).select(time_window(config).alias("window"), "ip", "type", "category_id")
        agg = windowed.groupBy("window", "ip").agg(
            F.array_sort(F.collect_list("type")).alias("types"),
            F.array_sort(F.collect_list("category_id")).alias("categories"),
        )
        return agg.select(F.unix_seconds("window.start").alias("utime_start"), F.unix_seconds("window.end").alias("utime_end"),
                          "ip", "types", "categories")
    shapes = [(config.window_s, config.slide_s)]
    timed = timed_events(events).where(F.col("event_time").isNotNull())
    keys = ["ip", "block", "type", "category_id", "pane"]
    counts = deal(_in_blocks(timed, config.slide_s, shapes).select(*keys), *keys, times=GROUP_TASKS).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lists = _lists(_in_windows(deal(counts, "ip", "block"), shapes), ["block", "utime_start", "ip"])
    return lists.select("utime_start", (F.col("utime_start") + config.window_s).alias("utime_end"), "ip", "types", "categories")


def evidence_lists(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: sorted lists of every non-null ``type`` and ``category_id``.

    Rows are counted per (keys, type, category) first, with map-side
    combining; the lists are rebuilt from those counts after the shuffle.
    """
    pairs = rows.groupBy(*keys, "type", "category_id").agg(F.count(F.lit(1)).alias("n"))
    return _lists(pairs, keys)


def _lists(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the types and categories of ``pairs``, each repeated ``n`` times."""
    grouped = pairs.groupBy(*keys).agg(F.collect_list(F.struct("type", "category_id", "n")).alias("p"))
    return grouped.select(
        *keys,
        F.array_sort(_repeat(F.col("p"), "type")).alias("types"),
        F.array_sort(_repeat(F.col("p"), "category_id")).alias("categories"),
    )


def _repeat(pairs: Column, field: str) -> Column:
    present = F.filter(pairs, lambda x: x[field].isNotNull())
    return F.flatten(F.transform(present, lambda x: F.array_repeat(x[field], x["n"].cast("int"))))


def assign_windows(events: DataFrame, window_s: int = 120, slide_s: int = 60) -> DataFrame:
    """Each usable event once per window containing it, with utime_start/utime_end.

    A narrow transformation: the ``window_s / slide_s`` window starts are
    computed arithmetically and exploded, with no shuffle.
    """
    DetectorConfig(window_s=window_s, slide_s=slide_s)
    k = window_s // slide_s
    first = floor_to(F.col("unix_time"), slide_s)
    offsets = F.explode(F.array(*[F.lit(i * slide_s) for i in range(k)])).alias("_offset")
    usable = events.where(usable_time(F.col("unix_time")))
    exploded = usable.select("*", offsets)
    start = (first - F.col("_offset")).alias("utime_start")
    return exploded.select(*events.columns, start, (start + F.lit(window_s)).alias("utime_end"))
