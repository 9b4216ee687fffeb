"""The blocklist sink: versioned alert rows written once per micro-batch.

Each batch writes its rows under its own ``batch_id`` partition, so writing
a batch again (a replay after a failure) replaces only that batch. Readers
resolve the current version of each (ip, window) as the row with the
highest ``batch_id``. An address stays blocked until ``ttl_s`` seconds
after the end of its latest flagged window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.config import STANDARD
from clickwatch.functions.labels import safe_ratio
from clickwatch.operators.rules import flagged_condition
from clickwatch.plans.detection import features_sql
from clickwatch.sinks.batches import BatchTable
from clickwatch.sinks.tables import replace_table
from clickwatch.plans.detection import window_features as standard_features
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

BLOCKLIST_COLUMNS = ("ip", "utime_start", "utime_end", "batch_id", "cnt", "uniq_cnt", "clicks", "views", "written_at")

# Minutes reported by the active-blocklist job: the three days of the
# stored traffic, 2026-03-02 00:00 to 2026-03-05 00:00 UTC.
SPAN_START = 1772409600
SPAN_END = 1772668800


def current_versions(entries: DataFrame) -> DataFrame:
    """The row with the highest batch_id per (ip, utime_start).

    A batch writes one row per key, and a replayed batch writes it again
    identically, so taking each column at the highest batch_id separately
    yields that one row. Every kept column is fixed-width, which lets Spark
    aggregate by hashing instead of sorting.
    """
    cols = [c for c in BLOCKLIST_COLUMNS if c not in ("ip", "utime_start", "batch_id")]
    latest = entries.groupBy("ip", "utime_start").agg(
        F.max("batch_id").alias("batch_id"), *[F.max_by(c, "batch_id").alias(c) for c in cols]
    )
    return latest.select(*BLOCKLIST_COLUMNS)


def blocklist_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each flagged (address, window) in the sink."""
    return current_versions(read_table(spark, data_dir, "blocklist_entries"))


def _version_passes():
    config = STANDARD
    ratio = safe_ratio(F.col("clicks"), F.col("views"))
    return (
        (F.col("cnt") > config.max_events)
        & (F.col("uniq_cnt") > config.max_categories)
        & ((F.col("views") == 0) | (ratio > config.max_ratio))
    )


def withdrawn(entries: DataFrame) -> DataFrame:
    """(ip, window) pairs whose latest version fails the rules after an earlier one passed."""
    grouped = entries.groupBy("ip", "utime_start").agg(
        F.max_by(F.struct("batch_id", "cnt", "clicks", "views", _version_passes().alias("passes")), F.col("batch_id")).alias("latest"),
        F.min(F.when(_version_passes(), F.col("batch_id"))).alias("first_pass_batch"),
    )
    return grouped.where(~F.col("latest.passes") & F.col("first_pass_batch").isNotNull()).select(
        "ip",
        "utime_start",
        "first_pass_batch",
        F.col("latest.batch_id").alias("latest_batch"),
        F.col("latest.cnt").alias("latest_cnt"),
        F.col("latest.clicks").alias("latest_clicks"),
        F.col("latest.views").alias("latest_views"),
    )


def withdrawn_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist windows whose alert later events withdrew."""
    return withdrawn(read_table(spark, data_dir, "blocklist_entries"))


def active_at_minutes(entries: DataFrame, ttl_s: int, first_minute: int, last_minute: int) -> DataFrame:
    """(as_of, ip, last_window_end, expires_at) for every minute an address is blocked.

    A row written at w with window end e keeps its address blocked at each
    minute t with w <= t < e + ttl. The address's latest window end at t is
    reached by one of those rows (a larger end written earlier would block
    t itself), so each row only expands to the few minutes it covers and
    one aggregation per (minute, ip) finishes the job, with no join.
    """
    written_us = F.unix_micros("written_at")
    first = F.greatest(F.expr("ceil(w / 60000000)").cast("bigint") * 60, F.lit(first_minute))
    last = F.least(F.floor((F.col("utime_end") + ttl_s - 1) / 60).cast("bigint") * 60, F.lit(last_minute))
    spans = entries.select("ip", "utime_end", written_us.alias("w")).select(
        "ip", "utime_end", first.alias("first"), last.alias("last")
    ).where(F.col("first") <= F.col("last"))
    minutes = spans.select("ip", "utime_end", F.explode(F.sequence("first", "last", F.lit(60).cast("bigint"))).alias("as_of"))
    active = minutes.groupBy("as_of", "ip").agg(F.max("utime_end").alias("last_window_end"))
    return active.withColumn("expires_at", F.col("last_window_end") + ttl_s)


def active_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses blocked at each minute of the stored span (90 s expiry)."""
    entries = read_table(spark, data_dir, "blocklist_entries")
    return active_at_minutes(entries, STANDARD.ttl_s, SPAN_START, SPAN_END)


def upsert_alerts(rows: DataFrame, batch_id: int, history: DataFrame, sink: str) -> DataFrame:
    """Write ``rows`` as batch ``batch_id`` of the blocklist sink; return the merged current versions.

    The batch replaces only its own earlier output, so repeating the same
    batch changes nothing; ``history`` holds versions written before. The
    merged blocklist is stored as the table ``<sink>/current``.
    """
    table = BatchTable(sink)
    table.write(rows.select(*[c for c in BLOCKLIST_COLUMNS if c != "batch_id"]), batch_id)
    written = table.rows(rows.sparkSession).select(*BLOCKLIST_COLUMNS)
    merged = current_versions(history.select(*BLOCKLIST_COLUMNS).unionByName(written))
    return replace_table(merged, f"{sink}/current")


def new_blocklist_rows(features: DataFrame) -> DataFrame:
    """This run's alerts as blocklist rows: non-null ip, counts so far, write time."""
    flagged = features.where(flagged_condition(STANDARD) & F.col("ip").isNotNull())
    return flagged.select(
        "ip", "utime_start", "utime_end", "cnt", "uniq_cnt", "clicks", "views",
        F.current_timestamp().alias("written_at"),
    )


def blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the standard detector's alerts into the blocklist as the next batch."""
    history = read_table(spark, data_dir, "blocklist_entries")
    next_batch = history.agg(F.max("batch_id")).first()[0]
    next_batch = 0 if next_batch is None else next_batch + 1
    rows = new_blocklist_rows(standard_features(spark, data_dir))
    return upsert_alerts(rows, next_batch, history, new_folder(spark, "blocklist"))


BLOCKLIST_LATEST_SQL = """
SELECT ip, utime_start, utime_end, batch_id, cnt, uniq_cnt, clicks, views, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip, utime_start ORDER BY batch_id DESC) AS rn
      FROM blocklist_entries) WHERE rn = 1"""

_PASSES = "(cnt > 59 AND uniq_cnt > 15 AND (views = 0 OR clicks::DOUBLE / views > 2.5))"

WITHDRAWN_VERDICTS_SQL = f"""
WITH l AS ({BLOCKLIST_LATEST_SQL}),
p AS (SELECT ip, utime_start, min(batch_id) AS first_pass_batch FROM blocklist_entries WHERE {_PASSES} GROUP BY ALL)
SELECT l.ip, l.utime_start, p.first_pass_batch, l.batch_id AS latest_batch, l.cnt AS latest_cnt,
       l.clicks AS latest_clicks, l.views AS latest_views
FROM l JOIN p USING (ip, utime_start)
WHERE NOT (l.cnt > 59 AND l.uniq_cnt > 15 AND (l.views = 0 OR l.clicks::DOUBLE / l.views > 2.5))"""

ACTIVE_BLOCKLIST_SQL = f"""
WITH m AS (SELECT range AS as_of FROM range({SPAN_START}, {SPAN_END} + 1, 60)),
e AS (SELECT m.as_of, b.ip, max(b.utime_end) AS last_window_end
      FROM m JOIN blocklist_entries b ON epoch_us(b.written_at) <= m.as_of * 1000000
      GROUP BY ALL)
SELECT as_of, ip, last_window_end, last_window_end + 90 AS expires_at FROM e WHERE last_window_end + 90 > as_of"""

BLOCKLIST_UPSERT_SQL = f"""
WITH f AS ({features_sql()}),
b AS (SELECT max(batch_id) + 1 AS next FROM blocklist_entries),
n AS (SELECT ip, utime_start, utime_end, (SELECT next FROM b) AS batch_id, cnt, uniq_cnt, clicks, views,
             NULL::TIMESTAMPTZ AS written_at
      FROM f WHERE ip IS NOT NULL AND cnt > 59 AND uniq_cnt > 15 AND (views = 0 OR clicks::DOUBLE / views > 2.5)),
u AS (SELECT * FROM n UNION ALL
      SELECT ip, utime_start, utime_end, batch_id, cnt, uniq_cnt, clicks, views, written_at FROM blocklist_entries)
SELECT ip, utime_start, utime_end, batch_id, cnt, uniq_cnt, clicks, views, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip, utime_start ORDER BY batch_id DESC) AS rn FROM u) WHERE rn = 1"""
