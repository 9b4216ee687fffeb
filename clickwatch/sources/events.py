"""Click events: the fixed four-field schema and its readers.

An event has no id, so a repeated row is a second event. Every field may be
null; the detector treats ``ip`` as an opaque key and never parses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.sources.tables import read_table, stream_table

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("unix_time", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
    ]
)

def as_events(df: DataFrame) -> DataFrame:
    """Project a DataFrame onto the event schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``click_events`` table in the event schema."""
    return as_events(read_table(spark, data_dir, "click_events"))


def stream_click_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``click_events`` read as a stream."""
    return as_events(stream_table(spark, data_dir, "click_events", max_files_per_trigger))


def read_json_events(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """JSON Lines events with the fixed schema (never inferred); unknown keys ignored."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(EVENT_SCHEMA).json(path)


def events_as_clicks(events: DataFrame) -> DataFrame:
    """Adapt a generic event table (user_id, ts, event_type, props) to click events.

    ip is ``172.10.<user_id div 255>.<user_id mod 255>``; unix_time the whole
    seconds since the epoch, rounded down; category 1000 + (k mod 20) for the
    integer key ``k`` of the JSON ``props``.
    """
    user = F.col("user_id")
    ip = F.when(
        user.isNotNull(),
        F.concat_ws(".", F.lit("172.10"), F.expr("user_id div 255").cast("string"), (user % 255).cast("string")),
    )
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    unix_time = F.expr("div(m - pmod(m, 1000000), 1000000)").alias("unix_time")
    k = F.from_json(F.col("props"), "k variant")["k"]
    k_int = F.when(F.schema_of_variant(k) == "BIGINT", F.try_variant_get(k, "$", "bigint"))
    return events.select(
        F.col("event_id"),
        ip.alias("ip"),
        micros.alias("m"),
        F.col("event_type").alias("type"),
        (F.lit(1000) + k_int % 20).cast("int").alias("category_id"),
    ).select("event_id", "ip", unix_time, "type", "category_id")
