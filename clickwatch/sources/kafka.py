"""Topic records: subscription and value decoding.

Only the record value carries the event; key, offset and broker time are
kept for tracing. A value is decoded as UTF-8 and parsed like a log line;
a null or invalid UTF-8 value yields no object and four null fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.functions.payload import is_valid_utf8_bytes, parse_events

# Columns of a record as the topic source returns them.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topics: str = "clickstream",
    starting_offsets: str = "earliest",
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topics`` with an explicit starting offset.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decoded_text(value: F.Column) -> F.Column:
    """The value as text when it is valid UTF-8, else null."""
    return F.when(is_valid_utf8_bytes(value), value.cast("string"))


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """One row per record: the kept columns, the four typed fields, ``is_object``.

    Each record is parsed once, however later steps filter on the fields.
    """
    return parse_events(records, decoded_text(F.col("value")), keep).drop("body")
