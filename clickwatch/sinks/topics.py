"""Topic records: building them and publishing them.

``publish`` writes with the Spark Kafka connector (acknowledged by the
partition leader by default). ``FolderTopic`` is a file-backed stand-in
with the same record layout for environments without a broker: each
micro-batch lands in its own ``batch_id`` partition, so a replayed batch
replaces its own records and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.sinks.batches import BatchTable


def partition_for(key: Column, partitions: int) -> Column:
    """Stable topic partition of a key, so all records of one key stay in order."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def publish(records: DataFrame, brokers: str, topic: str | None = None, acks: str = "1", **options: str) -> None:
    """Batch-publish ``records`` (value, optional key/partition/topic columns) to Kafka."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("kafka.acks", acks)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


class FolderTopic:
    """A topic kept as Parquet files, one batch of records per micro-batch."""

    def __init__(self, folder: str):
        self.table = BatchTable(folder)

    def write(self, records: DataFrame, batch_id: int) -> None:
        self.table.write(records, batch_id)

    def read(self, spark) -> DataFrame:
        """Every committed record, with the ``batch_id`` that wrote it."""
        return self.table.rows(spark)


class KafkaTopic:
    """A live topic with the same micro-batch interface as ``FolderTopic``.

    Records need a ``value`` column and may carry ``key``, ``partition`` and ``headers``.
    Kafka itself is at-least-once under replays, so consumers keep the
    latest record per key, as the alert and relay records are designed for.
    """

    def __init__(self, brokers: str, topic: str, acks: str = "1"):
        self.brokers = brokers
        self.topic = topic
        self.acks = acks

    def write(self, records: DataFrame, batch_id: int) -> None:
        cols = [c for c in ("key", "value", "partition", "headers") if c in records.columns]
        publish(records.select(*cols), self.brokers, self.topic, self.acks)
