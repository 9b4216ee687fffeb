"""Micro-batch sinks that survive restarts and replayed batches.

A micro-batch can be written again after a failure, so every durable sink
here writes through a ``BatchTable``: batch ``b`` replaces exactly what
batch ``b`` wrote before and nothing else, and readers resolve the current
state from committed batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators.latest import latest_by
from clickwatch.sinks.batches import BatchTable
from clickwatch.workspace import remove_own_folder


class SnapshotSink:
    """Complete mode: each trigger's whole result as one batch; readers see the latest.

    The snapshot before the latest stays for readers that have just opened
    it. Older ones that this sink wrote are deleted, so however many triggers
    fire, a run stores two results. A result that became empty reads as empty.
    """

    durable = True

    def __init__(self, path: str):
        self.table = BatchTable(path)
        self._written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._written.append(self.table.write(batch, batch_id))
        while len(self._written) > 2:
            remove_own_folder(batch.sparkSession, self._written.pop(0))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.latest_rows(spark)


class VersionedSink:
    """Update mode: each batch's changed rows under their batch id; readers keep the latest per key."""

    durable = True

    def __init__(self, path: str, keys: Sequence[str]):
        self.table = BatchTable(path)
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self.table.rows(spark)
        columns = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        # Update mode emits a key at most once per batch, so ties on batch_id are the same row.
        return latest_by(rows, self.keys, F.col("batch_id"), columns, ties_identical=True)


class BlocklistSink:
    """Update-mode detector rows written as blocklist versions, one batch id per micro-batch.

    Each row is a version of (ip, window) with its counts so far and the
    write time; readers take the highest batch per key, and expiry follows
    from the latest window end. Rows without an address are not blocked.
    """

    durable = True

    def __init__(self, path: str):
        self.table = BatchTable(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ip").isNotNull()).select(
            "ip", "utime_start", "utime_end", "cnt", "uniq_cnt", "clicks", "views",
            F.current_timestamp().alias("written_at"),
        )
        self.table.write(rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed versions, with their ``batch_id``."""
        return self.table.rows(spark)


def fan_out(*targets: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One read of each micro-batch, written to every target in turn."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for target in targets:
                target(batch, batch_id)
        finally:
            batch.unpersist()

    write.durable = all(getattr(t, "durable", True) for t in targets)
    return write
