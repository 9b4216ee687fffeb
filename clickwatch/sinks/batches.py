"""Tables written one micro-batch at a time.

Every write of a batch goes to a folder of its own; a commit record then
names that folder as the batch's content, with the schema of its rows. A
batch written again (a replay after a failure) is committed again, and
readers take its last commit only. So a replay replaces exactly what the
batch wrote before, also when it has no rows now, nothing already written is
deleted, and rows of a write that never finished are not read.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = "batch_id bigint, attempt string, schema string"


class BatchTable:
    """Rows under ``<path>/rows/batch_id=/attempt=``, commit records under ``<path>/commits``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_rows(self, df: DataFrame, batch_id: int) -> str:
        """Write the rows of a batch, unread until committed; return the name of the attempt."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(self.folder(batch_id, attempt))
        return attempt

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write and commit a batch; return the folder that holds its rows."""
        attempt = self.write_rows(df, batch_id)
        record = df.sparkSession.createDataFrame([(int(batch_id), attempt, df.schema.json())], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return self.folder(batch_id, attempt)

    def folder(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/rows/batch_id={int(batch_id)}/attempt={attempt}"

    def commits(self, spark: SparkSession) -> DataFrame:
        """The last commit of every batch: batch_id, attempt, schema."""
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        return commits.groupBy("batch_id").agg(
            F.max("attempt").alias("attempt"), F.max_by("schema", "attempt").alias("schema"))

    def _latest(self, spark: SparkSession) -> tuple[int, str, T.StructType]:
        row = self.commits(spark).orderBy(F.col("batch_id").desc()).first()
        if row is None:
            raise ValueError(f"no batch has been committed to {self.path}")
        return row["batch_id"], row["attempt"], T.StructType.fromJson(json.loads(row["schema"]))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Rows of every committed batch, with their ``batch_id``."""
        _, _, schema = self._latest(spark)
        full = T.StructType(schema.fields + [
            T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
        rows = spark.read.schema(full).parquet(f"{self.path}/rows")
        # One row per batch. A shuffle by batch would send all rows of a large batch to one task.
        commits = F.broadcast(self.commits(spark))
        return rows.join(commits, ["batch_id", "attempt"], "left_semi").select(*schema.names, "batch_id")

    def latest_rows(self, spark: SparkSession) -> DataFrame:
        """Rows of the highest committed batch only, without ``batch_id``."""
        batch_id, attempt, schema = self._latest(spark)
        return spark.read.schema(schema).parquet(self.folder(batch_id, attempt))
