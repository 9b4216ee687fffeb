"""Exact deduplication as a stateful stream.

Every text is reduced to the SHA-256 digest of its normalised bytes (only A-Z
lower-cased, null as empty). The digests flow through a streaming aggregation
whose state lives on disk in RocksDB and never expires. For each digest it
keeps the row that stays (largest doc_id), where that row's content lies
(file and position), and how many rows had it. A long-running stream and a
one-off run over a stored corpus share this state layout.

A digest that was hit more than once is then checked on full bytes: the
smallest and the largest text under it must be equal. Texts that differ under
one digest are grouped by the texts themselves.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import documents, located, placed, stored, with_row_values
from clickwatch.workspace import new_folder

#: State on disk, without space reserved ahead for each of many small partitions. All stores of an
#: executor share one memory limit, since their memory lies outside the Java heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HIT_SALTS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(_normal(text).cast("binary"), 256)


def digest_state(prints: DataFrame) -> DataFrame:
    """The keyed state over a batch or stream of (digest, doc_id, row_file, row_at) rows.

    ``held`` is the row that stays: largest doc_id, then the last place in
    storage; ``hits`` counts the rows seen. Both only ever grow, so of
    several states of a digest the greatest is the latest.
    """
    held = F.max(F.struct("doc_id", "row_file", "row_at")).alias("held")
    return prints.groupBy("digest").agg(held, F.count("*").alias("hits"))


def start_dedup(prints: DataFrame, checkpoint: str, target: str):
    """Start or resume the deduplicating stream; changed states go to ``target``.

    ``prints`` is a stream of (digest, doc_id, row_file, row_at). The stream
    handles what has arrived and stops; the next start resumes from
    ``checkpoint`` with all digests seen before. A batch that is written
    again overwrites its own folder. Read the result with
    :func:`current_state`.
    """

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    with _disk_backed_state(prints.sparkSession):
        return (
            digest_state(prints).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )


def current_state(changes: DataFrame) -> DataFrame:
    """Latest state of each digest among the rows that the stream wrote."""
    return changes.groupBy("digest").agg(F.max("held").alias("held"), F.max("hits").alias("hits"))


def exact_duplicates(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """Group of equal texts for every row of ``docs`` (doc_id, text).

    Returns doc_id, keep_id, group_size, kept (true for one row of each
    group), text_sha256, row_file and row_at. Rows repeated in full are told
    apart by their place in storage. A null doc_id stays only if its group
    has no other. ``digest`` replaces the digest of the binary column
    ``text``.
    """
    spark = docs.sparkSession
    rows = located(docs.select("doc_id", F.col("text").cast("binary").alias("text")))
    rows = rows.withColumn("digest", text_digest(F.col("text")) if digest is None else digest)
    prints = stored(rows.drop("text"), "text-digests")
    stream = spark.readStream.schema(prints.schema).parquet(prints.inputFiles()[0].rsplit("/", 1)[0])
    target = new_folder(spark, "digest-states")
    start_dedup(stream, new_folder(spark, "dedup-checkpoint"), target).awaitTermination()
    schema = digest_state(prints).schema
    groups = stored(current_state(spark.read.schema(schema).parquet(f"{target}/batch=*")), "digest-groups")

    differing = _differing(rows, groups)
    plain = prints.join(groups, "digest")
    if not differing.isEmpty():
        plain = plain.join(differing, "digest", "left_anti").unionByName(_by_text(rows, differing))
    return plain.select(
        "doc_id",
        F.col("held.doc_id").alias("keep_id"),
        F.col("hits").alias("group_size"),
        ((F.col("held.row_file") == F.col("row_file")) & (F.col("held.row_at") == F.col("row_at"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row_file",
        "row_at",
    )


def _normal(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def _differing(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that stand for more than one text, found on the full bytes of all hits.

    Hits meet their digest under one of several salts, and only the smallest
    and largest text of each salt travel further, so a text that fills a
    third of the corpus is compared in many tasks.
    """
    hits = groups.where("hits > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(HIT_SALTS - 1))).alias("salt"))
    salted = rows.select("digest", F.expr(f"int(pmod(xxhash64(row_file, row_at), {HIT_SALTS}))").alias("salt"), "text")
    parts = (
        salted.join(hits, ["digest", "salt"], "left_semi")
        .groupBy("digest", "salt")
        .agg(F.min(_normal(F.col("text"))).alias("low"), F.max(_normal(F.col("text"))).alias("high"))
    )
    return stored(
        parts.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("digest"),
        "digest-collisions",
    )


def _by_text(rows: DataFrame, differing: DataFrame) -> DataFrame:
    """Rows of the colliding digests, grouped by their whole texts."""
    clashing = rows.join(differing, "digest", "left_semi").withColumn("text", _normal(F.col("text")))
    held = F.max(F.struct("doc_id", "row_file", "row_at")).alias("held")
    groups = clashing.groupBy("digest", "text").agg(held, F.count("*").alias("hits"))
    return clashing.join(groups, ["digest", "text"]).drop("text")


@contextmanager
def _disk_backed_state(spark: SparkSession):
    """The session's new streams keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    return exact_duplicates(documents(spark, data_dir)).drop("row_file", "row_at")


def keep_last_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest doc_id."""
    docs = placed(docs)
    dropped = exact_duplicates(docs).where("NOT kept").select("row_file", "row_at")
    return with_row_values(docs, dropped, "left_anti")
