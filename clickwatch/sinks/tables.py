"""Table writes that never delete what is already at their target.

One-shot outputs go to a path that must not exist yet. A table that each run
replaces keeps its folder: see ``replace_table``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str, source: str = "parquet", **options: str) -> DataFrame:
    """Make ``df`` the only content of the table folder ``path`` and return the table read back.

    Any reader of the folder sees the new rows only. The files of an earlier
    run are renamed into a hidden ``_replaced-...`` folder beside them, where
    readers do not look; delete those folders when nobody needs them. A folder
    that holds anything but files written by Spark is refused. The rows are
    written in full before the first file is renamed, but a reader that lists the
    folder during the renames may see a part of them.
    """
    spark = df.sparkSession
    files, folder, path_of = _folder(spark, path)
    foreign = [f.getName() for f in _visible(files, folder) if not f.getName().startswith("part-")]
    if foreign:
        raise ValueError(f"{path} holds more than a table: {foreign[0]}")
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    staged, replaced = path_of(folder, f"_next-{run}"), path_of(folder, f"_replaced-{run}")
    df.write.format(source).options(**options).save(staged.toString())
    earlier = _visible(files, folder)
    if earlier:
        files.mkdirs(replaced)
    for moved, target in [(f, replaced) for f in earlier] + [(f, folder) for f in _visible(files, staged)]:
        if not files.rename(moved, path_of(target, moved.getName())):
            raise OSError(f"could not move {moved.toString()} to {target.toString()}")
    return spark.read.schema(df.schema).format(source).load(path)


def _folder(spark: SparkSession, path: str):
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_of(path), path_of


def _visible(files, folder) -> list:
    """What a reader of the folder sees: names that begin with a dot or an underscore are hidden."""
    found = files.listStatus(folder) if files.exists(folder) else []
    return [status.getPath() for status in found if status.getPath().getName()[0] not in "._"]


def write_with_quarantine(df: DataFrame, folder: str, reason_col: str) -> DataFrame:
    """One pass writes accepted rows to ``folder/output=main`` and rejects to ``folder/output=quarantine``.

    Rows go to the quarantine output when ``reason_col`` is not null. The
    split is a partition column of a single write, so the input is read once.
    A task keeps both files open: else Spark sorts all rows of a task by output first.
    Returns both outputs together, with their reasons.
    """
    target = F.when(F.col(reason_col).isNull(), F.lit("main")).otherwise(F.lit("quarantine"))
    conf, open_files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, str(max(2, int(before))))
    try:
        df.withColumn("output", target).write.mode("errorifexists").partitionBy("output").parquet(folder)
    finally:
        conf.set(open_files, before)
    # An input without rows leaves no file to take the schema from.
    schema = T.StructType(df.schema.fields + [T.StructField("output", T.StringType())])
    return df.sparkSession.read.schema(schema).parquet(folder).select(*df.columns)
