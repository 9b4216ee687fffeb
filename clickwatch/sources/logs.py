"""Framed request-log lines.

Writers append one JSON object per line and frame each hourly file as a
JSON array. Lines are parsed one by one after stripping the framing, so a
line is traceable to (file, line number) whatever its content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.payload import parse_events


def parse_log_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per line: the kept columns, the four typed fields, ``is_object``.

    Each line is parsed once, however later steps filter on the fields.
    """
    return parse_events(lines, F.col(text_col), keep).drop("body")


def read_log_folder(spark: SparkSession, folder: str, streaming: bool = True) -> DataFrame:
    """Lines of finished log files moved into ``folder``: (file_name, block_start, line).

    Files are read once each; a file still being appended to is not re-read,
    so writers should move a file in only when it is complete. Spark reads a
    large file in blocks; ``block_start`` is where the line's block begins.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
