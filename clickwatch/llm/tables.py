"""Tables that the corpus operators read and keep between their steps."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.workspace import new_folder, shuffles_freed


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The written table cuts the lineage: lost executors cost no recomputation
    of the steps before it. Nor are their shuffle files needed any more.
    """
    return stored_at(df, new_folder(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """:func:`stored` in the new folder ``path``, for callers that delete the table when they are done with it."""
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(docs: DataFrame, file: str = "row_file", at: str = "row_at") -> DataFrame:
    """``docs`` with each row's place in storage: columns ``file`` (path) and ``at`` (position).

    The place tells apart rows that are equal in every column. Rows that do
    not come straight from Parquet files are stored first, so the places of
    two calls agree only for a table that :func:`placed` returned. Columns of
    ``docs`` with these two names are replaced.
    """
    docs = placed(docs)
    own = docs.metadataColumn("_metadata")
    return docs.withColumns({file: own["file_path"], at: own["row_index"]})


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows come straight from Parquet files, otherwise a stored copy."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stored(docs, "placed-rows")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_values(docs: DataFrame, values: DataFrame, how: str) -> DataFrame:
    """``docs``, a table from :func:`placed`, joined with ``values`` by ``row_file`` and ``row_at``.

    The places are left out of the result. Columns of ``docs`` keep their
    values whatever their names are; those of ``values`` must be free.
    """
    file, at = free_name(docs, "row_file"), free_name(docs, "row_at")
    values = values.withColumnsRenamed({"row_file": file, "row_at": at})
    return located(docs, file, at).join(values, [file, at], how).drop(file, at)
