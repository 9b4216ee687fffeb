"""From raw documents to packed training windows.

``run`` removes toxic texts, exact and near copies, mixes what is left to its
target weights and packs it. Each stage is written to the shared work folder
before the next one reads it, so a lost executor or a failed stage never costs
the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwatch.llm.exact_dedup import keep_last_of_each
from clickwatch.llm.mixing import apply_mix
from clickwatch.llm.near_dedup import keep_one_of_each
from clickwatch.llm.packing import pack
from clickwatch.llm.tables import documents, stored
from clickwatch.llm.toxicity import drop_toxic, read_labels


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic."""
    return drop_toxic(docs, read_labels(spark, data_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return keep_last_of_each(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that clean text has its target share."""
    return apply_mix(docs, read_labels(spark, data_dir))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows of similar documents, one row for each piece of a document."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
