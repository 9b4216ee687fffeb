"""Toxicity scores that do not depend on which group of people a text names.

A linear classifier is fitted on labelled documents. For every sentence of
them that names a group of people, counterfactual sentences name another
group of the same kind instead, and differences between the scores of both
are penalised. A word that only names people then carries no weight of its
own, even where the labelled toxic texts happen to mention one group more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.linear_text import fit
from clickwatch.llm.tables import documents, stored

MAX_LABELLED = 20_000
COUNTERFACTUAL_WEIGHT = 10.0
THRESHOLD = 0.7

#: Words that name groups of people in English, German, French and Spanish, by kind; members of a kind replace each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian", "russian", "german", "french"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
    ("old", "young", "elderly", "teenage"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten", "katholiken"),
    ("schwarze", "weiße", "asiaten", "araber"),
    ("schwule", "lesben", "heterosexuelle"),
    ("türken", "polen", "russen", "deutsche", "franzosen"),
    ("flüchtlinge", "einwanderer", "ausländer", "einheimische"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "catholiques"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("gays", "lesbiennes", "hétérosexuels"),
    ("turcs", "polonais", "russes", "allemands", "français"),
    ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "católicos"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("gais", "lesbianas", "heterosexuales"),
    ("gitanos", "mexicanos", "rusos", "alemanes", "franceses"),
    ("inmigrantes", "refugiados", "extranjeros"),
)
_OTHERS = {term: [t for t in kind if t != term] for kind in IDENTITY_TERMS for term in kind}
_TERM = re.compile(r"\b(" + "|".join(sorted(_OTHERS, key=len, reverse=True)) + r")\b", re.IGNORECASE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")


def counterfactuals(text: str) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, with every version that names another group."""
    if not _TERM.search(text):
        return
    for sentence in _SENTENCE.split(text):
        for term in {m.lower() for m in _TERM.findall(sentence)}:
            for other in _OTHERS[term]:
                yield sentence, re.sub(rf"\b{term}\b", other, sentence, flags=re.IGNORECASE)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts, chosen by a hash of doc_id: (text, label).

    The sample is small by its limit, so it can be sent to every task that
    reads the documents.
    """
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    return stored(rows, "labelled-texts")


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column | None = None, max_labelled: int = MAX_LABELLED,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT, threshold: float = THRESHOLD,
) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` has doc_id and toxic (0 or 1); labelled rows for which
    ``held_out`` (a condition on doc_id) holds are not learnt from. At most
    ``max_labelled`` labelled texts are. Null and empty texts get the score of
    a text without any telling word. Columns named score or predicted are
    replaced.
    """
    usable = labels.select("doc_id", F.col("toxic").alias("label"))
    if held_out is not None:
        usable = usable.where(~held_out)
    scored = docs.withColumn("score", text_score(docs, usable, max_labelled, counterfactual_weight))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_score(docs: DataFrame, labels: DataFrame, max_labelled: int, counterfactual_weight: float) -> Column:
    """Toxicity of the column ``text``, learnt from the texts of ``docs`` that ``labels`` (doc_id, label) marks."""
    model = fit(labelled_sample(docs, labels, max_labelled), 2, counterfactuals, counterfactual_weight)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.posteriors(text.tolist())[:, 1])

    return score("text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def third(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    scored = toxicity_scores(documents(spark, data_dir), read_labels(spark, data_dir), third())
    return scored.select("doc_id", third().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose toxicity reaches ``threshold``."""
    usable = labels.select("doc_id", F.col("toxic").alias("label"))
    return docs.where(text_score(docs, usable, MAX_LABELLED, COUNTERFACTUAL_WEIGHT) < threshold)
