"""Helpers that drop or repeat rows of a table, whatever its source and its column names. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from clickwatch.llm import exact_dedup, mixing, near_dedup, toxicity
from clickwatch.llm.tables import placed

SCHEMA = "doc_id long, text string, row_at long, row_file string, row_copy int, row_times int, score double, predicted int, _metadata string"
WORDS = ["river", "stone", "market", "letter", "garden", "winter", "music", "bread", "window", "paper"]


def prose(seed, n=80, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=n))


def row(doc_id, text):
    return (doc_id, text, 70 + (doc_id or 0), "own", 3, 4, 0.5, 6, "m")


@pytest.fixture(scope="module", params=["memory", "parquet"])
def table(spark, request, tmp_path_factory):
    def make(rows):
        made = spark.createDataFrame([row(*r) for r in rows], SCHEMA)
        if request.param == "memory":
            return made
        path = str(tmp_path_factory.mktemp("rows") / "docs.parquet")
        made.write.parquet(path)
        return spark.read.parquet(path)

    return make


def kept(rows):
    found = rows.collect()
    assert rows.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(tuple(r) == row(r.doc_id, r.text) for r in found)
    return sorted(((r.doc_id is None, r.doc_id or 0) for r in found))


def test_one_row_of_each_text(table):
    docs = table([(1, "a b c"), (2, "A b C"), (3, "other"), (3, "other"), (None, None), (4, "")])
    assert kept(exact_dedup.keep_last_of_each(docs)) == [(False, 2), (False, 3), (False, 4)]


def test_one_row_of_each_near_copy(table):
    text = prose(1, 200)
    docs = table([(1, text), (2, text + " more"), (3, prose(2)), (4, None), (4, None)])
    assert kept(near_dedup.keep_one_of_each(docs)) == [(False, 1), (False, 3), (False, 4), (False, 4)]


def test_rows_are_repeated_as_their_rates_say(table, spark):
    junk = ["click", "###", "$$$", "|", "zz9"]
    docs = placed(table([(i, prose(i, words=junk if i % 4 == 0 else WORDS)) for i in range(80)]))
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(80)], "doc_id long, quality int, toxic int")
    copies = mixing.mix(docs, mixing.labelled_domains(labels)).agg(F.sum("copies")).first()[0]
    assert 55 <= copies < 80 and len(kept(mixing.apply_mix(docs, labels))) == copies


def test_toxic_rows_go(table, spark):
    docs = table([(i, prose(i) + (" zogbrain" * 5 if i % 2 else "")) for i in range(80)] + [(99, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    assert kept(toxicity.drop_toxic(docs, labels)) == [(False, i) for i in [*range(0, 80, 2), 99]]
