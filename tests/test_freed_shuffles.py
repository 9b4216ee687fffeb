import os

from clickwatch.llm.paragraph_dedup import repeated_passages
from clickwatch.llm.tables import stored
from clickwatch.workspace import work_root
from tests.shuffles import shuffle_files, shuffle_files_left


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = stored(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count(), "counts")
    assert not shuffle_files_left(spark, before)
    assert sorted(tuple(r) for r in kept.collect()) == [(k, 100) for k in range(10)]


def test_passages_that_occur_once_leave_the_disk(spark):
    stored(spark.range(1), "any")
    before = set(_folders(spark))
    line = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, line), (2, f"{line}\nother"), (3, line.replace("word", "own"))], "doc_id long, text string")
    found = repeated_passages(docs)
    assert sorted((r.doc_id, r.kept) for r in found.collect()) == [(1, True), (2, False)]
    kept = {f.rsplit("-", 1)[0] for f in set(_folders(spark)) - before}
    assert "repeated-passages" in kept and "passages" not in kept


def _folders(spark) -> list[str]:
    return os.listdir(f"{work_root(spark).removeprefix('file:')}/clickwatch")
