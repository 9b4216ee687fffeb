"""The whole corpus pipeline on a small table made up here, odd rows included."""

import random

import corpus_pipeline


def test_pipeline_of_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    words = ["river", "stone", "market", "letter", "garden", "winter", "music", "bread", "window", "paper"]
    insults = ["grumblefoot", "snotweasel", "muckbrain"]
    junk = ["click", "here", "###", "$$$", "|", "free", "win", "zz9"]
    rows, labels = [], []
    for i in range(300):
        toxic = i % 10 == 0
        poor = i % 7 == 5
        text = " ".join(rng.choices(junk if poor else words, k=60) + (rng.choices(insults, k=6) if toxic else []))
        rows.append((i, text, "en", "web" if i % 3 else None, len(text)))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "web", 0), (1002, rows[1][1], "en", "web", 5), rows[3]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = {r.doc_id for r in packed}
    clean = {i for i in range(300) if i % 10 and i % 7 != 5}
    assert len(held & clean) >= 0.9 * len(clean)
    assert not {1, 1002} <= held  # equal texts: one of them stays
    assert len({i for i in held if i < 300 and i % 10 == 0}) <= 3
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length > 0 and r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in ends.values())
