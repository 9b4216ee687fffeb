"""Passages that documents share, on texts made up here, against the places where they were put."""

import random

import numpy as np
import pytest

from clickwatch.llm import paragraph_dedup
from clickwatch.llm.words import word_spans

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "so", "vi", "pe", "du"]


def prose(rng, n, stop):
    """n made-up words, with a full stop after every ``stop`` words."""
    found = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]
    return " ".join(w + ("." if stop and i % stop == stop - 1 else "") for i, w in enumerate(found))


@pytest.mark.parametrize("stop", [0, 12, 20])
def test_shared_passages_are_found_whole(spark, stop):
    rng = random.Random(stop)
    texts, planted = [], {}
    for pair in range(60):
        shared = prose(rng, [51, 60, 100, 200][pair % 4], stop)
        for copy in range(2):
            before = prose(rng, rng.randint(60, 90), stop) + f" é{len(texts)} "
            planted[len(texts)] = (len(before.encode()), len(shared.encode()))
            texts.append(before + (shared.upper().replace(" ", "\t") if copy else shared) + " " + prose(rng, rng.randint(60, 90), stop))
    texts += [prose(rng, 150, stop) for _ in range(20)]
    rows = paragraph_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.length) for r in rows} == planted and len(rows) == len(planted)
    assert all(r.kept == (r.doc_id % 2 == 0) and r.class_id == r.doc_id - r.doc_id % 2 and r.class_size == 2 for r in rows)


def test_removal_leaves_every_passage_once(spark):
    rng = random.Random(5)
    parts = [prose(rng, 70, 9) for _ in range(6)]
    texts = [" ".join([prose(rng, 20, 9), *rng.sample(parts, rng.randint(1, 4)), prose(rng, 20, 9)]) for _ in range(40)]
    texts += [texts[0], texts[0], None, "", "same " * 300, "same " * 200]
    rows = paragraph_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = [t or "" for t in texts]
    for r in sorted(rows, key=lambda r: -r.start):
        if not r.kept:
            left[r.doc_id] = left[r.doc_id][: r.start] + "|" + left[r.doc_id][r.start + r.length :]
    held = "\n".join(left)
    for part in parts:
        assert held.count(part[20:-20]) == (1 if any(part in (t or "") for t in texts) else 0)
    assert len(left[-1].split()) <= 16


def test_any_51_shared_words_have_a_common_run():
    rng = random.Random(9)
    for _ in range(200):
        shared = prose(rng, 51, 0)
        chosen = []
        for _ in range(2):
            text = f"{prose(rng, 40, 0)} {shared} {prose(rng, 40, 0)}"
            hashes, _, _ = word_spans(text.encode())
            runs = paragraph_dedup._chosen_runs(hashes, np.array([0, len(hashes)]))
            own = text.split()
            chosen.append({" ".join(own[i : i + 16]) for i in runs})
        assert any(run in shared for run in chosen[0] & chosen[1])
