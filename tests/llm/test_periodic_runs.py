"""Periodic runs against a plain search of every period, on texts made up here."""

import hashlib
import random
from fractions import Fraction

import pytest

from clickwatch.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, run_report, periodic_runs, text_runs

SCHEMA = "doc_id long, text string, runs string, n_words string, period int"


def brute(words):
    """(start, period, length) of each run, every period tried in turn."""
    found = {}
    for q in range(1, len(words) // MIN_REPEATS + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(MIN_WORDS, MIN_REPEATS * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, q, n) for (s, n), q in found.items())


def repeating(seed, size):
    rng = random.Random(seed)
    words = []
    while len(words) < size:
        letters = "abcdefghijklmnop"[: rng.randint(1, 16)]
        block = rng.choices(letters, k=rng.randint(1, 70))
        words += (block * rng.randint(1, 6))[: -rng.randint(1, len(block)) or None]
        if rng.random() < 0.3:
            words.append(str(rng.random()))
    return " ".join(words)


def test_every_run_is_found():
    for seed in range(60):
        texts = [repeating(1000 * seed + i, n) for i, n in enumerate((5, 60, 300, 500))]
        for text, (n, runs) in zip(texts, text_runs([t.encode() for t in texts])):
            assert n == len(text.split())
            assert [(s, p, length) for s, length, p in runs.tolist()] == brute(text.split()), seed


# The sequence 0, 1, 1, 0, 1, 0, 0, 1 ... defeats simple rolling hashes and never repeats three times.
NEVER_THRICE = " ".join(str(bin(i).count("1") % 2) for i in range(5000))


def test_report_of_odd_rows(spark):
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "A a " * 40, "x y\x1fz\t" * 30, NEVER_THRICE, repeating(7, 4000),
             "b c " * 20 + " ".join(map(str, range(300))) + " d e" * 20]
    rows = [(i, t, "x", "y", 0) for i, t in enumerate(texts)] + [(None, texts[5], None, None, None), (9, texts[9], "x", "y", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = run_report(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[5 if r.doc_id is None else r.doc_id] or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = brute(words)
        best = min(runs, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=None)
        figures = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *figures)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, q, n in runs).encode()).hexdigest()
        repeats = {i for s, q, n in runs for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("job", [periodic_runs, run_report])
def test_no_documents(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
