"""Hard negatives against brute force, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwatch.llm.hard_negatives import PRIMES, SLICE, exact_products, hard_negatives, primes_for, remainders

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int, components string"


def brute(rows, anchor, positives=5, negatives=5, window=(80, 100), scale=256):
    kept = [(i, [int(np.floor(float(x) * scale)) for x in v], l) for i, v, l, *_ in rows
            if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, l in kept:
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in kept)
        for s, j, _ in [x for x in scored if x[2] == l and x[1] != i][:positives]:
            fits = [(t, k) for t, k, m in scored if m != l and window[0] * -s <= 100 * -t <= window[1] * -s]
            out += [(i, j, r + 1, k, -s, -t) for r, (t, k) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("labels", [1, 2, 7])
def test_equal_brute_force(spark, labels):
    rng = np.random.default_rng(labels)
    base = rng.normal(size=(12, 9))
    rows = [(int(i), [float(np.float32(x)) for x in base[i % 12] + rng.normal(size=9) * (i % 3) * 0.2], int(i % labels), "x", 0, "y")
            for i in range(-40, 260)]  # every third vector is an exact copy, so ties abound
    rows += [(1000, None, 1, None, None, None), (1001, [1.0] * 9, None, None, None, None), (None, [1.0] * 9, 0, None, None, None),
             (1002, [1.0, None] + [0.0] * 7, 0, None, None, None), (1003, [float("nan")] * 9, 0, None, None, None),
             (1004, [float("inf")] * 9, 0, None, None, None), (1010, [0.5, 0.5], 0, None, None, None), (1011, [], 1, None, None, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, lambda i: i % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_anchors_in_several_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=4)], i % 3, None, None, None) for i in range(90)]
    monkeypatch.setattr("clickwatch.llm.hard_negatives.ANCHOR_VALUES", 40)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, positives=2, negatives=3, window=(0, 90))
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, lambda i: i % 2 == 0, 2, 3, (0, 90))


def test_no_vectors_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(nothing, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, None, None, None)], SCHEMA), F.lit(False)).count() == 0


@pytest.mark.parametrize("width,largest", [(3, 300), (3, 10**8), (700, 60_000), (0, 1)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-largest, largest + 1, (20, width)), rng.integers(-largest, largest + 1, (30, width))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = primes_for(float(width) * largest * largest)
    assert (exact_products(remainders(a, primes), remainders(b, primes), primes) == a @ b.T).all()


def test_float32_holds_every_partial_sum():
    assert SLICE * (max(PRIMES) // 2) ** 2 < 2**24
    assert all(p % q for p in PRIMES for q in range(2, p))
    with pytest.raises(ValueError):
        primes_for(2.0**63)
