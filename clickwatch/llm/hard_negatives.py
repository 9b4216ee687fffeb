"""Hard negatives for contrastive training, chosen by exact inner products.

Vectors are made of whole numbers (each component times a scale, rounded
down), so scores are whole numbers too and ties are real ties. The scores come
from matrix products modulo several small primes: remainders are so small that
float32 adds them up without rounding, and Chinese remaindering puts the exact
signed score together. How many primes are needed follows from the longest
vector of the table.

Anchors are searched in groups of bounded size. Each group is sent to the tasks
that hold the vectors, which keep the best few rows per anchor while they read.
The first pass finds an anchor's positives (its nearest rows of the same
label), the second the rows of other labels whose score lies in a window below
each positive.

* Rows without id or label take no part, nor do rows whose vector is null or
  has a null or non-finite component.
* Vectors shorter than the longest one count as padded with zeros.
* Equal scores are ordered by id. Rows that share an id are candidates of their
  own, but never positives of the anchor with that id; such an anchor is
  searched once, with its smallest label and vector.
* Scores that do not fit a 64-bit integer raise ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.llm.tables import stored
from clickwatch.workspace import new_folder

#: The largest primes below 512. 256 products of their remainders add up to less than 2**24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
SLICE = 256
#: Components of the anchors that are sent to the tasks at once (8 bytes each).
ANCHOR_VALUES = 4_000_000
ANCHOR_BLOCK, ROW_BLOCK = 128, 2048

_NO_SCORE, _NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor bigint, slot int, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """The rows that take part (vec_id, label, components), with whole-number components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"),
    )


def primes_for(bound: float) -> tuple[int, ...]:
    """As many primes as scores from ``-bound`` to ``bound`` need."""
    if bound >= 2**63 - 1:
        raise ValueError("inner products of these vectors do not fit a 64-bit integer")
    product = 1
    for i, prime in enumerate(PRIMES):
        product *= prime
        if product > 2 * bound + 1:
            return PRIMES[: i + 1]
    raise ValueError("inner products of these vectors do not fit a 64-bit integer")


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    half = prime // 2
    return (values + half) % prime - half


def remainders(values: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """For each prime, the remainders of whole-number vectors as float32."""
    return [_balanced(values, p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two sets of vectors, given by their remainders, as int64."""
    digits = []
    for p, a, b in zip(primes, left, right):
        rest = np.zeros((len(a), len(b)), dtype=np.int32)
        for at in range(0, a.shape[1], SLICE):
            rest = _balanced(rest + (a[:, at : at + SLICE] @ b[:, at : at + SLICE].T).astype(np.int32), p)
        for q, digit in zip(primes, digits):
            rest = _balanced((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for q, digit in zip(primes[-2::-1], digits[-2::-1]):
        total = total * q + digit
    return total


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class _Anchors:
    """A group of anchors, sorted by label, and the windows of scores to search for each.

    ``low`` and ``high`` hold one window for each anchor and slot. A search
    looks at rows of the anchor's own label or at all others.
    """

    def __init__(self, ids, labels, vectors, low, high, own_label):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.own_label = low, high, own_label


def best_rows(anchors: _Anchors, count: int, primes: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that keeps, for each anchor and slot, the ``count`` best rows that it reads."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (*anchors.low.shape, count)
        score, ids = np.full(shape, _NO_SCORE), np.full(shape, _NO_ID)
        left = remainders(anchors.vectors, primes)
        edges = np.append(np.flatnonzero(np.diff(anchors.labels, prepend=anchors.labels[:1] - 1)), len(anchors.ids))
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            order = np.argsort(labels, kind="stable")
            labels, row_ids = labels[order], batch.column("vec_id").to_numpy(zero_copy_only=False)[order]
            right = remainders(_matrix(batch.column("components"), anchors.vectors.shape[1])[order], primes)
            for first, last in zip(edges[:-1], edges[1:]):
                lo, hi = np.searchsorted(labels, anchors.labels[first], "left"), np.searchsorted(labels, anchors.labels[first], "right")
                for start, stop in [(lo, hi)] if anchors.own_label else [(0, lo), (hi, len(labels))]:
                    for a in range(first, last, ANCHOR_BLOCK):
                        block = slice(a, min(a + ANCHOR_BLOCK, last))
                        for r in range(start, stop, ROW_BLOCK):
                            rows = slice(r, min(r + ROW_BLOCK, stop))
                            found = exact_products([x[block] for x in left], [x[rows] for x in right], primes)
                            _keep_best(anchors, block, found, row_ids[rows], score, ids)
        at, slot, _ = np.nonzero(score > _NO_SCORE)
        held = score > _NO_SCORE
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(slot.astype(np.int32)), pa.array(ids[held]), pa.array(score[held])],
            names=["anchor", "slot", "vec_id", "score"],
        )

    return search


def _keep_best(anchors: _Anchors, block: slice, found: np.ndarray, row_ids: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
    """Merge the scores of some rows into the best rows so far of a block of anchors."""
    slots, count = score.shape[1:]
    for slot in range(slots):
        best, best_ids = score[block, slot], ids[block, slot]
        floor = np.maximum(anchors.low[block, slot], best[:, -1])
        fits = (found >= floor[:, None]) & (found <= anchors.high[block, slot][:, None])
        if anchors.own_label:
            fits &= row_ids != anchors.ids[block][:, None]
        at, row = np.nonzero(fits)
        if not len(at):
            continue
        touched = np.unique(at)
        owner = np.concatenate((np.repeat(touched, count), at))
        every = np.concatenate((best[touched].ravel(), found[at, row]))
        every_id = np.concatenate((best_ids[touched].ravel(), row_ids[row]))
        order = np.lexsort((every_id, ~every, owner))  # ~x is -x - 1, which cannot overflow
        owner = owner[order]
        first = np.searchsorted(owner, touched)
        picked = order[(first[:, None] + np.arange(count)).ravel()]
        best[touched] = every[picked].reshape(-1, count)
        best_ids[touched] = every_id[picked].reshape(-1, count)


def _search(rows: DataFrame, anchors: _Anchors, count: int, primes: tuple[int, ...]) -> DataFrame:
    """The ``count`` best rows of each anchor and slot over all rows, with their ``rank``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(lambda batches: best_rows(shared.value, count, primes)(batches), _FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score a little lower.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` chooses the
    anchors by vec_id. A negative's score lies between ``window`` percent of
    the positive's score. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    squares = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, bound, n_anchors = rows.agg(F.max(F.size("components")), F.max(squares), F.count_if(is_anchor)).first()
    target = new_folder(spark, "hard-negatives")
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    if not n_anchors:
        return spark.createDataFrame([], schema)
    primes = primes_for(bound * (1 + 1e-9))
    groups = -(-n_anchors * max(width, 1) // ANCHOR_VALUES)
    chosen = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row"))
    for group in range(groups):
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).select("vec_id", "row.*").toArrow()
        some = some.sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        if len(some):
            found = _negatives_of(rows, some, width, positives, negatives, window, primes)
            found.write.parquet(f"{target}/anchors={group}")
    return spark.read.schema(schema).parquet(f"{target}/anchors=*")


def _negatives_of(rows: DataFrame, some: pa.Table, width: int, positives: int, negatives: int, window: tuple[int, int],
                  primes: tuple[int, ...]) -> DataFrame:
    ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
    values = _matrix(some["components"].combine_chunks(), width)
    everything = np.full((len(ids), 1), _NO_SCORE + 1), np.full((len(ids), 1), _NO_ID)
    near = _search(rows, _Anchors(ids, labels, values, *everything, True), positives, primes).toArrow()

    score = np.zeros((len(ids), positives), dtype=np.int64)
    low, high = np.ones_like(score), np.zeros_like(score)  # an empty window where there is no such positive
    positive = np.zeros_like(score)
    place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
    score[place], positive[place] = near["score"].to_numpy(), near["vec_id"].to_numpy()
    low[place], high[place] = [
        [bound(int(s) * percent, 100) for s in score[place]]
        for bound, percent in ((lambda x, y: -(-x // y), window[0]), (lambda x, y: x // y, window[1]))
    ]
    found = _search(rows, _Anchors(ids, labels, values, low, high, False), negatives, primes)
    at = np.repeat(np.arange(len(ids)), positives)
    names = rows.sparkSession.createDataFrame(pa.table({
        "anchor": at, "slot": np.tile(np.arange(positives, dtype=np.int32), len(ids)), "anchor_id": ids[at],
        "positive_id": positive.ravel(), "positive_score": score.ravel(),
    }))
    return found.join(names, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
