"""Linear text classifiers over the words of whole texts.

A text is the set of its words, their beginnings, its punctuation marks and
its share of distinct words. Features that depend on the label are selected on
a bounded sample of labelled texts, softmax weights are fitted on them, and
every text of a corpus can then be scored in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEM_LENGTHS = (4, 5, 6)
MAX_FEATURES = 2000
LEAST_DEPENDENCE = 8.0
STEPS = 200
RIDGE = 1e-5
MEMO_WORDS = 200_000
COUNTED_AT_ONCE = 200_000

_PARTS = re.compile(r"\w+|[^\w\s]+")


def word_features(word: str) -> list[str]:
    """Features of one white-space delimited word."""
    out = []
    for part in _PARTS.findall(word.lower()):
        out.append(part)
        if part[0].isalnum():
            out += [f"{part[:n]}*" for n in STEM_LENGTHS if len(part) >= n]
    if len(word) > 3 and word.isupper():
        out.append("<capitals>")
    return out


def variety_feature(words: list[str], distinct: int) -> str:
    """How many of a text's words differ, next to how long it is."""
    return f"<variety {10 * distinct // max(len(words), 1)} {len(words).bit_length()}>"


@dataclass
class TextModel:
    """Selected features with their weights (features x classes) and class offsets."""

    index: dict[str, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def __post_init__(self):
        self._memo: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"_memo": {}}

    def active(self, text: str | None) -> list[int]:
        """Selected features present in the whole text."""
        words = (text or "").split()
        distinct = set(words)
        memo = self._memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        found = set()
        for word in distinct:
            if (ids := memo.get(word)) is None:
                ids = memo[word] = tuple({self.index[f] for f in word_features(word) if f in self.index})
            if ids:
                found.update(ids)
        if (variety := self.index.get(variety_feature(words, len(distinct)))) is not None:
            found.add(variety)
        return sorted(found)

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        """Class probabilities of each text (texts x classes)."""
        scores = np.array([self.weights[self.active(t)].sum(axis=0) for t in texts]).reshape(len(texts), len(self.offsets))
        return _softmax(scores + self.offsets)


def fit(
    labelled: DataFrame, classes: int, variants: Callable[[str], Iterator[tuple[str, str]]] | None = None,
    variant_weight: float = 0.0,
) -> TextModel:
    """Fit a model on ``labelled`` (text, label 0..classes-1), a stored table of bounded size.

    ``variants`` yields pairs of sentences of a text that ought to score the
    same; squared differences of their scores are added to the loss with
    ``variant_weight``. Without labelled rows every class is equally likely.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def counted() -> pd.DataFrame:
            rows = pd.DataFrame([(f, k, n) for (f, k), n in seen.items()], columns=["feature", "label", "n"])
            seen.clear()
            return rows

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = (text or "").split()
                distinct = set(words)
                present = {f for w in distinct for f in word_features(w)} | {variety_feature(words, len(distinct))}
                seen.update((f, label) for f in present)
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    sizes = dict(labelled.groupBy("label").count().collect())
    total = sum(sizes.values())
    if not total:
        return TextModel({}, np.zeros((0, classes)), np.zeros(classes))
    per_class = labelled.mapInPandas(count, "feature string, label int, n long").groupBy("feature").agg(
        *[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(classes)]
    )
    spread = sum((F.col(f"n{k}") for k in range(classes)), F.lit(0))
    expected = [spread * (sizes.get(k, 0) / total) for k in range(classes)]
    dependence = sum(((F.col(f"n{k}") - e) ** 2 / (e + 0.5) for k, e in enumerate(expected)), F.lit(0.0))
    chosen = (
        per_class.withColumn("dependence", dependence).where(F.col("dependence") > LEAST_DEPENDENCE)
        .orderBy(F.desc("dependence"), "feature").limit(MAX_FEATURES).select("feature").collect()
    )
    model = TextModel({row.feature: i for i, row in enumerate(sorted(chosen))})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(int(label), model.active(text), []) for text, label in zip(batch["text"], batch["label"])]
            for text in batch["text"] if variants else ():
                for a, b in variants(text or ""):
                    left, right = set(model.active(a)), set(model.active(b))
                    if left != right:
                        rows.append((-1, sorted(left - right), sorted(right - left)))
            packed = [(label, *(np.array(ids, dtype=np.int32).tobytes() for ids in sides)) for label, *sides in rows]
            yield pd.DataFrame(packed, columns=["label", "present", "absent"])

    encoded = labelled.mapInPandas(encode, "label int, present binary, absent binary")
    rows = encoded.groupBy("label", "present", "absent").agg(F.count("*").alias("n")).orderBy("label", "present", "absent").toPandas()
    model.weights, model.offsets = _descend(rows, len(model.index), classes, variant_weight)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class _Sparse:
    """Rows of present features, packed as bytes, as a matrix to multiply with."""

    def __init__(self, packed: pd.Series):
        self.rows = len(packed)
        sizes = np.array([len(p) // 4 for p in packed], dtype=np.int64)
        self.row = np.repeat(np.arange(self.rows), sizes)
        self.column = np.frombuffer(b"".join(map(bytes, packed)), dtype=np.int32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.row, w[self.column], minlength=self.rows) for w in weights.T], axis=1)

    def back(self, values: np.ndarray, features: int) -> np.ndarray:
        return np.stack([np.bincount(self.column, v[self.row], minlength=features) for v in values.T], axis=1)


def _descend(rows: pd.DataFrame, features: int, classes: int, variant_weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets that minimise log loss, ridge and variant differences (Adam, full batches).

    The first class is the reference: its weights stay zero.
    """
    texts, pairs = rows[rows["label"] >= 0], rows[rows["label"] < 0]
    n = texts["n"].to_numpy(float)
    n = n / n.sum()
    target = np.eye(classes)[texts["label"].to_numpy(int)]
    present, more, less = _Sparse(texts["present"]), _Sparse(pairs["present"]), _Sparse(pairs["absent"])
    pull = pairs["n"].to_numpy(float)[:, None] * variant_weight / max(pairs["n"].sum(), 1)
    w = np.zeros((features + 1, classes - 1))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        scores = np.pad(present.times(w) + w[-1], ((0, 0), (1, 0)))
        miss = ((_softmax(scores) - target) * n[:, None])[:, 1:]
        slope = present.back(miss, features + 1) + RIDGE * w
        slope[-1] = miss.sum(axis=0)
        if len(pairs):
            apart = (more.times(w) - less.times(w)) * pull
            slope += more.back(apart, features + 1) - less.back(apart, features + 1)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        pace = 0.2 * min(1.0, 2 - 2 * step / STEPS)
        w -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    full = np.pad(w, ((0, 0), (1, 0)))
    return full[:-1], full[-1]
