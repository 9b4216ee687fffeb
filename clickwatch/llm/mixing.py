"""Mixing a corpus to target weights of its domains.

A classifier fitted on labelled documents gives each text its membership in
every domain. Document rates say how often a text is used. Starting from one,
they are fitted by projected gradient steps on the squared distance between
the expected tokens of each domain, ``sum(rate * tokens * membership)``, and
their targets. A step needs one short vector, the gap of every domain: each
document moves its own rate by ``gap . membership`` and stops at zero. So an
iteration is one aggregation of a few sums.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.linear_text import fit
from clickwatch.llm.tables import documents, free_name, located, placed, stored, with_row_values
from clickwatch.llm.toxicity import labelled_sample, read_labels

MAX_LABELLED = 10_000
STEPS = 80
TOLERANCE = 1e-4

#: Steps after which the rates are written, so that their expression stays short.
WRITTEN_STEPS = 8

#: No domain gets more than this many times its tokens.
MOST_USES = 4.0

#: A domain keeps all its tokens if its share falls by less than a tenth.
KEPT_SHARE = 0.9
HEADROOM = 1.02

#: A warning says so if the share of a domain misses its weight by more than this.
MISSED_SHARE = 0.01

#: Share of all tokens that each labelled domain should have.
DOMAIN_WEIGHTS = {"clean": 0.97, "poor": 0.03}

_log = logging.getLogger(__name__)


def target_totals(totals: np.ndarray, weights: np.ndarray, headroom: float = HEADROOM) -> np.ndarray:
    """Tokens each domain should have, given what it has now.

    The corpus is made large enough that no domain loses tokens whose share
    grows or hardly falls; ``headroom`` keeps the rates of its documents above
    one. A domain too rare for its weight stops at ``MOST_USES`` times its
    tokens, so the others need not shrink to its size.
    """
    share = totals / max(totals.sum(), 1e-300)
    lasting = (weights >= KEPT_SHARE * share) & (weights > 0)
    size = (totals[lasting] / weights[lasting]).max(initial=0.0)
    return np.minimum(weights * headroom * size, MOST_USES * totals)


def fit_rates(memberships: DataFrame, weights: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``memberships`` (n_tokens, posterior, ...) with a column ``rate``, the totals reached and their targets.

    Gaps are weighed by the size of their domain, so that small domains
    converge as fast as large ones, and steps carry on the movement of the
    last one while they come closer. They end when the targets are met, or
    after ``STEPS`` of them. Memberships that are too alike leave a gap then:
    closing it would mean to use a few documents many times and drop most
    others.
    """
    k = len(weights)
    p = [F.col("posterior")[i] for i in range(k)]
    rated = memberships.withColumns({"rate": F.lit(1.0), "last_rate": F.lit(1.0)})
    overlap = [F.sum(F.col("n_tokens") * p[i] * p[j]) for i in range(k) for j in range(k)]
    found = _sums(rated, [F.sum(F.col("n_tokens") * x) for x in p] + overlap)
    totals, overlap = found[:k], found[k:].reshape(k, k)
    targets = target_totals(totals, weights)
    scale = 1 / np.maximum(np.maximum(totals, targets), 1.0)
    steepest = np.linalg.eigvalsh(np.sqrt(scale)[:, None] * overlap * np.sqrt(scale)).max(initial=0.0)
    last, speed = totals, 0
    for step in range(1, STEPS + 1):
        if np.abs(targets - totals).max(initial=0.0) <= TOLERANCE * targets.sum():
            break
        ahead = speed / (speed + 3)
        move = scale * (targets - totals - ahead * (totals - last)) / max(steepest, 1e-300)
        start = F.col("rate") + ahead * (F.col("rate") - F.col("last_rate"))
        moved = F.greatest(F.lit(0.0), sum((p[i] * float(move[i]) for i in range(k)), start))
        rated = rated.withColumns({"rate": moved, "last_rate": F.col("rate")})
        if step % WRITTEN_STEPS == 0:
            rated = stored(rated, "document-rates")
        last, totals = totals, _sums(rated, [F.sum(F.col("rate") * F.col("n_tokens") * x) for x in p])
        closer = (scale * (targets - totals) ** 2).sum() <= (scale * (targets - last) ** 2).sum()
        speed = speed + 1 if closer else 0
    return rated.drop("last_rate"), totals, targets


def _sums(table: DataFrame, sums: list) -> np.ndarray:
    return np.array([x or 0.0 for x in table.agg(*sums).first()], dtype=float)


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] = DOMAIN_WEIGHTS, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Rates for ``docs`` (doc_id, text) that bring its domains to ``weights``.

    ``labelled`` has doc_id and domain (a key of ``weights``). Tokens are
    white-space delimited words. Returns doc_id, n_tokens, domain (the
    likeliest), posterior (in the order of ``weights``), rate, copies (the
    rate rounded up or down by a hash of the row's place, so that totals hold
    in expectation), row_file and row_at. Null and empty texts have no tokens
    to count and get the rate of their memberships.
    """
    names = list(weights)
    number = F.coalesce(*[F.when(F.col("domain") == name, F.lit(i)) for i, name in enumerate(names)])
    model = fit(labelled_sample(docs, labelled.select("doc_id", number.alias("label")), max_labelled), len(names))

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            yield batch.assign(n_tokens=[len((t or "").split()) for t in texts], posterior=list(model.posteriors(texts)))

    rows = located(docs.select("doc_id", "text"))
    known = rows.mapInPandas(classify, "doc_id long, row_file string, row_at long, n_tokens long, posterior array<double>")
    known = stored(known, "memberships")
    wanted = np.array([weights[n] for n in names], dtype=float)
    rated, totals, _ = fit_rates(known, wanted)
    reached = totals / max(totals.sum(), 1e-300)
    if totals.any() and np.abs(reached - wanted / wanted.sum()).max() > MISSED_SHARE:
        _log.warning("domain weights not met: wanted %s, reached %s", dict(weights), dict(zip(names, reached.round(4).tolist())))
    chance = F.pmod(F.xxhash64("row_file", "row_at"), F.lit(1 << 30)) / float(1 << 30)
    best = F.array_position("posterior", F.array_max("posterior"))
    return rated.select(
        "doc_id", "n_tokens", F.array(*map(F.lit, names))[(best - 1).cast("int")].alias("domain"), "posterior", "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"), "row_file", "row_at",
    )


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of labelled documents: poor if toxic or of low quality, else clean."""
    domain = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for a corpus of 97 % clean text."""
    return mix(documents(spark, data_dir), labelled_domains(read_labels(spark, data_dir))).drop("row_file", "row_at")


def apply_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with each row repeated or left out as its rate says."""
    docs = placed(docs)
    times, copy = free_name(docs, "row_times"), free_name(docs, "row_copy")
    changed = mix(docs, labelled_domains(labels)).where("copies != 1").select("row_file", "row_at", F.col("copies").alias(times))
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce(times, F.lit(1)))).alias(copy)
    return with_row_values(docs, changed, "left").select("*", repeats).drop(times, copy)
