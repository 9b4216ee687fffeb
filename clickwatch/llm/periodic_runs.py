"""Periodic runs of words: text that repeats itself over and over.

A run is a stretch of consecutive words that repeats with some smallest period
at least ``MIN_REPEATS`` times and cannot be made longer with that period.

Periods up to ``SHORT_PERIOD`` are found by comparing the words with
themselves at each distance. Longer periods are searched at growing scales.
At each scale every stretch of ``size`` words has a hash, and the least hash of
each window of neighbouring stretches is its minimizer. Inside a run the windows
repeat one period later, and so do their minimizers. Stretches of at least one
period are equal only at multiples of it, so the next equal minimizer in the
text is exactly one period away. Each such pair is a seed, extended word by
word to the ends of its run. Scales and windows are chosen so that a run of three
periods always holds two equal windows.

* Words are parted by space, tab, line feed, vertical tab, form feed and
  carriage return, and are equal only when identical.
* A null or empty text has no words, no runs and an empty collapsed text.
* Every row gives one row, also repeated rows and rows without id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.llm.tables import documents
from clickwatch.llm.words import mix, slices, word_spans

MIN_WORDS, MIN_REPEATS = 24, 3
SHORT_PERIOD = 8  # a power of two

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _slide(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbouring values."""
    step = 1
    while 2 * step <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - size + step], values[size - step :]) if size > step else values


def _minimizers(keys: np.ndarray, window: int) -> np.ndarray:
    """Places of the least key of each window, all of them where several are least."""
    least = _slide(np.minimum, keys, window)
    edge = np.zeros(window - 1, dtype=np.uint64)
    return np.flatnonzero(_slide(np.maximum, np.concatenate((edge, least, edge)), window) == keys)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many values at the start of both arrays are the same."""
    size, at, end = 64, 0, min(len(left), len(right))
    while at < end:
        differ = np.flatnonzero(left[at : min(at + size, end)] != right[at : min(at + size, end)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 4
    return end


def _short_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    differ = np.flatnonzero(words[period:] != words[:-period])
    edges = np.concatenate(([-1], differ, [max(len(words) - period, 0)]))
    alike = np.diff(edges) - 1
    for i in np.flatnonzero(alike + period >= max(MIN_WORDS, MIN_REPEATS * period)):
        yield int(edges[i]) + 1, int(alike[i]) + period, period


def _longer(keys: np.ndarray, by: int) -> np.ndarray:
    """From the hashes of all stretches of some size, those of all stretches ``by`` words longer."""
    return mix(keys[:-by] * np.uint64(3) + keys[by:])


def _seeded_runs(words: np.ndarray, keys: np.ndarray, below: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Runs whose period is above ``below`` and at most ``size``, the size of the stretches hashed in ``keys``."""
    # Two windows one period apart must fit into a run of three periods.
    window = 2 * (below + 1) - size + 1
    if len(keys) < window:
        return
    places = _minimizers(keys, window)
    order = np.argsort(keys[places], kind="stable")
    places, key = places[order], keys[places][order]
    period = np.diff(places)
    seeds = np.flatnonzero((key[1:] == key[:-1]) & (period > below) & (period <= size))
    seeds = seeds[np.lexsort((places[seeds], period[seeds]))]
    done = (0, -1)
    for at, gap in zip(places[seeds].tolist(), period[seeds].tolist()):
        if done[0] == gap and at < done[1]:
            continue
        start = at - _agreeing(words[:at][::-1], words[: at + gap][::-1])
        end = at + gap + _agreeing(words[at:], words[at + gap :])
        done = gap, end - gap
        if end - start >= max(MIN_WORDS, MIN_REPEATS * gap):
            yield start, end - start, gap


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, length and period of every run of ``words`` (word hashes), by start, then period.

    ``longest`` bounds the length of a run, where that is known.
    """
    most = (len(words) if longest is None else longest) // MIN_REPEATS
    found: dict[tuple[int, int], int] = {}

    def note(runs: Iterator[tuple[int, int, int]]) -> None:
        for start, length, period in runs:  # a multiple of the smallest period gives the same stretch
            found[start, length] = min(period, found.get((start, length), period))

    for period in range(1, min(SHORT_PERIOD, most) + 1):
        note(_short_runs(words, period))
    if most > SHORT_PERIOD:
        keys, size = words, 1
        while size < SHORT_PERIOD:
            keys, size = _longer(keys, size), 2 * size
        while size < most:
            keys, below, size = _longer(keys, size // 2), size, size + size // 2
            note(_seeded_runs(words, keys, below, size))
    runs = sorted((start, period, length) for (start, length), period in found.items())
    return np.array([(s, n, p) for s, p, n in runs], dtype=np.int64).reshape(-1, 3)


def text_runs(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and runs of each text, in order of the texts."""
    by_size = sorted(range(len(texts)), key=lambda i: len(texts[i] or b""))
    out: list = [None] * len(texts)
    for part in slices([texts[i] for i in by_size]):
        group = by_size[part]
        data = [texts[i] or b"" for i in group]
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in data])))
        hashes, starts, _ = word_spans(b"\n".join(data))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        counts = np.bincount(owner, minlength=len(group))
        # A word of its own between two texts keeps runs inside their text.
        first = np.concatenate(([0], np.cumsum(counts + 1)))
        words = np.empty(first[-1], dtype=np.uint64)
        words[np.arange(len(hashes)) + owner] = hashes
        words[first[1:] - 1] = mix(np.arange(1 << 40, (1 << 40) + len(group)))
        runs = find_runs(words, int(counts.max(initial=0)))
        home = np.searchsorted(first, runs[:, 0], side="right") - 1
        bounds = np.searchsorted(home, np.arange(len(group) + 1))
        for j, i in enumerate(group):
            out[i] = int(counts[j]), runs[bounds[j] : bounds[j + 1]] - (first[j], 0, 0)
    yield from out


def collapse(text: bytes | None, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by single spaces, each run cut down to its first period."""
    words = (text or b"").split()
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, text), one row each.

    Returns doc_id, n_words, runs (start, length and period in words, by start,
    then period) and collapsed, the text without its repeats.
    """
    schema = T.StructType([
        docs.schema["doc_id"],
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(_RUN)),
        T.StructField("collapsed", T.StringType()),
    ])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(field.name, pa.int64()) for field in _RUN])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts, runs = zip(*text_runs(texts)) if texts else ((), ())
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            bounds = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind))
            collapsed = pa.array([collapse(t, r) for t, r in zip(texts, runs)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), values),
                 collapsed.cast(pa.string())],
                names=schema.names,
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, schema)


def _digest(text: F.Column) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """The strongest run of every text and digests of its runs and of its collapsed text.

    The strongest run repeats most often (exact length / period), then starts
    first, then has the smallest period. Returns doc_id, n_runs, start, length,
    period and exponent_milli (1,000 times the repeats, rounded down) of that
    run, null without runs, runs_sha256 and collapsed_sha256.
    """
    def stronger(best: F.Column, run: F.Column) -> F.Column:
        wins = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(wins, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate("runs", F.lit(None).cast(_RUN), stronger)
    report = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"), _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return report.select("doc_id", "n_runs", "best.*", exponent, "runs_sha256", "collapsed_sha256")


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report of the stored documents."""
    return run_report(documents(spark, data_dir))
