"""Likelihood of whole texts under a hidden Markov model of their words.

A hidden state emits a word class, and the class emits the word in proportion
to its count in the training texts. Frequent words and the end of a text are
classes of their own; other words share classes by their ending. So the
model's size is fixed while every distinct word keeps its own probability,
and those counts stay in a distributed table, joined to the words of a text.

Baum-Welch training: each partition sums the expected state and class counts
of its texts, Spark adds them up, and only the sums reach the driver. For
training, long texts are cut into runs, each used in full. For scoring, the
scaled forward recursion runs over whole texts without cuts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import documents, stored

STATES = 8
OWN_CLASSES = 8_191
SHARED_CLASSES = 4_096
COUNTED_WORDS = 100_000
ITERATIONS = 5
TRAINING_RUN = 512
SCORED_WORDS, TRAINED_WORDS = 1 << 20, 1 << 18
COUNTED_AT_ONCE = 300_000
KNOWN_CLASSES = 300_000
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, and one end mark."""
    return [*(text or b"").lower().split(), END]


@dataclass
class Vocabulary:
    """What every task knows of the training counts, at a size fixed by parameters.

    ``own`` numbers the words with a class of their own, ``counts`` holds the
    most frequent words, ``class_logs`` the log10 denominator of a word's
    share in its class (0 for own classes).
    """

    own: dict[bytes, int]
    counts: dict[bytes, int]
    total: int
    distinct: int
    class_logs: np.ndarray

    def class_of(self, word: bytes) -> int:
        known = self.own.get(word)
        return len(self.own) + zlib.crc32(word[-3:]) % SHARED_CLASSES if known is None else known


class WordClasses(dict):
    """Class of every word that a task meets, worked out once for each while there is room."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.own)
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> int:
        found = self.vocabulary.class_of(word)
        if len(self) < KNOWN_CLASSES:
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint16, count=len(words))


def learn_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all training words (word, c), and the vocabulary made from them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "c": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "c": list(seen.values())})

    counts = stored(texts.mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    known = _frequent(counts, COUNTED_WORDS)
    known.setdefault(END, 0)
    own = {END: 0}
    for word in list(known)[:OWN_CLASSES]:
        own.setdefault(word, len(own))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(own, known, total, distinct, np.zeros(len(own) + SHARED_CLASSES))

    @F.pandas_udf("int")
    def word_class(word: pd.Series) -> pd.Series:
        return word.map(vocabulary.class_of).astype("int32")

    sizes = counts.groupBy(word_class("word").alias("k")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas()
    held, kinds = (np.zeros(len(vocabulary.class_logs)) for _ in range(2))
    held[sizes["k"]], kinds[sizes["k"]] = sizes["c"], sizes["v"]
    vocabulary.class_logs[len(own) :] = np.log10(held + 0.5 * (kinds + 1))[len(own) :]
    vocabulary.class_sizes = held
    return counts, vocabulary


def _frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` of the most frequent words, by falling count.

    Words are taken by ranges of their count, whose sizes are known first, so
    no task sends more than what is kept.
    """
    level = F.floor(F.log2("c") * 16)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held, least = 0, None
    for size in sizes:
        held += size["count"]
        if held > most:
            break
        least = size["level"]
    rows = counts.where(level >= least).collect() if least is not None else []
    return {bytes(r.word): r.c for r in sorted(rows, key=lambda r: (-r.c, bytes(r.word)))}


@dataclass
class HiddenMarkov:
    """Start, transition and class probabilities of the latent states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # classes x states

    @classmethod
    def initial(cls, class_sizes: np.ndarray, states: int = STATES, seed: int = 1) -> HiddenMarkov:
        """States that tend to stay, each with its own random taste for classes."""
        taste = np.exp(np.random.default_rng(seed).normal(0, 1, (len(class_sizes), states)))
        emits = (class_sizes + 0.5)[:, None] * taste
        moves = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each class sequence, by the scaled forward recursion.

        The sequences lie one after another in ``symbols``. They advance
        together, longest first, so a step works on all that still go on.
        """
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
        total, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(alive):
            state = state[:n] @ self.moves if t else state[:n]
            state *= self.emits[symbols[first[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions over the sequences (one Baum-Welch pass)."""
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
        seen = np.empty((len(symbols), len(self.start)))
        scales = []
        for t, n in enumerate(alive):
            at = first[:n] + t
            state = (state[:n] @ self.moves if t else np.tile(self.start, (n, 1))) * self.emits[symbols[at]]
            scale = state.sum(axis=1, keepdims=True)
            state = state / scale
            seen[at] = state
            scales.append(scale)
        moves = np.zeros_like(self.moves)
        after = np.ones((0, len(self.start)))
        for t in range(len(alive) - 1, -1, -1):
            n, m = alive[t], len(after)
            at = first[:n] + t
            back = np.ones((n, len(self.start)))
            if m:
                reached = after * self.emits[symbols[at[:m] + 1]] / scales[t + 1]
                moves += seen[at[:m]].T @ reached
                back[:m] = reached @ self.moves.T
            seen[at] *= back
            after = back
        emits = np.stack([np.bincount(symbols, seen[:, k], minlength=len(self.emits)) for k in range(len(self.start))], axis=1)
        return seen[first[sizes[order] > 0]].sum(axis=0), moves * self.moves, emits


def train(texts: DataFrame, vocabulary: Vocabulary, states: int = STATES, iterations: int = ITERATIONS) -> HiddenMarkov:
    """Baum-Welch over every word of ``texts`` (text)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"symbols": [classes.of(tokens(t)).tobytes() for t in batch["text"]]})

    encoded = stored(texts.mapInPandas(encode, "symbols binary"), "word-classes")
    model = HiddenMarkov.initial(vocabulary.class_sizes, states)
    columns = [f"s{k}" for k in range(states)]
    schema = "item int, " + ", ".join(f"{c} double" for c in columns)
    classes = len(vocabulary.class_logs)
    for _ in range(iterations):

        def expect(batches: Iterator[pd.DataFrame], model: HiddenMarkov = model) -> Iterator[pd.DataFrame]:
            sums = np.zeros((classes + states + 1, states))
            for batch in batches:
                for symbols, sizes in _groups(batch["symbols"], TRAINED_WORDS, TRAINING_RUN):
                    start, moves, emits = model.expected_counts(symbols, sizes)
                    sums += np.vstack([emits, moves, start[None, :]])
            items = np.flatnonzero(sums.any(axis=1))
            yield pd.DataFrame(sums[items], columns=columns).assign(item=items)[["item", *columns]]

        sums = encoded.mapInPandas(expect, schema).groupBy("item").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        if sums.empty:
            break
        found = np.zeros((classes + states + 1, states))
        found[sums["item"]] = sums[columns]
        emits = found[:classes] + 0.5 * (vocabulary.class_sizes + 0.5)[:, None] / max(vocabulary.total, 1) * classes
        moves, start = found[classes:-1] + 0.1, found[-1] + 0.1
        model = HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _groups(packed: pd.Series, words: int, run: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Class sequences of about ``words`` words at a time, cut into runs if asked."""
    held: list[np.ndarray] = []
    size = 0
    for i, data in enumerate(packed):
        held.append(np.frombuffer(data, dtype=np.uint16))
        size += len(held[-1])
        if size >= words or i == len(packed) - 1:
            sizes = np.array([len(h) for h in held])
            if run:
                runs = -(-sizes // run)
                last = np.cumsum(runs) - 1
                cut = np.full(runs.sum(), run)
                cut[last] = sizes - (runs - 1) * run
                sizes = cut
            yield np.concatenate(held), sizes
            held, size = [], 0


def sequence_scores(docs: DataFrame, learn_from: Column, states: int = STATES, iterations: int = ITERATIONS) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learnt from the rows where ``learn_from`` holds.

    Returns doc_id, n_tokens (words and the end mark), n_known (tokens that
    the training texts have), train_tokens, base_score (words drawn
    independently by their training counts) and score (the hidden Markov
    model). A null text counts as empty: only its end mark is scored.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    training = rows.where(learn_from).select("text")
    counts, vocabulary = learn_words(training)
    model = train(training, vocabulary, states, iterations)
    size, kinds = vocabulary.total, vocabulary.distinct
    logs = {w: float(np.log10(c + 0.5)) for w, c in vocabulary.counts.items()}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(vocabulary)
        for batch in batches:
            held, words, times, sums = [], [], [], []
            for text in batch.pop("text"):
                found = tokens(text)
                symbols = classes.of(found)
                bag = Counter(found)
                rare = [w for w in bag if w not in logs]
                base = sum(n * logs[w] for w, n in bag.items() if w in logs)
                inner = sum(n * logs[w] for w, n in bag.items() if w in logs and w not in vocabulary.own)
                known = sum(n for w, n in bag.items() if vocabulary.counts.get(w))
                held.append(symbols.tobytes())
                words.append(rare)
                times.append([bag[w] for w in rare])
                sums.append((len(found), known, base, inner - vocabulary.class_logs[symbols].sum()))
            chains = [model.log10_likelihoods(s, n) for s, n in _groups(pd.Series(held), SCORED_WORDS)]
            out = pd.DataFrame(sums, columns=["n_tokens", "n_known", "base", "inner"])
            yield batch.reset_index(drop=True).join(out.assign(chain=np.concatenate(chains), words=words, times=times))

    parts = stored(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
            score,
            "doc_id long, row long, n_tokens long, n_known long, base double, inner double, chain double, words array<binary>, times array<int>",
        ),
        "text-likelihoods",
    )
    rare = parts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.*")
    rare = rare.join(counts.withColumnRenamed("word", "words"), "words", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare"),
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    more = F.coalesce("rare", F.lit(0.0))
    return parts.drop("words", "times").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(size + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("chain") + F.col("inner") + more).alias("score"),
    )


def held_out_fifth(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    scored = sequence_scores(documents(spark, data_dir), ~held_out_fifth())
    return scored.select("doc_id", held_out_fifth().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
