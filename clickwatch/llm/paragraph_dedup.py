"""Passages that repeat across documents, exactly or nearly.

Two kinds of passages are looked at in every text. Lines of at least
``LEAST_WORDS`` words are paragraphs: MinHash bands bring similar ones
together, their exact Jaccard similarity is checked, and links form classes by
connected components.

Runs of just that many words find passages that sit inside a paragraph. Of
every ``RUN_CHOICES`` neighbouring runs, the one with the smallest hash is
chosen, so any two texts that share ``LEAST_WORDS + RUN_CHOICES - 1`` words in
a row have a run in common. Each repeated run is then compared with its first
occurrence and extended to both sides as far as the words agree. No more than
``RUN_CHOICES`` words have to be compared on a side: beyond them lies the next
common run. Overlapping finds are joined into whole passages.

The first occurrence of each passage stays; the others are spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.llm.components import components
from clickwatch.llm.near_dedup import SIMILARITY, verified_links
from clickwatch.llm.tables import documents, located, stored, stored_at
from clickwatch.llm.words import mix, run_hashes, shingles, slices, word_spans
from clickwatch.workspace import new_folder, remove_own_folder

LEAST_WORDS = 16
RUN_CHOICES = 36
BANDS, BAND_ROWS = 10, 3

#: A class with more than one in ``HOT_SHARE`` of all occurrences is spread over ``HOT_PARTS`` tasks.
HOT_SHARE, HOT_PARTS = 10_000, 64

_SLOTS = mix(np.arange(BANDS * BAND_ROWS)) | np.uint64(1)
_SCHEMA = "doc_id long, file long, row_at long, start int, length int, words binary, bands array<long>"
_WORD = re.compile(rb"[^ \t-\r]+")


def passages(texts: list[bytes | None]) -> pd.DataFrame:
    """Lines and runs of the texts: text, start, length (bytes), words (digest), bands (lines only)."""
    group = [(t or b"").lower() for t in texts]
    data = b"\n".join(group)
    raw = np.frombuffer(data, dtype=np.uint8)
    hashes, starts, ends = word_spans(data)
    if not len(hashes):
        return pd.DataFrame({"text": [], "start": [], "length": [], "words": [], "bands": []})
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
    breaks = np.concatenate(([0], np.cumsum(raw == 10)))
    line_end = np.append(breaks[starts[1:]] > breaks[ends[:-1]], True)
    line = np.concatenate(([0], np.flatnonzero(line_end) + 1))
    keys = _bands(hashes, line)
    long_lines = np.flatnonzero(np.diff(line) >= LEAST_WORDS)
    runs = _chosen_runs(hashes, np.searchsorted(starts, offsets))
    begin = np.concatenate([line[long_lines], runs])
    end = np.concatenate([line[long_lines + 1], runs + LEAST_WORDS])

    text = np.searchsorted(offsets, starts[begin], side="right") - 1
    digests = np.ascontiguousarray(run_hashes(hashes, begin, end)).tobytes()
    return pd.DataFrame({
        "text": text,
        "start": starts[begin] - offsets[text],
        "length": ends[end - 1] - starts[begin],
        "words": [digests[i : i + 16] for i in range(0, len(digests), 16)],
        "bands": [*keys[long_lines].tolist(), *[None] * len(runs)],
    }).drop_duplicates(["text", "start", "length"])


def _chosen_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the runs with the smallest hash among some ``RUN_CHOICES`` neighbours of their text.

    ``bounds`` are the first words of the texts and the end. Where a text
    repeats one run over and over, one occurrence in ``LEAST_WORDS`` is kept.
    """
    n = len(hashes) - LEAST_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    first = np.arange(n)
    own = run_hashes(hashes, first, first + LEAST_WORDS)[:, 0]
    inside = first + LEAST_WORDS <= bounds[np.searchsorted(bounds, first, side="right")]
    own[~inside] = np.iinfo(np.uint64).max
    padded = np.concatenate((own, np.full(RUN_CHOICES - 1, np.iinfo(np.uint64).max, dtype=np.uint64)))
    least = _sliding(np.minimum, padded, RUN_CHOICES)
    least = _sliding(np.maximum, np.concatenate((np.zeros(RUN_CHOICES - 1, dtype=np.uint64), least)), RUN_CHOICES)
    chosen = np.flatnonzero((least == own) & inside)
    again = (own[chosen[1:]] == own[chosen[:-1]]) & (chosen[1:] // LEAST_WORDS == chosen[:-1] // LEAST_WORDS)
    return chosen[np.concatenate(([True], ~again))[: len(chosen)]]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values, in steps that double the width."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _bands(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """MinHash band keys of each line's five-word shingles (lines x bands, int64)."""
    shingle, owner = shingles(hashes, line)
    first = np.searchsorted(owner, np.arange(len(line) - 1))
    keys = np.repeat(mix(np.arange(BANDS))[None, :], len(line) - 1, axis=0)
    for i, factor in enumerate(_SLOTS):
        keys[:, i // BAND_ROWS] = mix(keys[:, i // BAND_ROWS] ^ np.minimum.reduceat(mix(shingle * factor), first))
    return keys.view(np.int64)


def _all_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("text").tolist()
        for part in slices(texts):
            found = passages(texts[part])
            if found.empty:
                continue
            rows = batch.iloc[part.start + found.pop("text").to_numpy(dtype=np.int64)].reset_index(drop=True)
            yield rows.join(found.reset_index(drop=True))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ``RUN_CHOICES`` words before and after each run, as bytes with their white space."""
    for batch in batches:
        texts, runs = batch.pop("text").tolist(), batch.pop("runs").tolist()
        for part in slices(texts):
            group = [t.lower() for t in texts[part]]
            data = b"\n".join(group)
            _, starts, ends = word_spans(data)
            offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
            bounds = np.searchsorted(starts, offsets)
            text = np.repeat(np.arange(len(group)), [len(r) for r in runs[part]])
            start = np.array([r["start"] for found in runs[part] for r in found], dtype=np.int64)
            length = np.array([r["length"] for found in runs[part] for r in found], dtype=np.int64)
            begin = start + offsets[text]
            word = np.searchsorted(starts, begin)
            low = starts[np.maximum(word - RUN_CHOICES, bounds[text])]
            high = ends[np.minimum(word + LEAST_WORDS + RUN_CHOICES, bounds[text + 1]) - 1]
            places = batch.iloc[part.start + text].reset_index(drop=True)
            yield places.assign(
                start=start, length=length,
                before=[data[a:b] for a, b in zip(low, begin)], after=[data[a:b] for a, b in zip(begin + length, high)],
            )


def _agreement(own: bytes, other: bytes, backwards: bool) -> tuple[int, int]:
    """How many bytes of both are taken by the words that agree, from the end if ``backwards``."""
    mine, theirs = list(_WORD.finditer(own)), list(_WORD.finditer(other))
    if backwards:
        mine, theirs = mine[::-1], theirs[::-1]
    last = None
    for pair in zip(mine, theirs):
        if pair[0].group() != pair[1].group():
            break
        last = pair
    if last is None:
        return 0, 0
    a, b = last
    return (len(own) - a.start(), len(other) - b.start()) if backwards else (a.end(), b.end())


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes by which each run and its first occurrence grow to the left and to the right."""
    for batch in batches:
        context = [batch.pop(c).tolist() for c in ("before", "after", "first_before", "first_after")]
        left = [_agreement(a, b, True) for a, b in zip(context[0], context[2])]
        right = [_agreement(a, b, False) for a, b in zip(context[1], context[3])]
        grown = np.array([a + b for a, b in zip(left, right)], dtype=np.int64).reshape(len(batch), 4)
        yield batch.assign(left=grown[:, 0], first_left=grown[:, 1], right=grown[:, 2], first_right=grown[:, 3])


def _joined_evenly(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``classes`` (one row per ``key``, ``n`` rows each), frequent keys in many tasks.

    There are fewer than ``HOT_SHARE`` frequent keys, however large the
    tables are, so their list can go to every task.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") > max(total / HOT_SHARE, HOT_PARTS)
    hot = F.broadcast(classes.where(is_hot).select(key, F.lit(HOT_PARTS).alias("parts")))
    part = F.expr("int(pmod(xxhash64(file, row_at, start), coalesce(parts, 1)))").alias("part")
    rows = rows.join(hot, key, "left").select(*rows.columns, part)
    parts = F.explode(F.sequence(F.lit(0), F.when(is_hot, HOT_PARTS - 1).otherwise(0))).alias("part")
    return rows.join(classes.select("*", parts).drop("n"), [key, "part"]).drop("part")


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that occur in more than one row.

    Returns one row per occurrence: doc_id, start and length (bytes of the
    UTF-8 text), class_id (doc_id of the first occurrence), class_size (most
    occurrences of any part of it) and kept (true for the first occurrence,
    which stays). A passage that lies inside a removed one has no row of its
    own. Documents without a repeated passage have no row. Letter case and
    the kind of white space make no difference. Null and empty texts have no
    passages. Rows with a null doc_id come last, so they stay only if no
    other row has the passage.
    """
    rows = located(docs.select("doc_id", "text")).select(
        "doc_id", F.xxhash64("row_file").alias("file"), "row_at", F.col("text").cast("binary").alias("text")
    )
    all_spans = new_folder(docs.sparkSession, "passages")
    spans = stored_at(rows.mapInPandas(_all_passages, _SCHEMA), all_spans)
    place = F.struct("file", "row_at")

    def texts_of(wanted: DataFrame) -> DataFrame:
        lines = spans.where("bands IS NOT NULL").join(wanted, "words", "left_semi")
        first = lines.groupBy("words").agg(F.min(F.struct("file", "row_at", "start", "length")).alias("at"))
        text = F.expr("substring(text, start + 1, length)").alias("text")
        return first.select("words", "at.*").join(rows, ["file", "row_at"]).select("words", text)

    nodes = spans.where("bands IS NOT NULL").groupBy("words").agg(F.first("bands").alias("bands"))
    roots = components(verified_links(nodes, texts_of, similarity))
    seen = spans.groupBy("words").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
    repeated = seen.join(roots.withColumnRenamed("node", "words"), "words", "left").where("root IS NOT NULL OR low != high")
    repeated = stored(repeated.select("words", F.coalesce("root", "words").alias("root"), "n"), "repeated-words")
    found = spans.select("doc_id", "file", "row_at", "start", "length", "words", F.col("bands").isNull().alias("run"))
    found = stored(_joined_evenly(found, repeated, "words").drop("words"), "repeated-passages")
    remove_own_folder(docs.sparkSession, all_spans)  # most passages occur once: the largest table of all

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row_at", "start", "length")
    classes = found.groupBy("root").agg(
        F.min(order).alias("first"), F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high")
    )
    classes = classes.where("low != high").select("root", "first", "n", F.col("n").alias("class_size"))
    matches = stored(_joined_evenly(found, stored(classes, "passage-classes"), "root"), "passage-matches")
    return _whole_passages(matches.withColumns({"left": F.lit(0), "right": F.lit(0)}).where("NOT run").unionByName(
        _grown_runs(matches.where("run"), rows), allowMissingColumns=True
    ))


def _grown_runs(matches: DataFrame, rows: DataFrame) -> DataFrame:
    """Runs with ``left`` and ``right``, the bytes by which they agree with their first occurrence beyond their ends.

    A first occurrence grows by the longest agreement that any other has with it.
    """
    run = F.struct("start", "length")
    by_text = matches.groupBy("file", "row_at").agg(F.collect_set(run).alias("runs"))
    around = by_text.join(rows.select("file", "row_at", "text"), ["file", "row_at"]).mapInPandas(
        _surroundings, "file long, row_at long, start int, length int, before binary, after binary"
    )
    known = stored(matches.join(around, ["file", "row_at", "start", "length"]), "passage-surroundings")
    is_first = _is_first()
    firsts = known.where(is_first).groupBy("root").agg(
        F.first("before").alias("first_before"), F.first("after").alias("first_after"), F.first("class_size").alias("n")
    )
    schema = "doc_id long, file long, row_at long, start int, length int, root binary, class_size long"
    others = _joined_evenly(known.where(~is_first).drop("run"), stored(firsts, "first-surroundings"), "root")
    names = [c.split()[0] for c in schema.split(", ")]
    flat = others.select(*names, "first", "before", "after", "first_before", "first_after")
    first_type = flat.schema["first"].dataType.simpleString()
    grown = stored(
        flat.mapInPandas(_extended, f"{schema}, first {first_type}, left int, first_left int, right int, first_right int"), "grown-runs"
    )
    reach = grown.groupBy("root").agg(F.max("first_left").alias("left"), F.max("first_right").alias("right"))
    own = matches.where(is_first).select(*names, "first").dropDuplicates(["root"]).join(reach, "root")
    return grown.drop("first_left", "first_right").unionByName(own)


def _is_first() -> Column:
    return (
        (F.col("first.file") == F.col("file")) & (F.col("first.row_at") == F.col("row_at"))
        & (F.col("first.start") == F.col("start")) & (F.col("first.length") == F.col("length"))
    )


def _whole_passages(matches: DataFrame) -> DataFrame:
    """Overlapping spans of a text with the same verdict and source joined, without those inside a removed span."""
    spans = matches.select(
        "doc_id", "file", "row_at", (F.col("start") - F.col("left")).alias("start"),
        (F.col("start") + F.col("length") + F.col("right")).alias("end"), F.col("first.doc_id").alias("class_id"),
        F.struct("first.file", "first.row_at").alias("source"), "class_size", _is_first().alias("kept"),
    )
    alike = Window.partitionBy("file", "row_at", "source", "kept").orderBy("start", "end")
    earlier = F.max("end").over(alike.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") <= earlier, 0).otherwise(1))
    spans = spans.withColumn("passage", F.sum("new").over(alike.rowsBetween(Window.unboundedPreceding, 0)))
    whole = spans.groupBy("file", "row_at", "source", "kept", "passage").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.first("class_id").alias("class_id"), F.max("class_size").alias("class_size"),
    )
    outer = Window.partitionBy("file", "row_at").orderBy("start", "kept", F.desc("end"), "source")
    removed = F.max(F.when(~F.col("kept"), F.col("end"))).over(outer.rowsBetween(Window.unboundedPreceding, -1))
    whole = whole.withColumn("removed", removed).where("removed IS NULL OR removed < end")
    return whole.select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "class_id", "class_size", "kept")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that several documents share: doc_id, start, length, class_id, class_size, kept."""
    return repeated_passages(documents(spark, data_dir))
