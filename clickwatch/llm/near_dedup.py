"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words (fewer words: one run of
all). BagMinHash signatures are cut into bands; texts that agree in a band
are candidates, and every link is verified on the exact multisets. Links form
classes by connected components.

Texts with the same words are one node from the start, so a mass of exact
copies costs one signature in the bands. The members of a band bucket are
ranked by how many texts they collide with, which puts the source of copies
first. All members are compared with the first, which gathers most of a large
group at little cost. Then every bucket is gone through in full: all members
that are not in one class yet are compared with each other, as blocks of many
texts at a time. So a link that joins two classes is found whatever the size
of its bucket. The work grows with the size of a bucket times the number of
its members outside the largest class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.llm.bagminhash import band_keys, signatures
from clickwatch.llm.components import components
from clickwatch.llm.tables import documents, located, placed, stored, with_row_values
from clickwatch.llm.words import bags, mix, shingles, slices, word_hashes

SLOTS = 80
BAND_ROWS = 4
SIMILARITY = 0.8

#: Texts of a block, where every ``BLOCK_BYTES`` of a long one count as a text more.
BLOCK_TEXTS, BLOCK_BYTES = 512, 4096
#: Shingles in more texts than this are counted by matrix products, others pair by pair.
COMMON = 16


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text): one row each, whole texts.

    Returns doc_id, class_id (smallest doc_id of the class), class_size,
    n_links (verified links of this text to different texts), kept (true for
    one row of each class), row_file and row_at. Null and empty texts are
    unlike everything: each is a class of its own with kept true. A null
    doc_id is never the smallest unless the class has no other.
    """
    rows = located(docs.select("doc_id", "text"))
    sketch = stored(
        rows.withColumn("text", F.col("text").cast("binary")).mapInPandas(
            _sketches, "doc_id long, row_file string, row_at long, words binary, bands array<long>"
        ),
        "sketches",
    )
    place = F.min(F.struct("row_file", "row_at")).alias("at")

    def texts_of(wanted: DataFrame) -> DataFrame:
        first = sketch.join(wanted, "words", "left_semi").groupBy("words").agg(place).select("words", "at.*")
        return first.join(rows, ["row_file", "row_at"]).select("words", F.col("text").cast("binary").alias("text"))

    nodes = sketch.where("words IS NOT NULL").groupBy("words").agg(F.first("bands").alias("bands"))
    links = stored(verified_links(nodes, texts_of, similarity), "near-links")
    roots = components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("words")).groupBy("words").agg(F.count("*").alias("n"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_file", "row_at")
    own = F.concat(F.encode("row_file", "utf-8"), F.encode(F.col("row_at").cast("string"), "utf-8"))
    named = (
        sketch.drop("bands")
        .join(roots.withColumnRenamed("node", "words"), "words", "left")
        .join(degree, "words", "left")
        .withColumn("root", F.coalesce("root", "words", own))
    )
    classes = named.groupBy("root").agg(F.min(row).alias("first"), F.count("*").alias("class_size"))
    return named.join(classes, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        ((F.col("first.row_file") == F.col("row_file")) & (F.col("first.row_at") == F.col("row_at"))).alias("kept"),
        "row_file",
        "row_at",
    )


def verified_links(nodes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links (a, b) between different texts that share a band and are similar enough.

    ``nodes`` has one row per distinct text: words (its digest) and bands.
    ``texts_of`` turns a table of digests into (words, text), the text as
    bytes. The links hold every class together, but not every two similar
    texts of a class have one.
    """
    members = nodes.select("words", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    reach = stored(members.groupBy("words").agg(F.sum("n").alias("reach")), "bucket-reach")
    texts = stored(texts_of(reach.select("words")), "candidate-texts")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("reach"), "words"))
    members = stored(members.select("bucket", "words").join(reach, "words").select("bucket", "words", place.alias("place")), "bucket-places")
    hubs = members.where("place = 1").select("bucket", F.col("words").alias("hub"))
    tries = members.join(hubs, "bucket").where("words != hub").select("words", "hub").distinct()
    checked = similarities(tries, texts).where(F.col("similarity") >= similarity)
    found = stored(checked.select(F.col("words").alias("a"), F.col("hub").alias("b")), "hub-links")
    found = found.union(links_between_classes(members, components(found), texts, similarity))
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between bucket members that ``roots`` does not put in one class.

    The first member of each bucket is left out: it was compared with all.
    Blocks follow the order of classes, so two blocks of the same class are
    passed over as a whole.
    """
    others = members.where("place > 1").join(roots.withColumnRenamed("node", "words"), "words", "left")
    others = others.select("bucket", "words", F.coalesce("root", "words").alias("root"))
    span = [F.min("root").alias("low"), F.max("root").alias("high")]
    mixed = others.groupBy("bucket").agg(*span).where("low != high").select("bucket")
    sizes = texts.select("words", (1 + F.floor(F.octet_length("text") / BLOCK_BYTES)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("bucket").orderBy("root", "words").rowsBetween(Window.unboundedPreceding, 0))
    others = others.join(mixed, "bucket").join(sizes, "words").withColumn("block", F.floor(before / BLOCK_TEXTS))
    others = stored(others.select("bucket", "block", "words", "root"), "bucket-blocks")
    blocks = others.groupBy("bucket", "block").agg(*span)
    apart = F.expr("l.bucket = r.bucket AND l.block <= r.block AND NOT (l.low = r.high AND l.high = r.low)")
    tasks = blocks.alias("l").join(blocks.alias("r"), apart).select("l.bucket", F.col("l.block").alias("i"), F.col("r.block").alias("j"))
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))
    held = others.join(tasks, ["bucket", "block"]).join(texts, "words")
    held = held.groupBy("bucket", "i", "j").agg(F.collect_list(F.struct("words", "root", "text")).alias("held"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _joining_links(*map(list, row), similarity)

    return held.select("held.words", "held.root", "held.text").mapInPandas(compare, "a binary, b binary")


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact weighted Jaccard similarity of each pair (words, hub)."""
    hub_texts = texts.select(F.col("words").alias("hub"), F.col("text").alias("hub_text"))
    return (
        pairs.join(hub_texts, "hub")
        .join(texts, "words")
        .mapInPandas(_compare, "words binary, hub binary, similarity double")
    )


def _bags(texts: list[bytes | None]):
    hashes, _, bounds = word_hashes(texts)
    return (hashes, bounds, *bags(*shingles(hashes, bounds)))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("text").tolist()
        for part in slices(texts):
            hashes, bounds, element, owner, count = _bags(texts[part])
            bands = band_keys(signatures(element, owner, count, len(bounds) - 1, SLOTS), BAND_ROWS).view(np.int64)
            filled = np.diff(bounds) > 0
            words = [hashlib.blake2b(b" ".join(t.lower().split()), digest_size=16).digest() if t else None for t in texts[part]]
            yield batch[part].assign(
                words=[w if full else None for w, full in zip(words, filled)],
                bands=[list(b) if full else None for b, full in zip(bands, filled)],
            )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        left, right = batch.pop("text").tolist(), batch.pop("hub_text").tolist()
        for part in slices([a + b for a, b in zip(left, right)]):
            n = part.stop - part.start
            _, _, element, owner, count = _bags(left[part] + right[part])
            order = np.lexsort((element, owner % n))
            element, owner, count = element[order], owner[order] % n, count[order]
            same = (element[1:] == element[:-1]) & (owner[1:] == owner[:-1])
            shared = np.bincount(owner[1:][same], np.minimum(count[1:], count[:-1])[same], minlength=n)
            total = np.bincount(owner, count, minlength=n)
            yield batch[part].assign(similarity=shared / (total - shared))


def _shared_shingles(element: np.ndarray, owner: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """Size of the common multiset of any two of ``n`` bags (n x n)."""
    row = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    unit, owner = mix(element[row] ^ mix(nth)), owner[row]
    order = np.lexsort((owner, unit))
    unit, owner = unit[order], owner[order]
    _, number, held = np.unique(unit, return_inverse=True, return_counts=True)
    common = held[number] > COMMON
    shared = np.zeros((n, n), dtype=np.float32)
    few, whose = number[~common], owner[~common]
    pairs = [np.zeros(0, dtype=np.int64)]
    for step in range(1, COMMON):
        same = few[step:] == few[:-step]
        pairs.append(whose[:-step][same] * n + whose[step:][same])
    shared += np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n)
    shared += shared.T
    _, column = np.unique(number[common], return_inverse=True)
    width = int(column.max(initial=-1)) + 1
    for at in range(0, width, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        table = np.zeros((n, min(4096, width - at)), dtype=np.float32)
        table[owner[common][part], column[part] - at] = 1
        shared += table @ table.T
    return shared


def _joining_links(words: list[bytes], root: list[bytes], texts: list[bytes], similarity: float) -> pd.DataFrame:
    """Links that join the classes of similar texts, without those that close a circle."""
    n = len(words)
    _, _, element, owner, count = _bags(texts)
    shared = _shared_shingles(element, owner, count, n).astype(np.float64)
    total = np.bincount(owner, count, minlength=n)
    _, group = np.unique(np.array(root, dtype=object), return_inverse=True)
    near = (shared / (total[:, None] + total - shared) >= similarity) & (group[:, None] != group)
    links, fresh = [], near.any(axis=1)
    while fresh.any():
        queue = [int(fresh.argmax())]
        fresh[queue] = False
        for text in queue:
            reached = np.flatnonzero(near[text] & fresh)
            fresh[reached] = False
            queue.extend(reached.tolist())
            links.extend((words[text], words[other]) for other in reached)
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id, class_size, n_links, kept."""
    return near_duplicates(documents(spark, data_dir)).drop("row_file", "row_at")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a near duplicate stands for."""
    docs = placed(docs)
    dropped = near_duplicates(docs).where("NOT kept").select("row_file", "row_at")
    return with_row_values(docs, dropped, "left_anti")
