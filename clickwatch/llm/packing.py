"""Packing documents into training windows next to lexically similar ones.

Documents become token ids and are dealt into shards of bounded size, in an
order that puts texts with common tokens side by side. Each shard builds an
inverted BM25 index over its documents, with token statistics of the whole
corpus. A window starts with an unused document and is filled greedily with
its best unused neighbours. The last one is cut where the window ends, and its
rest opens the next window, so only the end of a shard is not full. That end
is split into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import documents, stored
from clickwatch.llm.words import mix, slices

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 4_000_000
QUERY_TOKENS = 32
MEMO_WORDS = 250_000
K1, B = 1.2, 0.75

#: Characters at which Python splits but tokenizers do not; texts with them are encoded in one piece.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Right for tokenizers that never join text across white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text followed by ``end``, packed as ``kind``."""
        if len(self.memo) > MEMO_WORDS:  # words that come again soon return from the older half
            self.older, self.memo = self.memo, {}
        split = [[t] if _SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        missing = set().union(*split) - self.memo.keys()
        known = missing & self.older.keys()
        self.memo.update((w, self.older[w]) for w in known)
        fresh = list(missing - known)
        for at in range(0, len(fresh), 10_000):
            part = fresh[at : at + 10_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype=self.kind)
            owner = np.array(found.word_ids, dtype=np.int64)
            cuts = np.searchsorted(owner, np.arange(len(part) + 1))
            self.memo.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, cuts, cuts[1:]))
        last = np.array([end], dtype=self.kind).tobytes()
        return [b"".join([*map(self.memo.__getitem__, words), last]) for words in split]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def encode_documents(docs: DataFrame, tokenizer: str, end: int = END_ID) -> DataFrame:
    """(doc_id, near, n, ids) of every row of ``docs``; ``near`` is close for texts that share tokens."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        order = mix(np.arange(1 << 16)).view(np.int64)
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                packed = encoder.encode(texts[part], end)
                ids = [np.frombuffer(p, dtype=encoder.kind) for p in packed]
                near = [int(order[i[:-1] & 0xFFFF].min()) if len(i) > 1 else 0 for i in ids]
                yield batch[part].assign(near=near, n=[len(i) for i in ids], ids=packed)

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, near long, n long, ids binary")


def _id_kind(data: bytes, n: int) -> str:
    return "<u2" if len(data) == 2 * n else "<u4"


def inverse_frequencies(encoded: DataFrame) -> tuple[np.ndarray, float, int]:
    """BM25 weight of each token id, mean text length and number of tokens, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for data, n in zip(batch["ids"], batch["n"]):
                present = np.unique(np.frombuffer(data, dtype=_id_kind(data, n)))
                if present[-1] >= len(seen):
                    seen = np.concatenate([seen, np.zeros(present[-1] + 1 - len(seen), dtype=np.int64)])
                seen[present] += 1
        ids = np.flatnonzero(seen)
        yield pd.DataFrame({"id": ids, "texts": seen[ids]})

    texts, total = encoded.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = encoded.select("ids", "n").mapInPandas(count, "id long, texts long").groupBy("id").agg(F.sum("texts").alias("texts")).toPandas()
    held = np.zeros(int(found["id"].max()) + 1 if len(found) else 1)
    held[found["id"]] = found["texts"]
    return np.log(1 + (texts - held + 0.5) / (held + 0.5)), total / max(texts, 1), total


def leaders(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, equal ones in order of their place.

    A larger ``count`` gives the same places first, however many scores are equal.
    """
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    above = above[np.argsort(-scores[above], kind="stable")]
    return np.concatenate((above, np.flatnonzero(scores == least)[: count - len(above)]))


class ShardIndex:
    """An inverted BM25 index over the texts of one shard."""

    def __init__(self, texts: list[np.ndarray], weight: np.ndarray, mean: float):
        counted = [np.unique(t, return_counts=True) for t in texts]
        terms = np.concatenate([c[0] for c in counted]).astype(np.int64)
        times = np.concatenate([c[1] for c in counted]).astype(float)
        owner = np.repeat(np.arange(len(texts)), [len(c[0]) for c in counted])
        length = np.array([len(t) for t in texts])[owner]
        scores = weight[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        self.first = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.terms, self.scores = terms, scores
        order = np.argsort(terms, kind="stable")
        self.owner, self.posted = owner[order], scores[order]
        self.start = np.searchsorted(terms[order], np.arange(len(weight) + 1))

    def neighbours(self, text: int, free: np.ndarray) -> Iterator[int]:
        """Texts that are ``free``, best match with the telling tokens of ``text`` first, then the others."""
        a, b = self.first[text], self.first[text + 1]
        query = self.terms[a:b][np.argsort(-self.scores[a:b], kind="stable")[:QUERY_TOKENS]]
        match = np.zeros(len(free))
        for term in query:
            part = slice(self.start[term], self.start[term + 1])
            match[self.owner[part]] += self.posted[part]
        open_texts = np.flatnonzero(free)
        match = match[open_texts]
        taken = 0
        while taken < len(open_texts):
            ahead = min(len(open_texts), max(16, 4 * taken))
            yield from open_texts[leaders(match, ahead)[taken:]]
            taken = ahead


def fill_windows(texts: list[np.ndarray], weight: np.ndarray, mean: float, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (text, start, length, window number, offset) that hold every token of a shard once."""
    sizes = np.array([len(t) for t in texts])
    number, begun = 0, sizes // window * window
    for text in np.flatnonzero(begun):
        for start in range(0, begun[text], window):
            yield text, start, window, number, 0
            number += 1
    free = begun < sizes
    if not free.any():
        return
    index = ShardIndex(texts, weight, mean)
    rest, cursor, seed = int((sizes - begun).sum()), 0, None
    while rest:
        room = window if rest >= window else 1 << (rest.bit_length() - 1)
        rest -= room
        offset, size = 0, room
        if seed is None:
            while not free[cursor]:
                cursor += 1
            seed = cursor
        queue = iter((seed,))
        free[seed] = False
        neighbours = None
        while offset < size:
            text = next(queue, None)
            if text is None:
                neighbours = queue = index.neighbours(seed, free) if neighbours is None else neighbours
                text = next(queue)
            free[text] = False
            length = min(size - offset, sizes[text] - begun[text])
            yield text, begun[text], length, number, offset
            begun[text] += length
            offset += length
        seed = text if begun[text] < sizes[text] else None
        number += 1


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text), arranged in windows of similar texts.

    Each text is tokenized whole by the tokenizers file ``tokenizer`` and
    closed by the id ``end``; a null text counts as empty. Returns doc_id,
    start (position in the document's ids), length, ids (binary, unsigned
    little-endian 32-bit), doc_tokens, sequence_id and offset (position in the
    window). Every id lies in exactly one piece.
    """
    encoded = stored(encode_documents(docs, tokenizer, end), "token-ids")
    weight, mean, total = inverse_frequencies(encoded)

    def arrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = [b for b in batches if len(b)]
        if not shard:
            return
        rows = pd.concat(shard).sort_values(["near", "doc_id", "ids"], ignore_index=True)
        texts = [np.frombuffer(d, dtype=_id_kind(d, n)) for d, n in zip(rows["ids"], rows["n"])]
        base = TaskContext.get().partitionId() << 32
        pieces = pd.DataFrame(fill_windows(texts, weight, mean, window), columns=["text", "start", "length", "sequence_id", "offset"])
        for at in range(0, len(pieces), 2_000):
            part = pieces[at : at + 2_000]
            own = rows.iloc[part["text"]]
            yield pd.DataFrame({
                "doc_id": own["doc_id"].to_numpy(), "start": part["start"].to_numpy(), "length": part["length"].to_numpy(),
                "ids": [texts[t][s : s + n].astype("<u4").tobytes() for t, s, n in zip(part["text"], part["start"], part["length"])],
                "doc_tokens": own["n"].to_numpy(), "sequence_id": base + part["sequence_id"].to_numpy(), "offset": part["offset"].to_numpy(),
            })

    shards = encoded.repartitionByRange(max(1, -(-total // shard_tokens)), "near", F.xxhash64("doc_id", "ids"))
    return shards.mapInPandas(
        arrange, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
