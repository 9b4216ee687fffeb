"""Token counts of whole texts by a transducer compiled from a BPE vocabulary.

For byte-pair encoding, the tokens of a text's prefix depend only on the
prefix, except for a last stretch shorter than the longest piece. So reading
a text character by character is a deterministic finite-state walk: a state
knows the tokens that end where a longer piece could still begin, and each
transition says by how much the character changes the token count. States and
transitions are compiled when a text first needs them.

No piece joins a character with a space after it, so the walk always restarts
there. A chunk of text therefore acts on any state that enters it as: finish
the open head, add a fixed count, leave an open tail. These maps compose
associatively, which lets the chunks of one long text be counted in different
tasks and combined by a scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import documents

CHUNK_CHARS = 1 << 16
TOKEN_LIMIT = 4096
SPACE = "▁"
WORD_ENTRIES = 400_000
STATE_ENTRIES = 600_000


class CountTransducer:
    """Counts the tokens of texts for a sentence-piece BPE model with byte fallback.

    ``scores`` maps each mergeable piece to its score; the pair of neighbours
    whose joint piece has the highest score merges first, the leftmost on a
    tie. Characters that are no piece count as their UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.open = {piece[:i] for piece in scores for i in range(1, len(piece))}
        self.breaks = "\n" not in self.open and not any("\n" in p for p in scores)
        self._forget()

    def _forget(self) -> None:
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.pairs: dict[tuple, bool] = {}
        self.spaced: dict[str, int] = {}
        self.bare: dict[str, int] = {}

    @classmethod
    def load(cls, path: str) -> CountTransducer:
        """Compile from a sentencepiece ``.model`` file."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        joins = any(SPACE in p.lstrip(SPACE) for p in scores)
        if not plain or joins or not model.trainer_spec.byte_fallback or model.trainer_spec.model_type != 2:
            raise ValueError(f"{path}: expected a BPE model with byte fallback, no normalisation and pieces within words")
        return cls(scores)

    def _stands(self, before: str | None, piece: str) -> bool:
        """Whether ``before`` and ``piece`` stay two tokens when encoded side by side."""
        key = (before, piece)
        if (known := self.pairs.get(key)) is None:
            parts = list((before or "") + piece)
            while True:
                joint = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not joint:
                    break
                i = min(joint)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            known = self.pairs[key] = parts == ([before, piece] if before else [piece])
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition for ``char``: next state and change of the token count."""
        if char not in self.scores:
            move = (0, len(char.encode()))
        else:
            starts = self.states[state]
            last, change = next(
                (text + char, 1 - back)
                for text, before, back in starts
                if text + char in self.scores and self._stands(before, text + char)
            )
            kept = tuple((t + char, before, back + change) for t, before, back in starts if t + char in self.open)
            after = (*kept, ("", last, 0))
            if after not in self.numbers:
                self.numbers[after] = len(self.states)
                self.states.append(after)
                self.moves.append({})
            move = (self.numbers[after], change)
        self.moves[state][char] = move
        return move

    def walk(self, text: str) -> int:
        """Tokens of ``text``, in which spaces are written as the model's space mark."""
        state = total = 0
        for char in text:
            state, change = self.moves[state].get(char) or self._compile(state, char)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of ``text`` as it stands, without the space that opens a document.

        Words repeat, so the walk over a whole word from a restart is kept as
        one transition.
        """
        if len(self.states) > STATE_ENTRIES:
            self._forget()
        if len(self.spaced) + len(self.bare) > WORD_ENTRIES:
            self.spaced, self.bare = {}, {}
        total = 0
        for i, line in enumerate(text.split("\n") if self.breaks else [text]):
            first, *rest = line.split(" ")
            total += (i > 0) + self._word(self.bare, "", first)
            if "" in rest:
                total += self._runs(rest)
                continue
            try:
                total += sum(map(self.spaced.__getitem__, rest))
            except KeyError:
                total += sum(self._word(self.spaced, SPACE, word) for word in rest)
        return total

    def _word(self, memo: dict[str, int], opening: str, word: str) -> int:
        if (known := memo.get(word)) is None:
            known = memo[word] = self.walk(opening + word)
        return known

    def _runs(self, words: list[str]) -> int:
        """Tokens of words that each follow a space, where an empty word makes a run of spaces."""
        total = spaces = 0
        for word in words:
            spaces += 1
            if word:
                total += self._word(self.spaced, SPACE, word) if spaces == 1 else self.walk(SPACE * spaces + word)
                spaces = 0
        return total + self.walk(SPACE * spaces)


def chunk_map(transducer: CountTransducer, text: str) -> tuple[str, int, str | None]:
    """What a chunk does to the state that enters it: (open head, fixed count, open tail).

    The tail is None if the chunk has no restart, so all of it is head.
    """
    first = _restart(text)
    if first is None:
        return text, 0, None
    last = len(text.rstrip(" "))
    last = text.rfind(" ", first, last) if last > first else first
    while last > first and text[last - 1] == " ":
        last -= 1
    return text[:first], transducer.count(text[first:last]) if last > first else 0, text[last:]


def _restart(text: str) -> int | None:
    """Position of the first space that follows another character."""
    at = text.find(" ", len(text) - len(text.lstrip(" ")))
    return at if at > 0 else None


def combine(transducer: CountTransducer, left: tuple, right: tuple) -> tuple:
    """The map of two neighbouring chunks, from the maps of each."""
    head, count, tail = left
    next_head, next_count, next_tail = right
    if tail is None and next_tail is None:
        return head + next_head, 0, None
    if tail is None:
        inner = chunk_map(transducer, head + next_head)
        if inner[2] is None:
            return inner[0], next_count, next_tail
        return inner[0], inner[1] + transducer.count(inner[2]) + next_count, next_tail
    if next_tail is None:
        inner = chunk_map(transducer, tail + next_head)
        if inner[2] is None or not inner[0]:
            return head, count + inner[1], tail + next_head if inner[2] is None else inner[2]
        return head, count + transducer.count(inner[0]) + inner[1], inner[2]
    return head, count + transducer.count(tail + next_head) + next_count, next_tail


def scan(transducer: CountTransducer, maps: list[tuple]) -> int:
    """Tokens of a document from the maps of its chunks, combined pairwise like a tree."""
    while len(maps) > 1:
        pairs = [combine(transducer, a, b) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[len(pairs) * 2 :]
    head, count, tail = maps[0]
    opened = " " + head
    return (transducer.count(opened) if head or tail else 0) + count + (transducer.count(tail) if tail else 0)


_LOADED: dict[str, CountTransducer] = {}


def _transducer(path: str) -> CountTransducer:
    """The transducer of a model file, compiled further by every text this process sees."""
    if path not in _LOADED:
        _LOADED[path] = CountTransducer.load(path)
    return _LOADED[path]


def token_counts(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text of ``docs`` (doc_id, text) under a sentencepiece ``model`` file.

    Returns doc_id, n_bytes, n_tokens and over_limit, one row each; a null or
    empty text has no tokens. The file must be readable at ``model`` on every
    executor.
    """
    text = F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    chunks = F.expr(f"sequence(0, greatest(length(text) - 1, 0) div {CHUNK_CHARS})")
    parts = (
        docs.select("doc_id", text.alias("text"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.explode(chunks))
        .withColumn("text", F.expr(f"substring(text, int(part * {CHUNK_CHARS} + 1), {CHUNK_CHARS})"))
    )

    def map_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(model)
        for batch in batches:
            head, count, tail = zip(*(chunk_map(transducer, t) for t in batch.pop("text")))
            yield batch.assign(head=head, count=count, tail=tail)

    @F.pandas_udf("long")
    def total(maps: pd.Series) -> pd.Series:
        transducer = _transducer(model)
        return maps.map(lambda ms: scan(transducer, [(m["head"], m["count"], m["tail"]) for m in ms]))

    mapped = parts.mapInPandas(map_chunks, "doc_id long, n_bytes long, row long, part long, head string, count long, tail string")
    whole = mapped.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("part", "head", "count", "tail"))).alias("maps"),
    )
    return whole.select("doc_id", "n_bytes", total("maps").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary: doc_id, n_bytes, n_tokens, over_limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
