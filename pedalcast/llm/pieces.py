"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

Ordinary documents go through the SentencePiece library whole. A giant one is
cut into chunks that different tasks work on:

1. Each chunk gives a transfer matrix: from every piece that may cover the
   chunk's left edge to every piece that may cover its right edge, the best
   score of the pieces between (max-plus: scores add along a path, the best
   path wins).
2. Neighbouring matrices are multiplied in pairs until one is left, which fixes
   the piece at every edge.
3. Each chunk then traces its own pieces back between its two edges.

In a byte-pair model, two pieces may follow each other only if the model
encodes their joined text as just these two. That leaves one path, the one the
library finds on the whole text. In a unigram model all pieces may follow each
other and the scores decide. Where no piece can span a word boundary, the
words inside a chunk need no matrix: the library encodes them directly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from pedalcast.llm.staging import bound_batches, free_name, staged

MODEL_FILE = "piece_bpe_32k.model"
GIANT_CHARS = 1 << 16
CHUNK_CHARS = 1 << 14
SPACE = "▁"


class Edge(NamedTuple):
    """A piece that covers the last character before a cut: where it starts and ends, counted from the cut."""

    start: int
    end: int


class Step(NamedTuple):
    """A piece on a path, or a run of whole words."""

    surface: str
    ids: tuple[int, ...]
    start: int
    end: int
    score: float
    before: Step | None


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceModel:
    """A model with byte fallback, and what the lattice of a chunk needs from it."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        spec = proto.ModelProto.FromString(model)
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("the model needs byte fallback")
        self.pairs_decide = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.name = "identity"
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=spec.SerializeToString())
        normal = [(i, p) for i, p in enumerate(spec.pieces) if p.type == proto.ModelProto.SentencePiece.NORMAL]
        self.ids = {p.piece: i for i, p in normal if not self.pairs_decide or self.plain.encode(p.piece) == [i]}
        self.scores = [p.score for p in spec.pieces]
        self.unknown = min(p.score for _, p in normal) - 10
        self.longest = max(map(len, self.ids))
        self.words_apart = all(SPACE not in p.lstrip(SPACE) for p in self.ids)
        self.joined: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a normalised text."""
        return np.array(self.plain.encode(text), np.int32)

    def starting(self, text: str, at: int) -> Iterator[tuple[str, tuple[int, ...], float]]:
        """The pieces that the text has at a position; a character without a piece stands for its bytes."""
        for end in range(at + 1, min(len(text), at + self.longest) + 1):
            surface = text[at:end]
            found = self.ids.get(surface)
            if found is not None:
                yield surface, (found,), self.scores[found]
            elif end == at + 1:
                yield surface, tuple(self.plain.encode(surface)), self.unknown

    def may_follow(self, left: str, right: str) -> bool:
        if not self.pairs_decide or left not in self.ids or right not in self.ids:
            return True
        pair = (left, right)
        if pair not in self.joined:
            if len(self.joined) > 1_000_000:
                self.joined.clear()
            self.joined[pair] = self.plain.encode(left + right) == [self.ids[left], self.ids[right]]
        return self.joined[pair]

    def word_start(self, text: str, at: int) -> bool:
        return self.words_apart and 0 < at < len(text) and text[at] == SPACE and text[at - 1] != SPACE

    def edges(self, text: str, cut: int) -> list[Edge]:
        """All pieces that cover the character before the cut."""
        return [
            Edge(at - cut, at + len(surface) - cut)
            for at in range(max(0, cut - self.longest), cut)
            for surface, _, _ in self.starting(text, at)
            if at + len(surface) >= cut
        ]

    def paths(self, text: str, low: int, high: int, entry: Edge | None) -> dict[Edge, Step]:
        """The best path from an entry edge to each piece over the right edge of ``text[low:high]``."""
        begin = low + entry.end if entry else low
        surface = text[low + entry.start : begin] if entry else ""
        ending = {begin: [Step(surface, (), begin, begin, 0.0, None)]}
        last_word = next((p for p in range(high - 1, begin, -1) if self.word_start(text, p)), begin)
        at = begin
        while at < high:
            before = ending.pop(at, ())
            if before and at < last_word and (self.word_start(text, at) or not entry and at == begin):
                best = max(before, key=lambda s: s.score)
                ids = tuple(self.encode(text[at:last_word]).tolist())
                score = best.score + sum(self.scores[i] for i in ids)
                ending = {last_word: [Step("", ids, at, last_word, score, best)]}
                at = last_word
                continue
            for surface, ids, score in self.starting(text, at) if before else ():
                fits = [s for s in before if self.may_follow(s.surface, surface)]
                if fits:
                    best = max(fits, key=lambda s: s.score)
                    end = at + len(surface)
                    ending.setdefault(end, []).append(Step(surface, ids, at, end, best.score + score, best))
            at += 1
        return {Edge(s.start - high, s.end - high): s for steps in ending.values() for s in steps if s.end >= high}


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def cut_text(text: str, chunk_chars: int, margin: int) -> Iterator[tuple[int, str, int, int]]:
    """``number, text with a margin on both sides, low, high`` for each chunk; the text between low and high is its own."""
    cuts = [*range(0, max(1, len(text) - chunk_chars // 2), chunk_chars), len(text)]
    for number, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        first = max(0, low - margin)
        yield number, text[first : high + margin], low - first, high - first


def transfer(model: PieceModel, text: str, low: int, high: int, first: bool) -> list[tuple[int, int, int, int, float]]:
    """The chunk's matrix as ``entry start, entry end, exit start, exit end, score``; absent pairs have no path."""
    entries = [None] if first else model.edges(text, low)
    return [
        (*(entry or (0, 0)), *leaving, step.score) for entry in entries for leaving, step in model.paths(text, low, high, entry).items()
    ]


Matrix = dict[tuple[Edge, Edge], float]


def product(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two neighbouring stretches: the best score over all edges between them."""
    onward: dict[Edge, list[tuple[Edge, float]]] = {}
    for (middle, leaving), score in right.items():
        onward.setdefault(middle, []).append((leaving, score))
    best: Matrix = {}
    for (entry, middle), score in left.items():
        for leaving, more in onward.get(middle, ()):
            if score + more > best.get((entry, leaving), -math.inf):
                best[entry, leaving] = score + more
    return best


def best_edges(matrices: list[Matrix]) -> list[tuple[Edge, Edge]]:
    """The entry and exit edge of every chunk on the document's best path.

    Neighbouring matrices are multiplied in pairs, round by round, until one is
    left. Its best cell gives the ends of the path; going back through the
    rounds splits each stretch at its best middle edge.
    """
    rounds = [matrices]
    while len(rounds[-1]) > 1:
        last = rounds[-1]
        rounds.append([product(*last[i : i + 2]) if i + 1 < len(last) else last[i] for i in range(0, len(last), 2)])
    path = [max(rounds[-1][0], key=rounds[-1][0].__getitem__)]
    for finer in reversed(rounds[:-1]):
        split = []
        for i, (entry, leaving) in enumerate(path):
            if 2 * i + 1 == len(finer):
                split.append((entry, leaving))
                continue
            left, right = finer[2 * i], finer[2 * i + 1]
            middles = [middle for start, middle in left if start == entry and (middle, leaving) in right]
            middle = max(middles, key=lambda m: left[entry, m] + right[m, leaving])
            split += [(entry, middle), (middle, leaving)]
        path = split
    return path


def trace_back(model: PieceModel, text: str, low: int, high: int, entry: Edge | None, leaving: Edge) -> list[int]:
    """The ids of the pieces that start in the chunk, between two known edges."""
    step, parts = model.paths(text, low, high, entry)[leaving], []
    while step is not None:
        parts.append(step.ids)
        step = step.before
    return [i for part in reversed(parts) for i in part]


def _encode_giants(giants: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``text_key, ids`` for each distinct text of ``giants(text_key, text)``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = _loaded(model)
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                rows = cut_text(loaded.library.normalize(text), chunk_chars, loaded.longest)
                yield pd.DataFrame([(key, *row) for row in rows], columns=["text_key", "chunk", "text", "low", "high"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (row.text_key, row.chunk, *cell)
                for row in batch.itertuples()
                for cell in transfer(_loaded(model), row.text, row.low, row.high, row.chunk == 0)
            ]
            yield pd.DataFrame(rows, columns=["text_key", "chunk", "a", "b", "c", "d", "score"])

    def fixed_edges(cells: pd.DataFrame) -> pd.DataFrame:
        grouped = [{(Edge(r.a, r.b), Edge(r.c, r.d)): r.score for r in g.itertuples()} for _, g in cells.groupby("chunk")]
        rows = [(cells["text_key"].iloc[0], n, *entry, *leaving) for n, (entry, leaving) in enumerate(best_edges(grouped))]
        return pd.DataFrame(rows, columns=["text_key", "chunk", "a", "b", "c", "d"])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [
                trace_back(_loaded(model), r.text, r.low, r.high, Edge(r.a, r.b) if r.chunk else None, Edge(r.c, r.d))
                for r in batch.itertuples()
            ]
            yield pd.DataFrame({"text_key": batch["text_key"], "chunk": batch["chunk"], "ids": ids})

    edge = "a int, b int, c int, d int"
    chunks = staged(
        giants.mapInPandas(cut, "text_key string, chunk int, text string, low int, high int").repartition("text_key", "chunk"), "chunks"
    )
    path = (
        chunks.mapInPandas(matrices, f"text_key string, chunk int, {edge}, score double")
        .groupBy("text_key")
        .applyInPandas(fixed_edges, f"text_key string, chunk int, {edge}")
    )
    traced = chunks.join(path, ["text_key", "chunk"]).mapInPandas(trace, "text_key string, chunk int, ids array<int>")
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("text_key").agg(F.flatten(F.transform(ordered, lambda c: c["ids"])).alias("ids"))


def encode(
    docs: DataFrame, model: bytes, text: str = "text", into: str = "piece_ids", giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``docs`` with the piece ids of every text in the column ``into``, which replaces one of that name.

    Texts over ``giant_chars`` characters are encoded in chunks; the ids are
    the same. Empty texts have no ids; null texts have null.
    """

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        loaded = _loaded(model)
        normal = loaded.library.normalize
        return pd.Series([None if t is None else loaded.encode(normal(t)) for t in texts], dtype=object)

    bound_batches(docs.sparkSession)
    docs = docs.drop(*[c for c in docs.columns if c.lower() == into.lower()])
    key = free_name(docs, "text_key")
    giant = F.coalesce(F.length(text) > giant_chars, F.lit(False))
    ordinary = docs.where(~giant).withColumn(into, encoded(text))
    keyed = docs.where(giant).withColumn(key, F.sha2(F.col(text).cast("binary"), 256))
    distinct = keyed.select(F.col(key).alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
    ids = _encode_giants(distinct, model, chunk_chars).toDF(key, into)
    return ordinary.unionByName(keyed.join(ids, key).drop(key))


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each list of piece ids; null stays null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        library = _loaded(model).library
        return pd.Series([None if x is None else library.decode(x.tolist()) for x in lists], dtype=object)

    return decode(ids)
