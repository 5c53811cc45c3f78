"""Byte-level BPE encoding and decoding with a vocabulary of ranks.

A text is cut by the vocabulary's split pattern, and each piece is merged on its
own: of all neighbouring tokens whose joined bytes have a rank, the leftmost
pair of the lowest rank becomes one token, until no pair is left.

New pieces of a whole batch are merged side by side. Pieces of similar length
form the rows of one padded NumPy matrix. In each round every row merges one
pair, whose rank comes from a hash table of token pairs, and closes the gap.
Rows without a pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.int_table import ABSENT, IntTable
from pedalcast.llm.staging import bound_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: The characters that ``\s`` stands for in the split pattern.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WHITE_THEN_SPACE = re.compile(f"[{_WHITE}] ")
_WORD_END = re.compile(f"[^{_WHITE}](?= )")

#: Characters cut into words at once, matrix cells merged at once, and remembered words; they bound the memory of a task.
SECTION, CELLS, MOST_WORDS = 1 << 20, 1 << 21, 400_000
#: Longer words are not remembered.
LONG_WORD = 64
#: Bytes up to which a piece is a matrix row; in longer ones, rounds over the whole row would cost its length squared.
WIDEST = 1024


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def pair_ranks(ranks: dict[bytes, int]) -> IntTable:
    """The rank that each pair of tokens has when joined."""
    return IntTable(
        {
            (ranks[token[:cut]] << 32 | ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
    )


def words_of(text: str) -> list[str]:
    """The text cut into parts that the split pattern never reaches across: white space and what follows it."""
    if "\0" in text or _WHITE_THEN_SPACE.search(text):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def sections(text: str) -> Iterator[str]:
    """A text in parts of about ``SECTION`` characters, cut where words begin."""
    start = 0
    while len(text) - start > SECTION and (end := _WORD_END.search(text, start + SECTION)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


class BytePairs:
    """A vocabulary, ready to encode and decode."""

    def __init__(self, file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = pair_ranks(self.ranks)
        self.known: dict[str, bytes] = {}

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or ``ABSENT``; a token of -1 has no pair."""
        return self.pairs.get(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.frombuffer(b"".join(parts), np.int32) for parts in self._packed(texts)]

    def _packed(self, texts: list[str]) -> list[list[bytes]]:
        packed: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            long_words = self._learn(set(chain.from_iterable(words for _, words in waiting)))
            for owner, words in waiting:
                packed[owner].append(b"".join(map(self.known.__getitem__, words)))
            for word in long_words:
                del self.known[word]
            waiting.clear()

        for owner, text in enumerate(texts):
            for section in sections(text):
                if section:
                    waiting.append((owner, words_of(section)))
                    size += len(section)
                if size >= SECTION:
                    finish()
                    size = 0
        finish()
        return packed

    def _learn(self, words: set[str]) -> list[str]:
        """Remember the packed ids of these words and of their pieces; returns the ones too long to keep."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = words.difference(self.known)
        # most words are one match: letters after a space
        whole = {word for word in new if word.removeprefix(" ").isalpha()}
        cut = {word: PATTERN.findall(word) for word in new - whole}
        pieces = list(whole.union(set(chain.from_iterable(cut.values())).difference(self.known)))
        self.known.update(zip(pieces, self.merged([piece.encode("utf-8", "surrogatepass") for piece in pieces]), strict=True))
        for word, parts in cut.items():
            if len(parts) != 1:
                self.known[word] = b"".join(map(self.known.__getitem__, parts))
        return [word for word in {*cut, *pieces} if len(word) > LONG_WORD]

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as packed 32-bit integers."""
        done: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for at, piece in enumerate(pieces):
            if piece in self.ranks:
                done[at] = self.ranks[piece].to_bytes(4, sys.byteorder)
            elif len(piece) > WIDEST:
                done[at] = self._merged_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(at)
        for width, members in buckets.items():
            for start in range(0, len(members), CELLS // width):
                rows = members[start : start + CELLS // width]
                for at, ids in self._merged_rows([pieces[i] for i in rows], width):
                    done[rows[at]] = ids
        return done

    def _merged_rows(self, pieces: list[bytes], width: int) -> Iterator[tuple[int, bytes]]:
        """``row, ids`` for pieces of at most ``width`` bytes."""
        sizes = np.array([len(piece) for piece in pieces])
        letters = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.single[letters], np.int32(-1))
        ranks = self._joined(ids[:, :-1], ids[:, 1:])
        owner = np.arange(len(pieces))
        while len(owner):
            row = np.arange(len(owner))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(owner), np.int64)
            best = ranks[row, at] if ranks.shape[1] else np.full(len(owner), ABSENT)
            ended = best == ABSENT
            if ended.any():
                left = ids[ended]
                packed, step = left.tobytes(), 4 * left.shape[1]
                for n, (piece, size) in enumerate(zip(owner[ended].tolist(), (left >= 0).sum(axis=1).tolist(), strict=True)):
                    yield piece, packed[n * step : n * step + 4 * size]
                ids, ranks, owner, at, best = (x[~ended] for x in (ids, ranks, owner, at, best))
                row = np.arange(len(owner))
                if not len(owner):
                    return
            # the pair becomes one token, and all that follows moves up
            ids[row, at] = best
            places = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, places + (places > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, places[:-1] + (places[:-1] > at[:, None]), axis=1)
            before, behind = at > 0, at < ranks.shape[1]
            ranks[row[before], at[before] - 1] = self._joined(ids[row[before], at[before] - 1], best[before])
            ranks[row[behind], at[behind]] = self._joined(best[behind], ids[row[behind], at[behind] + 1])

    def _merged_long(self, piece: bytes) -> bytes:
        """The same merges in the same order, found by a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        token = [piece[i : i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        heap = [(r, i) for i in range(len(ids) - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            best, left = heapq.heappop(heap)
            right = after[left]
            # an entry is out of date if one of its tokens has changed
            if not token[left] or right == len(ids) or rank(token[left] + token[right]) != best:
                continue
            token[left] += token[right]
            token[right] = b""
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            for start in (before[left], left):
                if start >= 0 and after[start] < len(ids) and (r := rank(token[start] + token[after[start]])) is not None:
                    heapq.heappush(heap, (r, start))
        return np.array([self.ranks[t] for t in token if t], np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _loaded(file: bytes) -> BytePairs:
    return BytePairs(file)


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every text in the column ``into``, which replaces one of that name.

    Empty texts have no ids; null texts have null. No string in a text stands
    for a special token.
    """

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        ids = _loaded(ranks).encode([t or "" for t in texts])
        return pd.Series([None if t is None else found for t, found in zip(texts, ids, strict=True)], dtype=object)

    bound_batches(docs.sparkSession)
    return docs.drop(*[c for c in docs.columns if c.lower() == into.lower() and c.lower() != text.lower()]).withColumn(into, encoded(text))


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes of each list of token ids; null stays null. An id that the vocabulary lacks is an error."""

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        loaded = _loaded(ranks)
        return pd.Series([None if x is None else loaded.decode(x) for x in lists], dtype=object)

    return decode(ids)
