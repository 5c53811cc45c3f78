"""Language identification by cross-parsing against labelled text.

Each language has a sample of labelled text, indexed by a suffix automaton. A
text is cut greedily into the longest phrases that occur in the sample. The
language whose sample needs the fewest phrases for each character wins.

Automata are small hash tables, so whole batches of texts are parsed side by
side: texts are cut into segments, and NumPy moves all segments one character on
at a time. Every letter that a sample has keeps a code of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.int_table import ABSENT, IntTable
from pedalcast.llm.staging import bound_batches, free_name, without

UNKNOWN = "und"
SEGMENT = 256
#: Characters parsed at once; bounds the memory of a task.
TOGETHER = 2_000_000
#: Bits for a letter's code in the key of a transition.
_CODE_BITS = np.uint64(21)


def training_sample(labelled: DataFrame, text: str, lang: str, key: str, pieces: int = 40, piece_chars: int = 500) -> dict[str, str]:
    """Up to ``pieces`` openings of labelled texts for each language, picked by a hash of the key.

    This is the only text the classifier learns from: at most
    ``pieces * piece_chars`` characters a language.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(F.col(key).cast("string"), F.lit(7)).alias("draw"), F.substring(text, 1, piece_chars).alias("piece")
    )
    counts = usable.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(4.0 * pieces) / F.col("count"))
    # one row for each language, like the sample itself; texts are thinned where they are read
    thinned = usable.join(F.broadcast(counts), "lang").where(F.pmod("draw", F.lit(1_000_003)) <= share * 1_000_003)
    ranked = thinned.distinct().selectExpr("lang", "piece", "row_number() over (partition by lang order by draw, piece) as place")
    sample: dict[str, list[str]] = {}
    for row in ranked.where(F.col("place") <= pieces).orderBy("lang", "place").collect():
        sample.setdefault(row["lang"], []).append(row["piece"])
    return {name: "\n".join(parts) for name, parts in sample.items()}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton that reads exactly the substrings of ``codes``; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = twin
                    at = link[at]
        last = new
    return moves


class Phrases:
    """The automaton of one language: where each state leads with each letter of its own sample."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        moves = suffix_automaton(codes.tolist())
        self.start = np.zeros(n_codes, np.int32)
        for code, to in moves[0].items():
            self.start[code] = to
        self.moves = IntTable({state << int(_CODE_BITS) | code: to for state, known in enumerate(moves) if state for code, to in known.items()})

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and where a new phrase starts."""
        moved = self.moves.get(states.astype(np.uint64) << _CODE_BITS | codes.astype(np.uint64))
        new = moved == ABSENT
        return np.where(new, self.start[codes], moved), new


class CrossParser:
    """Phrase counts of texts against every language's sample."""

    def __init__(self, sample: dict[str, str]):
        self.languages = sorted(sample)
        points = {name: _codepoints(sample[name]) for name in self.languages}
        known = np.unique(np.concatenate([x[_letters()[x]] for x in points.values()]))
        # 0: anything but a letter; 1: a letter that no sample has
        self.codes = _letters().astype(np.int32)
        self.codes[known] = np.arange(2, len(known) + 2)
        self.phrases = [Phrases(self.encode(points[name]), len(known) + 2) for name in self.languages]

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Codes of the letters, with each run of other characters as one 0."""
        codes = self.codes[points]
        run = np.zeros(len(codes), bool)
        run[1:] = (codes[1:] == 0) & (codes[:-1] == 0)
        return codes[~run]

    def rates(self, texts: list[str]) -> np.ndarray:
        """Phrases for each character, by text and language; NaN where a text has no letter."""
        coded = [self.encode(_codepoints(t)) for t in texts]
        lengths = np.array([len(c) for c in coded])
        pieces = (lengths + SEGMENT - 1) // SEGMENT
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = np.cumsum(lengths) - lengths
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = first[owner] + number * SEGMENT
        sizes = np.minimum(SEGMENT, lengths[owner] - number * SEGMENT)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        text = np.concatenate(coded) if coded else np.empty(0, np.int32)
        active = np.searchsorted(-sizes, -np.arange(SEGMENT), side="left")  # segments longer than each step
        phrases = np.zeros((len(self.phrases), len(owner)), np.int32)
        states = np.zeros_like(phrases)
        for step in range(SEGMENT if len(owner) else 0):
            n = active[step]
            if not n:
                break
            codes = text[starts[:n] + step]
            for language, state, count in zip(self.phrases, states, phrases, strict=True):
                state[:n], new = language.step(state[:n], codes)
                count[:n] += new
        totals = np.stack([np.bincount(owner, row, len(texts)) for row in phrases], axis=1)
        spoken = np.array([bool((c > 0).any()) for c in coded], bool)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(spoken[:, None], totals / lengths[:, None], np.nan)


@lru_cache(maxsize=1)
def _parser(sample: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(sample))


def _together(texts: pd.Series) -> Iterator[list[str]]:
    """Consecutive texts of about ``TOGETHER`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def predicted_language(text: Column, sample: dict[str, str]) -> Column:
    """A struct ``lang, score`` for each text.

    ``lang`` is a language of the sample, or ``und`` for a null text, one
    without letters, or an empty sample. Equal rates go to the first name.
    ``score`` is 0 for ``und``, else how far the winner's share of phrases
    lies below an even split: 0 when all languages fit alike.
    """
    known = tuple(sorted(sample.items()))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not known:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        parser = _parser(known)
        names = np.array([*parser.languages, UNKNOWN], object)
        langs, scores = [], []
        for group in _together(texts):
            rates = parser.rates(group)
            silent = np.isnan(rates[:, 0])
            rates = np.where(silent[:, None], 1.0, rates)
            best = rates.min(axis=1)
            others = np.maximum(rates.mean(axis=1), 1e-12)
            langs.append(names[np.where(silent, len(names) - 1, rates.argmin(axis=1))])
            scores.append(np.where(silent, 0.0, np.clip(1 - best / others, 0, 1) if len(names) > 2 else 1.0))
        return pd.DataFrame({"lang": np.concatenate(langs) if langs else [], "score": np.concatenate(scores) if scores else []})

    return predict(text)


def for_training(key: str) -> Column:
    """Whether a row belongs to the three quarters that may be learned from, by its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 != 2


def identify_language(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from the labelled rows of ``docs`` outside the held-out quarter."""
    bound_batches(docs.sparkSession)
    sample = training_sample(docs.where(for_training(key)), text, lang, key)
    found = free_name(docs, "found")
    others = without(docs, "lang_pred", "score").columns
    return docs.withColumn(found, predicted_language(F.col(text), sample)).select(
        *others, F.col(found)["lang"].alias("lang_pred"), F.col(found)["score"].alias("score")
    )
