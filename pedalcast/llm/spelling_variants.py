"""Spelling variants of the words in a corpus, by pairs of trie nodes.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All words lie in two tries, one read forwards and one backwards.
Around any letter, a word is a node of the first trie (what comes before) and a
node of the second (what follows). Near words share such a pair of nodes:
both leave out their letter there, or one leaves out a letter and the other has
none at this place. So a join on integer pairs finds all neighbours.

A node's number is a hash of the letters on its path. Tasks therefore number
alike without a shared dictionary, and no prefix is ever stored. Each pair found
is checked letter by letter, so the result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import bound_batches, staged

LEAST_CHARS, LEAST_COUNT = 5, 3
#: A word's form is at least this many times as frequent.
RATIO = 2
#: Characters of text whose words a task counts before it hands them on.
TOGETHER = 1 << 25

#: Latin-1 bytes: A-Z become a-z; a-z and the letters from U+00C0 on stay; all others separate words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: What a row of node pairs stands for: no letter left out, one left out, the last of equal letters left out.
_WHOLE, _WITHOUT, _WITHOUT_LAST = 0, 1, 2


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    size = 0

    def table() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": np.fromiter(counts.values(), np.int64, len(counts))})

    for batch in batches:
        for text in batch["text"]:
            if text:
                counts.update(words_of(text))
                size += len(text)
                if size >= TOGETHER:
                    yield table()
                    counts.clear()
                    size = 0
    yield table()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every word of the texts."""
    bound_batches(docs.sparkSession)
    counted = docs.select(F.col(text).alias("text")).mapInPandas(_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """The nodes that each row of letters passes, the root first."""
    nodes = np.full((len(letters), letters.shape[1] + 1), _MIX)
    for i in range(letters.shape[1]):
        mixed = (nodes[:, i] ^ letters[:, i]) * _MIX
        nodes[:, i + 1] = mixed ^ mixed >> np.uint64(29)
    return nodes


def _node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, before, behind, kind`` for every place in every word."""
    for batch in batches:
        for size, group in batch.groupby(batch["word"].str.len()):
            letters = np.frombuffer("".join(group["word"]).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
            before, behind = trie_nodes(letters), trie_nodes(letters[:, ::-1])[:, ::-1]
            last = np.ones(letters.shape, bool)
            last[:, :-1] = letters[:, :-1] != letters[:, 1:]
            left_out = np.where(last, _WITHOUT_LAST, _WITHOUT)
            for pairs, kind in (((before, behind), np.full(before.shape, _WHOLE)), ((before[:, :-1], behind[:, 1:]), left_out)):
                yield pd.DataFrame(
                    {
                        "id": np.repeat(group["id"].to_numpy(), kind.shape[1]),
                        "before": pairs[0].ravel().view(np.int64),
                        "behind": pairs[1].ravel().view(np.int64),
                        "kind": kind.ravel().astype(np.int8),
                    }
                )


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that shuffles both sides.

    Spark judges tables by the size of their files, in which words take little
    room, and does not know that one word gives many node pairs. It would
    collect such a table on its driver to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def near_words(words: DataFrame) -> DataFrame:
    """``id, word, n, near, near_n`` for each two near words of ``words(id, word, n)``, in both directions.

    At most one word has a given pair of nodes whole, and no more than the
    alphabet has letters have it without a letter. So no key of the join is hot.
    """
    pairs = words.select("id", "word").mapInPandas(_node_pairs, "id long, before long, behind long, kind byte")
    left = pairs.where(F.col("kind") != _WHOLE)
    right = pairs.toDF("near_id", "before", "behind", "near_kind")
    # of equal letters in a row, only the last is left out against a whole word, or else the pair would be found several times
    replaced = (F.col("near_kind") != _WHOLE) & (F.col("id") < F.col("near_id"))
    shortened = (F.col("near_kind") == _WHOLE) & (F.col("kind") == _WITHOUT_LAST)
    found = _joined(left, right, ["before", "behind"]).where(replaced | shortened).select("id", "near_id")
    named = _joined(_joined(found, words, "id"), words.toDF("near_id", "near", "near_n"), "near_id")
    checked = named.where(F.levenshtein("word", "near", 1) == 1)
    one_way = F.struct("id", "word", "n", "near", "near_n")
    other_way = F.struct(F.col("near_id").alias("id"), F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return checked.select(F.inline(F.array(one_way, other_way)))


def _roots(forms: DataFrame, steps: float) -> DataFrame:
    """``word, root``: where the forms of ``forms(word, form)`` lead in at most ``steps`` steps. Each round doubles the steps taken."""
    roots = forms.toDF("word", "root")
    for _ in range(ceil(log2(max(1.0, steps)))):
        further = roots.toDF("root", "further")
        roots = staged(_joined(roots, further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for each word: ``word, form, root, n, n_near, form_n``.

    Words count if they have ``least_chars`` letters and occur ``least_count``
    times in the corpus. ``form`` is the most frequent near word (of equally
    frequent ones, the first by code points), if it is at least twice as frequent;
    else null. ``root`` is the last word that the forms lead to. Null texts have no
    words, repeated rows count each time, and an empty table gives no rows.
    """
    usual = word_counts(docs, text).where((F.length("word") >= least_chars) & (F.col("n") >= least_count))
    # written with their numbers, so that these never change
    words = staged(usual.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = near_words(words).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    )
    accepted = -F.col("best.order") >= RATIO * F.col("n")
    judged = staged(
        _joined(words, near, "id", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(accepted, F.col("best.word")).alias("form"),
            F.when(accepted, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    most = judged.agg(F.max("n")).first()[0] or least_count
    roots = _roots(judged.where("form is not null").select("word", "form"), log2(most / least_count) / log2(RATIO) + 1)
    return _joined(judged, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
