"""How far the sources of a language differ in their words, by count-level bitmaps.

Within a source, a word's share of the text depends only on how often it occurs
there. So the words of each (source, count) form one set, stored as bits. For
two sources, the bits that a set of one shares with a set of the other say how
many words have just these two counts, and their divergence is worked out once
for all of them. Words that a source lacks are what is left of all words.

Words are dealt into blocks of similar frequency, so that a block has few
different counts, and blocks are compared side by side.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.staging import bound_batches, staged

LEAST_DOCS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this unit, so that all arithmetic is exact.
UNIT = 1_000_000_000
#: Words in a block of the rarest ones; blocks of frequent words have fewer.
BLOCK = 1024
#: Sources compared with each other in one task.
SOURCES = 128
#: Characters of text whose words a task counts before it hands them on.
TOGETHER = 1 << 25

#: UTF-8 bytes: A-Z become a-z; a-z and all beyond ASCII stay; all others separate terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, source, term, n, docs``: occurrences, and documents that have the term."""
    counts: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    holders: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    size = 0

    def tables() -> Iterator[pd.DataFrame]:
        for (lang, source), found in counts.items():
            docs = holders[lang, source]
            terms = b" ".join(found).decode("utf-8", "surrogatepass").split(" ")
            n, having = np.fromiter(found.values(), np.int64, len(found)), np.fromiter(map(docs.__getitem__, found), np.int64, len(found))
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": n, "docs": having})

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"], strict=True):
            terms = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
            if terms:
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
                size += len(text)
                if size >= TOGETHER:
                    yield from tables()
                    counts.clear()
                    holders.clear()
                    size = 0
    yield from tables()


def _share(count: str) -> Column:
    """A term's smoothed share of its group's text, from the group's ``total`` and the number of terms ``v``."""
    # decimals are slow and only needed where the product exceeds 64 bits
    exact = f"(cast({UNIT} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0))) div cast(total + 2 * v as decimal(20, 0))"
    return F.expr(f"1 + CASE WHEN {count} < {(1 << 62) // UNIT} THEN {UNIT}L * ({count} + 2) div (total + 2 * v) ELSE {exact} END")


def _divergence(p: Column | np.ndarray, q: Column | np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _joint_divergence(block: pd.DataFrame) -> pd.DataFrame:
    """``lang, a, b, value``: the divergence of sources over the terms of one block.

    The row with count 0 of each source has the number of terms in the block and
    the share of a term that the source lacks. The others have 64 bits of a set.
    """
    absent = block[block["n"] == 0].sort_values("source")
    names, parts, p0 = absent["source"].to_numpy(), absent["part"].to_numpy(), absent["p"].to_numpy()
    terms = int(absent["size"].iloc[0])
    rows = block[block["n"] > 0]
    owner = np.searchsorted(names, rows["source"].to_numpy())
    order = np.lexsort((rows["n"].to_numpy(), owner))
    owner, n, p = owner[order], rows["n"].to_numpy()[order], rows["p"].to_numpy()[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (n[1:] != n[:-1])
    level = np.cumsum(new) - 1
    bits = np.zeros((int(new.sum()), (terms + 63) // 64), np.uint64)
    bits[level, rows["word"].to_numpy()[order]] = rows["bits"].to_numpy()[order].view(np.uint64)
    owner, p = owner[new], p[new]
    sizes = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    first, end = (np.searchsorted(owner, np.arange(len(names)), side=side) for side in ("left", "right"))

    def by_source(values: np.ndarray) -> np.ndarray:
        """Sums over the levels of each source, along the last axis."""
        sums = np.cumsum(values, axis=-1)
        sums = np.concatenate([np.zeros((*sums.shape[:-1], 1), np.int64), sums], axis=-1)
        return sums[..., end] - sums[..., first]

    present = by_source(sizes)
    low, high = block["low"].iloc[0], block["high"].iloc[0]
    found = []
    for a in np.flatnonzero(parts == low):
        mine = slice(first[a], end[a])
        joint = np.zeros((end[a] - first[a], len(bits)), np.int64)
        for word in range(bits.shape[1]):
            joint += np.bitwise_count(bits[mine, word][:, None] & bits[:, word])
        p_a = p[mine][:, None]
        value = by_source(joint * _divergence(p_a, p)).sum(axis=0)
        value += ((sizes[mine][:, None] - by_source(joint)) * _divergence(p_a, p0)).sum(axis=0)
        value += by_source((sizes - joint.sum(axis=0)) * _divergence(p0[a], p))
        value += (terms - present[a] - present + by_source(joint.sum(axis=0))) * _divergence(p0[a], p0)
        others = np.flatnonzero(parts == high)
        others = others[others > a] if low == high else others
        found.append(pd.DataFrame({"a": names[a], "b": names[others], "value": value[others]}))
    result = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "value": []})
    return result.assign(lang=block["lang"].iloc[0])[["lang", "a", "b", "value"]]


def _pair_values(counts: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language, in both directions."""
    # log2 of the frequency; blocks halve with it down to 64 terms
    magnitude = F.length(F.bin("lang_n")) - 1
    classed = terms.select("lang", "term", magnitude.alias("magnitude"))
    sized = classed.groupBy("lang", "magnitude").agg(F.count("*").alias("n_terms"))
    room = F.lit(BLOCK) / F.pow(F.lit(2), F.least(F.greatest(F.col("magnitude") - 3, F.lit(0)), F.lit(4)))
    number = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / room))
    dealt = classed.join(sized, ["lang", "magnitude"]).select(
        "lang", "term", (F.shiftleft(F.col("magnitude").cast("long"), 48) + number).alias("block")
    )
    slot = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    placed = staged(dealt.withColumn("slot", slot), "term-slots")

    bit = F.expr("shiftleft(1L, slot % 64)")
    levels = (
        counts.join(placed, ["lang", "term"])
        .groupBy("lang", "block", "source", "n", F.expr("slot div 64").cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    blocks = placed.groupBy("lang", "block").agg(F.count("*").alias("size"))
    dealt_groups = groups.withColumn("parts", F.ceil(F.col("sources") / SOURCES)).withColumn("part", F.expr("pmod(xxhash64(source), parts)"))
    shares = dealt_groups.select("lang", "source", "total", "v", "parts", "part")
    present = levels.join(shares, ["lang", "source"]).withColumn("size", F.lit(None).cast("long"))
    absent = blocks.join(shares, "lang").selectExpr("*", "0L as n", "0 as word", "0L as bits")
    rows = present.unionByName(absent).withColumn("p", _share("n")).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    met = rows.select(
        "lang", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "source", "n", "word", "bits", "p", "size"
    )
    compared = met.groupBy("lang", "block", "low", "high").applyInPandas(_joint_divergence, "lang string, a string, b string, value long")
    summed = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return summed.select("lang", "value", F.inline(both))


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = LEAST_DOCS, top: int = TOP_TERMS
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: each other source of the language, with the divergence of the
    two over all terms. Part ``term``: the ``top`` terms that the source uses more
    than its language does, with their divergence. Terms count if ``least_docs``
    documents of the language have them; case matters beyond ASCII only. Null
    texts, languages and sources count as empty, repeated rows each time. Sources
    without terms are compared too; a language without any gives 0.
    """
    bound_batches(docs.sparkSession)
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("text", text), ("lang", lang), ("source", source))])
    partial = read.mapInPandas(_counted, "lang string, source string, term string, n long, docs long")
    counts = staged(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    terms = staged(usual.drop("docs"), "terms")
    kept = staged(counts.drop("docs").join(terms, ["lang", "term"]), "kept-counts")

    # one row for each source, and one for each language
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    named = read.select("lang", "source").distinct()
    groups = staged(
        named.join(totals, ["lang", "source"], "left")
        .join(named.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "v", "lang_total"]),
        "sources",
    )

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    values = _pair_values(kept.drop("lang_n"), terms, groups)
    valued = pairs.join(values, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    shared = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n"))
    against = shared.select("lang", "source", F.col("term").alias("item"), "p", F.col("lang_total").alias("total"), "v", "lang_n").withColumn("q", _share("lang_n"))
    over = against.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    all_pairs = valued.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
    top_terms = over.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(columns)
    return all_pairs.unionByName(top_terms)
