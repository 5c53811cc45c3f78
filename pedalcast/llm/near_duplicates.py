"""Near duplicates on word shingles: b-bit MinHash candidates, confirmed on full shingle sets.

1. Each text becomes its set of hashed shingles, and the set a signature of
   minima. Bands of minima give candidate keys; the low ``BITS`` bits of every
   minimum are packed into 64-bit integers.
2. Equal sets collapse to one node. Within a band key, every node meets only
   the pivot, the node with the most neighbours, so a group of n near copies
   costs n pairs, not n * n.
3. Bit counts over the packed signatures estimate the similarity, corrected
   for low bits that agree by chance. Pairs far below the threshold go, the
   rest are compared on their full sets.
4. Nodes that share a pivot and are still in different components are compared
   in blocks of bounded size. A block gives only the links that join
   components, never its pairs.

At a similarity of 0.75 a pair shares no band with probability 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components
from pedalcast.llm.key_filter import split_by_keys
from pedalcast.llm.staging import bound_batches, free_name, staged

WORDS = 5
THRESHOLD = 75
BANDS, ROWS, BITS = 48, 5, 4
#: Estimates have a standard deviation of about 0.03 at the threshold; this is five of them.
SLACK = 0.15
#: Shingles in one block of nodes that are compared within a task.
BLOCK = 1 << 16

_RNG = np.random.default_rng(20240229)
_FACTORS = (_RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_CHUNK = 256


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; A-Z lower-cased, words split at ASCII white space.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens))], np.uint64)
    hashed = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], np.uint64)
    n = len(hashed) - words + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashed[k : k + n]) * _MIX[k % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The signature: for each hash function, its smallest value over the set."""
    low = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)[:, None]
    best = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), _CHUNK):
        values = low[start : start + _CHUNK] * _FACTORS
        values += _SHIFTS
        np.minimum(best, values.min(axis=0), out=best)
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; the band's number is part of the key."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX[0]
    for k in range(ROWS):
        keys = (keys ^ rows[:, k]) * _MIX[1]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def packed_bits(signature: np.ndarray) -> np.ndarray:
    """The low bits of all minima, sixteen to a 64-bit integer."""
    finer = signature * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    lanes = finer.astype(np.uint64).reshape(-1, 64 // BITS) << np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(lanes, axis=1).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"], strict=True):
            found = shingles(text)
            if len(found):
                signature = minima(found)
                rows.append((key, len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(signature), packed_bits(signature)))
            else:
                rows.append((key, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["id", "n", "node", "bands", "bits"]).astype({"id": batch["id"].dtype})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame({"node": [xxhash.xxh3_128_digest(x.tobytes()) for x in found], "shingles": [x.view(np.int64) for x in found]})


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two columns of packed signatures, corrected for the 1 in 2^b minima whose low bits agree by chance."""
    folded = "z -> (z | shiftrightunsigned(z, 1) | shiftrightunsigned(z, 2) | shiftrightunsigned(z, 3)) & 1229782938247303441L"
    differing = F.expr(
        f"aggregate(transform(zip_with({a}, {b}, (x, y) -> x ^ y), {folded}), 0, (s, z) -> s + bit_count(z))"
    )
    chance = 1 / (1 << BITS)
    return (1 - differing / F.lit(BANDS * ROWS) - chance) / (1 - chance)


def _similar(common: Column | np.ndarray, size_a: Column | np.ndarray, size_b: Column | np.ndarray) -> Column | np.ndarray:
    return 100 * common >= THRESHOLD * (size_a + size_b - common)


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets reach the threshold."""
    side = nodes.select("node", "n", "bits")
    near = staged(
        pairs.join(side.toDF("a", "n_a", "bits_a"), "a")
        .join(side.toDF("b", "n_b", "bits_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= THRESHOLD * F.greatest("n_a", "n_b"))
        .where(estimated_similarity("bits_a", "bits_b") >= THRESHOLD / 100 - SLACK)
        .select("a", "b"),
        "near-pairs",
    )
    return (
        near.join(sets.toDF("b", "set_b"), "b")
        .join(sets.toDF("a", "set_a"), "a")
        .where(_similar(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b")))
        .select("a", "b")
    )


def common_shingles(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    known, place = np.unique(np.concatenate(left), return_inverse=True)
    row = np.repeat(np.arange(len(left)), [len(x) for x in left])
    other = np.concatenate(right)
    other_row = np.repeat(np.arange(len(right)), [len(x) for x in right])
    other_place = np.minimum(np.searchsorted(known, other), len(known) - 1)
    shared = known[other_place] == other
    other_row, other_place = other_row[shared], other_place[shared]
    # only shingles that both sides hold get a column
    used, other_place = np.unique(other_place, return_inverse=True)
    column = np.full(len(known), -1)
    column[used] = np.arange(len(used))
    place = column[place]
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(used), columns):
        a, b = np.zeros((len(left), columns), np.float32), np.zeros((len(right), columns), np.float32)
        here, there = (place >= start) & (place < start + columns), (other_place >= start) & (other_place < start + columns)
        a[row[here], place[here] - start] = 1
        b[other_row[there], other_place[there] - start] = 1
        common += (a @ b.T).astype(np.int64)
    return common


def _joining_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the two halves of a block, as few as join the same components."""
    left, right = (block[block["part"] == block[side].iloc[0]] for side in ("low", "high"))
    links: list[tuple[bytes, bytes]] = []
    if len(left) and len(right):
        sizes = [side["shingles"].map(len).to_numpy() for side in (left, right)]
        linked = _similar(common_shingles(list(left["shingles"]), list(right["shingles"])), sizes[0][:, None], sizes[1][None, :])
        roots = pd.factorize(pd.concat([left["root"], right["root"]]))[0]
        root_a, root_b = roots[: len(left)], roots[len(left) :]
        a, b = np.nonzero(linked & (root_a[:, None] != root_b[None, :]))
        label = np.arange(len(block) + 1)
        while len(a):
            links.append((left["node"].iloc[a[0]], right["node"].iloc[b[0]]))
            label[label == label[root_a[a[0]]]] = label[root_b[b[0]]]
            open_ = label[root_a[a]] != label[root_b[b]]
            a, b = a[open_], b[open_]
    return pd.DataFrame(links, columns=["a", "b"])


def _links_in_blocks(stars: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes of one pivot that are in different components so far.

    A pivot's nodes are dealt into blocks of about ``BLOCK`` shingles, and every
    two blocks meet in one task. The shuffled rows grow with the number of
    nodes times the number of blocks.
    """
    placed = stars.toDF("pivot", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sized = placed.join(sets.select("node", F.size("shingles").alias("n")), "node")
    split = (
        sized.groupBy("pivot")
        .agg(F.min("root").alias("first"), F.max("root").alias("last"), F.sum("n").alias("total"))
        .where("first <> last")
        .select("pivot", F.ceil(F.col("total") / BLOCK).alias("parts"))
    )
    dealt = placed.join(split, "pivot").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
        "pivot", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "root"
    )
    return met.join(sets, "node").groupBy("pivot", "low", "high").applyInPandas(_joining_links, "a binary, b binary")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, n_shingles, component_id, kept``.

    ``component_id`` is the smallest key reachable over links of similarity
    0.75 or more; the document that carries it is ``kept``. Documents without
    words are linked with nothing. Null keys never stand for a group: such a
    row is kept only if its group has no other key. Rows that repeat a key
    repeat in the result.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = staged(
        docs.mapInPandas(_sketch, f"id {id_type}, n long, node binary, bands array<long>, bits array<long>"), "sketches"
    )
    filled = sketches.where("node is not null")
    smallest = filled.groupBy("node").agg(F.min("id").alias("id"))
    nodes = staged(filled.drop("id").dropDuplicates(["node"]).join(smallest, "node"), "nodes")

    banded = nodes.select(F.explode("bands").alias("band"), "node")
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(banded.join(shared, "band"), "band-members")
    neighbours = staged(members.groupBy("node").agg(F.sum("size").alias("near")), "neighbours")
    pivots = members.join(neighbours, "node").groupBy("band").agg(F.max(F.struct("near", "node")).alias("pivot"))
    stars = staged(
        members.join(pivots, "band").where("node <> pivot.node").select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct(),
        "stars",
    )

    wanted = staged(nodes.join(neighbours, "node", "left_semi").select(F.col("id").alias("wanted")).distinct(), "near-ids")
    possible, _ = split_by_keys(docs, "id", wanted)
    texts = possible.join(wanted, F.expr("id <=> wanted"), "left_semi").select("text")
    found = texts.mapInPandas(_sets, "node binary, shingles array<long>")
    sets = staged(found.join(neighbours, "node", "left_semi").dropDuplicates(["node"]), "near-sets")

    links = staged(_confirmed(stars, nodes, sets), "links")
    more = staged(_links_in_blocks(stars, connected_components(links), sets), "more-links")
    roots = connected_components(links.union(more))

    placed = sketches.select("id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("head"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("head"))
    return placed.join(heads, "root", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``: the one with the smallest key.

    Keys may be null or repeated: a row is told from others by its key and the
    digest of its text. Documents without words all stay.
    """
    row = free_name(docs, "row")
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    marked = docs.withColumn(row, F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), digest.alias("digest")))
    found = near_duplicates(marked.select(row, text), text, row).where("n_shingles > 0")
    counted = found.groupBy(row).agg(F.count("*").alias("n"), F.first("kept").alias("stays"))
    special = staged(counted.where("n > 1 or not stays").select(row, F.col("stays")), "not-single")
    possible, others = split_by_keys(marked, row, special.select(row))
    single = possible.join(special.select(row), row, "left_anti")
    repeated = possible.join(special.where("stays").select(row), row, "left_semi").dropDuplicates([row])
    return others.unionByName(single).unionByName(repeated).select(*docs.columns)
