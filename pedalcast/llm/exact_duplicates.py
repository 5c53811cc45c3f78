"""Exact duplicates: a two-pass Bloom filter decides which rows need to meet.

Pass one hashes every text to two bits of one 64-bit word and keeps the bits
that at least two rows set. Pass two looks every row up in that filter: a row
whose bits were not both set twice has a text of its own and goes straight
through. Only the others, true copies and a few chance hits, are shuffled by
the SHA-256 digest of their text and grouped.

The filter is broadcast. Its size is fixed by ``max_words`` (about 40 bytes a
word on each executor), not by the data. A corpus too large for it fills the
filter, so more rows are shuffled; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import free_name, without

RESULT = ("keep_id", "group_size", "kept", "text_sha256", "keep_copies")


def _bits(digest: Column) -> tuple[Column, Column]:
    """Two bit numbers, 0 to 63, from the low bits of a hash."""
    return digest.bitwiseAND(F.lit(63)), F.shiftright(digest, 6).bitwiseAND(F.lit(63))


def repeated_bits(digests: DataFrame, digest: str, words: int) -> DataFrame:
    """The filter: for each 64-bit word, the bits that two or more rows set."""
    hashed = F.col(digest)
    first, second = _bits(hashed)
    word = F.pmod(F.shiftright(hashed, 12), F.lit(words))
    positions = digests.select(word.alias("word"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
    twice = positions.groupBy("word", "bit").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits"))


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", max_words: int = 1 << 22) -> DataFrame:
    """Every row with its group of equal texts and whether it stays.

    Adds ``keep_id`` (largest ``key`` of the group), ``group_size``, ``kept``,
    ``text_sha256`` and ``keep_copies`` (rows of the group that carry
    ``keep_id``); columns of these names in the input are replaced. A null text
    counts as empty. Null keys lose against any other key; a group with null
    keys only has a null ``keep_id``. Rows that repeat both text and ``keep_id``
    are all marked ``kept``; ``drop_copies`` leaves one of them.
    """
    docs = without(docs, *(set(RESULT) - {text, key}))
    digest, word, bits = (free_name(docs, n) for n in ("digest", "word", "bits"))
    content = F.coalesce(F.col(text), F.lit(""))
    words = min(max_words, 1 << max(10, docs.count().bit_length()))
    seen = repeated_bits(docs.select(F.xxhash64(content).alias(digest)), digest, words)
    first, second = _bits(F.col(digest))
    mask = F.expr(f"shiftleft(1L, cast({digest} & 63 as int)) | shiftleft(1L, cast(shiftright({digest}, 6) & 63 as int))")
    hashed = docs.withColumn(digest, F.xxhash64(content)).withColumn(
        word, F.pmod(F.shiftright(F.col(digest), 12), F.lit(words))
    )
    probed = hashed.join(F.broadcast(seen.toDF(word, bits)), word, "left").withColumn(
        "text_sha256", F.sha2(content.cast("binary"), 256)
    )
    possible = F.coalesce(F.col(bits).bitwiseAND(mask) == mask, F.lit(False))
    columns = [*docs.columns, "text_sha256"]

    alone = probed.where(~possible).select(
        *columns,
        F.col(key).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.lit(1).cast("long").alias("keep_copies"),
    )
    repeated = probed.where(possible).select(*columns)
    copies = repeated.groupBy("text_sha256", F.col(key).alias("id")).agg(F.count("*").alias("n"))
    groups = copies.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"),
        F.sum("n").alias("group_size"),
        F.coalesce(F.expr("max_by(n, id)"), F.sum("n")).alias("keep_copies"),
    )
    met = repeated.join(groups, "text_sha256").withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
    return alone.unionByName(met.select(*alone.columns))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each text, with the columns of ``docs``: the one with the largest key."""
    # columns that the marks would replace keep their values under another name
    aside = {c: free_name(docs, c) for c in docs.columns if c.lower() in RESULT and c not in (text, key)}
    marked = mark_copies(docs.withColumnsRenamed(aside), text, key).where("kept")
    single = marked.where("keep_copies = 1")
    tied = marked.where("keep_copies > 1").dropDuplicates(["text_sha256"])
    return single.unionByName(tied).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
