"""Benchmark passages in training text, found by spaced-seed hashing.

A seed is a fixed mask over ``SPAN`` consecutive tokens that ignores some of
them, so a changed word under a gap of one mask still lets that mask's hash
agree. The masks together leave no pattern of changes unseen that an overlap may
have. Benchmark items are hashed at every position, for every mask of their
length. The training side hashes its positions the same way and first looks them up in a
bit table of fixed size; only positions that may match leave the task, each
with the tokens around it. They are joined with the benchmark on the hash, and
an overlap counts when enough tokens agree in one aligned window.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.key_filter import split_by_keys
from pedalcast.llm.staging import bound_batches, free_name, staged

#: 1: the token counts; 0: it is ignored. In a window of 16 tokens, three may differ.
MASKS = ("11111111", "110110110011", "101101011101", "111010010111", "1110111", "111111")
#: Items of 8 to 15 tokens need shorter masks as well.
SHORT_MASKS = ("11101", "1111")
#: Items of fewer tokens count as exact copies only.
EXACT_BELOW = 8
#: Items of fewer tokens, such as "Yes", occur in any text; they count only as a whole line or document.
WHOLE_BELOW = 5
SPAN = max(map(len, MASKS))
#: An overlap is a window of this many tokens (or the whole item, if shorter) ...
WINDOW = 16
#: ... of which at least this share agrees.
AGREE = 0.8
TABLE_BITS = 24

#: Tokens hashed at once; bounds the memory of a task.
TOGETHER = 500_000
#: Stands between texts, so that no window reaches from one into the next.
_GAP = np.zeros(2 * WINDOW + SPAN, np.uint64)

_TO_SPACE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Scripts without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_ALONE = re.compile(
    "([\u0e00-\u0eff\u0f40-\u0fbc\u1000-\u109f\u1780-\u17d3\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff])"
)
#: Punctuation of these scripts.
_MARKS = re.compile("[\u0f0b-\u0f14\u104a-\u104f\u17d4-\u17da\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def tokens(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words; ASCII punctuation separates words.

    In scripts without blanks, every character is a token.
    """
    text = (text or "").lower()
    if not text.isascii() and _ALONE.search(text):
        text = _ALONE.sub(r" \1 ", _MARKS.sub(" ", text))
    words = text.encode("utf-8", "surrogatepass").translate(_TO_SPACE).split()
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def masks_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of this many tokens within a text."""
    if size < EXACT_BELOW:
        return ("1" * size,) if size >= WHOLE_BELOW else ()
    return MASKS if size >= WINDOW else MASKS + SHORT_MASKS


def seed(hashed: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at every position where it fits."""
    n = max(0, len(hashed) - len(mask) + 1)
    mixed = np.full(n, int(mask, 2), np.uint64) * _MIX
    for k, counts in enumerate(mask):
        if counts == "1":
            mixed = (mixed ^ hashed[k : k + n]) * _MIX
            mixed ^= mixed >> np.uint64(32)
    return mixed


def _in_table(mixed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions whose seed has both of its bits set: the top and the bottom bits of the hash."""
    at = np.arange(len(mixed))
    for slot in (mixed >> np.uint64(64 - TABLE_BITS), mixed & np.uint64((1 << TABLE_BITS) - 1)):
        slot = slot[at]
        at = at[(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    return at


def _groups(batch: pd.DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and tokens of consecutive rows, about ``TOGETHER`` tokens at a time."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch["id"], batch["text"], strict=True):
        keys.append(key)
        texts.append(tokens(text))
        size += len(texts[-1]) + len(_GAP)
        if size >= TOGETHER:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _whole_parts(batch: pd.DataFrame, lines: bool, table: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """As ``_positions``, for texts of fewer than ``WHOLE_BELOW`` tokens, and for such lines of any text."""
    rows = []
    for key, text in zip(batch["id"], batch["text"], strict=True):
        for part in {text, *text.split("\n")} if lines and text else {text}:
            hashed = tokens(part)
            if 0 < len(hashed) < WHOLE_BELOW:
                mixed = ~seed(hashed, "1" * len(hashed))
                if table is None or len(_in_table(mixed, table)):
                    around = np.zeros(2 * WINDOW + SPAN, np.uint64)
                    around[WINDOW : WINDOW + len(hashed)] = hashed
                    rows.append((key, mixed.view(np.int64)[0], around.view(np.int64), len(hashed)))
    if rows:
        yield pd.DataFrame(rows, columns=["id", "seed", "around", "size"]).astype({"id": batch["id"].dtype})


def _positions(batches: Iterator[pd.DataFrame], masks: Iterable[str], table: np.ndarray | None, whole: bool) -> Iterator[pd.DataFrame]:
    """``id, seed, around, size`` for every position of an item, or for those of a text whose seed may be in the table.

    ``whole`` adds texts that are very short, and on the training side short lines.

    ``around`` holds the tokens from ``WINDOW`` before the position to
    ``WINDOW + SPAN`` after it; 0 beyond the text.
    """
    for batch in batches:
        if whole:
            yield from _whole_parts(batch, table is not None, table)
        for keys, texts in _groups(batch):
            row = np.concatenate([_GAP, *(part for text in texts for part in (text, _GAP))])
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes + len(_GAP))
            for mask in masks:
                mixed = seed(row, mask)
                at = np.arange(len(mixed)) if table is None else _in_table(mixed, table)
                owner = np.minimum(np.searchsorted(ends, at, side="right"), len(ends) - 1)
                inside = (at >= ends[owner] - sizes[owner]) & (at + len(mask) <= ends[owner])
                if table is None:
                    inside &= np.array([mask in masks_for(n) for n in sizes])[owner]
                at, owner = at[inside], owner[inside]
                around = row[at[:, None] + np.arange(-WINDOW, WINDOW + SPAN)].view(np.int64)
                if len(at):
                    ids = pd.Series([keys[i] for i in owner], dtype=batch["id"].dtype)
                    yield pd.DataFrame({"id": ids, "seed": mixed[at].view(np.int64), "around": list(around), "size": sizes[owner]})


def _seed_table(items: DataFrame) -> np.ndarray:
    """The bit table of the benchmark's seeds: 2 MB, however large the benchmark is."""
    slots = F.array(F.shiftrightunsigned("seed", 64 - TABLE_BITS), F.col("seed").bitwiseAND(F.lit((1 << TABLE_BITS) - 1)))
    packed = items.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in packed.toLocalIterator():
        table[row["byte"]] = row["bits"]
    return table


def _agreeing(left: pd.Series, right: pd.Series, size: pd.Series) -> np.ndarray:
    """Most tokens that agree in one window around each hit, as a share of the window."""
    a, b = np.stack(left.to_numpy()), np.stack(right.to_numpy())
    same = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
    width = np.minimum(size.to_numpy(), WINDOW)
    shares = np.zeros(len(a))
    for w in np.unique(width):
        rows = width == w
        shares[rows] = (same[rows, w:] - same[rows, :-w]).max(axis=1) / w
    return shares


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``key, item_key, agreement`` for every document that holds a passage of a benchmark item.

    ``agreement`` is the best window's share of equal tokens, ``AGREE`` or
    more. Items of fewer than eight tokens count as exact copies only, and those of
    fewer than five only if they are a whole line or document. Null texts and texts without words overlap with nothing. Repeated rows give one result row.
    """

    def all_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _positions(batches, every_mask, None, True)

    every_mask = sorted({mask for size in range(WINDOW + 1) for mask in masks_for(size)})

    def layout(df: DataFrame) -> str:
        return f"id {df.schema['id'].dataType.simpleString()}, seed long, around array<long>, size long"

    bound_batches(docs.sparkSession)
    known = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text"))
    items = staged(known.mapInPandas(all_positions, layout(known)), "benchmark-seeds")
    table = docs.sparkSession.sparkContext.broadcast(_seed_table(items))
    sizes = [row["size"] for row in items.select(F.least("size", F.lit(WINDOW)).alias("size")).distinct().collect()]
    masks, whole = sorted({mask for size in sizes for mask in masks_for(size)}), min(sizes, default=WINDOW) < WHOLE_BELOW

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _positions(batches, masks, table.value, whole)

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series(_agreeing(left, right, size))

    trained = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    hits = trained.mapInPandas(possible, layout(trained)).drop("size")
    met = hits.join(items.toDF("item", "seed", "item_around", "size"), "seed")
    checked = met.select("id", "item", agreement("around", "item_around", "size").alias("agreement")).where(F.col("agreement") >= AGREE)
    return checked.groupBy(F.col("id").alias(key), F.col("item").alias(item_key)).agg(F.max("agreement").alias("agreement"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Each is judged by its text, whatever its key."""
    digest = free_name(docs, "digest")
    marked = docs.withColumn(digest, F.unhex(F.sha2(F.col(text).cast("binary"), 256)))
    overlapping = staged(benchmark_overlaps(marked, benchmark, text, digest).select(digest).distinct(), "contaminated")
    possible, others = split_by_keys(marked, digest, overlapping)
    return others.unionByName(possible.join(overlapping, digest, "left_anti")).select(*docs.columns)
