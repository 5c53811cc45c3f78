"""A uniform random shuffle of a table into shards whose row counts differ by at most one.

The rows are dealt to source cells by a hash of their content. A communication
matrix says how many rows each cell sends to each shard. It is drawn, cell by
cell, from the hypergeometric distribution that a uniform shuffle would give,
so all shards come out at exactly their size. Rows are permuted within their
cell and cut at the matrix's bounds, exchanged, and permuted again within
their shard.

Only cell sizes and the matrix reach the driver: at most ``MOST_CELLS`` rows.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import free_name, without

CELL_ROWS = 2_000
MOST_CELLS = 1 << 14


def draw_hypergeometric(rng: random.Random, good: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from ``total`` without return, are among the ``good`` ones.

    Exact for any size: starts at the most likely value and walks outwards by
    the ratio of neighbouring probabilities.
    """
    low, high = max(0, drawn + good - total), min(good, drawn)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    at_mode = math.exp(log_choose(good, mode) + log_choose(total - good, drawn - mode) - log_choose(total, drawn))
    left, u = rng.random() - at_mode, mode
    up, down, p_up, p_down = mode, mode, at_mode, at_mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (total - good - drawn + up + 1))
            up += 1
            left, u = left - p_up, up
            if left <= 0:
                break
        if down > low:
            p_down *= down * (total - good - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left, u = left - p_down, down
        if max(p_up, p_down) < 1e-300:
            break
    return u


def communication_matrix(cells: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each cell sends to each shard; the columns add up to shard sizes at most one apart."""
    rng, total = random.Random(seed), sum(cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in cells:
        free, row = sum(room), []
        for s, space in enumerate(room):
            sent = draw_hypergeometric(rng, space, free, rows)
            free, rows, room[s] = free - space, rows - sent, space - sent
            row.append(sent)
        matrix.append(row)
    return matrix


def _bucket_sizes(rows: int, each: int) -> int:
    return min(MOST_CELLS, max(1, math.ceil(rows / each)))


def shuffle_to_shards(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    The same rows and seed give the same shards on any cluster. Equal rows are
    interchangeable. Any column may be null; columns named ``shard`` or
    ``slot`` are replaced.
    """
    docs = without(docs, "shard", "slot")
    mark, cell, place, bounds, bucket, before = (free_name(docs, n) for n in ("mark", "cell", "place", "bounds", "bucket", "before"))
    hashable = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]

    def random_long(step: int) -> Column:
        return F.xxhash64(F.col(mark), F.lit(step))

    total = docs.count()
    cells = _bucket_sizes(total, CELL_ROWS)
    marked = docs.withColumn(mark, F.xxhash64(F.lit(seed), *hashable)).withColumn(cell, F.pmod(random_long(1), F.lit(cells)))
    sizes = {r[cell]: r["count"] for r in marked.groupBy(cell).count().collect()}
    numbers = sorted(sizes)
    matrix = communication_matrix([sizes[n] for n in numbers], shards, seed)
    sent = [(n, [sum(row[: s + 1]) for s in range(shards)]) for n, row in zip(numbers, matrix, strict=True)]
    table = docs.sparkSession.createDataFrame(sent, f"{cell} long, {bounds} array<long>")

    permuted = marked.withColumn(place, F.expr(f"row_number() over (partition by {cell} order by xxhash64({mark}, 2), {mark}) - 1"))
    passed = F.size(F.filter(F.col(bounds), lambda b: b <= F.col(place)))
    buckets = _bucket_sizes(total // shards, CELL_ROWS)
    dealt = permuted.join(F.broadcast(table), cell).select(
        *docs.columns, mark, passed.alias("shard"), F.pmod(random_long(3), F.lit(buckets)).alias(bucket)
    )
    counted = dealt.groupBy("shard", bucket).count()
    offsets = counted.selectExpr(
        "shard", bucket, f"sum(count) over (partition by shard order by {bucket}) - count as {before}"
    )
    slot = F.expr(f"{before} + row_number() over (partition by shard, {bucket} order by xxhash64({mark}, 4), {mark}) - 1")
    return dealt.join(F.broadcast(offsets), ["shard", bucket]).select(*docs.columns, "shard", slot.cast("long").alias("slot"))
