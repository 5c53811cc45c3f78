"""Find the rows whose key may be in a list, so that a join moves only these."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import free_name


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame, max_words: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """``(possible, others)``: no row of ``others`` has its ``key`` in the one column of ``keys``.

    Each key sets two bits in one 64-bit word of a filter, which is broadcast. Its
    size follows the number of keys up to ``max_words`` (about 40 bytes a word on
    each executor). More keys fill the filter, and more rows count as possible.
    """
    words = min(max_words, 1 << max(10, keys.count().bit_length()))
    word, bits, hashed = (free_name(rows, name) for name in ("word", "bits", "hashed"))
    mask = f"shiftleft(1L, cast({hashed} & 63 as int)) | shiftleft(1L, cast(shiftright({hashed}, 6) & 63 as int))"
    place = f"pmod(shiftright({hashed}, 12), {words}L)"
    listed = keys.select(F.xxhash64(keys.columns[0]).alias(hashed)).groupBy(F.expr(place).alias(word)).agg(F.expr(f"bit_or({mask})").alias(bits))
    probed = rows.withColumn(hashed, F.xxhash64(key)).withColumn(word, F.expr(place)).join(F.broadcast(listed), word, "left")
    possible = F.coalesce(F.expr(f"{bits} & ({mask}) = ({mask})"), F.lit(False))
    return probed.where(possible).select(*rows.columns), probed.where(~possible).select(*rows.columns)
