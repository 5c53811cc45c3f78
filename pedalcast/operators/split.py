"""Train / held-out splits.

The keyed split decides each record's part from a hash of its id alone, so it
is the same on any cluster layout, survives recomputation after a lost
executor, and sends every copy of a record to the same part. It is a narrow
projection: no shuffle, no sort.

The random split reproduces ``randomSplit``'s behaviour as a per-row draw;
its assignment depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def keyed_bucket(key: str, seed: int = 123) -> Column:
    """First eight hex digits of md5('<seed>:<key>') as an unsigned integer, mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def keyed_part(key: str, seed: int = 123, train_fraction: float = 0.7) -> Column:
    threshold = int(round(train_fraction * 100))
    return F.when(keyed_bucket(key, seed) < threshold, F.lit(TRAIN)).otherwise(F.lit(TEST))


def random_part(seed: int = 123, train_fraction: float = 0.7) -> Column:
    return F.when(F.rand(seed) < train_fraction, F.lit(TRAIN)).otherwise(F.lit(TEST))


def with_part(
    df: DataFrame,
    key: str | None = None,
    seed: int = 123,
    train_fraction: float = 0.7,
    name: str = "part",
) -> DataFrame:
    part = keyed_part(key, seed, train_fraction) if key else random_part(seed, train_fraction)
    return df.withColumn(name, part)


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 123,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint ``(train, test)`` parts of about ``weights`` each.

    With ``key`` the split is keyed and repeatable; without it, it is a seeded
    random draw per row.
    """
    if key is None:
        train, test = df.randomSplit([float(w) for w in weights], seed)
        return train, test
    fraction = weights[0] / (weights[0] + weights[1])
    marked = with_part(df, key, seed, fraction, "__part")
    train = marked.filter(F.col("__part") == TRAIN).drop("__part")
    test = marked.filter(F.col("__part") == TEST).drop("__part")
    return train, test
