"""Plans, matches, ranges, model choice and the live board, against plain Python versions of the rules."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pedalcast.operators.model import split_gains
from pedalcast.plans.modeling import stored_records


def _hour(k):
    return dt.datetime(2022, 5, 1) + dt.timedelta(hours=k)


@pytest.fixture(scope="module")
def records(spark, data_root):
    return stored_records(spark, f"{data_root}/sf0.001")[0]


def test_split_gains_equal_a_hand_count(spark, scratch):
    """A tree of three splits: first on slot 0, then on slot 1 in both halves."""
    labels = {(0, 0): [0, 2], (0, 1): [10, 12], (1, 0): [100, 102], (1, 1): [140, 142]}
    rows = [(Vectors.dense(*x), float(y)) for x, ys in labels.items() for y in ys]
    trees = GBTRegressor(maxIter=1, maxDepth=2, featuresCol="features").fit(spark.createDataFrame(rows, ["features", "label"]))

    def squares(of):
        values = [y for x, ys in labels.items() if of(x) for y in ys]
        return sum((y - sum(values) / len(values)) ** 2 for y in values)

    first = squares(lambda x: True) - squares(lambda x: x[0] == 0) - squares(lambda x: x[0] == 1)
    second = sum(squares(lambda x, a=a: x[0] == a) - squares(lambda x, a=a: x == (a, 0)) - squares(lambda x, a=a: x == (a, 1)) for a in (0, 1))
    gains = {r.slot: r.gain for r in split_gains(trees, scratch).collect()}
    assert gains == pytest.approx({0: first, 1: second})


def _land(root, number, lines):
    path = f"{root}/f{number}.log"
    with open(path, "w") as out:
        out.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (1_650_000_000 + number, 1_650_000_000 + number))
