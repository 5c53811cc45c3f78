"""Exact and near duplicates against brute force, with odd rows."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest

from pedalcast.llm.exact_duplicates import drop_copies, mark_copies
from pedalcast.llm.near_duplicates import band_keys, common_shingles, drop_near_duplicates, minima, near_duplicates, shingles

SCHEMA = "doc_id long, text string, keep_id string, Shard string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_copies_match_brute_force(spark):
    texts = ["a", "a", "A", "", None, "b\n", "b", "long " * 30_000, "long " * 30_000, *["hot"] * 40]
    rows = list(enumerate(texts))
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    got = mark_copies(_docs(spark, rows)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_full_filter_gives_the_same_groups(spark):
    docs = _docs(spark, [(i, str(i % 700)) for i in range(1000)])
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    small = mark_copies(docs, max_words=1).select(columns)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, mark_copies(docs).select(columns).collect()))


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    docs = _docs(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, None), (4, "")])
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "c"), (1, "a"), (2, "b"), (4, "")]
    assert drop_copies(docs.limit(0)).count() == 0


def _expected(rows):
    sets = {i: set(shingles(t).tolist()) for i, t in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "two words"), (4, "TWO\twords"), (5, "été À"), (6, "été à")]
    for _ in range(12):
        base = _words(rng, rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    # a chain: the ends are linked only through the middle
    chain = _words(rng, 200)
    for k in range(5):
        rows.append((len(rows), " ".join(chain[k * 18 : k * 18 + 120])))
    rng.shuffle(rows)
    got = {tuple(r) for r in near_duplicates(_docs(spark, rows)).collect()}
    assert got == _expected(rows)


def test_near_duplicates_of_odd_rows(spark):
    docs = _docs(spark, [(7, "one text of six words here"), (7, "one text of six words here"), (None, "one text of six words here"), (None, None)])
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7, True), (7, 7, True), (None, 7, False), (None, None, True)]
    assert drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_dropping_near_duplicates_without_usable_keys(spark):
    words = " ".join(f"w{k}" for k in range(80))
    rows = [(None, words), (None, f"{words} more"), (None, "a text of its own, not like others"), (None, None), (None, None)]
    same = [(5, f"x {words}"), (5, "one more text that stands alone here"), (5, "one more text that stands alone here")]
    kept = drop_near_duplicates(_docs(spark, rows + same)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([*rows[2:], *same[:2]], key=str)


@pytest.mark.parametrize("share", [0.8, 0.9])
def test_bands_find_similar_sets(share):
    rng = random.Random(3)
    missed = 0
    for _ in range(50):
        same = [f"s{rng.random()}" for _ in range(int(400 * share))]
        a, b = (shingles(" ".join(same + _words(rng, int(400 * (1 - share) / 2)))) for _ in range(2))
        missed += not set(band_keys(minima(a)).tolist()) & set(band_keys(minima(b)).tolist())
    assert missed == 0


def test_loosely_similar_family_matches_brute_force(spark, monkeypatch):
    """Copies of one text with few to many changes: some are linked only with each other, most with nothing."""
    monkeypatch.setattr("pedalcast.llm.near_duplicates.BLOCK", 2000)
    rng = random.Random(11)
    base = _words(rng, 150)
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(40)}"
        rows.append((i, " ".join(copy)))
    got = {tuple(r) for r in near_duplicates(_docs(spark, rows)).collect()}
    assert got == _expected(rows)


def test_common_shingles_match_set_intersections():
    rng = random.Random(2)
    left, right = ([shingles(" ".join(rng.choices("abc", k=rng.randrange(1, 90)))) for _ in range(9)] for _ in range(2))
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]
    assert common_shingles(left, right, columns=16).tolist() == want
