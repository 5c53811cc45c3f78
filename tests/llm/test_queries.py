"""The corpus queries over whole small tables, against plain Python versions of their columns."""

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import pytest
import tiktoken

from pedalcast.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_shards_and_copies(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {(i, max(g), len(g), i == max(g), _sha(t.encode())) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in queries.document_copies(spark, folder).collect()} == want


def test_tokens(spark, folder, texts):
    ranks = byte_pairs.BytePairs(byte_pairs.read_ranks()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        want.add((i, len(ids), _sha(" ".join(map(str, ids)).encode()), _sha(text.encode())))
    assert {tuple(r) for r in queries.document_tokens(spark, folder).collect()} == want


def test_shingle_counts_and_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    want = {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in queries.document_near_duplicates(spark, folder).collect()} == want


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for i, payload in pages.items():
        last[payload] = max(i, last.get(payload, i))
    want = set()
    for i, payload in pages.items():
        again = len(payload) >= 1000 and last[payload] != i
        want.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last[payload] if again else None))
    assert {tuple(r) for r in queries.page_archive(spark, folder).collect()} == want


def test_held_out_documents(spark, folder, texts):
    rows = queries.document_languages(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(i, crc32(str(i).encode()) % 4 == 2) for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)
