"""Source divergence, spelling variants and byte-level tokens against plain Python versions, with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from pedalcast.llm import byte_pairs, source_divergence
from pedalcast.llm.source_divergence import source_divergence as divergence
from pedalcast.llm.spelling_variants import near_words, spelling_variants
from pedalcast.llm.staging import staged


def _expected_divergence(rows, least_docs, top):
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= least_docs)
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))

        def f(a, b):
            return (a - b) * (a - b) // (a + b)

        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            own = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_divergence_matches_plain_counts(spark, monkeypatch):
    # small blocks and few sources a task, so that several of each occur
    monkeypatch.setattr(source_divergence, "BLOCK", 128)
    monkeypatch.setattr(source_divergence, "SOURCES", 3)
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "abÉé" for b in "xyzÀ中" for c in "uvwß"]
    rows = [
        (" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(60))), rng.choice("ef"), f"s{rng.randrange(8)}")
        for _ in range(150)
    ]
    rows += [(None, "e", "silent"), (None, None, None), ("alone", "x", "one"), ("other", "x", "two"), ("AXU axu " * 500, "e", "s1")]
    rows += rows[:3]
    docs = spark.createDataFrame([(i, *row, 1, 2) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, value int, N int")
    got = divergence(docs, least_docs=4, top=5).collect()
    assert sorted(map(tuple, got)) == _expected_divergence(rows, 4, 5)
    assert divergence(docs.limit(0)).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected_variants(texts, least_chars, least_count):
    runs = re.compile("[A-Za-zÀ-ÿ]+")
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for text in texts for run in runs.findall(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= least_count}
    near = {w: [u for u in words if _near(w, u)] for w in words}
    best = {w: min(near[w], key=lambda u: (-words[u], u), default=None) for w in words}
    form = {w: u if u and words[u] >= 2 * words[w] else None for w, u in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w]) or 0) for w, n in words.items())


def test_spelling_variants_match_plain_comparison(spark):
    rng = random.Random(9)
    texts = [None, "", "Größe GRÖSSE größe ÷×÷×÷ 中文", "letterıletter lettér"]
    for _ in range(60):
        texts.append(" ".join("".join(rng.choices("aabÉé", k=rng.randrange(1, 8))) for _ in range(rng.choice([5, 80, 300]))))
    # a chain in which every word is twice as frequent as the one before
    texts += [" ".join(["zzzzzzzzzz"[: 5 + k]] * 3 * 2**k) for k in range(6)]
    texts += ["y" * 3000, "y" * 3001, "y" * 3001]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, ID int")
    got = spelling_variants(docs, least_chars=3, least_count=1).na.fill("", ["form"]).na.fill(0, ["form_n"]).collect()
    assert sorted(map(tuple, got)) == _expected_variants(texts, 3, 1)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_word_tables_are_never_broadcast(spark, capsys):
    rows = spark.createDataFrame([(1, "letter", 9), (2, "leter", 3), (3, "other", 5)], "id long, word string, n long")
    near = near_words(staged(rows, "words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r["word"], r["near"]) for r in near.collect()} == {("letter", "leter"), ("leter", "letter")}


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=byte_pairs.BytePairs(ranks).ranks, special_tokens={})


def test_tokens_equal_the_library(spark, ranks, reference):
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "é", "中", "1", "²", "=", "\t", "　", "\x1c", "\0", "😀", "th", "e ", "ing", "\x85", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    texts += [None, "", "<|endoftext|>", "ab" * 3000, "=" * 4000, " " * 3000 + "x", "".join(rng.choices("abcdefgh", k=20_000)), "some words here " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Token_IDs string")
    encoded = byte_pairs.encode(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    rows = encoded.withColumn("back", byte_pairs.decoded(F.col("token_ids"), ranks)).collect()
    for row in rows:
        assert row.token_ids == (None if row.text is None else reference.encode_ordinary(row.text))
        assert row.back == (None if row.text is None else row.text.encode())
    assert len(rows) == len(texts) and byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_long_pieces_merge_like_matrix_rows(ranks):
    loaded = byte_pairs.BytePairs(ranks)
    rng = random.Random(8)
    for letters in ("ab", "the in", "=-", "aeiou"):
        piece = "".join(rng.choices(letters, k=700)).encode()
        assert [(0, loaded._merged_long(piece))] == list(loaded._merged_rows([piece], len(piece)))


def test_texts_in_sections(ranks, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SECTION", 50)
    texts = ["it's 12 words,  and\n more " * 40, "x" * 300, " " * 200 + "end", "a\n b \n" * 90]
    assert [ids.tolist() for ids in byte_pairs.BytePairs(ranks).encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_cached_words_are_forgotten_in_time(ranks, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_WORDS", 10)
    loaded = byte_pairs.BytePairs(ranks)
    for k in range(5):
        text = " ".join(f"word{k}{j}" for j in range(40)) + " " + "long" * 50
        assert loaded.encode([text])[0].tolist() == reference.encode_ordinary(text)
        assert all(len(word) <= byte_pairs.LONG_WORD for word in loaded.known)
