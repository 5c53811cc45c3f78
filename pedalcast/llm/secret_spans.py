"""Secrets in text: known forms, and strings whose characters look random.

A candidate is a long run of characters that keys are made of. A window slides
along it while character counts are updated at both ends, which keeps its
Shannon entropy current at a constant cost for each step. Where the entropy
passes the limit of the run's character class, the window is a likely secret.
The parts between separators are judged as well, each by its own class, since a
key often stands behind a name or a path. Strings that are random by design but
public are let go.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms, in the order in which spans with the same start are listed: pattern, group that is measured, least length.
FORMS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ENTROPY = "entropy"
WINDOW = 24
#: Shorter strings differ too little from words.
SHORTEST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9+]{16,}")
HEX = 3.0
#: Character classes, narrowest first, each with the entropy in bits a character that a random window of 24 passes.
CLASSES = (
    (re.compile(r"[0-9]+"), 9.0),  # long numbers are identifiers, not keys
    (re.compile(r"[0-9a-fA-F]+"), HEX),
    (re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+"), 9.0),  # words
    (re.compile(r"[A-Za-z]+"), 3.8),
    (re.compile(r"[A-Za-z0-9]+"), 3.8),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 4.0),
)
#: Names in code are made of words; in random strings, what looks like a word is shorter than this on average.
WORD = 4
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Public strings that look random: UUIDs, content digests in lock files, and path parts that announce a sample.
PUBLIC = re.compile(
    r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|sha1-(?:[0-9a-f]{40}|[A-Za-z0-9+/]{27}=?)|sha256-(?:[0-9a-f]{64}|[A-Za-z0-9+/]{43}=?)"
    r"|sha384-(?:[0-9a-f]{96}|[A-Za-z0-9+/]{64})|sha512-(?:[0-9a-f]{128}|[A-Za-z0-9+/]{86}(?:==)?)"
    r"|[a-z]*(?:example|placeholder|xxxx)[a-z]*|EXAMPLE|PLACEHOLDER|X{4,})(?![0-9A-Za-z])"
)
#: Sample keys of manuals say so themselves.
SAMPLE = re.compile(r"EXAMPLE|example|placeholder|xxxx|XXXX")


def random_windows(text: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of all windows whose Shannon entropy reaches ``limit`` bits a character."""
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(text, start=1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if end > window:
            gone = text[end - window - 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
        if end >= window and weight[window] / window - total / window >= limit - 1e-9:
            start = end - window
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all known forms, by start and then in the order of ``FORMS``."""
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items())
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _random_parts(run: str) -> list[tuple[int, int]]:
    """Spans of a run without separators, or of a whole run, that look random for its class."""
    limit = next(limit for shape, limit in CLASSES if shape.fullmatch(run))
    if limit > math.log2(WINDOW):
        return []
    window = min(WINDOW, len(run))
    spans = random_windows(run, limit * math.log2(window) / math.log2(WINDOW), window)
    if limit > HEX and (run.isalpha() or window < WINDOW):
        spans = [(a, b) for a, b in spans if b - a < WORD * len(_WORDS.findall(run, a, b))]
    return [(a, b) for a, b in spans if not SAMPLE.search(run, a, b)]


def _random_spans(run: str) -> list[tuple[int, int]]:
    """Merged random-looking spans of a run, judged as a whole and by the parts between its separators."""
    found, start = [], 0
    for end, after in [*(m.span() for m in PUBLIC.finditer(run)), (len(run), 0)]:
        rest = run[start:end]
        parts = [m.span() for m in PART.finditer(rest)]
        if len(rest) >= WINDOW and (0, len(rest)) not in parts:
            parts.append((0, len(rest)))
        found += [(start + a + x, start + a + y) for a, b in parts for x, y in _random_parts(rest[a:b])]
        start = after
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def entropy_spans(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Random-looking spans that no known form overlaps."""
    starts = [start for start, _, _ in known]
    furthest = list(accumulate((end for _, end, _ in known), max))
    for candidate in CANDIDATE.finditer(text):
        for start, end in _random_spans(candidate.group()):
            start, end = start + candidate.start(), end + candidate.start()
            before = bisect_left(starts, end)
            if not before or furthest[before - 1] <= start:
                yield start, end, ENTROPY


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_spans(text: Column) -> Column:
    """A struct for each text: counts by known form, ``known`` and ``spans``.

    Both lists hold ``kind:start:end``, comma-joined by start, in code points
    with the end exclusive; ``known_sha256`` is the digest of ``known``. A null
    or empty text has none.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, known string, known_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known = known_spans(text or "")
            kinds = [kind for _, _, kind in known]
            # a stable sort leaves known forms before entropy spans of the same start
            every = sorted([*known, *entropy_spans(text or "", known)], key=lambda s: s[0])
            listed = _joined(known)
            rows.append((*map(kinds.count, FORMS), listed, hashlib.sha256(listed.encode()).hexdigest(), _joined(every)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "known", "known_sha256", "spans"])

    return find(text)
