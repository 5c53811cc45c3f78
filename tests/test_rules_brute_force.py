"""The line parser and date parts against a plain-Python statement of the same rules.

Lines and tokens are generated (made up for the test) from an alphabet that
mixes digits, signs, separators, white space, control characters and
non-ASCII digits, so the strict number rule meets its edge cases.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalcast.operators.features import with_date_parts
from pedalcast.operators.parse import parse_lines

TRIM = "".join(chr(c) for c in list(range(0x00, 0x21)) + list(range(0x7F, 0xA0))) + (
    "  " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
)
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strict_int(text, bits=32):
    if text is None:
        return None
    t = text.strip(TRIM)
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def strict_double(text):
    if text is None:
        return None
    t = text.strip(TRIM)
    return float(t) if DEC.fullmatch(t) else None


def parse(line):
    f = line.split(",")
    if len(f) < 9:
        return "too_few_fields", None
    kinds = ["i", "i", "i", "i", "d", "d", "i", "d"]
    values = []
    for pos, kind in enumerate(kinds, start=2):
        v = strict_int(f[pos - 1]) if kind == "i" else strict_double(f[pos - 1])
        if v is None:
            return f"bad_field_{pos}", None
        values.append(v)
    station = strict_int(f[9], 64) if len(f) > 9 else None
    return None, (f[0], *values, station)


ALPHABET = st.sampled_from(list("0123456789+-.eE ,") + ["\t", "\r", "　", " ", "１", "x", "\x01"])
FIELD = st.one_of(
    st.text(alphabet=ALPHABET, max_size=6),
    st.integers(-(2 ** 40), 2 ** 40).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
)
LINE = st.lists(FIELD, min_size=0, max_size=12).map(lambda xs: ",".join(xs))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=40))
def test_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, value string")
    got = {r["line_no"]: r for r in parse_lines(df, keep=["line_no"]).collect()}
    for i, line in enumerate(lines):
        reason, values = parse(line)
        row = got[i]
        assert row["reason"] == reason, line
        if values is not None:
            cols = ["datetime", "season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed", "station_id"]
            assert tuple(row[c] for c in cols) == values, line


def parts(text):
    if text is None:
        return (None,) * 4
    dash = text.split("-")
    space = text.split(" ")
    day = strict_int(dash[0]) if len(dash) > 0 else None
    month = strict_int(dash[1]) if len(dash) > 1 else None
    year = strict_int(dash[2].split(" ")[0]) if len(dash) > 2 else None
    hour = strict_int(space[1].split(":")[0]) if len(space) > 1 else None
    return day, month, year, hour


DT_ALPHABET = st.sampled_from(list("0123456789-: /+") + ["\t", "　", "x"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet=DT_ALPHABET, max_size=20)), min_size=1, max_size=40))
def test_date_parts_match_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, datetime string")
    got = {r["i"]: (r["day"], r["month"], r["year"], r["hour"]) for r in with_date_parts(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == parts(text), repr(text)


def keyed_part_by_hand(obs_id, seed=123):
    import hashlib

    h = int(hashlib.md5(f"{seed}:{obs_id}".encode()).hexdigest()[:8], 16)
    return "train" if h % 100 < 70 else "test"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=200))
def test_keyed_split_matches_md5(spark, ids):
    from pedalcast.operators.split import keyed_part

    df = spark.createDataFrame([(i,) for i in ids], "obs_id bigint")
    got = [(r[0], r[1]) for r in df.select("obs_id", keyed_part("obs_id")).collect()]
    assert all(part == keyed_part_by_hand(i) for i, part in got)
