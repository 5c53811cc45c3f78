"""Shards, web pages, archives and the pipeline."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pedalcast.llm import main_text, sharding, warc
from pedalcast.llm.components import connected_components


def test_hypergeometric_draws_follow_the_distribution():
    rng, n = random.Random(1), 20_000
    draws = Counter(sharding.draw_hypergeometric(rng, 5, 12, 6) for _ in range(n))
    for k, chance in {0: 7 / 924, 1: 105 / 924, 2: 350 / 924, 3: 350 / 924, 4: 105 / 924, 5: 7 / 924}.items():
        assert draws[k] / n == pytest.approx(chance, abs=0.012)
    big = 10**11
    assert abs(sharding.draw_hypergeometric(rng, big // 4, big, 10**6) - 250_000) < 5_000


def test_matrix_has_exact_margins():
    cells = [0, 1, 17, 400, 3]
    matrix = sharding.communication_matrix(cells, 7, seed=3)
    assert [sum(row) for row in matrix] == cells
    columns = [sum(c) for c in zip(*matrix, strict=True)]
    assert sum(columns) == sum(cells) and max(columns) - min(columns) <= 1


def test_shards_are_even_and_gapless(spark):
    rows = [(k if k % 3 else None, "same" if k % 2 else str(k), 9) for k in range(9001)] + [(1, "same", 9)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, Slot long")
    placed = sharding.shuffle_to_shards(docs, shards=4)
    got = placed.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 4, len(rows) // 4 + 1)
    assert sharding.shuffle_to_shards(docs.limit(0)).count() == 0


ARTICLE = "<h1>Head &amp; more</h1><p>First <b>bold</b>\n text<br>on<p>Second&nbsp;part with a &lt; b"


def _page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>'</script></head><body>{body}</body></html>"


def test_article_without_what_surrounds_it(spark):
    wanted = "Head & more\nFirst bold text on\nSecond part with a < b"
    around = "<nav><ul><li>Menu</ul></nav><div class='ad-box'>Buy</div>{}<div id=comments><p>I like it</p></div><footer>End</footer>"
    pages = [
        (1, "https://a.example/1", _page(around.format(f"<article>{ARTICLE}</article>")), wanted),
        (2, "http://A.example:80/2", _page(f"<div class='post-17'>{ARTICLE}</div><aside>Side</aside>"), wanted),
        (3, "http://b.example/", _page(f"<div class='post-{3}'>{ARTICLE}<form>Name</form><style>p</style></div><!-- x"), wanted),
        (4, None, "just text", "just text"),
        (5, "http://b.example/", "", ""),
        (6, "", None, ""),
        (7, "http://b.example/", "<p>open <b>tags <div", "open tags"),
    ]
    docs = spark.createDataFrame([p[:3] + ("old",) for p in pages], "page_id long, url string, html string, TEXT string")
    got = {r.page_id: r["text"] for r in main_text.extract_main_text(docs).collect()}
    assert got == {p[0]: p[3] for p in pages}
    assert main_text.extract_main_text(docs.limit(0)).count() == 0


def test_names_do_not_remove_the_article():
    text = "<p>The first sentence of the text.</p><p>And the second one.</p>"
    wanted = "The first sentence of the text.\nAnd the second one."
    for body in (
        f"<div class='content-sidebar-wrap'><main>{text}</main><div class=sidebar>Links.</div></div>",
        f"<div class=sidebar><main>{text}</main></div>",
        f"<article class='post category-advertising'>{text}</article><div class=comments><article>I like it.</article></div>",
        f"<article class=advertising>{text}</article>",
        f"<form id=search><div>{text}</div><div class=ad>Buy.</div></form>",
    ):
        assert main_text.article_text(_page(body), None) == wanted, body
    parts = "<h2 id='social'>Social</h2><table><tr class='header'><td>Year</table><pre><i class=comment># note</i></pre>"
    assert main_text.article_text(_page(f"<article>{parts}</article>"), None) == "Social\nYear\n# note"


def test_introduction_outside_the_body_stays():
    body = "<div class=body>" + "<p>A sentence of the article.</p>" * 20 + "</div>"
    article = "\n".join(["A sentence of the article."] * 20)
    links = "<div class=more><a href=/a>Another long title of a page</a> <a href=/b>One more title of a page</a></div>"
    for before, wanted in (
        ("<p>A short introduction.</p>", f"A short introduction.\n{article}"),
        ("<h1>Title</h1>", f"Title\n{article}"),
        (links, article),
    ):
        page = _page(f"<header><h1>Site</h1></header><div class=post>{before}{body}</div>")
        assert main_text.article_text(page, None) == wanted


def test_archive_round_trip_with_records_inside_payloads(spark, scratch):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    large = "é" * 600
    texts = [None, "", "short", "short", large, large, large, f"a{inner}b{inner}", "WARC/1.0\r\n" * 300, inner, "x\r\n\r\ny" * 400, "WARC/1.0\r"]
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: 1", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_pages(pages.repartition(2), f"{scratch}/archive")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")  # many splits, cutting through records
    try:
        rows = warc.read_records(spark, f"{scratch}/archive").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(int(r.record_id) for r in rows) == list(range(len(texts)))
    for row in rows:
        payload = (texts[int(row.record_id)] or "").encode()
        assert row.stored_digest == hashlib.sha1(payload).hexdigest() and row.stored_length == len(payload)
        if row.record_id in ("4", "5"):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", "6", b"")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_empty_archive(spark, scratch):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_records(spark, f"{scratch}/none").count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(f"{k:03}", f"{k + 1:03}") for k in range(40)] + [("z0", f"z{k}") for k in range(9)] + [("q", "q")]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"{k:03}": "000" for k in range(41)} | {f"z{k}": "z0" for k in range(9)}


def test_stages_leave_other_columns_alone(spark, data_root):
    texts = ["The weather was fine and we went to the sea", "The weather was fine and we went to the sea", "An old house near the river"]
    names = ["found", "kept_id", "kept", "group_size", "score2"]
    docs = spark.createDataFrame(
        [(k, t, "en", *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)],
        "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names),
    )
    for name, stage in corpus_pipeline.STAGES[:4]:
        for row in stage(spark, docs, f"{data_root}/sf0.001").collect():
            assert [row[n] for n in names] == [f"{n}{row.doc_id}" for n in names], name


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "yes", None), (2, "12!", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_pipeline_keeps_one_of_each_clean_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit("12345")).union(docs.limit(20).withColumn("doc_id", F.col("doc_id") + 1_000_000))
    kept = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        assert kept.select("doc_id").subtract(before.select("doc_id")).isEmpty(), name
    assert kept.where("text = '12345'").isEmpty()
    assert kept.count() == kept.select("text").distinct().count()
    assert kept.where("not round_trip").isEmpty()
    assert kept.where("piece_ids is null").isEmpty() and kept.count() > 0.7 * docs.count()


def test_archives_of_other_writers(spark, tmp_path):
    def record(version, body, *fields):
        head = [f"WARC/{version}", "WARC-Type: response", *fields, "Content-Type: text/plain"]
        return "\r\n".join([*head, f"Content-Length: {len(body)}", "", body, "", ""])

    first = record("1.1", "one WARC/1.1\r\n two", "WARC-Record-ID: <urn:uuid:0001>", "WARC-Target-URI: http://a.example/x", "WARC-Date: 2024-01-02T03:04:05Z")
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.warc").write_text(first + record("1.0", "three"), newline="")
    rows = {(r.record_id, r.url, r.date, bytes(r.payload)) for r in warc.read_records(spark, str(tmp_path / "good")).collect()}
    assert rows == {("urn:uuid:0001", "http://a.example/x", "2024-01-02T03:04:05Z", b"one WARC/1.1\r\n two"), (None, None, None, b"three")}
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.warc").write_text(first + record("1.0", "three").replace("Content-Length", "Length"), newline="")
    with pytest.raises(Exception, match="without a length"):
        warc.read_records(spark, str(tmp_path / "bad")).collect()


def test_introduction_outside_the_usual_container_stays(spark):
    def page(introduction, body):
        return f"<html><body><div class='post'>{introduction}<div class='text'><p>{body}</p></div></div></body></html>"

    body = "Running text of the article, long enough to count as such. " * 5
    introduction = "<p>An introduction that tells what the article is about, in whole sentences.</p>"
    rows = [(k, "http://host.example/p", page("" if k else introduction, body)) for k in range(6)]
    texts = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == body.strip() and texts[0] == f"{introduction[3:-4]}\n{body.strip()}"
