"""WARC archives: written from a table, and read back in splits without trusting what looks like a record.

A page may itself contain a WARC record, so the version line that starts a
record can also occur in a payload. Readers of different parts of a file can't
tell. Each therefore reports every candidate with the offset at which its
header says the next record starts. Pointer jumping from the start of each
file, twice as far each round, then finds the candidates that are records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.staging import staged

#: Starts a record of any version of the format; the rest of its first line is the minor version.
MAGIC = "WARC/1."
BREAK = "\r\n"
VERSION = f"{MAGIC}0{BREAK}"
PAGE = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Smaller payloads are stored again; a reference would not be shorter.
LEAST_SHARED = 1000


def write_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", page: str = "html") -> None:
    """One record for each row, in plain WARC files in a new folder ``path``, one for each task.

    Of rows with equal payloads of ``LEAST_SHARED`` bytes or more, the one with
    the largest key is a ``response`` and the others are ``revisit`` records
    that refer to it. All others are responses. A null page has an empty
    payload, and a null URL no target; line breaks in a URL are taken out.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"), F.coalesce(F.col(page), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    large = F.octet_length("payload") >= LEAST_SHARED
    shared = rows.where(large).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(staged(shared, "shared-payloads"), "digest", "left")
    revisit = F.coalesce(large & (F.col("key") != F.col("original")), F.lit(False)) | (
        large & F.col("key").isNull() & F.col("original").isNotNull()
    )

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))

    def urn(value: Column) -> Column:
        return F.concat(F.lit(f"<{PAGE}"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("key"))),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.octet_length("payload")),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("original")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body)),
        F.lit(BREAK),
        body,
        F.lit(BREAK),
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _whole_payload(payload: Column) -> dict[str, Column]:
    return {"payload": payload}


def _parsed(text: Column, derive: Callable[[Column], dict[str, Column]]) -> dict[str, Column]:
    """The fields of a record whose text, after ``MAGIC``, starts in ``text``."""
    end = BREAK + BREAK
    head = F.substring_index(text, end, 1)

    def field(name: str, shape: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\n){name}: *{shape}", 1), F.lit(""))

    http = F.coalesce(field("Content-Type", r"([^\r\n]*)").startswith("application/http"), F.lit(False))
    length = field("Content-Length", r"(\d{1,15})\r?(?:\n|$)").cast("long")
    body = F.octet_length(head) + len(end)
    start = F.when(http, F.octet_length(F.substring_index(text, end, 2)) + len(end)).otherwise(body)
    payload = F.substring(text.cast("binary"), (start + 1).cast("int"), (body + length - start).cast("int"))
    return {
        "record_type": field("WARC-Type", r"([^\r\n]*)"),
        "record_id": field("WARC-Record-ID", rf"<(?:{PAGE})?([^>\r\n]*)>"),
        "refers_to": field("WARC-Refers-To", rf"<(?:{PAGE})?([^>\r\n]*)>"),
        "url": field("WARC-Target-URI", r"<?([^>\r\n]*)"),
        "date": field("WARC-Date", r"([^\r\n]*)"),
        "stored_digest": field("WARC-Payload-Digest", r"sha1:([0-9a-f]*)"),
        "stored_length": field("X-Payload-Length", r"(\d{1,15})\r?(?:\n|$)").cast("long"),
        "size": body + length + len(end),
        "derived": F.struct(*[value.alias(name) for name, value in derive(payload).items()]),
    }


def reachable(candidates: DataFrame) -> DataFrame:
    """``file, at`` of the candidates ``(file, at, next)`` on the chain that starts at offset 0 of each file."""
    jumps = staged(candidates.select("file", "at", "next").where("next > at"), "jumps")
    reached = staged(candidates.where("at = 0").select("file", "at"), "reached")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = staged(reached.union(further), "reached")
        onwards = jumps.toDF("file", "at", "middle").join(jumps.toDF("file", "middle", "next"), ["file", "middle"])
        jumps = staged(onwards.select("file", "at", "next"), "jumps")
    return reached.join(candidates.select("file", "at"), ["file", "at"], "left_semi")


def read_records(spark: SparkSession, path: str, derive: Callable[[Column], dict[str, Column]] = _whole_payload) -> DataFrame:
    """One row for each record of the WARC files in a folder.

    Columns: ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``,
    ``stored_digest`` and ``stored_length`` (from the header, null if absent),
    then what
    ``derive`` makes of the payload (binary): the payload itself, or digests
    and counts, which spares moving the payloads. Large files are read in
    splits. A record without a length is an error, because what follows it can't be
    found. A file's trailing bytes that follow no record are not reported.
    """
    lines = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    # each line ends with the version line of the next candidate
    end = f"sum(bytes + {len(MAGIC)}) over (partition by file order by block, row)"
    fields = _parsed(F.col("value"), derive)
    placed = lines.select("file", "block", "row", F.octet_length("value").alias("bytes"), *[c.alias(n) for n, c in fields.items()])
    candidates = staged(
        placed.withColumn("at", F.expr(f"{end} - bytes - {2 * len(MAGIC)}")).withColumn("next", F.expr(f"at + {len(MAGIC)} + size")).where("at >= 0"),
        "candidates",
    )
    reached = staged(reachable(candidates), "records")
    lost = candidates.where("size is null").select("file", "at").join(reached, ["file", "at"]).first()
    if lost is not None:
        raise ValueError(f"record without a length in {lost['file']} at {lost['at']}")
    records = candidates.join(reached, ["file", "at"])
    columns = [f"{n}.*" if n == "derived" else n for n in fields if n != "size"]
    whole = records.where("bytes >= size")
    torn = staged(records.where("bytes < size").select("file", F.col("at").alias("begin"), "next"), "torn")
    if torn.isEmpty():
        return whole.select(*columns)
    # payloads that contain the version line were read as several lines
    texts = lines.join(torn.select("file").distinct(), "file", "left_semi").withColumn("bytes", F.octet_length("value"))
    texts = texts.withColumn("at", F.expr(f"{end} - bytes - {2 * len(MAGIC)}"))
    parts = texts.join(torn, "file").where("at >= begin and at < next")
    joined = parts.groupBy("file", "begin").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    text = joined.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    mended = text.select(*[c.alias(n) for n, c in _parsed(F.col("value"), derive).items()])
    return whole.select(*columns).unionByName(mended.select(*columns))
