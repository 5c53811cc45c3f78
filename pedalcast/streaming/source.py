"""Lines of the files that land in a folder, as a stream.

Every line carries its file name (relative to the landing folder), its 1-based
line number and the file's landing time (its modification time). A carriage return before the newline counts as part of
the line break; a blank line is a row with an empty value. Progress is kept in
the streaming checkpoint, so each file is read once across restarts, files
present at the first start are read too, and a file delivered again under a
new name is read again.

There are two ways to number lines:

* ``landed_splits`` reads large files in splits, by several tasks. A line's
  number is its place in the split plus the lines of all splits before, which
  needs a finished batch: ``numbered_lines`` adds it within ``foreachBatch``.
* ``landed_lines`` numbers lines in the stream itself, for jobs that go on
  there. It reads each file whole, so a file must fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pedalcast.storage import local_name

LINE_COLUMNS = ("file_name", "line_no", "landed_at", "value")


#: Longer than any file has existed, so that no file is too old to be read.
ANY_AGE = "36500d"


def _relative_name(uri: Column, landing_dir: str) -> Column:
    """The file's exact name below the landing folder, from its percent-encoded URI."""
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(plain, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root = local_name(landing_dir).rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(root)), F.substr(path, F.lit(len(root) + 1))).otherwise(path)


def split_lines(text: Column) -> Column:
    """The lines of a file's text: one trailing newline ends the last line."""
    body = F.when(text.endswith("\n"), F.expr("substr(__text, 1, length(__text) - 1)")).otherwise(text)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substr(__line, 1, length(__line) - 1)")).otherwise(line)


def lines_of_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Numbered lines of a DataFrame of whole files (``value`` plus file metadata)."""
    whole = files.select(
        _relative_name(F.col("_metadata.file_path"), landing_dir).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("__text"),
    )
    exploded = whole.select(
        "file_name",
        "landed_at",
        F.posexplode(split_lines(F.col("__text"))).alias("__pos", "__line"),
    )
    return exploded.select(
        "file_name",
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        "landed_at",
        _strip_cr(F.col("__line")).alias("value"),
    )


def _lines_in_splits(raw: DataFrame, landing_dir: str) -> DataFrame:
    return raw.select(
        _relative_name(F.col("_metadata.file_path"), landing_dir).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("__line"),
    )


def unnumbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at, value`` of ``landed_splits``, for streams that don't need line numbers."""
    return lines.select("file_name", "landed_at", _strip_cr(F.col("__line")).alias("value"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, landed_at, value`` for a batch of ``landed_splits``.

    Lines are counted in each split, and the counts of the splits before it are
    added. There are as many counts as splits, which Spark's driver has listed
    already, so they are broadcast and no line is moved.
    """
    # Spark numbers the rows of a task in reading order, and a task reads its splits one after the other
    placed = lines.withColumn("__row", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split_start").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = F.sum("__lines").over(Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file_name", "split_start", (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return placed.join(F.broadcast(starts), ["file_name", "split_start"]).select(
        "file_name", (F.col("__row") + F.col("__shift")).cast("int").alias("line_no"), "landed_at", _strip_cr(F.col("__line")).alias("value")
    )


#: Spark lists the files of every batch again, by default with a task for each file.
LISTING_TASKS = 200
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _stream_reader(spark: SparkSession, max_files_per_trigger: int | None, max_file_age: str) -> DataStreamReader:
    # for the whole session, since a stream looks it up for each batch; a smaller setting stays
    if int(spark.conf.get(_LISTING)) > LISTING_TASKS:
        spark.conf.set(_LISTING, str(LISTING_TASKS))
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def landed_splits(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Streaming DataFrame of lines without numbers, to be completed by ``numbered_lines``; options as in ``landed_lines``."""
    reader = _stream_reader(spark, max_files_per_trigger, max_file_age).option("lineSep", "\n")
    return _lines_in_splits(reader.load(landing_dir), landing_dir)


def landed_lines(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Streaming DataFrame of ``file_name, line_no, landed_at, value``.

    ``max_files_per_trigger`` bounds a micro-batch (oldest files first).
    Files of any age are read, however late they land. ``max_file_age`` (such
    as ``"30d"``) skips files that much older than the newest one, which keeps
    the list of known files short in folders that never receive old files.
    """
    reader = _stream_reader(spark, max_files_per_trigger, max_file_age).option("wholetext", "true")
    return lines_of_files(reader.load(landing_dir), landing_dir)


def landed_lines_batch(spark: SparkSession, landing_dir: str, files: list[str] | None = None) -> DataFrame:
    """The same lines read as a static table (all files, or the given ones), large files in splits."""
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    return numbered_lines(_lines_in_splits(reader.load(files or landing_dir), landing_dir))
