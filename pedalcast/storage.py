"""Small file operations through Spark's own storage layer.

Paths mean what they mean to ``spark.read``: relative paths, plain paths on
the cluster's default storage and URIs of any file system Spark knows. Spark's
driver does the calls, through the session's JVM gateway.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(path: str):
    spark = SparkSession.active()
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def local_name(path: str) -> str:
    """The full path within its file system, without scheme and authority, as plain text."""
    fs, place = _located(path)
    return fs.makeQualified(place).toUri().getPath()


def decoded_uri(uri: str) -> str:
    """A file URI, as Spark lists it, as the path text that readers take."""
    jvm = SparkSession.active().sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def make_folder(path: str) -> None:
    fs, place = _located(path)
    fs.mkdirs(place)


def remove_folder(path: str) -> None:
    """Remove a folder with all it holds; for folders that the caller made itself."""
    fs, place = _located(path)
    fs.delete(place, True)


def exists(path: str) -> bool:
    fs, place = _located(path)
    return fs.exists(place)


def entries(path: str) -> list[tuple[str, int, int]]:
    """``name, length, modification time`` of what lies in a folder (or of a file), by name; empty if there is nothing."""
    fs, place = _located(path)
    if not fs.exists(place):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(place))


def create_file(path: str, text: str) -> bool:
    """Write a small new file; False if it exists already."""
    fs, place = _located(path)
    if fs.exists(place):
        return False
    try:
        out = fs.create(place, False)
    except Exception:
        if fs.exists(place):  # someone else was faster
            return False
        raise
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def first_record(path: str) -> str:
    """The first line of a text file, of any length, with the lines that its quoted fields continue on."""
    fs, place = _located(path)
    jvm = SparkSession.active().sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(place), "UTF-8"))
    try:
        record = reader.readLine() or ""
        while record.count('"') % 2:
            line = reader.readLine()
            if line is None:
                break
            record += "\n" + line
        return record
    finally:
        reader.close()
