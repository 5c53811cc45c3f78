"""Corpus queries over a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each function takes (spark, folder), applies one operator of this package to
the whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import (
    byte_pairs,
    decontamination,
    exact_duplicates,
    language,
    licenses,
    main_text,
    near_duplicates,
    pieces,
    secret_spans,
    sharding,
    source_divergence,
    warc,
)
from pedalcast.llm.staging import bound_batches
from pedalcast.session import fresh_dir
from pedalcast.sources.tables import read_table


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in documents, with the line where each stands."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 16 shards, whose row counts are at most one apart."""
    placed = sharding.shuffle_to_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files and read back: payload size and digest, record type and reference."""

    def measured(payload: Column) -> dict[str, Column]:
        return {"bytes": F.octet_length(payload), "digest": F.sha1(payload)}

    path = f"{fresh_dir(spark, 'warc')}/pages"
    warc.write_pages(read_table(spark, folder, "pages"), path)
    records = warc.read_records(spark, path, measured)
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(revisit, F.col("stored_length")).otherwise(F.col("bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("stored_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = pieces.read_model()
    encoded = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        pieces.decoded(F.col("piece_ids"), model).eqNullSafe(F.col("text")).alias("round_trip"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    marked = exact_duplicates.mark_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: known forms and random-looking strings."""
    bound_batches(spark)
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.col("found.known_sha256").alias("base_sha256"), "found.spans"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    found = language.identify_language(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", (~language.for_training("doc_id")).alias("held_out"), "lang_pred", "score")


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that each source uses most beyond its language."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document: their number, and digests of the ids and of the bytes that they decode to."""
    ranks = byte_pairs.read_ranks()
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_pairs.encode(docs, ranks).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )
