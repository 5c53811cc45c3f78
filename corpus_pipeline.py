"""The corpus pipeline: documents in, cleaned and tokenised documents out.

Each stage takes (spark, docs, folder) and returns the documents that stay.
``run`` writes every stage's result to the shared work folder and passes it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import decontamination, exact_duplicates, language, near_duplicates, pieces
from pedalcast.llm.staging import staged
from pedalcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the language of their text in ``lang``; texts without any letter go.

    The labels given are what the languages are learned from, and a few of them
    are missing or wrong. Without any label there is no language to tell: every
    text with a letter stays, and ``lang`` as it is.
    """
    told = F.col("lang_pred") != language.UNKNOWN
    found = language.identify_language(docs).where(told | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.when(told, F.col("lang_pred")).otherwise(F.col("lang"))).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in ``folder``."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def with_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their SentencePiece ids in ``piece_ids``, and in ``round_trip`` whether these give the text back."""
    model = pieces.read_model()
    # written in between, so that encoding and decoding don't hold a Python worker each at the same time
    encoded = staged(pieces.encode(docs, model), "encoded")
    return encoded.withColumn("round_trip", pieces.decoded(F.col("piece_ids"), model).eqNullSafe(F.col("text")))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("pieces", with_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus")
    return docs
