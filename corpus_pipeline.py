"""From raw documents to token ids: rules, near-duplicates, privacy, mixture, encoding.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last keep the columns of the documents table. ``run`` writes every stage's
result as Parquet below the checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import byte_pairs, mixing, near_duplicates, repetition, surrogates
from retail_marts.llm.queries import surrogate_key
from retail_marts.operators.relational import materialize

#: Weights that sources take in turn.
SOURCE_WEIGHTS = [1, 2, 3]


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short or mostly repeat themselves."""
    return repetition.drop_repetitive(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def make_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    private = surrogates.replace_personal_data(docs, surrogate_key(spark))
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the number of tokens and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks)
    return decoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes")
    )


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("personal data", make_private),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
