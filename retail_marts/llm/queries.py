"""One job per operator: each reads its whole table from a folder and returns the full result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import (
    byte_pairs,
    collocations,
    language_model,
    language_profiles,
    main_text,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality_classifier,
    repetition,
    surrogates,
    token_alignment,
    token_counts,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _remainder(key: str, parts: int):
    """A fixed split of the rows: the CRC-32 of the key as text, modulo ``parts``; null where the key is."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return repetition.repetition_rules(documents)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one in seven documents is held out of training."""
    documents = _read(spark, folder, "documents").select(
        "doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "text"
    )
    return language_model.score_documents(documents)


def token_ids_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shingle similarity of 0.85 or more, and the one document kept of each."""
    found = near_duplicates.near_duplicates(_read(spark, folder, "documents").select("doc_id", "text"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four in five documents."""
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    documents = _read(spark, folder, "documents").select("doc_id", held_out, "text")
    labels = _read(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    # The sample is picked by id, so that only its texts are joined and none are shuffled.
    labels = labels.join(documents.where("NOT held_out").select("doc_id"), "doc_id", "left_semi").where("label IS NOT NULL")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality_classifier.SAMPLE_DOCUMENTS)
    model = quality_classifier.learn(documents.join(F.broadcast(sample), "doc_id"))
    return quality_classifier.classify(documents, model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    documents = _read(spark, folder, "documents").select("doc_id", "source", "text")
    found = mixing.mix(documents, weights=[1, 2, 3])
    return found.select("doc_id", "size", "source_size", "target", "taken")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors.nearest(_read(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.retailMarts.surrogateKey``, or a new one, so that no surrogate can be traced."""
    return spark.conf.get("spark.retailMarts.surrogateKey", None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, surrogate_key(spark))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit keeps of the whole corpus."""
    lengths = token_counts.token_lengths(_read(spark, folder, "documents").select("text"), byte_pairs.read_ranks())
    return token_counts.context_totals(token_counts.length_histogram(lengths))


def collocation_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words stick together most."""
    found = collocations.mine_collocations(_read(spark, folder, "documents").select("lang", "text"))
    return collocations.top_collocations(found)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its letters; one in three documents is held out of learning."""
    documents = _read(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    profiles = language_profiles.learn_profiles(documents.where(~held_out))
    return language_profiles.identify_language(documents.select("doc_id", held_out, "text"), profiles)


def token_alignment_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    found = token_alignment.align_tokens(documents, token_alignment.Tokenizers.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
