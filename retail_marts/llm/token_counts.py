"""Token counts for every context limit from an exact histogram of document lengths.

Documents are encoded once and aggregated by their number of tokens. Sums over
the histogram, one row per distinct length, then answer any question about
totals, quantiles and truncation without reading the documents again.
"""

from __future__ import annotations

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.byte_pairs import SPLIT_PATTERN
from retail_marts.llm.rows import map_documents


def token_lengths(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens``, the length of the whole encoded text; a null text has none."""
    held: list[tiktoken.Encoding] = []

    def measure(value: bytes) -> tuple[int]:
        if not held:  # once per task
            held.append(tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return (len(held[0].encode_ordinary(value.decode("utf-8", "replace"))),)

    return map_documents(documents, text, measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and ``n_documents`` for each length that occurs; repeated rows count each."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every length that occurs, as running and suffix sums.

    Columns: ``context_limit``; ``n_documents`` of that very length;
    ``documents_within`` and ``tokens_within`` of documents that fit whole;
    ``documents_cut``, those longer; ``truncated_tokens``, the total when longer
    documents are cut to the limit; ``total_tokens`` of the corpus; and
    ``quantile``, the share of documents that fit. Between two lengths that
    occur, the truncated total grows by ``documents_cut`` for each token. An
    empty histogram gives no rows.
    """
    tokens = F.col("n_tokens") * F.col("n_documents")
    upward = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    sums = histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "n_documents",
        F.sum("n_documents").over(upward).alias("documents_within"),
        F.sum(tokens).over(upward).alias("tokens_within"),
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("documents_cut"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_tokens_beyond"),
    )
    return sums.select(
        "context_limit",
        "n_documents",
        "documents_within",
        "tokens_within",
        "documents_cut",
        (F.col("tokens_within") + F.col("context_limit") * F.col("documents_cut")).alias("truncated_tokens"),
        (F.col("tokens_within") + F.col("_tokens_beyond")).alias("total_tokens"),
        (F.col("documents_within") / (F.col("documents_within") + F.col("documents_cut"))).alias("quantile"),
    )
