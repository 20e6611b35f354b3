"""Classes of products and customers by their place in the whole business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.marts import MONEY
from retail_marts.operators.ranking import ordered_values, value_counts, values_at
from retail_marts.operators.relational import enrich, materialize

#: Scores run from 1 to this number, with about as many customers in each.
SCORES = 5


def product_revenue_classes(lines: DataFrame, dimension: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Class A, B or C of each product sold by where it stands in the revenue, for stock and shelf decisions.

    Products in order of revenue, highest first, are of class A until those ahead
    bring in ``a_share`` of all revenue, of class B until ``b_share``, then C.
    ``share_ahead`` is what the products with more revenue bring in together, so
    products of equal revenue share a class. A product without known revenue, or
    with none, has no share and is of class C.
    """
    totals = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("order_quantity").alias("units_sold"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    totals = materialize(totals)
    # The order is over distinct revenues, each with the money that all its products bring in.
    sums = totals.where(F.col("revenue") > 0).groupBy(F.col("revenue").alias("_v")).agg(F.sum("revenue").cast(MONEY).alias("_n"))
    ordered, _, _ = ordered_values(sums)
    total = F.lit(sums.agg(F.sum("_n")).first()[0]).cast(MONEY)
    ahead = (total - F.col("_cum")).cast("double") / total.cast("double")
    placed = totals.join(ordered.select(F.col("_v").alias("revenue"), ahead.alias("share_ahead")), "revenue", "left")
    share = F.col("share_ahead")
    return enrich(placed, dimension, "product_id", ["product_name", "category_name"]).select(
        "product_id",
        "product_name",
        "category_name",
        "units_sold",
        F.col("revenue").cast("double").alias("revenue"),
        "share_ahead",
        F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C").alias("revenue_class"),
    )


def _score(customers: DataFrame, column: str) -> Column:
    """Score 1 to 5: the fifth of all customers that a value, with those equal to it, reaches into.

    Four values taken from the data divide the scores, so no row has to move.
    """
    ordered, _, n = ordered_values(value_counts(customers, column))
    lowest = values_at(ordered, [n * k // SCORES + 1 for k in range(1, SCORES)]) if n else []
    reached = [F.when(F.col(column) >= F.lit(value), 1).otherwise(0) for value in lowest]
    return sum(reached, F.lit(1)).alias(f"{column}_score")


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and value scores of each buying customer, and the group they make, for campaigns.

    A score of 5 means among the most recent, most frequent or most valuable
    fifth; equal values score alike, and an unknown value scores 1. The first
    group that fits counts: ``champion`` (all scores 4 or more), ``loyal`` (recency
    and frequency 3 or more), ``new`` (recency 4 or more), ``at_risk`` (recency 2 or
    less, but frequency or value 4 or more), ``lost`` (recency 1), ``occasional``.
    """
    totals = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.unix_date(F.max("order_date")).alias("recency"),
        F.countDistinct("order_number").alias("frequency"),
        F.sum("revenue").cast(MONEY).alias("value"),
    )
    totals = materialize(totals)
    scored = totals.select("*", *[_score(totals, c) for c in ("recency", "frequency", "value")])
    r, f, v = (F.col(f"{c}_score") for c in ("recency", "frequency", "value"))
    group = (
        F.when(F.least(r, f, v) >= 4, "champion")
        .when((r >= 3) & (f >= 3), "loyal")
        .when(r >= 4, "new")
        .when((r <= 2) & (F.greatest(f, v) >= 4), "at_risk")
        .when(r == 1, "lost")
        .otherwise("occasional")
    )
    return scored.select(
        "customer_id",
        F.date_from_unix_date("recency").alias("last_order_date"),
        F.col("frequency").alias("order_count"),
        F.col("value").cast("double").alias("lifetime_value"),
        "recency_score",
        "frequency_score",
        "value_score",
        group.alias("customer_group"),
    )
