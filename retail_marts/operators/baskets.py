"""Which products sell together, and what to suggest to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its ``lift`` over chance.

    A product counts once per order. ``lift`` compares the orders that hold both
    with what independent purchases would give, over all orders with a product.
    Orders with the same products are counted first and paired once.
    """
    bought = sales.where(F.col("product_id").isNotNull() & F.col("order_number").isNotNull())
    baskets = bought.groupBy("order_number").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("orders"))
    totals = baskets.agg(F.sum("orders")).first()[0] or 0
    single = baskets.select(F.explode("basket").alias("product_id"), "orders").groupBy("product_id").agg(F.sum("orders").alias("orders"))

    first = baskets.where(F.size("basket") > 1).select("basket", "orders", F.posexplode("basket").alias("place", "product_id_a"))
    pairs = first.select("product_id_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("product_id_b"), "orders")
    pairs = pairs.groupBy("product_id_a", "product_id_b").agg(F.sum("orders").alias("orders_together"))
    for side in "ab":
        own = single.select(F.col("product_id").alias(f"product_id_{side}"), F.col("orders").alias(f"orders_{side}"))
        names = products.select(F.col("product_id").alias(f"product_id_{side}"), F.col("product_name").alias(f"product_name_{side}"))
        pairs = pairs.join(own, f"product_id_{side}").join(names, f"product_id_{side}", "left")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_id_a",
        "product_id_b",
        "product_name_a",
        "product_name_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * totals / expected).alias("lift"),
    )


def product_recommendations(sales: DataFrame, products: DataFrame, as_of, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products of the catalogue most likely to be bought first.

    Products are ranked by how many customers bought them before ``as_of`` (ties:
    smaller id), and each customer gets the first ones they have not bought yet.
    A customer who bought n products needs at most the first n + k, so no
    customer is compared with the whole catalogue.
    """
    before = sales.where((F.col("order_date") < F.lit(as_of)) & F.col("customer_id").isNotNull())
    bought = before.select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # One row per product of the catalogue: ordered in one task.
    order = Window.orderBy(F.coalesce("buyers", F.lit(0)).desc(), "product_id")
    catalogue = products.select("product_id").where("product_id IS NOT NULL").distinct()
    ranked = catalogue.join(buyers, "product_id", "left").select("product_id", F.row_number().over(order).alias("place"))
    size = F.lit(ranked.count())

    own = bought.join(ranked, "product_id", "left").groupBy("customer_id").agg(F.collect_set("place").alias("places"))
    reach = F.least(size, F.size("places") + k)
    free = F.slice(F.array_except(F.when(reach > 0, F.sequence(F.lit(1), reach)).otherwise(F.array().cast("array<int>")), "places"), 1, k)
    suggested = own.select("customer_id", F.posexplode(free).alias("rank", "place"))
    return suggested.join(ranked, "place").select("customer_id", (F.col("rank") + 1).alias("rank"), "product_id")
