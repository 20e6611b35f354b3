"""Report queries over the gold marts: KPI tiles, rankings and chart datasets.

Each report reads one or two marts, which are small aggregates, and at most
aggregates, sorts and limits them. A sort with a limit plans as a per-task
top-k followed by a merge, so no report gathers a mart into one place.
Money is summed as exact decimals, whether the mart holds decimals or the
published doubles (each a whole number of cents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.scalar import income_band, ratio_pct, round_half_up

MONEY = "decimal(38,2)"


def _money(col: str):
    return F.col(col).cast(MONEY)


def _limit(df: DataFrame, k: int | None) -> DataFrame:
    return df if k is None else df.limit(k)


def executive_kpis(monthly: DataFrame) -> DataFrame:
    """Headline totals summed over months.

    ``total_orders`` sums the monthly distinct order counts, so an order with
    lines in two months counts twice.
    """
    return monthly.agg(
        F.sum(_money("revenue")).cast("double").alias("total_revenue"),
        F.sum("order_count").cast("long").alias("total_orders"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.sum(_money("gross_profit")).cast("double").alias("total_gross_profit"),
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Revenue and profit per month, oldest first."""
    return monthly.select(
        "order_month_start",
        _money("revenue").cast("double").alias("revenue"),
        _money("gross_profit").cast("double").alias("gross_profit"),
        "order_count",
        "active_customers",
        "gross_margin_pct",
    ).orderBy("order_month_start")


def category_revenue(categories: DataFrame) -> DataFrame:
    """Category performance by revenue, highest first."""
    return categories.orderBy(F.col("revenue").desc_nulls_last(), F.col("category_name").asc_nulls_last())


def territory_ranking(territories: DataFrame, k: int | None = 10) -> DataFrame:
    """The top ``k`` territories by revenue rank (all when ``k`` is None)."""
    ordered = territories.select(
        "territory_id",
        "region",
        "country",
        "continent",
        "revenue",
        "units_sold",
        "order_count",
        "return_rate",
        "revenue_rank",
    ).orderBy(F.col("revenue_rank").asc_nulls_last(), F.col("territory_id").asc_nulls_last())
    return _limit(ordered, k)


def top_products_by_profit(products: DataFrame, k: int | None = 20) -> DataFrame:
    """The ``k`` most profitable products."""
    ordered = products.select(
        "product_id", "product_name", "category_name", "subcategory_name", "revenue", "gross_profit", "gross_margin_pct"
    ).orderBy(F.col("gross_profit").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    return _limit(ordered, k)


def product_detail(products: DataFrame, k: int | None = 100) -> DataFrame:
    """Product drill-down by profit rank."""
    ordered = products.select(
        "product_id",
        "product_name",
        "category_name",
        "subcategory_name",
        "units_sold",
        "order_count",
        "revenue",
        "gross_profit",
        "gross_margin_pct",
        "profit_rank",
    ).orderBy(F.col("profit_rank").asc_nulls_last(), F.col("product_id").asc_nulls_last())
    return _limit(ordered, k)


def segment_value(segments: DataFrame) -> DataFrame:
    """Customer segments by revenue, highest first."""
    return segments.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


def top_customers(customers: DataFrame, k: int | None = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value."""
    ordered = customers.select(
        "customer_id",
        "full_name",
        "customer_segment",
        "order_count",
        "units_purchased",
        "lifetime_value",
        "last_order_date",
        "occupation",
    ).orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    return _limit(ordered, k)


def return_hotspots(returns: DataFrame, k: int | None = 20) -> DataFrame:
    """The ``k`` products with the highest return rate."""
    ordered = returns.select(
        "product_id",
        "product_name",
        "category_name",
        "subcategory_name",
        "sold_units",
        "returned_units",
        "return_rate_pct",
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    return _limit(ordered, k)


def return_rate_ranking(categories: DataFrame) -> DataFrame:
    """Category and subcategory return rates, highest first."""
    return categories.orderBy(
        F.col("return_rate_pct").desc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
        F.col("subcategory_name").asc_nulls_last(),
    )


def product_return_detail(returns: DataFrame, k: int | None = 30) -> DataFrame:
    """Returns of the ``k`` best-selling products."""
    ordered = returns.select("product_id", "product_name", "sold_units", "returned_units", "return_rate_pct").orderBy(
        F.col("sold_units").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return _limit(ordered, k)


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Customers per segment, total customer revenue and the (unrounded) mean value."""
    seg = F.col("customer_segment")
    return customers.agg(
        F.count(F.lit(1)).cast("long").alias("total_customers"),
        F.count_if(seg == "High Value").cast("long").alias("high_value_customers"),
        F.count_if(seg == "Repeat").cast("long").alias("repeat_customers"),
        F.count_if(seg == "Standard").cast("long").alias("standard_customers"),
        F.sum(_money("lifetime_value")).cast("double").alias("customer_revenue"),
        (F.sum(_money("lifetime_value")).cast("double") / F.count("lifetime_value")).alias("average_customer_value"),
    )


def product_kpis(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products sold, catalogue size, product revenue and profit, mean margin.

    ``total_products`` counts products sold; ``catalog_products`` counts the
    distinct products in the catalogue. The mean margin is unweighted.
    """
    sold = products.agg(
        F.count(F.lit(1)).cast("long").alias("total_products"),
        F.sum(_money("revenue")).alias("product_revenue"),
        F.sum(_money("gross_profit")).alias("product_gross_profit"),
        F.avg("gross_margin_pct").alias("average_product_margin"),
    )
    cat = catalog.agg(F.countDistinct("product_id").cast("long").alias("catalog_products"))
    both = sold.unionByName(cat, allowMissingColumns=True)
    return both.agg(
        F.max("total_products").alias("total_products"),
        F.max("catalog_products").alias("catalog_products"),
        F.max("product_revenue").cast("double").alias("product_revenue"),
        F.max("product_gross_profit").cast("double").alias("product_gross_profit"),
        F.max("average_product_margin").cast("double").alias("average_product_margin"),
    )


def orders_by_category(categories: DataFrame) -> DataFrame:
    """Units sold per category, labelled total orders on the dashboard."""
    return categories.select("category_name", F.col("units_sold").cast("long").alias("total_orders")).orderBy(
        F.col("total_orders").desc_nulls_last(), F.col("category_name").asc_nulls_last()
    )


def orders_by_subcategory(products: DataFrame, k: int | None = 20) -> DataFrame:
    """Units and revenue per subcategory name (equal names merge across categories)."""
    g = products.groupBy("subcategory_name").agg(
        F.sum("units_sold").cast("long").alias("total_orders"),
        round_half_up(F.sum(_money("revenue")), 2).cast("double").alias("revenue"),
    )
    ordered = g.orderBy(F.col("total_orders").desc_nulls_last(), F.col("subcategory_name").asc_nulls_last())
    return _limit(ordered, k)


def _orders_by_label(customers: DataFrame, label: str, out: str | None = None) -> DataFrame:
    out = out or label
    g = customers.groupBy(F.coalesce(F.col(label), F.lit("Unknown")).alias(out)).agg(
        F.sum("order_count").cast("long").alias("total_orders")
    )
    return g.orderBy(F.col("total_orders").desc_nulls_last(), F.col(out).asc_nulls_last())


def orders_by_gender(customers: DataFrame) -> DataFrame:
    """Orders per customer gender; NULL becomes ``Unknown``, other values as given."""
    return _orders_by_label(customers, "gender")


def orders_by_occupation(customers: DataFrame) -> DataFrame:
    """Orders per customer occupation; NULL becomes ``Unknown``."""
    return _orders_by_label(customers, "occupation")


def orders_by_income_band(customers: DataFrame, closed: str = "left") -> DataFrame:
    """Orders per income band (see :func:`retail_marts.functions.income_band`).

    With ``closed='right'`` customers without an income are left out.
    """
    banded = customers.select(income_band("annual_income", closed).alias("income_band"), "order_count")
    if closed == "right":
        banded = banded.where(F.col("income_band").isNotNull())
    g = banded.groupBy("income_band").agg(F.sum("order_count").cast("long").alias("total_orders"))
    return g.orderBy(F.col("total_orders").desc_nulls_last(), F.col("income_band").asc_nulls_last())


def headline_ratios(monthly: DataFrame, returns_by_product: DataFrame) -> DataFrame:
    """Overall average order value and return rate, as ratios of totals."""
    a = monthly.agg(F.sum(_money("revenue")).alias("_rev"), F.sum("order_count").alias("_orders"))
    b = returns_by_product.agg(F.sum("returned_units").alias("_ret"), F.sum("sold_units").alias("_sold"))
    totals = ("_rev", "_orders", "_ret", "_sold")
    both = a.unionByName(b, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in totals])
    return both.select(
        ratio_pct("_rev", "_orders", scale=1).alias("average_order_value"),
        ratio_pct("_ret", "_sold").alias("return_rate_pct"),
    )
