"""Gold jobs over a folder of raw tables.

Each function takes ``(spark, folder)``, derives the silver inputs lazily,
builds its mart (and the mart derived from it, where the two are published
together), asserts the mart's rules, writes it to a fresh table store below
the checkpoint folder and returns the written mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import marts as M
from retail_marts.plans.context import Layers, publish, work_store
from retail_marts.plans.sql_common import over, pct


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales mart."""
    layers = Layers(spark, folder)
    store = work_store(spark, "sales_by_month")
    return publish(store, M.as_output(layers.sales_by_month), "gold", "sales_by_month", M.sales_by_month_checks)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product mart; also writes the category mart derived from it."""
    layers = Layers(spark, folder)
    store = work_store(spark, "product_performance")
    # The product aggregate is materialised inside the mart, so it is not staged again.
    mart = publish(
        store,
        M.as_output(layers.product_performance),
        "gold",
        "product_performance",
        M.product_performance_checks,
        stage=False,
    )
    category = M.as_output(M.category_performance_exact(mart))
    publish(store, category, "gold", "category_performance", keep_schema=True, stage=False)
    return mart


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Category mart."""
    layers = Layers(spark, folder)
    return M.as_output(layers.category_performance)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lifetime value mart; also writes the segment mart."""
    layers = Layers(spark, folder)
    store = work_store(spark, "customer_value")
    # The customer aggregate is materialised inside the mart, so it is not staged again.
    mart = publish(
        store, M.as_output(layers.customer_value), "gold", "customer_value", M.customer_value_checks, stage=False
    )
    segments = M.as_output(M.customer_segments_exact(mart))
    publish(store, segments, "gold", "customer_segments", keep_schema=True, stage=False)
    return mart


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segment mart."""
    layers = Layers(spark, folder)
    return M.as_output(layers.customer_segments)


def territory_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Territory mart."""
    layers = Layers(spark, folder)
    store = work_store(spark, "territory_performance")
    return publish(store, M.as_output(layers.territory_performance), "gold", "territory_performance", stage=False)


def return_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return mart per product; also writes the category return mart."""
    layers = Layers(spark, folder)
    store = work_store(spark, "return_by_product")
    mart = publish(store, layers.return_by_product, "gold", "return_by_product", M.return_by_product_checks)
    publish(store, M.return_by_category(mart), "gold", "return_by_category", keep_schema=True, stage=False)
    return mart


def return_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return mart per category and subcategory."""
    layers = Layers(spark, folder)
    return layers.return_by_category


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product scorecard of sales performance and returns."""
    layers = Layers(spark, folder)
    return M.as_output(M.product_scorecard(layers.product_performance, layers.returns_clean))


# Expected-result SQL over the raw tables, one statement per query, for tests.

SALES_BY_MONTH_SQL = (
    over("sales_by_month")
    + """SELECT order_year, order_month, order_month_start, revenue, cost, gross_profit, units_sold, order_count,
       active_customers, gross_margin_pct, average_order_value FROM sales_by_month"""
)

PRODUCT_PERFORMANCE_SQL = (
    over("product_performance")
    + """SELECT product_id, product_name, category_name, subcategory_name, units_sold, order_count, revenue, cost,
       gross_profit, gross_margin_pct, profit_rank, revenue_rank FROM product_performance"""
)

CATEGORY_PERFORMANCE_SQL = over("category_performance") + "SELECT * FROM category_performance"

CUSTOMER_VALUE_SQL = (
    over("customer_value")
    + """SELECT customer_id, order_count, units_purchased, lifetime_value, last_order_date, full_name, gender,
       annual_income, occupation, education_level, customer_segment, lifetime_value_rank FROM customer_value"""
)

CUSTOMER_SEGMENTS_SQL = over("customer_segments") + "SELECT * FROM customer_segments"

TERRITORY_PERFORMANCE_SQL = over("territory_performance") + "SELECT * FROM territory_performance"

RETURN_BY_PRODUCT_SQL = over("return_by_product") + "SELECT * FROM return_by_product"

RETURN_BY_CATEGORY_SQL = over("return_by_category") + "SELECT * FROM return_by_category"

PRODUCT_SCORECARD_SQL = (
    over("product_performance", "return_by_product")
    + f"""SELECT p.product_id, p.product_name, p.category_name, p.units_sold, p.order_count AS orders, p.revenue,
       p.gross_profit, coalesce(r.returned_units, 0) AS returned_units,
       {pct('coalesce(r.returned_units, 0)', 'p.units_sold')} AS return_rate_pct, p.gross_margin_pct
FROM product_performance p LEFT JOIN return_by_product r ON p.product_id IS NOT DISTINCT FROM r.product_id"""
)
