"""Profiling, reconciliation and percentile queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from retail_marts.operators import marts as M
from retail_marts.operators.ranking import approx_percentile, interpolated_percentile, nearest_rank_percentile
from retail_marts.operators.relational import materialize
from retail_marts.plans.context import Layers, read_raw
from retail_marts.plans.sql_common import over


def order_grain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct line keys, orders and the most lines in one order of raw sales."""
    return M.order_grain_profile(Layers(spark, folder).raw("sales_raw"))


def raw_email_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customers delivered with an email address that has no ``@``, before masking hides the fault."""
    customers = read_raw(spark, folder, "customers_raw")
    failing = customers.where(~F.contains("EmailAddress", F.lit("@")))
    return failing.groupBy(F.col("CustomerKey").alias("customer_id")).agg(F.count(F.lit(1)).alias("failing_rows"))


def duplicate_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales line keys held by more than one row."""
    return M.duplicate_line_keys(Layers(spark, folder).raw("sales_raw"))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product, customer and territory keys without a dimension row."""
    layers = Layers(spark, folder)
    return M.sales_orphan_keys(
        layers.sales_clean, layers.product_dimension, layers.customers_clean, layers.territories_clean
    )


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Silver line revenue against the monthly mart's total."""
    layers = Layers(spark, folder, reuse=("sales_clean",))
    return M.reconcile_revenue(layers.sales_clean, layers.products_clean, layers.sales_by_month)


def high_value_cutoff(spark: SparkSession, folder: str, p: float = 0.75) -> DataFrame:
    """Approximate p-percentile of lifetime value, from a mergeable sketch."""
    layers = Layers(spark, folder)
    return approx_percentile(_lifetime_values(layers), "lifetime_value", p)


def high_value_cutoff_exact(spark: SparkSession, folder: str, p: float = 0.75) -> DataFrame:
    """Exact nearest-rank p-percentile of lifetime value and the customers at or above it.

    This is the cutoff the customer value mart uses for its High Value segment.
    """
    layers = Layers(spark, folder)
    values = materialize(_lifetime_values(layers))
    cutoff, n = nearest_rank_percentile(values, "lifetime_value", p)
    count = 0 if cutoff is None else values.where(F.col("lifetime_value") >= cutoff).count()
    schema = StructType(
        [
            StructField("cutoff", DoubleType()),
            StructField("customers", LongType()),
            StructField("high_value_customers", LongType()),
        ]
    )
    return spark.createDataFrame([(None if cutoff is None else float(cutoff), n, count)], schema)


def high_value_cutoff_interpolated(spark: SparkSession, folder: str, p: float = 0.75) -> DataFrame:
    """Interpolated p-percentile of lifetime value and the customers at or above it."""
    layers = Layers(spark, folder)
    values = materialize(_lifetime_values(layers))
    cutoff, n = interpolated_percentile(values, "lifetime_value", p)
    count = 0 if cutoff is None else values.where(F.col("lifetime_value") >= cutoff).count()
    schema = StructType([StructField("cutoff", DoubleType()), StructField("high_value_customers", LongType())])
    return spark.createDataFrame([(cutoff, count)], schema)


def _lifetime_values(layers: Layers) -> DataFrame:
    """Per-customer lifetime value, without the segment and rank that need a cutoff."""
    from retail_marts.functions.scalar import round_half_up

    return layers.lines.groupBy("customer_id").agg(
        round_half_up(F.sum("revenue").cast(M.MONEY), 2).cast(M.MONEY).alias("lifetime_value")
    )


def order_recency(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Age in days of every clean order as of a date."""
    return M.order_recency(Layers(spark, folder).sales_clean, as_of)


# Expected-result SQL over the raw tables, one statement per query, for tests.

ORDER_GRAIN_PROFILE_SQL = """
WITH per_key AS (SELECT OrderNumber, OrderLineItem, count(*) AS n FROM sales_raw GROUP BY OrderNumber, OrderLineItem),
per_order AS (SELECT OrderNumber, count(*) AS lines FROM per_key GROUP BY OrderNumber)
SELECT (SELECT count(*) FROM sales_raw) AS row_count, (SELECT count(*) FROM per_key) AS line_keys,
       (SELECT count(*) FROM per_order) AS order_count, (SELECT max(lines) FROM per_order) AS max_lines_per_order"""

DUPLICATE_LINE_KEYS_SQL = """
SELECT OrderNumber AS order_number, OrderLineItem AS order_line_item, count(*) AS row_count,
       count(DISTINCT _source_file) AS file_count
FROM sales_raw GROUP BY OrderNumber, OrderLineItem HAVING count(*) > 1"""

ORPHAN_KEYS_SQL = (
    over("sales_clean", "product_dimension", "customers_clean", "territories_clean")
    + """SELECT DISTINCT 'product' AS relation, product_id AS key_value FROM sales_clean
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_dimension WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'customer', customer_id FROM sales_clean
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers_clean WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'territory', territory_id FROM sales_clean
  WHERE territory_id IS NULL
     OR territory_id NOT IN (SELECT territory_id FROM territories_clean WHERE territory_id IS NOT NULL)"""
)

RECONCILE_REVENUE_SQL = (
    over("sales_clean", "products_clean", "sales_by_month")
    + """, t AS (
  SELECT coalesce((SELECT sum(s.order_quantity * p.price_d) FROM sales_clean s JOIN products_clean p
                   ON s.product_id = p.product_id), 0) AS silver,
         coalesce((SELECT sum(revenue_d) FROM sales_by_month), 0) AS gold)
SELECT CAST(silver AS DOUBLE) AS silver_revenue, CAST(gold AS DOUBLE) AS gold_revenue,
       CAST(abs(silver - gold) AS DOUBLE) AS difference,
       CASE WHEN abs(silver - gold) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status FROM t"""
)

HIGH_VALUE_CUTOFF_INTERPOLATED_SQL = (
    over("customer_value")
    + """SELECT CAST(quantile_cont(lifetime_value, 0.75) AS DOUBLE) AS cutoff,
       (SELECT count(*) FROM customer_value WHERE lifetime_value >= (SELECT quantile_cont(lifetime_value, 0.75)
                                                                     FROM customer_value)) AS high_value_customers
FROM customer_value"""
)

HIGH_VALUE_CUTOFF_EXACT_SQL = (
    over("customer_value")
    + """SELECT CAST((SELECT cutoff FROM cv_cutoff) AS DOUBLE) AS cutoff,
       (SELECT count(lifetime_value) FROM customer_value) AS customers,
       (SELECT count(*) FROM customer_value
        WHERE lifetime_value_d >= (SELECT cutoff FROM cv_cutoff)) AS high_value_customers"""
)

ORDER_RECENCY_SQL = (
    over("sales_clean")
    + """SELECT order_number, max(order_date) AS order_date,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS days_since_order
FROM sales_clean GROUP BY order_number"""
)
