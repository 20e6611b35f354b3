"""Questions that buyers, planners and marketing ask of the clean sales, over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators import alerts, baskets, classes, forecasts, history, links, stock
from retail_marts.operators import quality as Q
from retail_marts.plans.context import Layers, publish, work_store
from retail_marts.plans.sql_common import over, strict_date


def dropped_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered sales row that is not in the clean fact, with the reason, in a quarantine table."""
    layers = Layers(spark, folder)
    raw = layers.raw("sales_raw")
    dropped = publish(work_store(spark, "dropped_sales_rows"), history.dropped_sales_rows(raw), "silver", "sales_dropped", stage=False)
    missing = raw.count() - dropped.count() - layers.sales_clean.count()
    difference = spark.range(1).select(F.lit(float(missing)).alias("difference"))
    Q.require([Q.check_reconciles(difference, "sales_rows_add_up")])
    return dropped


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, units and orders as they stood after each landing of sales files."""
    layers = Layers(spark, folder)
    return history.revenue_restatements(layers.raw("sales_raw"), layers.products_clean)


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customer accounts that share an email address or phone number."""
    layers = Layers(spark, folder)
    return links.linked_customers(layers.raw("customers_raw"), layers.raw("customer_phones_raw"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance."""
    layers = Layers(spark, folder)
    return baskets.products_bought_together(layers.sales_clean, layers.products_clean)


def stock_holding(spark: SparkSession, folder: str) -> DataFrame:
    """How long each product's units lay in stock, and the money they tied up."""
    layers = Layers(spark, folder)
    return stock.stock_holding(layers.sales_clean, layers.products_clean)


def product_recommendations(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Ten products for each customer; by default as of the day after the last order."""
    layers = Layers(spark, folder, reuse=("sales_clean",))
    as_of = as_of or layers.sales_clean.agg(F.date_add(F.max("order_date"), 1)).first()[0]
    return baskets.product_recommendations(layers.sales_clean, layers.products_clean, as_of)


def demand_forecast(spark: SparkSession, folder: str, first_month: dt.date | None = None) -> DataFrame:
    """Units of each product in the next three months; by default after the last month with a sale."""
    layers = Layers(spark, folder, reuse=("sales_clean",))
    return forecasts.demand_forecast(layers.sales_clean, first_month or forecasts.next_month(layers.sales_clean))


def reorder_probability(spark: SparkSession, folder: str, first_month: dt.date | None = None) -> DataFrame:
    """How likely each customer is to order in the next three months."""
    layers = Layers(spark, folder, reuse=("sales_clean",))
    return forecasts.reorder_probability(layers.sales_clean, first_month or forecasts.next_month(layers.sales_clean))


def product_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold in classes A, B and C by their place in the revenue."""
    layers = Layers(spark, folder)
    return classes.product_revenue_classes(layers.lines, layers.product_dimension)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and value scores of each customer, and their group."""
    return classes.customer_rfm_scores(Layers(spark, folder).lines)


def rising_returns(spark: SparkSession, folder: str, first: dt.date | None = None, months: int = 6) -> DataFrame:
    """Products returned more often than before, beyond chance, in the ``months`` from ``first`` on.

    By default these are the last months with sales.
    """
    layers = Layers(spark, folder, reuse=("sales_clean",))
    start = F.lit(first) if first else F.add_months(F.max("order_month_start"), 1 - months)
    first, until = layers.sales_clean.agg(start, F.add_months(start, months)).first()
    return alerts.rising_returns(layers.sales_clean, layers.returns_clean, layers.products_clean, first, until)


# Expected-result SQL over the raw tables, one statement per query, for tests.

DROPPED_SALES_ROWS_SQL = f"""
WITH ranked AS (
  SELECT *, {strict_date('OrderDate')} AS od, row_number() OVER w AS rn, first_value(ProductKey) OVER w AS c_product,
         first_value(OrderDate) OVER w AS c_date, first_value(StockDate) OVER w AS c_stock,
         first_value(CustomerKey) OVER w AS c_customer, first_value(TerritoryKey) OVER w AS c_territory,
         first_value(OrderQuantity) OVER w AS c_quantity
  FROM sales_raw
  WINDOW w AS (PARTITION BY OrderNumber, OrderLineItem
               ORDER BY _ingestion_timestamp DESC NULLS LAST, {strict_date('StockDate')} DESC NULLS LAST, ProductKey NULLS LAST,
                        OrderQuantity NULLS LAST, CustomerKey NULLS LAST, TerritoryKey NULLS LAST, OrderDate NULLS LAST,
                        StockDate NULLS LAST, _source_file NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
reasons AS (
  SELECT *, CASE WHEN rn = 1 AND od IS NULL THEN 'order_date'
                 WHEN rn = 1 AND coalesce(OrderQuantity < 1, true) THEN 'quantity'
                 WHEN rn = 1 THEN NULL
                 WHEN (OrderDate, StockDate, ProductKey, CustomerKey, TerritoryKey, OrderQuantity)
                      IS NOT DISTINCT FROM (c_date, c_stock, c_product, c_customer, c_territory, c_quantity) THEN 'repeat'
                 ELSE 'superseded' END AS reason
  FROM ranked)
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity,
       _source_file, _ingestion_timestamp, reason
FROM reasons WHERE reason IS NOT NULL"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH landings AS (SELECT DISTINCT _ingestion_timestamp AS landed_at FROM sales_raw),
{over('products_clean').strip().removeprefix('WITH ')},
ranked AS (
  SELECT l.landed_at, s.*, {strict_date('OrderDate')} AS order_date, row_number() OVER (
      PARTITION BY l.landed_at, OrderNumber, OrderLineItem
      ORDER BY _ingestion_timestamp DESC, {strict_date('StockDate')} DESC NULLS LAST, ProductKey NULLS LAST,
               OrderQuantity NULLS LAST, CustomerKey NULLS LAST, TerritoryKey NULLS LAST, OrderDate NULLS LAST) AS rn
  FROM landings l JOIN sales_raw s ON s._ingestion_timestamp <= l.landed_at)
SELECT landed_at, CAST(date_trunc('month', order_date) AS DATE) AS order_month_start,
       CAST(sum(OrderQuantity * price_d) AS DOUBLE) AS revenue, CAST(sum(OrderQuantity) AS BIGINT) AS units_sold,
       count(DISTINCT OrderNumber) AS order_count
FROM ranked LEFT JOIN products_clean ON ProductKey = product_id
WHERE rn = 1 AND order_date IS NOT NULL AND OrderQuantity >= 1
GROUP BY ALL"""

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT CustomerKey AS c, 'e' || lower(trim(EmailAddress, ' ')) AS k FROM customers_raw WHERE contains(EmailAddress, '@')
  UNION
  SELECT CustomerKey, 'p' || left(regexp_replace(Phone, '[^0-9]', '', 'g'), 10) FROM customer_phones_raw
  WHERE length(regexp_replace(Phone, '[^0-9]', '', 'g')) >= 10 AND CustomerKey IN (SELECT CustomerKey FROM customers_raw)),
links AS (SELECT DISTINCT a.c AS a, b.c AS b FROM contacts a JOIN contacts b USING (k)),
reached AS (
  SELECT DISTINCT CustomerKey AS customer_id, CustomerKey AS other FROM customers_raw
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY customer_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    over("sales_clean", "products_clean")
    + """, basket AS (SELECT DISTINCT order_number, product_id FROM sales_clean WHERE product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, any_value(pa.product_name) AS product_name_a,
       any_value(pb.product_name) AS product_name_b, count(*) AS orders_together, any_value(sa.orders) AS orders_a,
       any_value(sb.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_number) FROM basket) AS DOUBLE)
         / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM basket a JOIN basket b ON a.order_number = b.order_number AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
LEFT JOIN products_clean pa ON pa.product_id = a.product_id LEFT JOIN products_clean pb ON pb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
)

STOCK_HOLDING_SQL = (
    over("sales_clean", "products_clean")
    + """, units AS (
  SELECT product_id, CASE WHEN stock_date <= order_date THEN order_date - stock_date END AS days
  FROM (SELECT *, unnest(range(order_quantity)) FROM sales_clean WHERE product_id IS NOT NULL)),
held AS (SELECT product_id, count(*) AS units_sold, count(days) AS dated_units,
                CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days, avg(days) AS average_days, sum(days) AS unit_days
         FROM units GROUP BY product_id)
SELECT product_id, product_name, units_sold, dated_units, median_days, average_days,
       CAST(unit_days * cost_d AS DOUBLE) AS cost_days
FROM held LEFT JOIN products_clean USING (product_id)"""
)

PRODUCT_REVENUE_CLASSES_SQL = (
    over("lines", "product_dimension")
    + """, totals AS (SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS units_sold, sum(revenue) AS revenue
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
placed AS (
  SELECT *, CASE WHEN revenue > 0 THEN
      CAST((SELECT coalesce(sum(o.revenue), 0) FROM totals o WHERE o.revenue > t.revenue) AS DOUBLE)
      / CAST((SELECT sum(revenue) FROM totals WHERE revenue > 0) AS DOUBLE) END AS share_ahead
  FROM totals t)
SELECT product_id, product_name, category_name, units_sold, CAST(revenue AS DOUBLE) AS revenue, share_ahead,
       CASE WHEN share_ahead < 0.8 THEN 'A' WHEN share_ahead < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM placed LEFT JOIN product_dimension USING (product_id)"""
)

CUSTOMER_RFM_SCORES_SQL = (
    over("lines")
    + """, totals AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_number) AS order_count, sum(revenue) AS value
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
reached AS (
  SELECT *, count(*) OVER (ORDER BY last_order_date) AS r, count(*) OVER (ORDER BY order_count) AS f,
         count(value) OVER (ORDER BY value NULLS FIRST) AS v, count(*) OVER () AS n, count(value) OVER () AS valued
  FROM totals),
scored AS (
  SELECT *, CAST((5 * r + n - 1) // n AS INTEGER) AS recency_score, CAST((5 * f + n - 1) // n AS INTEGER) AS frequency_score,
         CASE WHEN value IS NULL THEN 1 ELSE CAST((5 * v + valued - 1) // valued AS INTEGER) END AS value_score
  FROM reached)
SELECT customer_id, last_order_date, order_count, CAST(value AS DOUBLE) AS lifetime_value, recency_score, frequency_score,
       value_score,
       CASE WHEN least(recency_score, frequency_score, value_score) >= 4 THEN 'champion'
            WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'loyal'
            WHEN recency_score >= 4 THEN 'new'
            WHEN recency_score <= 2 AND greatest(frequency_score, value_score) >= 4 THEN 'at_risk'
            WHEN recency_score = 1 THEN 'lost' ELSE 'occasional' END AS customer_group
FROM scored"""
)

RISING_RETURNS_SQL = (
    over("sales_clean", "returns_clean", "products_clean")
    + """, period AS (
  SELECT max(order_month_start) - INTERVAL 5 MONTH AS first, max(order_month_start) + INTERVAL 1 MONTH AS until FROM sales_clean),
units AS (
  SELECT product_id, order_date >= first AS recent, order_quantity AS sold, 0 AS returned FROM sales_clean, period WHERE order_date < until
  UNION ALL
  SELECT product_id, return_date >= first, 0, return_quantity FROM returns_clean, period WHERE return_date < until),
totals AS (
  SELECT product_id, CAST(coalesce(sum(sold) FILTER (recent), 0) AS BIGINT) AS recent_sold,
         CAST(coalesce(sum(returned) FILTER (recent), 0) AS BIGINT) AS recent_returned,
         CAST(coalesce(sum(sold) FILTER (NOT recent), 0) AS BIGINT) AS earlier_sold,
         CAST(coalesce(sum(returned) FILTER (NOT recent), 0) AS BIGINT) AS earlier_returned
  FROM units WHERE product_id IS NOT NULL GROUP BY product_id),
compared AS (
  SELECT *, recent_sold / (recent_sold + earlier_sold) AS share, recent_returned + earlier_returned AS n
  FROM totals WHERE recent_sold > 0 AND earlier_sold > 0 AND recent_returned >= 5)
SELECT product_id, product_name, recent_sold, recent_returned, earlier_sold, earlier_returned,
       (recent_returned - n * share) / sqrt(n * share * (1 - share)) AS z_score
FROM compared LEFT JOIN products_clean USING (product_id)
WHERE (recent_returned - n * share) / sqrt(n * share * (1 - share)) >= 3"""
)
