"""Report queries over a folder of raw tables, computed through the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators import growth
from retail_marts.operators import marts as M
from retail_marts.operators import reports as R
from retail_marts.plans.context import Layers
from retail_marts.plans.sql_common import over, pct


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.executive_kpis(Layers(spark, folder).sales_by_month)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_trend(Layers(spark, folder).sales_by_month)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_revenue(M.as_output(Layers(spark, folder).category_performance))


def territory_ranking(spark: SparkSession, folder: str, k: int | None = 10) -> DataFrame:
    return R.territory_ranking(M.as_output(Layers(spark, folder).territory_performance), k)


def top_products_by_profit(spark: SparkSession, folder: str, k: int | None = 20) -> DataFrame:
    return R.top_products_by_profit(M.as_output(Layers(spark, folder).product_performance), k)


def product_detail(spark: SparkSession, folder: str, k: int | None = 100) -> DataFrame:
    return R.product_detail(M.as_output(Layers(spark, folder).product_performance), k)


def segment_value(spark: SparkSession, folder: str) -> DataFrame:
    return R.segment_value(M.as_output(Layers(spark, folder).customer_segments))


def top_customers(spark: SparkSession, folder: str, k: int | None = 100) -> DataFrame:
    return R.top_customers(M.as_output(Layers(spark, folder).customer_value), k)


def return_hotspots(spark: SparkSession, folder: str, k: int | None = 20) -> DataFrame:
    return R.return_hotspots(Layers(spark, folder).return_by_product, k)


def return_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return R.return_rate_ranking(Layers(spark, folder).return_by_category)


def product_return_detail(spark: SparkSession, folder: str, k: int | None = 30) -> DataFrame:
    return R.product_return_detail(Layers(spark, folder).return_by_product, k)


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_kpis(Layers(spark, folder).customer_value)


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return R.product_kpis(layers.product_performance, layers.products_clean)


def orders_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.orders_by_category(Layers(spark, folder).category_performance)


def orders_by_subcategory(spark: SparkSession, folder: str, k: int | None = 20) -> DataFrame:
    return R.orders_by_subcategory(Layers(spark, folder).product_performance, k)


def orders_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return R.orders_by_gender(Layers(spark, folder).customer_totals)


def orders_by_income_band(spark: SparkSession, folder: str, closed: str = "left") -> DataFrame:
    return R.orders_by_income_band(Layers(spark, folder).customer_totals, closed)


def orders_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return R.orders_by_occupation(Layers(spark, folder).customer_totals)


def monthly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, units, orders and margin per month and category, oldest month first."""
    layers = Layers(spark, folder)
    trend = M.as_output(M.monthly_category_trend(layers.lines, layers.product_dimension))
    return trend.orderBy("order_month_start", F.col("category_name").asc_nulls_last())


def customer_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers, retention and revenue per first-order cohort and month since."""
    layers = Layers(spark, folder)
    cohorts = M.as_output(M.customer_cohort_activity(layers.lines))
    return cohorts.orderBy("cohort_month", "months_since_first")


def territory_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Sold and returned units and return rate per territory and month."""
    layers = Layers(spark, folder)
    out = M.territory_monthly_returns(layers.lines, layers.returns_clean)
    return out.orderBy(F.col("territory_id").asc_nulls_last(), "month")


def new_and_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customers and revenue, new against returning."""
    return growth.new_and_returning_revenue(Layers(spark, folder).lines).orderBy("order_month_start")


def territory_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per territory beside that of a year earlier."""
    layers = Layers(spark, folder)
    out = growth.territory_yearly_growth(layers.lines, layers.territories_clean)
    return out.orderBy(F.col("territory_id").asc_nulls_last(), "month_start")


def headline_ratios(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, reuse=("sales_clean",))
    return R.headline_ratios(layers.sales_by_month, layers.return_by_product)


# Expected-result SQL over the raw tables, one statement per query, for tests.

EXECUTIVE_KPIS_SQL = (
    over("sales_by_month")
    + """SELECT CAST(sum(revenue_d) AS DOUBLE) AS total_revenue, CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(units_sold) AS BIGINT) AS total_units,
       CAST(sum(CAST(gross_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_gross_profit
FROM sales_by_month"""
)

MONTHLY_TREND_SQL = (
    over("sales_by_month")
    + """SELECT order_month_start, revenue, gross_profit, order_count, active_customers, gross_margin_pct
FROM sales_by_month ORDER BY order_month_start"""
)

CATEGORY_REVENUE_SQL = (
    over("category_performance")
    + "SELECT * FROM category_performance ORDER BY revenue DESC NULLS LAST, category_name ASC NULLS LAST"
)

TERRITORY_RANKING_SQL = (
    over("territory_performance")
    + """SELECT territory_id, region, country, continent, revenue, units_sold, order_count, return_rate, revenue_rank
FROM territory_performance ORDER BY revenue_rank ASC NULLS LAST, territory_id ASC NULLS LAST LIMIT 10"""
)

TOP_PRODUCTS_BY_PROFIT_SQL = (
    over("product_performance")
    + """SELECT product_id, product_name, category_name, subcategory_name, revenue, gross_profit, gross_margin_pct
FROM product_performance ORDER BY gross_profit DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20"""
)

PRODUCT_DETAIL_SQL = (
    over("product_performance")
    + """SELECT product_id, product_name, category_name, subcategory_name, units_sold, order_count, revenue,
       gross_profit, gross_margin_pct, profit_rank
FROM product_performance ORDER BY profit_rank ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 100"""
)

SEGMENT_VALUE_SQL = (
    over("customer_segments")
    + "SELECT * FROM customer_segments ORDER BY revenue DESC NULLS LAST, customer_segment ASC NULLS LAST"
)

TOP_CUSTOMERS_SQL = (
    over("customer_value")
    + """SELECT customer_id, full_name, customer_segment, order_count, units_purchased, lifetime_value,
       last_order_date, occupation
FROM customer_value ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 100"""
)

RETURN_HOTSPOTS_SQL = (
    over("return_by_product")
    + """SELECT product_id, product_name, category_name, subcategory_name, sold_units, returned_units, return_rate_pct
FROM return_by_product ORDER BY return_rate_pct DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20"""
)

RETURN_RATE_RANKING_SQL = (
    over("return_by_category")
    + """SELECT * FROM return_by_category
ORDER BY return_rate_pct DESC NULLS LAST, category_name ASC NULLS LAST, subcategory_name ASC NULLS LAST"""
)

PRODUCT_RETURN_DETAIL_SQL = (
    over("return_by_product")
    + """SELECT product_id, product_name, sold_units, returned_units, return_rate_pct
FROM return_by_product ORDER BY sold_units DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 30"""
)

CUSTOMER_KPIS_SQL = (
    over("customer_value")
    + """SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE customer_segment = 'High Value') AS high_value_customers,
       count(*) FILTER (WHERE customer_segment = 'Repeat') AS repeat_customers,
       count(*) FILTER (WHERE customer_segment = 'Standard') AS standard_customers,
       CAST(sum(lifetime_value_d) AS DOUBLE) AS customer_revenue,
       CAST(sum(lifetime_value_d) AS DOUBLE) / count(lifetime_value_d) AS average_customer_value
FROM customer_value"""
)

PRODUCT_KPIS_SQL = (
    over("product_performance", "products_clean")
    + """SELECT count(*) AS total_products, (SELECT count(DISTINCT product_id) FROM products_clean) AS catalog_products,
       CAST(sum(revenue_d) AS DOUBLE) AS product_revenue, CAST(sum(gross_profit_d) AS DOUBLE) AS product_gross_profit,
       avg(gross_margin_pct) AS average_product_margin
FROM product_performance"""
)

ORDERS_BY_CATEGORY_SQL = (
    over("category_performance")
    + """SELECT category_name, units_sold AS total_orders FROM category_performance
ORDER BY total_orders DESC NULLS LAST, category_name ASC NULLS LAST"""
)

ORDERS_BY_SUBCATEGORY_SQL = (
    over("product_performance")
    + """SELECT subcategory_name, CAST(sum(units_sold) AS BIGINT) AS total_orders, CAST(sum(revenue_d) AS DOUBLE) AS revenue
FROM product_performance GROUP BY subcategory_name
ORDER BY total_orders DESC NULLS LAST, subcategory_name ASC NULLS LAST LIMIT 20"""
)

ORDERS_BY_GENDER_SQL = (
    over("customer_value")
    + """SELECT coalesce(gender, 'Unknown') AS gender, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM customer_value GROUP BY 1 ORDER BY total_orders DESC, gender ASC"""
)

ORDERS_BY_INCOME_BAND_SQL = (
    over("customer_value")
    + """SELECT CASE WHEN annual_income < 50000 THEN 'Low' WHEN annual_income < 100000 THEN 'Average' ELSE 'High' END
         AS income_band, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM customer_value GROUP BY 1 ORDER BY total_orders DESC, income_band ASC"""
)

ORDERS_BY_OCCUPATION_SQL = (
    over("customer_value")
    + """SELECT coalesce(occupation, 'Unknown') AS occupation, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM customer_value GROUP BY 1 ORDER BY total_orders DESC, occupation ASC"""
)

HEADLINE_RATIOS_SQL = (
    over("sales_by_month", "return_by_product")
    + f"""SELECT {pct('(SELECT sum(revenue_d) FROM sales_by_month)', '(SELECT sum(order_count) FROM sales_by_month)', 1)}
         AS average_order_value,
       {pct('(SELECT sum(returned_units) FROM return_by_product)', '(SELECT sum(sold_units) FROM return_by_product)')}
         AS return_rate_pct"""
)

MONTHLY_CATEGORY_TREND_SQL = (
    over("lines", "product_dimension")
    + f"""SELECT order_month_start, category_name, CAST(revenue AS DOUBLE) AS revenue,
       CAST(gross_profit AS DOUBLE) AS gross_profit, units_sold, order_count,
       {pct('gross_profit', 'revenue')} AS gross_margin_pct
FROM (SELECT l.order_month_start, d.category_name, sum(l.revenue) AS revenue, sum(l.gross_profit) AS gross_profit,
             CAST(sum(l.order_quantity) AS BIGINT) AS units_sold, count(DISTINCT l.order_number) AS order_count
      FROM lines l LEFT JOIN product_dimension d ON l.product_id = d.product_id
      GROUP BY l.order_month_start, d.category_name)
ORDER BY order_month_start, category_name NULLS LAST"""
)

CUSTOMER_COHORT_ACTIVITY_SQL = (
    over("lines")
    + f""", per_month AS (
  SELECT customer_id, order_month_start, sum(revenue) AS revenue FROM lines
  WHERE customer_id IS NOT NULL GROUP BY customer_id, order_month_start),
aged AS (
  SELECT *, min(order_month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM per_month),
g AS (
  SELECT cohort_month,
         CAST(datediff('month', cohort_month, order_month_start) AS INTEGER) AS months_since_first,
         count(*) AS active_customers, sum(revenue) AS revenue
  FROM aged GROUP BY 1, 2),
sized AS (
  SELECT *, max(CASE WHEN months_since_first = 0 THEN active_customers END)
              OVER (PARTITION BY cohort_month) AS cohort_customers FROM g)
SELECT cohort_month, months_since_first, cohort_customers, active_customers,
       {pct('active_customers', 'cohort_customers')} AS retention_pct, CAST(revenue AS DOUBLE) AS revenue
FROM sized ORDER BY cohort_month, months_since_first"""
)

TERRITORY_MONTHLY_RETURNS_SQL = (
    over("lines", "returns_clean")
    + f""", sold AS (
  SELECT territory_id, order_month_start AS month, CAST(sum(order_quantity) AS BIGINT) AS units_sold
  FROM lines GROUP BY 1, 2),
ret AS (
  SELECT territory_id, CAST(date_trunc('month', return_date) AS DATE) AS month,
         CAST(sum(return_quantity) AS BIGINT) AS returned_units
  FROM returns_clean GROUP BY 1, 2)
SELECT CASE WHEN s.month IS NOT NULL THEN s.territory_id ELSE r.territory_id END AS territory_id,
       coalesce(s.month, r.month) AS month, coalesce(s.units_sold, 0) AS units_sold,
       coalesce(r.returned_units, 0) AS returned_units,
       {pct('coalesce(r.returned_units, 0)', 's.units_sold')} AS return_rate_pct
FROM sold s FULL OUTER JOIN ret r ON s.territory_id IS NOT DISTINCT FROM r.territory_id AND s.month = r.month
ORDER BY territory_id NULLS LAST, month"""
)

NEW_AND_RETURNING_REVENUE_SQL = (
    over("lines")
    + f""", firsts AS (SELECT customer_id, min(order_month_start) AS first_month FROM lines GROUP BY customer_id),
marked AS (SELECT l.*, order_month_start = first_month AS is_new FROM lines l JOIN firsts USING (customer_id)),
monthly AS (
  SELECT order_month_start, count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
         count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
         sum(revenue) FILTER (is_new) AS n, sum(revenue) FILTER (NOT is_new) AS r
  FROM marked GROUP BY order_month_start)
SELECT order_month_start, new_customers, returning_customers, CAST(n AS DOUBLE) AS new_revenue,
       CAST(r AS DOUBLE) AS returning_revenue,
       {pct('coalesce(r, 0)', '(coalesce(n, 0) + coalesce(r, 0))')} AS returning_revenue_pct
FROM monthly ORDER BY order_month_start"""
)

TERRITORY_YEARLY_GROWTH_SQL = (
    over("lines", "territories_clean")
    + f""", monthly AS (SELECT territory_id, order_month_start AS month, sum(revenue) AS revenue FROM lines GROUP BY ALL),
compared AS (
  SELECT coalesce(now.territory_id, before.territory_id) AS territory_id,
         coalesce(now.month, CAST(before.month + INTERVAL 1 YEAR AS DATE)) AS month_start,
         coalesce(now.revenue, 0) AS revenue, coalesce(before.revenue, 0) AS year_before
  FROM monthly now FULL JOIN monthly before
    ON now.territory_id IS NOT DISTINCT FROM before.territory_id AND now.month = before.month + INTERVAL 1 YEAR)
SELECT territory_id, region, month_start, CAST(revenue AS DOUBLE) AS revenue, CAST(year_before AS DOUBLE) AS revenue_year_before,
       {pct('revenue - year_before', 'year_before')} AS change_pct
FROM compared LEFT JOIN territories_clean USING (territory_id)
WHERE month_start <= (SELECT max(month) FROM monthly)
ORDER BY territory_id NULLS LAST, month_start"""
)
