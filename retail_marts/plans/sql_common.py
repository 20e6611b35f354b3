"""Expected-result SQL shared by the query tests: the silver tables as DuckDB CTEs.

Each query module composes its expected-result SQL from these fragments. The SQL
restates each table's definition independently of the Spark code, over the
raw tables registered as views under their own names. Money is held as
decimals and ratios are computed on whole cents, so the results are exact.
"""

from __future__ import annotations


def strict_date(x: str) -> str:
    """``M/d/yyyy`` text to DATE, NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
    )


def pct(a: str, b: str, scale: int = 100) -> str:
    """Half-up ``round(a / b * scale, 2)`` on whole cents; NULL when b is 0 or NULL."""
    ac = f"abs(CAST(({a}) * 100 AS HUGEINT))"
    bc = f"abs(CAST(({b}) * 100 AS HUGEINT))"
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 OR ({a}) IS NULL THEN NULL "
        f"ELSE sign(CAST(({a}) AS DOUBLE)) * sign(CAST(({b}) AS DOUBLE)) "
        f"* CAST((({2 * scale * 100} * {ac} + {bc}) // (2 * {bc})) AS DOUBLE) / 100.0 END)"
    )


def money(x: str) -> str:
    """A double price rounded half-up to cents from its shortest decimal text."""
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2))"


def initcap(x: str) -> str:
    """Upper-case letters at the start or after a space, lower-case the rest."""
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def mask_email(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE '***@' || regexp_extract({x}, '(?s)^[^@]*@(.*)$', 1) END"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SALES_CLEAN = f"""
sales_typed AS (
  SELECT OrderNumber AS order_number, OrderLineItem AS order_line_item,
         {strict_date('OrderDate')} AS order_date, {strict_date('StockDate')} AS stock_date,
         ProductKey AS product_id, CustomerKey AS customer_id, TerritoryKey AS territory_id,
         OrderQuantity AS order_quantity, _ingestion_timestamp AS ingested, OrderDate AS order_date_text
  FROM sales_raw),
sales_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_number, order_line_item
      ORDER BY ingested DESC NULLS LAST, stock_date DESC NULLS LAST, product_id ASC NULLS LAST,
               order_quantity ASC NULLS LAST, customer_id ASC NULLS LAST, territory_id ASC NULLS LAST,
               order_date_text ASC NULLS LAST) AS rn
  FROM sales_typed),
sales_clean AS (
  SELECT order_number, order_line_item, order_date, stock_date,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month_start,
         product_id, customer_id, territory_id, order_quantity
  FROM sales_ranked WHERE rn = 1 AND order_date IS NOT NULL AND order_quantity >= 1)"""

PRODUCTS_CLEAN = f"""
products_clean AS (
  SELECT ProductKey AS product_id, ProductSubcategoryKey AS product_subcategory_id, ProductSKU AS product_sku,
         ProductName AS product_name, ModelName AS model_name, ProductDescription AS product_description,
         ProductColor AS product_color, ProductSize AS product_size,
         {money('ProductCost')} AS cost_d, {money('ProductPrice')} AS price_d
  FROM products_raw)"""

PRODUCT_DIMENSION = """
product_dimension AS (
  SELECT s.ProductCategoryKey AS product_category_id, p.product_subcategory_id, p.product_id, p.product_sku,
         p.product_name, p.model_name, p.product_description, p.product_color, p.product_size,
         CAST(p.cost_d AS DOUBLE) AS product_cost, CAST(p.price_d AS DOUBLE) AS product_price,
         s.SubcategoryName AS subcategory_name, c.CategoryName AS category_name
  FROM products_clean p
  LEFT JOIN subcategories_raw s ON p.product_subcategory_id = s.ProductSubcategoryKey
  LEFT JOIN categories_raw c ON s.ProductCategoryKey = c.ProductCategoryKey)"""

LINES = """
lines AS (
  SELECT s.*, s.order_quantity * p.price_d AS revenue, s.order_quantity * p.cost_d AS cost,
         s.order_quantity * p.price_d - s.order_quantity * p.cost_d AS gross_profit
  FROM sales_clean s LEFT JOIN products_clean p ON s.product_id = p.product_id)"""

CUSTOMERS_CLEAN = f"""
customers_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY CustomerKey
      ORDER BY EmailAddress ASC NULLS LAST, Prefix ASC NULLS LAST, FirstName ASC NULLS LAST,
               LastName ASC NULLS LAST, BirthDate ASC NULLS LAST, MaritalStatus ASC NULLS LAST,
               Gender ASC NULLS LAST, AnnualIncome ASC NULLS LAST, TotalChildren ASC NULLS LAST,
               EducationLevel ASC NULLS LAST, Occupation ASC NULLS LAST, HomeOwner ASC NULLS LAST) AS rn
  FROM customers_raw),
customers_clean AS (
  SELECT CustomerKey AS customer_id, {initcap("concat_ws(' ', Prefix, FirstName, LastName)")} AS full_name,
         Prefix AS prefix, FirstName AS first_name, LastName AS last_name, {strict_date('BirthDate')} AS birth_date,
         MaritalStatus AS marital_status, Gender AS gender, {mask_email('EmailAddress')} AS email_address,
         TRY_CAST(NULLIF(regexp_replace(AnnualIncome, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE) AS annual_income,
         TotalChildren AS total_children, EducationLevel AS education_level, Occupation AS occupation,
         HomeOwner AS home_owner
  FROM customers_ranked WHERE rn = 1)"""

TERRITORIES_CLEAN = f"""
territories_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY SalesTerritoryKey
      ORDER BY Region ASC NULLS LAST, Country ASC NULLS LAST, Continent ASC NULLS LAST, manager ASC NULLS LAST) AS rn
  FROM territories_raw),
territories_clean AS (
  SELECT SalesTerritoryKey AS territory_id, Region AS region, Country AS country, Continent AS continent,
         {mask_email('manager')} AS manager_email
  FROM territories_ranked WHERE rn = 1)"""

RETURNS_CLEAN = f"""
returns_typed AS (
  SELECT {strict_date('ReturnDate')} AS return_date, TerritoryKey AS territory_id, ProductKey AS product_id,
         ReturnQuantity AS return_quantity
  FROM returns_raw),
returns_clean AS (
  SELECT return_date, CAST(year(return_date) AS INTEGER) AS return_year,
         CAST(month(return_date) AS INTEGER) AS return_month, territory_id, product_id, return_quantity
  FROM returns_typed WHERE return_date IS NOT NULL AND return_quantity >= 1)"""

SALES_BY_MONTH = f"""
sbm AS (
  SELECT order_year, order_month, order_month_start, sum(revenue) AS revenue, sum(cost) AS cost,
         sum(gross_profit) AS gross_profit, CAST(sum(order_quantity) AS BIGINT) AS units_sold,
         count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS active_customers
  FROM lines GROUP BY order_year, order_month, order_month_start),
sales_by_month AS (
  SELECT order_year, order_month, order_month_start, CAST(revenue AS DOUBLE) AS revenue,
         CAST(cost AS DOUBLE) AS cost, CAST(gross_profit AS DOUBLE) AS gross_profit, units_sold, order_count,
         active_customers, {pct('gross_profit', 'revenue')} AS gross_margin_pct,
         {pct('revenue', 'order_count', 1)} AS average_order_value, revenue AS revenue_d
  FROM sbm)"""

PRODUCT_PERFORMANCE = f"""
pp0 AS (
  SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS units_sold, count(DISTINCT order_number) AS order_count,
         sum(revenue) AS revenue, sum(cost) AS cost, sum(gross_profit) AS gross_profit
  FROM lines GROUP BY product_id),
product_performance AS (
  SELECT p.product_id, d.product_name, d.category_name, d.subcategory_name, p.units_sold, p.order_count,
         p.revenue AS revenue_d, p.gross_profit AS gross_profit_d,
         CAST(p.revenue AS DOUBLE) AS revenue, CAST(p.cost AS DOUBLE) AS cost,
         CAST(p.gross_profit AS DOUBLE) AS gross_profit, {pct('p.gross_profit', 'p.revenue')} AS gross_margin_pct,
         CAST(dense_rank() OVER (ORDER BY p.gross_profit DESC NULLS LAST) AS INTEGER) AS profit_rank,
         CAST(dense_rank() OVER (ORDER BY p.revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM pp0 p LEFT JOIN product_dimension d ON p.product_id = d.product_id)"""

CATEGORY_PERFORMANCE = f"""
cp0 AS (
  SELECT category_name, CAST(sum(units_sold) AS BIGINT) AS units_sold, sum(revenue_d) AS revenue,
         sum(gross_profit_d) AS gross_profit
  FROM product_performance GROUP BY category_name),
category_performance AS (
  SELECT category_name, units_sold, CAST(revenue AS DOUBLE) AS revenue, CAST(gross_profit AS DOUBLE) AS gross_profit,
         {pct('gross_profit', 'revenue')} AS gross_margin_pct
  FROM cp0)"""

CUSTOMER_VALUE = """
cv0 AS (
  SELECT customer_id, count(DISTINCT order_number) AS order_count,
         CAST(sum(order_quantity) AS BIGINT) AS units_purchased, sum(revenue) AS lifetime_value,
         max(order_date) AS last_order_date
  FROM lines GROUP BY customer_id),
cv_ranked AS (
  SELECT lifetime_value, row_number() OVER (ORDER BY lifetime_value) AS rn, count(*) OVER () AS n
  FROM cv0 WHERE lifetime_value IS NOT NULL),
cv_cutoff AS (SELECT min(lifetime_value) AS cutoff FROM cv_ranked WHERE rn >= ceil(0.75 * n)),
customer_value AS (
  SELECT v.customer_id, v.order_count, v.units_purchased, CAST(v.lifetime_value AS DOUBLE) AS lifetime_value,
         v.lifetime_value AS lifetime_value_d, v.last_order_date, c.full_name, c.gender, c.annual_income,
         c.occupation, c.education_level,
         CASE WHEN v.lifetime_value >= (SELECT cutoff FROM cv_cutoff) THEN 'High Value'
              WHEN v.order_count >= 2 THEN 'Repeat' ELSE 'Standard' END AS customer_segment,
         CAST(dense_rank() OVER (ORDER BY v.lifetime_value DESC NULLS LAST) AS INTEGER) AS lifetime_value_rank
  FROM cv0 v LEFT JOIN customers_clean c ON v.customer_id = c.customer_id)"""

CUSTOMER_SEGMENTS = f"""
cs0 AS (
  SELECT customer_segment, count(*) AS customer_count, sum(lifetime_value_d) AS total,
         count(lifetime_value_d) AS valued
  FROM customer_value GROUP BY customer_segment),
customer_segments AS (
  SELECT customer_segment, customer_count, CAST(total AS DOUBLE) AS revenue,
         {pct('total', 'valued', 1)} AS average_customer_value
  FROM cs0)"""

TERRITORY_PERFORMANCE = f"""
tp0 AS (
  SELECT territory_id, sum(revenue) AS revenue, CAST(sum(order_quantity) AS BIGINT) AS units_sold,
         count(DISTINCT order_number) AS order_count
  FROM lines GROUP BY territory_id),
tr0 AS (SELECT territory_id, CAST(sum(return_quantity) AS BIGINT) AS returned_units FROM returns_clean GROUP BY territory_id),
territory_performance AS (
  SELECT t.territory_id, c.region, c.country, c.continent, CAST(t.revenue AS DOUBLE) AS revenue, t.units_sold,
         t.order_count, coalesce(r.returned_units, 0) AS returned_units,
         {pct('coalesce(r.returned_units, 0)', 't.units_sold')} AS return_rate,
         CAST(dense_rank() OVER (ORDER BY t.revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM tp0 t LEFT JOIN tr0 r ON t.territory_id = r.territory_id
  LEFT JOIN territories_clean c ON t.territory_id = c.territory_id)"""

RETURN_BY_PRODUCT = f"""
rs0 AS (SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS sold_units FROM sales_clean GROUP BY product_id),
rr0 AS (SELECT product_id, CAST(sum(return_quantity) AS BIGINT) AS returned_units FROM returns_clean GROUP BY product_id),
return_by_product AS (
  SELECT s.product_id, s.sold_units, coalesce(r.returned_units, 0) AS returned_units, d.product_name,
         d.category_name, d.subcategory_name, {pct('coalesce(r.returned_units, 0)', 's.sold_units')} AS return_rate_pct
  FROM rs0 s LEFT JOIN rr0 r ON s.product_id = r.product_id LEFT JOIN product_dimension d ON s.product_id = d.product_id)"""

RETURN_BY_CATEGORY = f"""
rc0 AS (
  SELECT category_name, subcategory_name, CAST(sum(sold_units) AS BIGINT) AS sold_units,
         CAST(sum(returned_units) AS BIGINT) AS returned_units
  FROM return_by_product GROUP BY category_name, subcategory_name),
return_by_category AS (
  SELECT category_name, subcategory_name, sold_units, returned_units,
         {pct('returned_units', 'sold_units')} AS return_rate_pct
  FROM rc0)"""

# Dependencies of each fragment, so a query can name only what it selects from.
_FRAGMENTS = {
    "sales_clean": (SALES_CLEAN, ()),
    "products_clean": (PRODUCTS_CLEAN, ()),
    "product_dimension": (PRODUCT_DIMENSION, ("products_clean",)),
    "lines": (LINES, ("sales_clean", "products_clean")),
    "customers_clean": (CUSTOMERS_CLEAN, ()),
    "territories_clean": (TERRITORIES_CLEAN, ()),
    "returns_clean": (RETURNS_CLEAN, ()),
    "sales_by_month": (SALES_BY_MONTH, ("lines",)),
    "product_performance": (PRODUCT_PERFORMANCE, ("lines", "product_dimension")),
    "category_performance": (CATEGORY_PERFORMANCE, ("product_performance",)),
    "customer_value": (CUSTOMER_VALUE, ("lines", "customers_clean")),
    "customer_segments": (CUSTOMER_SEGMENTS, ("customer_value",)),
    "territory_performance": (TERRITORY_PERFORMANCE, ("lines", "returns_clean", "territories_clean")),
    "return_by_product": (RETURN_BY_PRODUCT, ("sales_clean", "returns_clean", "product_dimension")),
    "return_by_category": (RETURN_BY_CATEGORY, ("return_by_product",)),
}


def over(*names: str) -> str:
    """A ``WITH`` clause defining the named tables and everything they need, in order."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for dep in _FRAGMENTS[n][1]:
            visit(dep)
        ordered.append(n)

    for n in names:
        visit(n)
    return with_(*[_FRAGMENTS[n][0].strip() for n in ordered])
