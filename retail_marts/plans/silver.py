"""Silver jobs over a folder of raw tables.

Each function takes ``(spark, folder)``, builds one clean table from the raw
tables in ``folder``, runs the table's assertions, writes it to a fresh table
store below the checkpoint folder and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions import mask_phone
from retail_marts.operators import conform as C
from retail_marts.operators import marts as M
from retail_marts.plans.context import Layers, publish, read_raw, work_store
from retail_marts.plans.sql_common import mask_email as _sql_mask_email
from retail_marts.plans.sql_common import over as _over


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales fact: latest version of each order line, valid lines only."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_sales")
    return publish(store, layers.sales_clean, "silver", "sales_clean", C.sales_clean_checks)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer dimension with display name and masked email."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_customers")
    return publish(store, layers.customers_clean, "silver", "customers_clean", C.customers_clean_checks)


def masked_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Customer phone numbers with all but the last four digits masked, one row per delivered row."""
    phones = read_raw(spark, folder, "customer_phones_raw")
    return phones.select(F.col("CustomerKey").alias("customer_id"), mask_phone("Phone").alias("phone"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product table, money rounded to cents."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_products")
    return publish(store, layers.products_clean, "silver", "products_clean", C.products_clean_checks, stage=False)


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Clean categories, replaced keeping the table's schema."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_categories")
    return publish(store, layers.categories_clean, "silver", "categories_clean", keep_schema=True, stage=False)


def clean_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Clean subcategories, replaced keeping the table's schema."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_subcategories")
    return publish(store, layers.subcategories_clean, "silver", "subcategories_clean", keep_schema=True, stage=False)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened product, subcategory and category dimension."""
    layers = Layers(spark, folder)
    store = work_store(spark, "product_dimension")
    return publish(store, layers.product_dimension, "silver", "product_dimension", stage=False)


def clean_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Territory dimension with the manager's email masked."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_territories")
    return publish(store, layers.territories_clean, "silver", "territories_clean", C.territories_clean_checks, stage=False)


def clean_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean returns fact, repeated returns kept."""
    layers = Layers(spark, folder)
    store = work_store(spark, "clean_returns")
    return publish(store, layers.returns_clean, "silver", "returns_clean", C.returns_clean_checks, stage=False)


def sales_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean sales line valued at the current rounded price and cost."""
    layers = Layers(spark, folder)
    return M.as_output(layers.lines.select(*M.LINE_VALUE_COLUMNS))


def customers_safe_view(spark: SparkSession, folder: str, privileged: bool = False) -> DataFrame:
    """Customers with contact data masked unless the reader is privileged."""
    layers = Layers(spark, folder)
    return C.customers_safe_view(layers.raw("customers_raw"), privileged)


# Expected-result SQL over the raw tables, one statement per query, for tests.

CLEAN_SALES_SQL = _over("sales_clean") + "SELECT * FROM sales_clean"

CLEAN_CUSTOMERS_SQL = _over("customers_clean") + "SELECT * FROM customers_clean"

CLEAN_PRODUCTS_SQL = (
    _over("products_clean")
    + """SELECT product_id, product_subcategory_id, product_sku, product_name, model_name, product_description,
       product_color, product_size, CAST(cost_d AS DOUBLE) AS product_cost, CAST(price_d AS DOUBLE) AS product_price
FROM products_clean"""
)

CLEAN_CATEGORIES_SQL = "SELECT ProductCategoryKey AS product_category_id, CategoryName AS category_name FROM categories_raw"

CLEAN_SUBCATEGORIES_SQL = """SELECT ProductSubcategoryKey AS product_subcategory_id, SubcategoryName AS subcategory_name,
       ProductCategoryKey AS product_category_id FROM subcategories_raw"""

PRODUCT_DIMENSION_SQL = _over("product_dimension") + "SELECT * FROM product_dimension"

CLEAN_TERRITORIES_SQL = _over("territories_clean") + "SELECT * FROM territories_clean"

CLEAN_RETURNS_SQL = _over("returns_clean") + "SELECT * FROM returns_clean"

SALES_LINE_VALUES_SQL = (
    _over("lines")
    + """SELECT order_number, order_line_item, order_date, product_id, customer_id, territory_id, order_quantity,
       CAST(revenue AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost, CAST(gross_profit AS DOUBLE) AS gross_profit
FROM lines"""
)

CUSTOMERS_SAFE_VIEW_SQL = (
    _over("customers_clean").replace("customers_clean AS (", "customers_unused AS (")
    + f"""SELECT CustomerKey AS customer_id,
       array_to_string(list_transform(string_split(lower(concat_ws(' ', Prefix, FirstName, LastName)), ' '),
                       lambda w: upper(w[1]) || w[2:]), ' ') AS full_name,
       {_sql_mask_email('EmailAddress')} AS email_address,
       CASE WHEN length(EmailAddress) > 4 THEN repeat('*', length(EmailAddress) - 4) || right(EmailAddress, 4)
            ELSE EmailAddress END AS email_tail
FROM customers_ranked WHERE rn = 1"""
)
