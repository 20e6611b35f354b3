"""Silver layer: typed, renamed, deduplicated and masked tables.

Each ``clean_*`` function is a lazy transform of the raw (bronze) rows, but for
sales and customers it counts how their keys are spread at once; the
``*_checks`` companions list the assertions a job must pass before it writes
the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.scalar import (
    calendar_fields,
    full_name,
    mask_email,
    mask_string,
    parse_currency,
    parse_date,
)
from retail_marts.operators import quality as Q
from retail_marts.operators.relational import (
    dealt_by_rare_key,
    dedup_by_key,
    filter_valid_rows,
    latest_per_rare_key,
)

# Unit prices and costs are held to the cent as exact decimals.
PRICE = "decimal(18,2)"


LINE_KEY = ["order_number", "order_line_item"]


def latest_line_first() -> list[Column]:
    """Which of several :func:`typed_sales` rows of one order line counts."""
    return [
        F.col("_ingestion_timestamp").desc_nulls_last(),
        F.col("stock_date").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("order_quantity").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("territory_id").asc_nulls_last(),
        F.col("_order_date_text").asc_nulls_last(),
    ]


def typed_sales(raw: DataFrame) -> DataFrame:
    """Every delivered sales row with conformed names and types, its landing time and its order date as text."""
    return raw.select(
        F.col("OrderNumber").alias("order_number"),
        F.col("OrderLineItem").cast("long").alias("order_line_item"),
        parse_date("OrderDate").alias("order_date"),
        parse_date("StockDate").alias("stock_date"),
        F.col("ProductKey").cast("long").alias("product_id"),
        F.col("CustomerKey").cast("long").alias("customer_id"),
        F.col("TerritoryKey").cast("long").alias("territory_id"),
        F.col("OrderQuantity").cast("long").alias("order_quantity"),
        F.col("_ingestion_timestamp"),
        F.col("OrderDate").alias("_order_date_text"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales fact: the latest version of each order line, valid lines only.

    Per line key (order number, line item; NULL equal to NULL) the row landed
    last wins; ties go to the later stock date (NULL last), then the smaller
    product, quantity, customer, territory and order-date text, which makes
    the choice repeatable. Only then are lines dropped whose kept row has no
    valid order date or a quantity below 1: an older row never stands in for
    an invalid restatement, and a quantity of 0 withdraws the line.
    """
    latest = latest_per_rare_key(typed_sales(raw), LINE_KEY, latest_line_first())
    valid = filter_valid_rows(latest, "order_date", "order_quantity")
    return valid.select(
        "order_number",
        "order_line_item",
        "order_date",
        "stock_date",
        *calendar_fields("order_date", "order"),
        "product_id",
        "customer_id",
        "territory_id",
        "order_quantity",
    )


def sales_clean_checks(sales: DataFrame) -> list[DataFrame]:
    """Order number present, quantity positive, one row per line key."""
    return [
        Q.row_checks(
            sales,
            {
                "sales_order_number_not_null": Q.not_null_rule(["order_number"]),
                "sales_positive_quantity": Q.range_rule("order_quantity", lo=0, strict=True),
            },
        ),
        unique_line_check(sales),
    ]


def unique_line_check(sales: DataFrame) -> DataFrame:
    """One row per line key. The keys hardly repeat, so they are counted only once dealt over tasks."""
    return Q.check_unique(dealt_by_rare_key(sales.select(*LINE_KEY), LINE_KEY), LINE_KEY, "sales_unique_order_line")


_CUSTOMER_SOURCE_ORDER = [
    "Prefix",
    "FirstName",
    "LastName",
    "BirthDate",
    "MaritalStatus",
    "Gender",
    "AnnualIncome",
    "TotalChildren",
    "EducationLevel",
    "Occupation",
    "HomeOwner",
]


def latest_customer_rows(raw: DataFrame) -> DataFrame:
    """One raw row per CustomerKey: smallest email (binary order, NULL last), then
    the smallest other source columns in file order."""
    order = [F.col("EmailAddress").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _CUSTOMER_SOURCE_ORDER]
    return latest_per_rare_key(raw, ["CustomerKey"], order)


def clean_customers(raw: DataFrame) -> DataFrame:
    """The clean customer dimension: one row per customer, email masked.

    Adds a display name, parses the birth date and the income text, and keeps
    the other attributes as given.
    """
    c = latest_customer_rows(raw)
    return c.select(
        F.col("CustomerKey").cast("long").alias("customer_id"),
        full_name("Prefix", "FirstName", "LastName").alias("full_name"),
        F.col("Prefix").alias("prefix"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        parse_date("BirthDate").alias("birth_date"),
        F.col("MaritalStatus").alias("marital_status"),
        F.col("Gender").alias("gender"),
        mask_email("EmailAddress").alias("email_address"),
        parse_currency("AnnualIncome").alias("annual_income"),
        F.col("TotalChildren").cast("long").alias("total_children"),
        F.col("EducationLevel").alias("education_level"),
        F.col("Occupation").alias("occupation"),
        F.col("HomeOwner").alias("home_owner"),
    )


def customers_clean_checks(customers: DataFrame) -> list[DataFrame]:
    """Key present; a masked email always keeps an ``@``."""
    return [
        Q.row_checks(
            customers,
            {
                "customers_key_not_null": Q.not_null_rule(["customer_id"]),
                "customers_email_masked": Q.contains_rule("email_address", "@"),
            },
        )
    ]


def customers_safe_view(raw: DataFrame, privileged: bool = False) -> DataFrame:
    """Customers with contact data in clear for privileged readers, masked otherwise.

    Same row per customer and display name as :func:`clean_customers`, built
    from the unmasked email. ``email_tail`` stars out all but the last four
    characters. This is a projection for serving, not access control.
    """
    c = latest_customer_rows(raw)
    email = F.col("EmailAddress")
    return c.select(
        F.col("CustomerKey").cast("long").alias("customer_id"),
        full_name("Prefix", "FirstName", "LastName").alias("full_name"),
        (email if privileged else mask_email(email)).alias("email_address"),
        mask_string(email, 4).alias("email_tail"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """The clean product table: renamed, money rounded half-up to cents, style dropped.

    Rounding takes the value's shortest decimal form, so 220.015 gives 220.02.
    """
    return raw.select(
        F.col("ProductKey").cast("long").alias("product_id"),
        F.col("ProductSubcategoryKey").cast("long").alias("product_subcategory_id"),
        F.col("ProductSKU").alias("product_sku"),
        F.col("ProductName").alias("product_name"),
        F.col("ModelName").alias("model_name"),
        F.col("ProductDescription").alias("product_description"),
        F.col("ProductColor").alias("product_color"),
        F.col("ProductSize").alias("product_size"),
        F.round(F.col("ProductCost"), 2).alias("product_cost"),
        F.round(F.col("ProductPrice"), 2).alias("product_price"),
    )


def products_clean_checks(products: DataFrame) -> list[DataFrame]:
    """Unique product key and no negative price."""
    return [
        Q.check_unique(products, ["product_id"], "products_unique_key"),
        Q.row_checks(products, {"products_price_nonnegative": Q.range_rule("product_price", lo=0)}),
    ]


def clean_categories(raw: DataFrame) -> DataFrame:
    """Categories with conformed names."""
    return raw.select(
        F.col("ProductCategoryKey").cast("long").alias("product_category_id"),
        F.col("CategoryName").alias("category_name"),
    )


def clean_subcategories(raw: DataFrame) -> DataFrame:
    """Subcategories with conformed names; a category id without a category is kept."""
    return raw.select(
        F.col("ProductSubcategoryKey").cast("long").alias("product_subcategory_id"),
        F.col("SubcategoryName").alias("subcategory_name"),
        F.col("ProductCategoryKey").cast("long").alias("product_category_id"),
    )


def product_dimension(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per clean product with its subcategory and category names.

    A NULL or unknown subcategory gives NULL subcategory name, category id and
    category name; an unknown category keeps its id with a NULL name. No
    product is dropped. The hierarchy tables are small and measured before
    they are broadcast.
    """
    sub = subcategories.select(
        F.col("product_subcategory_id").alias("_sub_id"), "subcategory_name", "product_category_id"
    )
    cat = categories.select(F.col("product_category_id").alias("_cat_id"), "category_name")
    with_sub = products.join(sub, products["product_subcategory_id"] == F.col("_sub_id"), "left")
    with_cat = with_sub.join(cat, F.col("product_category_id") == F.col("_cat_id"), "left")
    return with_cat.select(
        "product_category_id",
        "product_subcategory_id",
        "product_id",
        "product_sku",
        "product_name",
        "model_name",
        "product_description",
        "product_color",
        "product_size",
        "product_cost",
        "product_price",
        "subcategory_name",
        "category_name",
    )


def clean_territories(raw: DataFrame) -> DataFrame:
    """The territory dimension: one row per territory, the manager's email masked.

    Among repeats of a key the row with the smallest remaining columns (NULL
    last) wins. Case is kept.
    """
    t = dedup_by_key(raw.select("SalesTerritoryKey", "Region", "Country", "Continent", "manager"), ["SalesTerritoryKey"])
    return t.select(
        F.col("SalesTerritoryKey").cast("long").alias("territory_id"),
        F.col("Region").alias("region"),
        F.col("Country").alias("country"),
        F.col("Continent").alias("continent"),
        mask_email("manager").alias("manager_email"),
    )


def territories_clean_checks(territories: DataFrame) -> list[DataFrame]:
    return [Q.row_checks(territories, {"territories_key_not_null": Q.not_null_rule(["territory_id"])})]


def clean_returns(raw: DataFrame) -> DataFrame:
    """The clean returns fact: valid date and quantity of at least 1; repeats kept.

    Identical rows are distinct returns, so nothing is deduplicated.
    """
    typed = raw.select(
        parse_date("ReturnDate").alias("return_date"),
        F.col("TerritoryKey").cast("long").alias("territory_id"),
        F.col("ProductKey").cast("long").alias("product_id"),
        F.col("ReturnQuantity").cast("long").alias("return_quantity"),
    )
    valid = filter_valid_rows(typed, "return_date", "return_quantity")
    return valid.select(
        "return_date",
        F.year("return_date").alias("return_year"),
        F.month("return_date").alias("return_month"),
        "territory_id",
        "product_id",
        "return_quantity",
    )


def returns_clean_checks(returns: DataFrame) -> list[DataFrame]:
    return [
        Q.row_checks(
            returns,
            {
                "returns_product_not_null": Q.not_null_rule(["product_id"]),
                "returns_positive_quantity": Q.range_rule("return_quantity", lo=0, strict=True),
            },
        )
    ]


def unit_prices(products: DataFrame) -> DataFrame:
    """Product id with exact decimal price and cost, from clean products."""
    return products.select(
        F.col("product_id").alias("_price_product_id"),
        F.col("product_price").cast(PRICE).alias("_price"),
        F.col("product_cost").cast(PRICE).alias("_cost"),
    )
