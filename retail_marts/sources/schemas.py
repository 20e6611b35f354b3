"""Fixed schemas of the raw sources and the names of their tables.

Schemas are fixed at ingestion, never inferred: CSV columns bind by position
under these schemas, so a renamed header cannot shift a column, and a value
that does not parse as its type becomes NULL. Integer keys are 64-bit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

SALES = _schema(
    ("OrderDate", S),
    ("StockDate", S),
    ("OrderNumber", S),
    ("ProductKey", L),
    ("CustomerKey", L),
    ("TerritoryKey", L),
    ("OrderLineItem", L),
    ("OrderQuantity", L),
)

CUSTOMERS = _schema(
    ("CustomerKey", L),
    ("Prefix", S),
    ("FirstName", S),
    ("LastName", S),
    ("BirthDate", S),
    ("MaritalStatus", S),
    ("Gender", S),
    ("EmailAddress", S),
    ("AnnualIncome", S),
    ("TotalChildren", L),
    ("EducationLevel", S),
    ("Occupation", S),
    ("HomeOwner", S),
)

PRODUCTS = _schema(
    ("ProductKey", L),
    ("ProductSubcategoryKey", L),
    ("ProductSKU", S),
    ("ProductName", S),
    ("ModelName", S),
    ("ProductDescription", S),
    ("ProductColor", S),
    ("ProductSize", S),
    ("ProductStyle", S),
    ("ProductCost", D),
    ("ProductPrice", D),
)

CATEGORIES = _schema(("ProductCategoryKey", L), ("CategoryName", S))

SUBCATEGORIES = _schema(
    ("ProductSubcategoryKey", L), ("SubcategoryName", S), ("ProductCategoryKey", L)
)

TERRITORIES = _schema(
    ("SalesTerritoryKey", L), ("Region", S), ("Country", S), ("Continent", S), ("manager", S)
)

RETURNS = _schema(
    ("ReturnDate", S), ("TerritoryKey", L), ("ProductKey", L), ("ReturnQuantity", L)
)

# The JSON body of one return event on the message feed.
RETURN_MESSAGE_BODY = RETURNS

AUDIT_FIELDS = [StructField("_source_file", S, True), StructField("_ingestion_timestamp", TimestampType(), True)]

# Line key of a sales order line, in source naming.
SALES_LINE_KEY = ("OrderNumber", "OrderLineItem")


@dataclass(frozen=True)
class SourceSpec:
    """How one raw source is read and where it lands."""

    name: str
    schema: StructType
    format: str  # csv, csv_pipe, tsv, csv_folder, json_array or parquet
    bronze_table: str


SOURCE_SPECS = {
    "customers": SourceSpec("customers", CUSTOMERS, "csv_pipe", "customers_raw"),
    "sales": SourceSpec("sales", SALES, "csv_folder", "sales_raw"),
    "products": SourceSpec("products", PRODUCTS, "csv", "products_raw"),
    "categories": SourceSpec("categories", CATEGORIES, "csv", "categories_raw"),
    "subcategories": SourceSpec("subcategories", SUBCATEGORIES, "csv", "subcategories_raw"),
    "territories": SourceSpec("territories", TERRITORIES, "tsv", "territories_raw"),
    "returns": SourceSpec("returns", RETURNS, "json_array", "returns_raw"),
}
