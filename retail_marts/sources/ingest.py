"""Bronze landing jobs: scan a source, validate it, write its bronze table.

Every job validates before it writes and writes nothing when a rule fails.
The source rows keep their names and values; only the audit columns are
added. Validation rules on one source run as one fused aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import quality as Q
from retail_marts.sources.readers import read_source, source_columns
from retail_marts.sources.schemas import SALES_LINE_KEY, SOURCE_SPECS
from retail_marts.sources.store import TableStore


def _not_empty_rule_check(df: DataFrame) -> DataFrame:
    return Q.check_row_count(df, "not_empty", df.sparkSession)


def ingest_customers(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the pipe-delimited customer file; fully replaces ``bronze.customers_raw``.

    Fails, writing nothing, if the file is empty, lacks the 13 source columns
    in order, or has a NULL CustomerKey.
    """
    spec = SOURCE_SPECS["customers"]
    # Reading binds the fixed schema, which would hide missing or swapped columns.
    Q.require([Q.check_columns(source_columns(spark, spec, path, fmt), spec.schema.fieldNames(), "expected_columns", spark)])
    df = read_source(spark, spec, path, fmt)
    Q.require(
        [
            _not_empty_rule_check(df),
            Q.row_checks(df, {"customer_key_not_null": Q.not_null_rule(["CustomerKey"])}),
        ]
    )
    return store.overwrite(df, "bronze", spec.bronze_table)


def ingest_sales(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Append the order lines of a folder of sales files whose key is new.

    The line key is (OrderNumber, OrderLineItem), NULL equal to NULL. The
    first run lands every row; a rerun on the same files appends nothing and
    a corrected line in a later file is ignored. Fails, writing nothing, if
    the input is empty or has a NULL OrderNumber.
    """
    spec = SOURCE_SPECS["sales"]
    df = read_source(spark, spec, path, fmt)
    Q.require(
        [
            _not_empty_rule_check(df),
            Q.row_checks(df, {"order_number_not_null": Q.not_null_rule(["OrderNumber"])}),
        ]
    )
    store.append_new_keys(df, "bronze", spec.bronze_table, list(SALES_LINE_KEY))
    return store.read("bronze", spec.bronze_table)


def ingest_products(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the product catalogue; fully replaces ``bronze.products_raw``. ProductKey must be present."""
    spec = SOURCE_SPECS["products"]
    df = read_source(spark, spec, path, fmt)
    Q.require([Q.row_checks(df, {"product_key_not_null": Q.not_null_rule(["ProductKey"])})])
    return store.overwrite(df, "bronze", spec.bronze_table)


def ingest_categories(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the categories, keeping the table's schema. ProductCategoryKey must be unique."""
    spec = SOURCE_SPECS["categories"]
    df = read_source(spark, spec, path, fmt)
    Q.require([Q.check_unique(df, ["ProductCategoryKey"], "category_key_unique")])
    return store.overwrite_keep_schema(df, "bronze", spec.bronze_table)


def ingest_subcategories(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the subcategories, keeping the table's schema. ProductCategoryKey must be present."""
    spec = SOURCE_SPECS["subcategories"]
    df = read_source(spark, spec, path, fmt)
    Q.require([Q.row_checks(df, {"category_key_not_null": Q.not_null_rule(["ProductCategoryKey"])})])
    return store.overwrite_keep_schema(df, "bronze", spec.bronze_table)


def ingest_territories(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the tab-delimited territories, short rows padded, keeping the schema.

    SalesTerritoryKey must be unique.
    """
    spec = SOURCE_SPECS["territories"]
    df = read_source(spark, spec, path, fmt)
    Q.require([Q.check_unique(df, ["SalesTerritoryKey"], "territory_key_unique")])
    return store.overwrite_keep_schema(df, "bronze", spec.bronze_table)


def ingest_returns(spark: SparkSession, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land the returns JSON array; fully replaces ``bronze.returns_raw``.

    Identical elements all land. Fails, writing nothing, if a ProductKey is
    NULL or a ReturnQuantity is 0 or negative (NULL passes).
    """
    spec = SOURCE_SPECS["returns"]
    df = read_source(spark, spec, path, fmt)
    Q.require(
        [
            Q.row_checks(
                df,
                {
                    "product_key_not_null": Q.not_null_rule(["ProductKey"]),
                    "return_quantity_positive": Q.range_rule("ReturnQuantity", lo=0, strict=True),
                },
            )
        ]
    )
    return store.overwrite(df, "bronze", spec.bronze_table)


INGEST_JOBS = {
    "customers": ingest_customers,
    "sales": ingest_sales,
    "products": ingest_products,
    "categories": ingest_categories,
    "subcategories": ingest_subcategories,
    "territories": ingest_territories,
    "returns": ingest_returns,
}


def ingest_source(spark: SparkSession, name: str, path: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Land one named source (``customers``, ``sales``, ...) with its own rules."""
    if name not in INGEST_JOBS:
        raise ValueError(f"unknown source {name!r}; expected one of {sorted(INGEST_JOBS)}")
    return INGEST_JOBS[name](spark, path, store, fmt)
