"""Bronze jobs over a folder of landed source tables.

The landing jobs read each source with its fixed schema and write its bronze
table into a fresh table store below the checkpoint folder, returning the
written table. In production the same jobs read the delivered CSV and JSON
files (see :mod:`retail_marts.sources.ingest`); here the sources are the
Parquet copies in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.scalar import parse_date, unpack_json
from retail_marts.sources import ingest as I
from retail_marts.sources.schemas import RETURN_MESSAGE_BODY
from retail_marts.plans.context import read_raw, work_store
from retail_marts.plans.sql_common import strict_date


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the customer source as ``bronze.customers_raw``."""
    return I.ingest_customers(spark, _path(folder, "customers_raw"), work_store(spark, "ingest_customers"), "parquet")


def ingest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Land every sales line into an empty ``bronze.sales_raw`` (insert-only by line key)."""
    return I.ingest_sales(spark, _path(folder, "sales_raw"), work_store(spark, "ingest_sales"), "parquet")


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Land the product catalogue as ``bronze.products_raw``."""
    return I.ingest_products(spark, _path(folder, "products_raw"), work_store(spark, "ingest_products"), "parquet")


def ingest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Land the categories as ``bronze.categories_raw``, keeping its schema."""
    return I.ingest_categories(spark, _path(folder, "categories_raw"), work_store(spark, "ingest_categories"), "parquet")


def ingest_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Land the subcategories as ``bronze.subcategories_raw``, keeping its schema."""
    return I.ingest_subcategories(
        spark, _path(folder, "subcategories_raw"), work_store(spark, "ingest_subcategories"), "parquet"
    )


def ingest_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Land the territories as ``bronze.territories_raw``, keeping its schema."""
    return I.ingest_territories(
        spark, _path(folder, "territories_raw"), work_store(spark, "ingest_territories"), "parquet"
    )


def ingest_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Land the returns as ``bronze.returns_raw``."""
    return I.ingest_returns(spark, _path(folder, "returns_raw"), work_store(spark, "ingest_returns"), "parquet")


def write_partitioned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sales written with one folder per order year, read back.

    ``order_year`` is the year of a strictly parsed OrderDate, NULL (its own
    folder) when the date does not parse. A filter on ``order_year`` then
    reads only the matching folders.
    """
    store = work_store(spark, "write_partitioned_sales")
    sales = read_raw(spark, folder, "sales_raw")
    with_year = sales.withColumn("order_year", F.year(parse_date("OrderDate")).cast("int"))
    return store.write_partitioned(with_year, "bronze", "sales_by_year", ["order_year"])


def unpack_return_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed return fields read from each message's JSON body; redeliveries kept."""
    messages = read_raw(spark, folder, "return_messages")
    return messages.select("message_id", "received_at", *unpack_json("body", RETURN_MESSAGE_BODY))


# Expected-result SQL over the raw tables, one statement per query, for tests.

INGEST_SALES_SQL = "SELECT * FROM sales_raw"

WRITE_PARTITIONED_SALES_SQL = (
    f"SELECT *, CAST(year({strict_date('OrderDate')}) AS INTEGER) AS order_year FROM sales_raw"
)


def _json_field(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{name}') AS BIGINT) END AS {name}"
    )


UNPACK_RETURN_MESSAGES_SQL = f"""
WITH parsed AS (
  SELECT message_id, received_at,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS j
  FROM return_messages)
SELECT message_id, received_at, {_json_field('ReturnDate', 'string')}, {_json_field('TerritoryKey', 'bigint')},
       {_json_field('ProductKey', 'bigint')}, {_json_field('ReturnQuantity', 'bigint')}
FROM parsed"""

FIRST_LANDING_PER_KEY_SQL = """
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity,
       _source_file, _ingestion_timestamp
FROM (SELECT *, min(_ingestion_timestamp) OVER (PARTITION BY OrderNumber, OrderLineItem) AS first_landed
      FROM sales_raw)
WHERE _ingestion_timestamp = first_landed"""
