"""Jobs that keep published tables current and lawful, over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators import marts as M
from retail_marts.operators.conform import clean_sales
from retail_marts.operators.refresh import CUSTOMERS, MONTHS, publish_sales_marts, refresh_sales_marts
from retail_marts.operators.retention import expire_customer_data as expire
from retail_marts.plans.context import Layers, work_store
from retail_marts.plans.sql_common import over, strict_date
from retail_marts.sources.store import TableStore


def _marts_after_landing(spark: SparkSession, folder: str, last_run: dt.datetime | None) -> TableStore:
    """Publish the sales marts as of ``last_run``, then merge the sales rows that landed since.

    By default the rows of the latest landing are the new ones.
    """
    layers = Layers(spark, folder)
    raw, landed_at = layers.raw("sales_raw"), F.col("_ingestion_timestamp")
    if last_run is None:
        latest = raw.select(F.unix_micros(landed_at).alias("t")).distinct().orderBy(F.desc("t")).limit(2).collect()
        seen = landed_at <= F.timestamp_micros(F.lit(latest[1].t)) if len(latest) > 1 else F.lit(False)
    else:
        seen = landed_at <= F.lit(last_run)
    store = work_store(spark, "marts_after_landing")
    publish_sales_marts(store, clean_sales(raw.where(seen)), layers.products_clean, layers.customers_clean)
    refresh_sales_marts(store, raw.where(~seen), layers.products_clean, layers.customers_clean)
    return store


def customer_value_incremental(spark: SparkSession, folder: str, last_run: dt.datetime | None = None) -> DataFrame:
    """Customer values published as of ``last_run`` (default: before the latest landing) and merged with what landed since."""
    return _marts_after_landing(spark, folder, last_run).read(*CUSTOMERS)


def sales_by_month_incremental(spark: SparkSession, folder: str, last_run: dt.datetime | None = None) -> DataFrame:
    """Monthly sales published as of ``last_run`` (default: before the latest landing), with the months that changed since added up again."""
    return _marts_after_landing(spark, folder, last_run).read(*MONTHS)


def expire_customer_data(spark: SparkSession, folder: str, cutoff: str = "2023-01-01") -> DataFrame:
    """The customer table after the contact data of customers without an order since ``cutoff`` is gone."""
    layers = Layers(spark, folder)
    store = work_store(spark, "expire_customer_data")
    store.overwrite(layers.raw("customers_raw"), "bronze", "customers_raw")
    store.overwrite(layers.raw("customer_phones_raw"), "bronze", "customer_phones_raw")
    store.overwrite(layers.customers_clean, "silver", "customers_clean")
    store.overwrite(M.as_output(layers.customer_value), "gold", "customer_value")
    return expire(store, layers.raw("sales_raw"), cutoff)


# Expected-result SQL over the raw tables, one statement per query, for tests.

CUSTOMER_VALUE_MERGED_SQL = (
    over("customer_value")
    + """SELECT customer_id, order_count, units_purchased, lifetime_value, last_order_date, full_name, gender, annual_income,
       occupation, education_level, customer_segment, lifetime_value_rank FROM customer_value"""
)

EXPIRE_CUSTOMER_DATA_SQL = f"""
WITH expired AS (
  SELECT CustomerKey AS k FROM sales_raw WHERE CustomerKey IS NOT NULL
  GROUP BY CustomerKey HAVING bool_and(coalesce({strict_date('OrderDate')} < DATE '2023-01-01', false)))
SELECT c.* EXCLUDE (k) REPLACE (CASE WHEN k IS NULL THEN FirstName END AS FirstName, CASE WHEN k IS NULL THEN LastName END AS LastName,
                    CASE WHEN k IS NULL THEN EmailAddress END AS EmailAddress)
FROM (SELECT * FROM customers_raw LEFT JOIN expired ON CustomerKey = k) c"""
