"""A small hand-made shop whose marts are known, for the tests.

All names, keys and amounts are made up. Batch 2 lands after batch 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_marts.sources import schemas as S

BATCH = {1: dt.datetime(2020, 3, 1, 2, 0), 2: dt.datetime(2020, 4, 1, 2, 0)}

# order, line, date, product, customer, territory, quantity, batch
SALES = [
    ("SO1", 1, "1/5/2020", 1, 1, 1, 1, 1),
    ("SO1", 1, "1/5/2020", 1, 1, 1, 2, 2),
    ("SO1", 2, "1/5/2020", 2, 1, 1, 1, 1),
    ("SO2", 1, "1/20/2020", 2, 2, 1, 2, 1),
    ("SO3", 1, "2/2/2020", 2, 2, 2, 1, 1),
    ("SO4", 1, "2/9/2020", 1, 3, 2, 1, 1),
    ("SO5", 1, "2/29/2020", 3, 4, 2, 6, 1),
    ("SO6", 1, "2/30/2020", 1, 4, 1, 1, 1),
    ("SO7", 1, "2/10/2020", 1, 4, 1, 1, 1),
    ("SO7", 1, "2/10/2020", 1, 4, 1, 0, 2),
]

# product, subcategory, price, cost
PRODUCTS = [(1, 10, 100.0, 60.0), (2, 10, 10.0, 4.0), (3, None, 5.0, 1.0), (4, 10, 20.0, 8.0)]

RETURNS = [("3/1/2020", 1, 2, 1), ("3/1/2020", 1, 2, 1), ("3/2/2020", 1, 4, 1)]


def sales_raw(spark: SparkSession, rows=SALES) -> DataFrame:
    data = [
        (d, "12/1/2019", o, p, c, t, line, q, f"/landing/sales/batch_{b}.csv", BATCH[b])
        for o, line, d, p, c, t, q, b in rows
    ]
    schema = S.StructType(S.SALES.fields + S.AUDIT_FIELDS)
    return spark.createDataFrame(data, schema)


def products_raw(spark: SparkSession) -> DataFrame:
    data = [(k, sub, f"SKU-{k}", f"Product {k}", "Model", "Made-up product.", "Red", "M", "U", cost, price) for k, sub, price, cost in PRODUCTS]
    return spark.createDataFrame(data, S.PRODUCTS)


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = [
        (k, "MR.", f"FIRST{k}", f"last{k}", "1/1/1980", "M", "F", f"user{k}@example.com", "$60,000", 1, "Bachelors", "Clerical", "Y")
        for k in (1, 2, 3, 4)
    ]
    return {
        "sales_raw": sales_raw(spark),
        "products_raw": products_raw(spark),
        "subcategories_raw": spark.createDataFrame([(10, "Bits", 1)], S.SUBCATEGORIES),
        "categories_raw": spark.createDataFrame([(1, "Gear")], S.CATEGORIES),
        "customers_raw": spark.createDataFrame(customers, S.CUSTOMERS),
        "territories_raw": spark.createDataFrame([(1, "North", "Land", "Earth", None), (2, "South", "Land", None, None)], S.TERRITORIES),
        "returns_raw": spark.createDataFrame(RETURNS, S.RETURNS),
    }
