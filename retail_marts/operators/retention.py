"""Remove the contact data of customers who have not ordered for years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.scalar import parse_date
from retail_marts.operators.relational import materialize
from retail_marts.sources.store import TableStore

#: Personal columns of every table that holds customers, with its key.
PERSONAL_COLUMNS = {
    ("bronze", "customers_raw"): ("CustomerKey", ["FirstName", "LastName", "EmailAddress"]),
    ("silver", "customers_clean"): ("customer_id", ["full_name", "first_name", "last_name", "email_address"]),
    ("gold", "customer_value"): ("customer_id", ["full_name"]),
    ("gold_staging", "customer_value"): ("customer_id", ["full_name"]),  # what the last refresh published from
}
PHONES = ("bronze", "customer_phones_raw")


def expired_customers(sales: DataFrame, cutoff) -> DataFrame:
    """``customer`` for each customer whose every delivered sales row has an order date before ``cutoff``.

    One row with a later or unreadable date keeps the customer, and so does
    having no sales rows at all.
    """
    old = F.coalesce(parse_date("OrderDate") < F.lit(cutoff).cast("date"), F.lit(False))
    by_customer = sales.where(F.col("CustomerKey").isNotNull()).groupBy(F.col("CustomerKey").alias("customer"))
    return by_customer.agg(F.bool_and(old).alias("old")).where("old").select("customer")


def clear_columns(rows: DataFrame, key: str, columns: list[str], expired: DataFrame) -> DataFrame:
    """The same rows with NULL in ``columns`` where the key is an expired customer's."""
    joined = rows.join(expired, F.col(key) == F.col("customer"), "left")
    kept = F.col("customer").isNull()
    return joined.select(*[F.when(kept, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def expire_customer_data(store: TableStore, sales: DataFrame, cutoff) -> DataFrame:
    """Clear names and emails and delete phone rows of expired customers in every table of the store.

    Sales stay as they are. Every new version is computed before the first table
    is replaced; a second run with the same cutoff changes nothing. Returns the
    bronze customer table. With a catalog the replaced files stay on storage until
    the folders that :meth:`TableStore.replaced_versions` lists are deleted.
    """
    expired = materialize(expired_customers(sales, cutoff))
    changed = {
        table: materialize(clear_columns(store.read(*table), key, columns, expired))
        for table, (key, columns) in PERSONAL_COLUMNS.items()
        if store.exists(*table)
    }
    if store.exists(*PHONES):
        phones = store.read(*PHONES)
        changed[PHONES] = materialize(phones.join(expired, F.col("CustomerKey") == F.col("customer"), "left_anti"))
    for table, rows in changed.items():
        store.overwrite(rows, *table)
    return store.read("bronze", "customers_raw")
