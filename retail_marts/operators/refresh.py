"""Bring the customer value and monthly sales marts up to date from newly landed sales rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators import marts as M
from retail_marts.operators import quality as Q
from retail_marts.operators.conform import LINE_KEY, clean_sales
from retail_marts.operators.relational import materialize
from retail_marts.sources.store import TableStore

SALES = ("silver", "sales_clean")
CUSTOMERS = ("gold", "customer_value")
MONTHS = ("gold", "sales_by_month")


def publish_sales_marts(store: TableStore, sales: DataFrame, products: DataFrame, customers: DataFrame) -> None:
    """Build both marts from all clean sales and publish them with the sales they rest on."""
    written = store.overwrite(sales, *SALES)
    lines = M.order_line_values(written, products)
    by_customer = M.as_output(M.customer_value_exact(lines, customers))
    Q.require(M.customer_value_checks(by_customer))
    store.overwrite(by_customer, *CUSTOMERS)
    store.overwrite(M.as_output(M.sales_by_month_exact(lines, written)), *MONTHS)


def refresh_sales_marts(store: TableStore, landed: DataFrame, products: DataFrame, customers: DataFrame) -> None:
    """Merge sales rows that landed since the last run into the published marts.

    A landed row replaces the published version of its order line. Only customers
    and months that had or have such a line are added up again; the others keep
    their published figures, so publish anew after a change of prices. Segments
    and ranks follow the merged mart for everyone. With nothing landed nothing is
    written, and a clean line without a customer fails the run before anything is.

    New lines are appended to the clean sales, which are rewritten only if a
    published line is replaced. The marts are written before the sales they rest
    on. A run that stops between them can simply be repeated: the old sales still
    tell which customers and months had the replaced lines.
    """
    if landed.isEmpty():
        return
    published = store.read(*SALES)
    new = materialize(clean_sales(landed))
    Q.require([Q.check_not_null(new, ["customer_id"], "sales_customer_not_null")])
    changed = landed.select(F.col("OrderNumber").alias("_order"), F.col("OrderLineItem").cast("long").alias("_line")).distinct()
    # As a table of known size a small landing is sent to the published sales, which then need no shuffle.
    changed = materialize(changed)
    same_line = F.col(LINE_KEY[0]).eqNullSafe(F.col("_order")) & F.col(LINE_KEY[1]).eqNullSafe(F.col("_line"))
    groups = ["customer_id", "order_month_start"]
    replaced = materialize(published.join(changed, same_line, "left_semi").select(*groups))
    only_new_lines = replaced.isEmpty()
    # Read by both marts and by the new clean sales, so the join runs once.
    kept_sales = published if only_new_lines else materialize(published.join(changed, same_line, "left_anti"))
    sales = kept_sales.unionByName(new)
    touched = replaced.unionAll(new.select(*groups))

    _merge_customers(store, sales, materialize(touched.select("customer_id").distinct()), products, customers)
    _merge_months(store, sales, [r[0] for r in touched.select("order_month_start").distinct().collect()], products)
    if only_new_lines:
        store.append_rows(new, *SALES)
    else:
        store.overwrite(sales, *SALES)


def _merge_customers(store: TableStore, sales: DataFrame, affected: DataFrame, products: DataFrame, customers: DataFrame) -> None:
    lines = M.sales_line_values(sales.join(affected, "customer_id", "left_semi"), products)
    totals = M.customer_totals(lines, customers)
    kept = store.read(*CUSTOMERS).join(affected, "customer_id", "left_anti")
    kept = kept.withColumn("lifetime_value", F.col("lifetime_value").cast(M.MONEY)).select(*totals.columns)
    # The ranks are worked out from a copy of the totals, so the mart can be replaced while they are read.
    store.overwrite(M.as_output(M.ranked_customers(kept.unionAll(totals))), *CUSTOMERS)


def _merge_months(store: TableStore, sales: DataFrame, months: list, products: DataFrame) -> None:
    """``months`` are calendar months, so the list stays short; as a filter it reaches the scan of the sales."""
    affected = F.col("order_month_start").isin(months)
    again = sales.where(affected)
    merged = M.as_output(M.sales_by_month_exact(M.order_line_values(again, products), again))
    store.overwrite_staged(store.read(*MONTHS).where(~affected).unionByName(merged), *MONTHS)
