"""Gold layer: the reporting marts.

Money stays an exact ``decimal(38,2)`` through every sum and ratio, so
results do not depend on the order in which partitions are added. Functions
named ``*_exact`` keep decimals for marts derived from them; :func:`as_output`
turns the money columns into doubles for publishing.

Every mart aggregates before it joins a dimension, so a join never fans out
and the shuffles carry pre-aggregated rows: a customer or product holding a
large share of all lines still contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from retail_marts.functions.scalar import classify_customer, days_since, ratio_pct, round_half_up
from retail_marts.operators import quality as Q
from retail_marts.operators.conform import unit_prices
from retail_marts.operators.ranking import (
    dense_rank_desc,
    join_dense_rank,
    nearest_rank,
    ordered_values,
    value_counts,
    values_at,
)
from retail_marts.operators.relational import (
    dealt_by_key,
    dealt_by_rare_key,
    enrich,
    fill_nulls,
    materialize,
    orphan_keys,
    sold_vs_returned,
)

MONEY = "decimal(38,2)"


def as_output(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, keeping column order."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _money_sum(col: str):
    """Exact sum of a money column; doubles holding whole cents convert exactly."""
    return round_half_up(F.sum(F.col(col).cast(MONEY)).cast(MONEY), 2).cast(MONEY).alias(col)


# --- line values --------------------------------------------------------------


def sales_line_values(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean sales line valued at the product's current rounded price and cost.

    revenue = quantity x price, cost = quantity x unit cost, gross_profit =
    revenue - cost, exact in cents. An unknown product, or a NULL price or
    cost, leaves the affected money NULL while the line and its units stay.
    """
    prices = unit_prices(products)
    joined = sales.join(
        prices, sales["product_id"] == F.col("_price_product_id"), "left"
    )
    qty = F.col("order_quantity")
    revenue = (qty * F.col("_price")).cast(MONEY)
    cost = (qty * F.col("_cost")).cast(MONEY)
    return joined.select(
        "order_number",
        "order_line_item",
        "order_date",
        "order_year",
        "order_month",
        "order_month_start",
        "product_id",
        "customer_id",
        "territory_id",
        "order_quantity",
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).cast(MONEY).alias("gross_profit"),
    )


def order_line_values(sales: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`sales_line_values` of a written sales table, with the lines of an order in one task.

    For marts that count orders. Orders have few lines, so a task that counts
    them while it reads sales holds nearly a row per line in memory. Sales are
    dealt before they are valued, when their rows are still small.
    """
    return sales_line_values(dealt_by_rare_key(sales, ["order_number"]), products)


LINE_VALUE_COLUMNS = [
    "order_number",
    "order_line_item",
    "order_date",
    "product_id",
    "customer_id",
    "territory_id",
    "order_quantity",
    "revenue",
    "cost",
    "gross_profit",
]


def matched_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row: quantity x price over lines whose product is known; 0 if none."""
    prices = unit_prices(products)
    joined = sales.join(prices, sales["product_id"] == F.col("_price_product_id"), "inner")
    return joined.agg(
        F.coalesce(F.sum((F.col("order_quantity") * F.col("_price")).cast(MONEY)), F.lit(0).cast(MONEY)).alias(
            "silver_revenue"
        )
    )


# --- monthly sales --------------------------------------------------------------


def sales_by_month_exact(lines: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Monthly sales: one row per calendar month with a line; empty months are absent.

    With two distinct counts Spark sums the money apart from them, per month on
    each task, so only the orders and customers of a month are shuffled. Where the
    clean sales behind the lines are a written table, pass them as ``sales``:
    customers are then counted from there, which avoids holding every line three
    times for the two counts.
    """
    month = "order_month_start"
    totals = [
        _money_sum("revenue"),
        _money_sum("cost"),
        _money_sum("gross_profit"),
        F.sum("order_quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_number").alias("order_count"),
    ]
    active = F.countDistinct("customer_id").alias("active_customers")
    if sales is None:
        g = lines.groupBy(month).agg(*totals, active)
    else:
        g = enrich(lines.groupBy(month).agg(*totals), sales.groupBy(month).agg(active), month, ["active_customers"])
    return g.select(
        F.year(month).alias("order_year"),
        F.month(month).alias("order_month"),
        "order_month_start",
        "revenue",
        "cost",
        "gross_profit",
        "units_sold",
        "order_count",
        "active_customers",
        ratio_pct("gross_profit", "revenue").alias("gross_margin_pct"),
        ratio_pct("revenue", "order_count", scale=1).alias("average_order_value"),
    )


def sales_by_month_checks(mart: DataFrame) -> list[DataFrame]:
    return [Q.row_checks(mart, {"sales_by_month_revenue_nonnegative": Q.range_rule("revenue", lo=0)})]


# --- products -----------------------------------------------------------------


def product_performance_exact(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per product sold (unknown ids included): units, orders, money, margin and ranks.

    ``profit_rank`` and ``revenue_rank`` are dense ranks over all products,
    highest first, NULL last.
    """
    g = lines.groupBy("product_id").agg(
        F.sum("order_quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_number").alias("order_count"),
        _money_sum("revenue"),
        _money_sum("cost"),
        _money_sum("gross_profit"),
    )
    g = materialize(enrich(g, dimension, "product_id", ["product_name", "category_name", "subcategory_name"], "product_id"))
    g = g.select(
        "product_id",
        "product_name",
        "category_name",
        "subcategory_name",
        "units_sold",
        "order_count",
        "revenue",
        "cost",
        "gross_profit",
        ratio_pct("gross_profit", "revenue").alias("gross_margin_pct"),
    )
    ranked = dense_rank_desc(g, "gross_profit", "profit_rank")
    return dense_rank_desc(ranked, "revenue", "revenue_rank")


def product_performance_checks(mart: DataFrame) -> list[DataFrame]:
    return [Q.row_checks(mart, {"product_performance_key_not_null": Q.not_null_rule(["product_id"])})]


def category_performance_exact(products: DataFrame) -> DataFrame:
    """Per category (NULL is a group): units and money summed over products."""
    g = products.groupBy("category_name").agg(
        F.sum("units_sold").cast("long").alias("units_sold"),
        _money_sum("revenue"),
        _money_sum("gross_profit"),
    )
    return g.select(
        "category_name",
        "units_sold",
        "revenue",
        "gross_profit",
        ratio_pct("gross_profit", "revenue").alias("gross_margin_pct"),
    )


# --- customers ----------------------------------------------------------------

CUSTOMER_ATTRIBUTES = ["full_name", "gender", "annual_income", "occupation", "education_level"]


def customer_totals(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: orders, units, lifetime value, last order and attributes."""
    g = lines.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("order_count"),
        F.sum("order_quantity").cast("long").alias("units_purchased"),
        round_half_up(F.sum("revenue").cast(MONEY), 2).cast(MONEY).alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )
    return enrich(g, customers, "customer_id", CUSTOMER_ATTRIBUTES, "customer_id")


def customer_value_exact(lines: DataFrame, customers: DataFrame, p: float = 0.75) -> DataFrame:
    """Per buying customer: orders, units, lifetime value, last order, segment and rank."""
    return ranked_customers(customer_totals(lines, customers), p)


def ranked_customers(totals: DataFrame, p: float = 0.75) -> DataFrame:
    """Segment and rank for every row of :func:`customer_totals`.

    The High Value cutoff is the exact nearest-rank ``p`` percentile of the
    lifetime values (the smallest value with at least ``p`` of the values at
    or below it). The totals are materialised once, because the cutoff and the
    rank each read them.
    """
    g = materialize(totals)
    # One ordering of the distinct lifetime values serves the cutoff and the rank.
    ordered, d, n = ordered_values(value_counts(g, "lifetime_value"))
    cutoff = values_at(ordered, [nearest_rank(p, n)])[0] if n else None
    cutoff_col = F.lit(cutoff).cast(MONEY) if cutoff is not None else F.lit(None).cast(MONEY)
    segmented = g.select(
        "customer_id",
        "order_count",
        "units_purchased",
        "lifetime_value",
        "last_order_date",
        *CUSTOMER_ATTRIBUTES,
        classify_customer("lifetime_value", "order_count", cutoff_col).alias("customer_segment"),
    )
    return join_dense_rank(segmented, "lifetime_value", "lifetime_value_rank", ordered, d)


def customer_value_checks(mart: DataFrame) -> list[DataFrame]:
    return [Q.row_checks(mart, {"customer_value_key_not_null": Q.not_null_rule(["customer_id"])})]


def customer_segments_exact(customers: DataFrame) -> DataFrame:
    """Per segment present: customers, total and mean lifetime value (NULL skipped)."""
    g = customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(F.col("lifetime_value").cast(MONEY)).cast(MONEY).alias("_sum"),
        F.count("lifetime_value").alias("_n"),
    )
    return g.select(
        "customer_segment",
        "customer_count",
        round_half_up("_sum", 2).cast(MONEY).alias("revenue"),
        ratio_pct("_sum", "_n", scale=1).alias("average_customer_value"),
    )


# --- territories and returns ----------------------------------------------------


def territory_performance_exact(lines: DataFrame, returns: DataFrame, territories: DataFrame) -> DataFrame:
    """Per territory with sales (NULL is a group): revenue, units, orders and returns.

    Returns are summed per territory before the join; returns of territories
    without sales drop out and a NULL territory never matches.
    """
    sold = lines.groupBy("territory_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("order_quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_number").alias("order_count"),
    )
    returned = returns.groupBy("territory_id").agg(F.sum("return_quantity").cast("long").alias("returned_units"))
    g = sold_vs_returned(sold, returned, "territory_id")
    g = enrich(g, territories, "territory_id", ["region", "country", "continent"], "territory_id")
    g = materialize(
        g.select(
            "territory_id",
            "region",
            "country",
            "continent",
            "revenue",
            "units_sold",
            "order_count",
            "returned_units",
            ratio_pct("returned_units", "units_sold").alias("return_rate"),
        )
    )
    return dense_rank_desc(g, "revenue", "revenue_rank")


def return_by_product(sales: DataFrame, returns: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per product sold: sold units, returned units (repeats all count) and rate.

    Returns of products never sold are absent.
    """
    sold = sales.groupBy("product_id").agg(F.sum("order_quantity").cast("long").alias("sold_units"))
    returned = returns.groupBy("product_id").agg(F.sum("return_quantity").cast("long").alias("returned_units"))
    g = sold_vs_returned(sold, returned, "product_id")
    g = enrich(g, dimension, "product_id", ["product_name", "category_name", "subcategory_name"], "product_id")
    return g.select(
        "product_id",
        "sold_units",
        "returned_units",
        "product_name",
        "category_name",
        "subcategory_name",
        ratio_pct("returned_units", "sold_units").alias("return_rate_pct"),
    )


def return_by_product_checks(mart: DataFrame) -> list[DataFrame]:
    return [Q.row_checks(mart, {"return_by_product_rate_at_most_100": Q.range_rule("return_rate_pct", hi=100)})]


def return_by_category(
    products: DataFrame, group_cols: tuple[str, ...] = ("category_name", "subcategory_name")
) -> DataFrame:
    """Sold and returned units summed per group (category and subcategory by default)."""
    g = products.groupBy(*group_cols).agg(
        F.sum("sold_units").cast("long").alias("sold_units"),
        F.sum("returned_units").cast("long").alias("returned_units"),
    )
    rate = ratio_pct("returned_units", "sold_units").alias("return_rate_pct")
    return g.select(*group_cols, "sold_units", "returned_units", rate)


def product_scorecard(performance: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product sold: sales performance with returned units, return rate and margin.

    Units sold come with the performance mart, so only the returns are summed here.
    """
    r = returns.groupBy(F.col("product_id").alias("_r_product_id")).agg(F.sum("return_quantity").alias("returned_units"))
    joined = performance.join(r, performance["product_id"].eqNullSafe(F.col("_r_product_id")), "left")
    joined = fill_nulls(joined.drop("_r_product_id"), {"returned_units": 0})
    return joined.select(
        "product_id",
        "product_name",
        "category_name",
        "units_sold",
        F.col("order_count").alias("orders"),
        "revenue",
        "gross_profit",
        F.col("returned_units").cast("long").alias("returned_units"),
        ratio_pct("returned_units", "units_sold").alias("return_rate_pct"),
        "gross_margin_pct",
    )


# --- source profiles and reconciliation --------------------------------------------


def order_grain_profile(raw: DataFrame) -> DataFrame:
    """One row: rows, distinct line keys (NULL a value), orders, most lines in one order."""
    keys = dealt_by_key(raw.select("OrderNumber", "OrderLineItem"), ["OrderNumber"])
    per_key = keys.groupBy("OrderNumber", "OrderLineItem").agg(F.count(F.lit(1)).alias("_rows"))
    per_order = per_key.groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_rows").alias("_rows")
    )
    return per_order.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("line_keys"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.max("_lines").cast("long").alias("max_lines_per_order"),
    )


def duplicate_line_keys(raw: DataFrame) -> DataFrame:
    """Line keys (NULL a value) held by more than one row, with row and file counts."""
    key = ["OrderNumber", "OrderLineItem"]
    g = dealt_by_key(raw.select(*key, "_source_file"), key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("_source_file").alias("file_count")
    )
    return g.where(F.col("row_count") > 1).select(
        F.col("OrderNumber").alias("order_number"),
        F.col("OrderLineItem").cast("long").alias("order_line_item"),
        F.col("row_count").cast("long"),
        F.col("file_count").cast("long"),
    )


def sales_orphan_keys(sales: DataFrame, dimension: DataFrame, customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Sales keys without their dimension row, as ``(relation, key_value)``."""
    parts = [
        ("product", "product_id", dimension, "product_id"),
        ("customer", "customer_id", customers, "customer_id"),
        ("territory", "territory_id", territories, "territory_id"),
    ]
    out = None
    for relation, key, parent, parent_key in parts:
        o = orphan_keys(sales, parent, key, parent_key).select(F.lit(relation).alias("relation"), "key_value")
        out = o if out is None else out.unionByName(o)
    return out


def reconcile_revenue(sales: DataFrame, products: DataFrame, monthly: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row comparing silver line revenue with the monthly mart's total."""
    silver = matched_revenue(sales, products)
    gold = monthly.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("gold_revenue"))
    # Two one-row totals side by side: stack them and fold, rather than a cross join.
    both = silver.unionByName(gold, allowMissingColumns=True)
    row = both.agg(F.max("silver_revenue").alias("silver_revenue"), F.max("gold_revenue").alias("gold_revenue"))
    diff = F.abs(F.col("silver_revenue") - F.col("gold_revenue"))
    return row.select(
        F.col("silver_revenue").cast("double"),
        F.col("gold_revenue").cast("double"),
        diff.cast("double").alias("difference"),
        F.when(diff < tolerance, "PASS").otherwise("FAIL").alias("status"),
    )


def order_recency(sales: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per order: its latest line date and the days from it to ``as_of``."""
    g = sales.groupBy("order_number").agg(F.max("order_date").alias("order_date"))
    return g.select(
        "order_number",
        "order_date",
        days_since("order_date", as_of).cast("int").alias("days_since_order"),
    )


# --- trends and cohorts ---------------------------------------------------------


def monthly_category_trend(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per month and product category (NULL is a group): revenue, profit, units, orders, margin.

    The product dimension is small and measured before it is broadcast, so
    the lines are labelled without a shuffle and then aggregated once.
    """
    cats = dimension.select(F.col("product_id").alias("_cat_product_id"), "category_name")
    labelled = lines.join(cats, lines["product_id"] == F.col("_cat_product_id"), "left")
    g = labelled.groupBy("order_month_start", "category_name").agg(
        _money_sum("revenue"),
        _money_sum("gross_profit"),
        F.sum("order_quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_number").alias("order_count"),
    )
    return g.select(
        "order_month_start",
        "category_name",
        "revenue",
        "gross_profit",
        "units_sold",
        "order_count",
        ratio_pct("gross_profit", "revenue").alias("gross_margin_pct"),
    )


def customer_cohort_activity(lines: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per cohort month and months since the first order with activity:
    the customers of the cohort who ordered that month, their revenue, the
    cohort's size and the share still active. Lines without a customer
    belong to no cohort.

    Lines are first reduced to one row per customer and month, so a customer
    with a huge share of all lines brings at most one row per month to the
    per-customer window that finds the first month.
    """
    per_month = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_month_start")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    first = F.min("order_month_start").over(Window.partitionBy("customer_id"))
    aged = per_month.withColumn("cohort_month", first).withColumn(
        "months_since_first", F.months_between("order_month_start", "cohort_month").cast("int")
    )
    g = aged.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers"),
        _money_sum("revenue"),
    )
    # One row per cohort and month offset: small, so a per-cohort window is cheap.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return g.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since_first",
        "cohort_customers",
        "active_customers",
        ratio_pct("active_customers", "cohort_customers").alias("retention_pct"),
        "revenue",
    )


def territory_monthly_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold and returned per territory and calendar month, with the return rate.

    Sales count in their order month and returns in their return month, so a
    month with returns but no sales still appears (with 0 sold and a NULL
    rate). Both sides are summed before the outer join; territories match
    null-safely, so unassigned sales and returns meet in one NULL territory.
    """
    sold = lines.groupBy("territory_id", F.col("order_month_start").alias("month")).agg(
        F.sum("order_quantity").cast("long").alias("units_sold")
    )
    returned = returns.groupBy(
        F.col("territory_id").alias("_r_territory"), F.trunc("return_date", "month").alias("_r_month")
    ).agg(F.sum("return_quantity").cast("long").alias("returned_units"))
    joined = sold.join(
        returned,
        sold["territory_id"].eqNullSafe(returned["_r_territory"]) & (sold["month"] == returned["_r_month"]),
        "full",
    )
    # A NULL territory on both sides counts as matched; take the key from whichever side is present.
    matched_left = sold["month"].isNotNull()
    return joined.select(
        F.when(matched_left, F.col("territory_id")).otherwise(F.col("_r_territory")).alias("territory_id"),
        F.coalesce(F.col("month"), F.col("_r_month")).alias("month"),
        F.coalesce(F.col("units_sold"), F.lit(0).cast("long")).alias("units_sold"),
        F.coalesce(F.col("returned_units"), F.lit(0).cast("long")).alias("returned_units"),
        ratio_pct(F.coalesce(F.col("returned_units"), F.lit(0)), F.col("units_sold")).alias("return_rate_pct"),
    )
