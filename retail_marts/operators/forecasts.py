"""Forecasts from past clean sales: units per product, and customers who will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a forecast looks ahead.
HORIZON = 3
#: A customer group's rate counts as much as this many customers at the average rate.
PRIOR_CUSTOMERS = 1.0


def next_month(sales: DataFrame) -> dt.date | None:
    """The month after the latest month with a sale."""
    return sales.agg(F.add_months(F.max("order_month_start"), 1)).first()[0]


def _months_from(day: dt.date, months: int):
    return F.add_months(F.lit(day), months)


def demand_forecast(sales: DataFrame, first_month: dt.date) -> DataFrame:
    """Expected units of each product in each of the three months from ``first_month`` on.

    Single products sell too few units for a season of their own. A product
    therefore gets its units of the last twelve months, spread over the year as
    all products together were a year earlier, and grown as all products
    together grew. Without a sale that month a year ago the year is spread
    evenly; without a year before the last, growth is left out.
    """
    before = sales.where((F.col("order_date") < F.lit(first_month)) & F.col("product_id").isNotNull())
    units = before.groupBy("product_id", "order_month_start").agg(F.sum("order_quantity").alias("units"))
    month, sold = F.col("order_month_start"), F.sum("units")
    last_year = month >= _months_from(first_month, -12)
    year_before = (month >= _months_from(first_month, -24)) & ~last_year
    same_month = [F.sum(F.when(month == _months_from(first_month, ahead - 12), F.col("units"))).alias(f"m{ahead}") for ahead in range(HORIZON)]
    totals = units.agg(
        F.sum(F.when(last_year, F.col("units"))).alias("last"), F.sum(F.when(year_before, F.col("units"))).alias("before"), *same_month
    ).first()
    growth = totals["last"] / totals["before"] if totals["last"] and totals["before"] else 1.0
    shares = [float(totals[f"m{i}"]) / totals["last"] * growth if totals[f"m{i}"] else 1 / 12 for i in range(HORIZON)]

    products = units.groupBy("product_id").agg(F.coalesce(F.sum(F.when(last_year, F.col("units"))), F.lit(0)).alias("units"))
    months = F.array(*[F.struct(_months_from(first_month, i).alias("month"), F.lit(float(s)).alias("share")) for i, s in enumerate(shares)])
    listed = products.select("product_id", "units", F.explode(months).alias("m"))
    return listed.select("product_id", F.col("m.month").alias("month_start"), (F.col("units") * F.col("m.share")).alias("forecast_units"))


def _customer_groups(sales: DataFrame, day: dt.date) -> DataFrame:
    """Customers with an order before ``day``, grouped by how long ago the last was and how many there were."""
    before = sales.where((F.col("order_date") < F.lit(day)) & F.col("customer_id").isNotNull())
    orders = before.groupBy("customer_id", "order_number").agg(F.max("order_date").alias("last"))
    customers = orders.groupBy("customer_id").agg(F.max("last").alias("last"), F.count("*").alias("orders"))
    return customers.select(
        "customer_id",
        F.least(F.floor(F.datediff(F.lit(day), "last") / 45), F.lit(8)).alias("recency"),
        F.least("orders", F.lit(6)).alias("frequency"),
    )


def reorder_probability(sales: DataFrame, first_month: dt.date) -> DataFrame:
    """How likely each customer is to order in the three months from ``first_month`` on.

    It is the share of customers with as recent and as many orders who did so in
    the same season a year earlier, drawn a little towards the average of all
    customers then. Without customers a year earlier, the last three months
    stand in for that season; without those, everyone gets one half.
    """
    for back in (12, HORIZON):
        then = sales.sparkSession.range(1).select(_months_from(first_month, -back)).first()[0]
        until = _months_from(then, HORIZON)
        ordered = sales.where((F.col("order_date") >= F.lit(then)) & (F.col("order_date") < until)).select("customer_id").distinct()
        past = _customer_groups(sales, then).join(ordered.withColumn("ordered", F.lit(1)), "customer_id", "left")
        rates = past.groupBy("recency", "frequency").agg(F.count("*").alias("n"), F.count("ordered").alias("k")).collect()
        if rates:
            break
    average = sum(r.k for r in rates) / sum(r.n for r in rates) if rates else 0.5
    # One row for each of at most 54 groups.
    table = [(r.recency, r.frequency, (r.k + PRIOR_CUSTOMERS * average) / (r.n + PRIOR_CUSTOMERS)) for r in rates]
    rated = sales.sparkSession.createDataFrame(table, "recency long, frequency long, rate double")
    found = _customer_groups(sales, first_month).join(F.broadcast(rated), ["recency", "frequency"], "left")
    return found.select("customer_id", F.coalesce("rate", F.lit(float(average))).alias("probability"))
