"""How long products lay in stock before they sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_holding(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Median and mean days in stock of each product's sold units, and the money they tied up.

    A line counts once per unit. Days are unknown where the stock date is missing
    or after the order date; such units only count as sold. Units are first
    summed per product and number of days, so that the median needs one row for
    each number of days, not each line.
    """
    days = F.datediff("order_date", "stock_date")
    lines = sales.where(F.col("product_id").isNotNull())
    units = lines.groupBy("product_id", F.when(days >= 0, days).alias("days")).agg(F.sum("order_quantity").alias("units"))
    dated = F.when(F.col("days").isNotNull(), F.col("units"))
    own = Window.partitionBy("product_id")
    upto = own.orderBy(F.col("days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    reached = units.withColumns({"upto": F.sum(dated).over(upto), "all": F.sum(dated).over(own)})
    found = reached.groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.coalesce(F.sum(dated), F.lit(0)).alias("dated_units"),
        F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("days"))).alias("median_days"),
        F.sum(F.col("days") * F.col("units")).alias("_unit_days"),
    )
    known = products.select("product_id", "product_name", F.col("product_cost").cast("decimal(18,2)").alias("_cost"))
    return found.join(known, "product_id", "left").select(
        "product_id",
        "product_name",
        "units_sold",
        "dated_units",
        "median_days",
        F.try_divide("_unit_days", "dated_units").alias("average_days"),
        (F.col("_unit_days") * F.col("_cost")).cast("double").alias("cost_days"),
    )
