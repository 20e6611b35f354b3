"""Where revenue grows: new or returning customers, and territories against a year ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.scalar import ratio_pct
from retail_marts.operators.marts import MONEY
from retail_marts.operators.relational import materialize


def new_and_returning_revenue(lines: DataFrame) -> DataFrame:
    """Monthly customers and revenue, split into those in the month of their first order and all others.

    Lines without a customer belong to neither and are left out. Lines are summed
    per customer and month first, so a customer with very many lines is one row a
    month when the first month is looked up. Revenue is NULL where no line of the
    group has a known price.
    """
    month = F.col("order_month_start")
    active = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_month_start").agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    new = active.withColumn("new", month == F.min(month).over(Window.partitionBy("customer_id")))
    monthly = new.groupBy("order_month_start").agg(
        F.count_if("new").alias("new_customers"),
        F.count_if(~F.col("new")).alias("returning_customers"),
        F.sum(F.when(F.col("new"), F.col("revenue"))).cast(MONEY).alias("new_revenue"),
        F.sum(F.when(~F.col("new"), F.col("revenue"))).cast(MONEY).alias("returning_revenue"),
    )
    known = F.coalesce("new_revenue", F.lit(0)) + F.coalesce("returning_revenue", F.lit(0))
    return monthly.select(
        "order_month_start",
        "new_customers",
        "returning_customers",
        F.col("new_revenue").cast("double").alias("new_revenue"),
        F.col("returning_revenue").cast("double").alias("returning_revenue"),
        ratio_pct(F.coalesce("returning_revenue", F.lit(0).cast(MONEY)), known.cast(MONEY)).alias("returning_revenue_pct"),
    )


def territory_yearly_growth(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue of each territory and month beside that of the same month a year earlier.

    Each month's sum counts once for itself and once for the month a year later,
    so a month without sales is listed where there were some a year before, up to
    the last month with any sale. Lines without a territory form a group of their
    own. ``change_pct`` is NULL without revenue a year before.
    """
    # One row per territory and month, read again for the last month.
    monthly = materialize(lines.groupBy("territory_id", "order_month_start").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    month, nothing = F.col("order_month_start"), F.lit(None).cast(MONEY)
    uses = F.array(
        F.struct(month.alias("month"), F.col("revenue").alias("revenue"), nothing.alias("year_before")),
        F.struct(F.add_months(month, 12).alias("month"), nothing.alias("revenue"), F.col("revenue").alias("year_before")),
    )
    last = monthly.agg(F.max("order_month_start")).first()[0]
    both = monthly.select("territory_id", F.explode(uses).alias("u")).where(F.col("u.month") <= F.lit(last))
    compared = both.groupBy("territory_id", F.col("u.month").alias("month_start")).agg(
        F.coalesce(F.sum("u.revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("u.year_before"), F.lit(0)).cast(MONEY).alias("year_before"),
    )
    names = territories.select(F.col("territory_id").alias("_territory"), "region")
    return compared.join(names, F.col("territory_id") == F.col("_territory"), "left").select(
        "territory_id",
        "region",
        "month_start",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("year_before").cast("double").alias("revenue_year_before"),
        ratio_pct((F.col("revenue") - F.col("year_before")).cast(MONEY), F.col("year_before")).alias("change_pct"),
    )
