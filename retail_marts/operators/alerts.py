"""Products whose returns have risen beyond what chance explains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _units(rows: DataFrame, day: str, quantity: str, name: str, first: dt.date, until: dt.date) -> DataFrame:
    """Units per product from ``first`` until the day before ``until``, and before ``first``."""
    recent = F.col(day) >= F.lit(first)
    known = rows.where(F.col("product_id").isNotNull() & (F.col(day) < F.lit(until)))
    return known.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col(quantity))), F.lit(0)).alias(f"recent_{name}"),
        F.coalesce(F.sum(F.when(~recent, F.col(quantity))), F.lit(0)).alias(f"earlier_{name}"),
    )


def rising_returns(
    sales: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    first: dt.date,
    until: dt.date,
    min_z: float = 3.0,
    min_returned: int = 5,
) -> DataFrame:
    """Products returned more often since ``first`` than before, beyond chance, to find faulty batches early.

    Each product is compared with its own past. If its returns per unit sold had
    stayed the same, the recent share of all its returns would be the recent
    share of its units sold. ``z_score`` says how many standard deviations the
    recent returns lie above that. Products at ``min_z`` or more are listed if at
    least ``min_returned`` units came back recently: the score means little for
    fewer. Products without sales in both periods have nothing to compare. Days
    from ``until`` on are left out.
    """
    sold = _units(sales, "order_date", "order_quantity", "sold", first, until)
    returned = _units(returns, "return_date", "return_quantity", "returned", first, until)
    both = sold.join(returned, "product_id").where((F.col("recent_sold") > 0) & (F.col("earlier_sold") > 0))
    share = F.col("recent_sold") / (F.col("recent_sold") + F.col("earlier_sold"))
    n = F.col("recent_returned") + F.col("earlier_returned")
    compared = both.withColumn("z_score", (F.col("recent_returned") - n * share) / F.sqrt(n * share * (1 - share)))
    names = products.select("product_id", "product_name")
    alerts = compared.where((F.col("z_score") >= min_z) & (F.col("recent_returned") >= min_returned))
    return alerts.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "recent_sold",
        "recent_returned",
        "earlier_sold",
        "earlier_returned",
        "z_score",
    )
