"""What became of every delivered sales row, and what was reported after each landing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.scalar import parse_date
from retail_marts.operators.conform import LINE_KEY, latest_line_first, typed_sales, unit_prices
from retail_marts.operators.marts import MONEY
from retail_marts.operators.relational import latest_per_key

_RAW_KEY = ["OrderNumber", "OrderLineItem"]
_LANDING = ["_source_file", "_ingestion_timestamp"]


def dropped_sales_rows(raw: DataFrame) -> DataFrame:
    """Every delivered row that is not in the clean sales fact, with its ``reason``.

    Of each line key one row is chosen as in the clean fact; what is left of a
    tie goes to the smaller stock date text, then the smaller source file. Other
    rows are a ``repeat`` if they only differ from it in file and landing time,
    else ``superseded``. A chosen row is listed where its ``order_date`` does not
    parse, else where its ``quantity`` is NULL or below 1.

    Every row is compared with the first of its line key in one window, so the
    rows are shuffled and sorted once.
    """
    order = [
        F.col("_ingestion_timestamp").desc_nulls_last(),
        parse_date("StockDate").desc_nulls_last(),
        *(F.col(c).asc_nulls_last() for c in ("ProductKey", "OrderQuantity", "CustomerKey", "TerritoryKey", "OrderDate")),
        *(F.col(c).asc_nulls_last() for c in ("StockDate", "_source_file")),
    ]
    compared = [c for c in raw.columns if c not in _RAW_KEY + _LANDING]
    versions = Window.partitionBy(*_RAW_KEY).orderBy(*order)
    first = versions.rowsBetween(Window.unboundedPreceding, 0)
    placed = raw.select(
        "*",
        F.row_number().over(versions).alias("_place"),
        *[F.first(c).over(first).alias(f"_chosen_{c}") for c in compared],
    )
    invalid = F.when(parse_date("OrderDate").isNull(), "order_date").when(
        F.coalesce(F.col("OrderQuantity") < 1, F.lit(True)), "quantity"
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_chosen_{c}")) for c in compared])
    other = F.when(same, "repeat").otherwise("superseded")
    reason = F.when(F.col("_place") == 1, invalid).otherwise(other)
    return placed.select(*raw.columns, reason.alias("reason")).where("reason IS NOT NULL")


def _after(column: str, order: Window):
    """A running total up to and including the current row."""
    return F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, 0))


def revenue_restatements(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, units and orders as they stood after each landing, at today's prices.

    A line's version counts from its landing until the next landing of the same
    line. So every version adds to its month once and is taken off once, and the
    running totals of these changes are the months' figures: the history is read
    once, however many landings it has. An order counts in a month while any of
    its lines does. Months without a line at a landing are absent from it.
    """
    time = F.col("_ingestion_timestamp")
    versions = latest_per_key(typed_sales(raw), [*LINE_KEY, "_ingestion_timestamp"], latest_line_first())
    versions = versions.withColumn("until", F.lead(time).over(Window.partitionBy(*LINE_KEY).orderBy(time)))
    valid = versions.where(F.col("order_date").isNotNull() & (F.col("order_quantity") >= 1))
    prices = unit_prices(products)
    ends = [("_ingestion_timestamp", 1), ("until", -1)]
    valued = valid.join(prices, F.col("product_id") == F.col("_price_product_id"), "left").select(
        "order_number",
        F.trunc("order_date", "month").alias("order_month_start"),
        (F.col("order_quantity") * F.col("_price")).cast(MONEY).alias("revenue"),
        F.col("order_quantity").alias("units"),
        F.explode(F.array(*[F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign")) for at, sign in ends])).alias("change"),
    )
    changes = valued.where("change.at IS NOT NULL").groupBy("order_number", "order_month_start", F.col("change.at").alias("landed_at"))
    sign = F.col("change.sign")
    changes = changes.agg(
        F.sum(sign * F.col("revenue")).cast(MONEY).alias("revenue"),
        F.sum(sign * F.col("revenue").isNotNull().cast("long")).alias("priced"),
        F.sum(sign * F.col("units")).alias("units"),
        F.sum(sign).alias("lines"),
    )
    # The order joins its month with its first line there and leaves it with its last.
    own = Window.partitionBy("order_number", "order_month_start").orderBy("landed_at")
    held = _after("lines", own)
    joined = (held > 0).cast("long") - (held - F.col("lines") > 0).cast("long")
    changes = changes.withColumn("orders", F.when(F.col("order_number").isNotNull(), joined).otherwise(0))
    monthly = changes.groupBy("order_month_start", "landed_at").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "priced", "units", "lines", "orders")]
    )

    # Landings are files: few enough to be numbered in one task.
    landings = raw.select(time.alias("landed_at")).distinct()
    landings = landings.withColumn("number", F.row_number().over(Window.orderBy("landed_at")))
    last = F.lit(landings.agg(F.max("number")).first()[0] or 0)
    month = Window.partitionBy("order_month_start").orderBy("number")
    standing = monthly.join(landings, "landed_at").select(
        "order_month_start",
        "number",
        F.coalesce(F.lead("number").over(month) - 1, last).alias("until"),
        F.when(_after("priced", month) > 0, _after("revenue", month)).cast("double").alias("revenue"),
        _after("units", month).alias("units_sold"),
        _after("orders", month).alias("order_count"),
        _after("lines", month).alias("lines"),
    )
    listed = standing.where("lines > 0").withColumn("number", F.explode(F.sequence("number", "until")))
    return listed.join(landings, "number").select("landed_at", "order_month_start", "revenue", "units_sold", "order_count")
