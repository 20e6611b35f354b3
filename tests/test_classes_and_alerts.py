"""Revenue classes, customer scores and return alerts on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_marts.operators.alerts import rising_returns
from retail_marts.operators.classes import customer_rfm_scores, product_revenue_classes

LINES = "order_number string, order_date date, product_id long, customer_id long, order_quantity long, revenue decimal(38,2)"
DIMENSION = "product_id long, product_name string, category_name string"


def day(number: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=number)


def test_products_of_equal_revenue_share_a_class(spark):
    # 100 in all: 60, then 15 twice, then 10; one product has no known price and one is given away.
    revenue = {1: 60, 2: 15, 3: 15, 4: 10, 5: None, 6: 0, None: 500}
    rows = [("SO1", day(0), p, 1, 1, r if r is None else f"{r}.00") for p, r in revenue.items()]
    lines = spark.createDataFrame(rows, LINES.replace("decimal(38,2)", "string")).withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
    found = product_revenue_classes(lines, spark.createDataFrame([(1, "Bell", "Gear")], DIMENSION)).collect()
    assert {r.product_id: (r.share_ahead, r.revenue_class) for r in found} == {
        1: (0.0, "A"),
        2: (0.6, "A"),
        3: (0.6, "A"),
        4: (0.9, "B"),
        5: (None, "C"),
        6: (None, "C"),
    }
    assert product_revenue_classes(lines.limit(0), spark.createDataFrame([], DIMENSION)).count() == 0


def test_each_score_holds_a_fifth_and_equal_values_score_alike(spark):
    rows = [(f"SO{c}", day(c), 1, c, 1, None) for c in range(1, 11)]
    lines = spark.createDataFrame(rows, LINES)
    found = {r.customer_id: r for r in customer_rfm_scores(lines).collect()}
    assert [found[c].recency_score for c in range(1, 11)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    # All have one order, and no order has a known price.
    assert {(r.frequency_score, r.value_score) for r in found.values()} == {(5, 1)}
    assert customer_rfm_scores(lines.limit(0)).count() == 0


def test_only_a_rise_beyond_chance_is_an_alert(spark):
    first, until = day(100), day(200)
    sales = [(p, d, 500) for p in (1, 2, 3) for d in (day(10), day(150))] + [(4, day(150), 500)]
    # Product 1 rises from 2 to 20; 2 stays level; 3 has too few; 4 was not sold before; the last day is left out.
    returns = [(1, day(20), 2), (1, day(160), 20), (2, day(20), 20), (2, day(160), 20), (3, day(160), 4), (4, day(160), 50), (2, until, 99)]
    found = rising_returns(
        spark.createDataFrame(sales, "product_id long, order_date date, order_quantity long"),
        spark.createDataFrame(returns, "product_id long, return_date date, return_quantity long"),
        spark.createDataFrame([(1, "Bell")], "product_id long, product_name string"),
        first,
        until,
    ).collect()
    assert [(r.product_id, r.product_name, r.recent_returned, r.earlier_returned) for r in found] == [(1, "Bell", 20, 2)]
