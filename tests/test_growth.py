"""New and returning customers, and yearly growth, on a few made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retail_marts.operators.growth import new_and_returning_revenue, territory_yearly_growth

JAN, FEB, NEXT_JAN = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 1, 1)
# Month, customer, territory and revenue.
ROWS = [(JAN, 1, 1, 10), (JAN, 1, 1, 10), (FEB, 1, 1, 30), (FEB, 2, 2, 10), (NEXT_JAN, 2, None, None), (NEXT_JAN, None, 1, 15)]


def lines(spark):
    rows = [(m, c, t, None if r is None else Decimal(r)) for m, c, t, r in ROWS]
    return spark.createDataFrame(rows, "order_month_start date, customer_id long, territory_id long, revenue decimal(38,2)")


def test_a_customer_is_new_in_the_month_of_the_first_order_only(spark):
    found = {r.order_month_start: tuple(r)[1:] for r in new_and_returning_revenue(lines(spark)).collect()}
    assert found == {JAN: (1, 0, 20.0, None, 0.0), FEB: (1, 1, 10.0, 30.0, 75.0), NEXT_JAN: (0, 1, None, None, None)}
    assert new_and_returning_revenue(lines(spark).limit(0)).count() == 0


def test_months_are_set_beside_those_of_a_year_before(spark):
    territories = spark.createDataFrame([(1, "North")], "territory_id long, region string")
    found = {(r.territory_id, r.month_start): tuple(r)[3:] for r in territory_yearly_growth(lines(spark), territories).collect()}
    assert found == {
        (1, JAN): (20.0, 0.0, None),
        (1, FEB): (30.0, 0.0, None),
        (2, FEB): (10.0, 0.0, None),
        (1, NEXT_JAN): (15.0, 20.0, -25.0),
        (None, NEXT_JAN): (0.0, 0.0, None),
    }
    assert territory_yearly_growth(lines(spark).limit(0), territories).count() == 0
